"""Minimum-covariance-determinant estimates for many cohorts at once, by SQL functions alone.

The estimate is the mean and covariance of the share of a cohort's rows whose covariance has the least determinant,
so up to the remaining share may be junk without bending it. It is found by the concentration steps of Rousseeuw and
Van Driessen (1999): take the rows nearest to the current estimate, estimate again, and repeat. Two deterministic
starts run side by side, the better one wins, and a last step takes back all rows that it finds plausible.

A step is one pass over all rows. Each task sums the moments of its rows in thin rings of distance, so a cohort of any
size shuffles only a bounded number of sums. The ring in which the share ends counts in proportion.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import double_sql
from tabwright.llm.joins import broadcast_if_small
from tabwright.runtime.scratch import ScratchFolder

_BINS_PER_LOG_UNIT = 48
_MODELS_PER_TASK = 256
_INLIER_QUANTILE = 0.975
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class CovarianceSettings:
    """``support`` is the share of rows in the estimate.

    Steps end when no log determinant falls by more than ``tolerance``, or after ``max_steps``.
    """

    support: float = 0.75
    tolerance: float = 0.01
    max_steps: int = 20


def fit_robust_models(
    rows: DataFrame,
    floors: Mapping[str, float],
    scratch: ScratchFolder,
    settings: CovarianceSettings = CovarianceSettings(),
) -> DataFrame:
    """Each ``cohort`` with the robust ``centre`` and ``precision`` matrix of the finite columns named in ``floors``.

    A column's floor is added to its spread, as a standard deviation. That keeps a cohort with constant columns or
    repeated rows regular, and says how large a difference must be to matter. The result reads from ``scratch``.
    """
    names = list(floors)
    models, count = scratch.store_counted(_initial_estimates(rows, floors))
    tasks = count // _MODELS_PER_TASK + 1
    is_improving = F.expr(f"NOT earlier_log_det - log_det <= {settings.tolerance}")
    for _ in range(settings.max_steps):
        measured = rows.join(broadcast_if_small(models, count), "cohort").withColumn(
            "distance", squared_distance(names)
        )
        concentrated = _estimate_models(
            _trimmed_moment_sums(measured, names, settings.support),
            floors,
            settings.support,
        )
        models, improving = scratch.store_counted(
            concentrated.coalesce(tasks), is_improving
        )
        if not improving:
            break
    ranked = models.withColumn(
        "place",
        F.expr("row_number() OVER (PARTITION BY cohort ORDER BY log_det, start)"),
    )
    best = broadcast_if_small(
        scratch.store(ranked.filter("place = 1").coalesce(tasks)), count
    )
    limit = chi_squared_quantile(_INLIER_QUANTILE, len(names))
    sums = (
        rows.join(best, "cohort")
        .filter(squared_distance(names) <= limit)
        .groupBy("cohort")
        .agg(*_moment_sums(names))
    )
    return _estimate_models(sums, floors, _INLIER_QUANTILE).select(
        "cohort", "centre", "precision"
    )


def squared_distance(names: Sequence[str]) -> Column:
    """The squared Mahalanobis distance of the named columns under a row's ``centre`` and ``precision``."""
    offsets = [f"({name} - centre[{place}])" for place, name in enumerate(names)]
    terms = (
        f"{2 - (i == j)} * precision[{i}][{j}] * {offsets[i]} * {offsets[j]}"
        for i, j in _upper_triangle_indices(names)
    )
    return F.expr(f"abs({' + '.join(terms)})")


def chi_squared_cdf(value: float, freedom: int) -> float:
    """By the power series of the incomplete gamma function."""
    shape, half = freedom / 2, value / 2
    powers = (shape + term for term in range(int(value) + 60))
    return sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def chi_squared_quantile(share: float, freedom: int) -> float:
    low, high = 0.0, 10.0 * freedom + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, freedom) < share
            else (low, middle)
        )
    return high


def _initial_estimates(rows: DataFrame, floors: Mapping[str, float]) -> DataFrame:
    """The classical estimate, and one from the columns' medians and quartiles."""
    names = list(floors)
    quartiles = [
        F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(f"q{i}")
        for i, name in enumerate(names)
    ]
    medians = _array_sql(f"q{i}[1]" for i in range(len(names)))
    spreads = _regularized_matrix_sql(
        floors,
        lambda i, j: f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, 2)" if i == j else "0D",
    )
    classical = f"struct(0 AS start, {_means_sql(names)} AS centre, {_covariance_sql(floors, 1.0)} AS scatter)"
    both = f"inline(array({classical}, struct(1 AS start, {medians} AS centre, {spreads} AS scatter)))"
    starts = _invert_scatter(
        rows.groupBy("cohort")
        .agg(*_moment_sums(names), *quartiles)
        .selectExpr("cohort", both)
    )
    return starts.withColumn("log_det", F.lit(math.inf))


def _trimmed_moment_sums(
    measured: DataFrame, names: Sequence[str], share: float
) -> DataFrame:
    """The moment sums of the nearest ``share`` of each model's rows."""
    model = ["cohort", "start", "earlier_log_det"]
    ring = F.expr(f"floor({_BINS_PER_LOG_UNIT} * log1p(distance)) AS ring")
    rings = (
        measured.withColumn("earlier_log_det", F.col("log_det"))
        .groupBy(*model, ring)
        .agg(*_moment_sums(names))
    )
    window = f"PARTITION BY {', '.join(model)}"
    room = f"ceil({share}D * sum(n) OVER ({window})) - sum(n) OVER ({window} ORDER BY ring) + n"
    weighted = rings.withColumn(
        "weight", F.expr(f"least(greatest(({room}) / n, 0D), 1D)")
    )
    return weighted.groupBy(*model).agg(
        *(F.expr(f"sum(weight * {total}) AS {total}") for total in _moment_terms(names))
    )


def _estimate_models(
    sums: DataFrame, floors: Mapping[str, float], share: float
) -> DataFrame:
    """Models from the sums of the central ``share`` of rows, widened by what trimming takes from a normal spread."""
    freedom = len(floors)
    factor = share / chi_squared_cdf(chi_squared_quantile(share, freedom), freedom + 2)
    models = sums.selectExpr(
        "*",
        f"{_means_sql(floors)} AS centre",
        f"{_covariance_sql(floors, factor)} AS scatter",
    )
    return _invert_scatter(models.drop(*_moment_terms(list(floors))))


def _invert_scatter(models: DataFrame) -> DataFrame:
    """Replace ``scatter`` by its inverse and log determinant. Sweeping every pivot leaves minus the inverse."""
    swept = """
        aggregate(sequence(0, size(scatter) - 1), struct(scatter AS a, 0D AS log_det), (s, k) -> struct(
            transform(s.a, (cells, i) -> transform(cells, (cell, j) -> CASE
                WHEN i = k AND j = k THEN -1 / cell
                WHEN i = k OR j = k THEN cell / s.a[k][k]
                ELSE cell - cells[k] * s.a[k][j] / s.a[k][k] END)) AS a,
            s.log_det + ln(s.a[k][k]) AS log_det))
    """
    precision = (
        "transform(swept.a, cells -> transform(cells, cell -> -cell)) AS precision"
    )
    models = models.withColumn("swept", F.expr(swept))
    return models.selectExpr("* EXCEPT (scatter, swept)", precision, "swept.log_det")


def _upper_triangle_indices(names: Sequence[str]) -> list[tuple[int, int]]:
    return list(itertools.combinations_with_replacement(range(len(names)), 2))


def _moment_terms(names: Sequence[str]) -> dict[str, str]:
    products = {
        f"s{i}_{j}": f"{names[i]} * {names[j]}"
        for i, j in _upper_triangle_indices(names)
    }
    return {"n": "1D", **{f"s{i}": name for i, name in enumerate(names)}, **products}


def _moment_sums(names: Sequence[str]) -> list[Column]:
    return [
        F.expr(f"sum({term}) AS {total}")
        for total, term in _moment_terms(names).items()
    ]


def _means_sql(names: Collection[str]) -> str:
    return _array_sql(f"s{i} / n" for i in range(len(names)))


def _covariance_sql(floors: Mapping[str, float], factor: float) -> str:
    return _regularized_matrix_sql(
        floors, lambda i, j: f"{double_sql(factor)} * (s{i}_{j} - s{i} * s{j} / n) / n"
    )


def _regularized_matrix_sql(
    floors: Mapping[str, float], cell: Callable[[int, int], str]
) -> str:
    """A symmetric matrix from its upper cells, with the squared floors added to the diagonal."""
    return _array_sql(
        _array_sql(
            f"{cell(min(i, j), max(i, j))} + {double_sql(floor**2 * (i == j))}"
            for j in range(len(floors))
        )
        for i, floor in enumerate(floors.values())
    )


def _array_sql(cells: Iterable[str]) -> str:
    return f"array({', '.join(cells)})"
