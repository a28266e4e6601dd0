"""Log transforms, feature scaling and target normalization."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.aggregates import moment, moments
from tabwright.functions.columns import double_sql, finite, finite_sql, quote
from tabwright.functions.target import SAFE_RANGE, TargetTransform, clip_to_safe_range
from tabwright.operators.selection import require_numeric
from tabwright.operators.series import unpivot_finite_values
from tabwright.runtime.small_tables import create_local_df

LOG_METHODS = ("log", "log10", "log1p")


class Scaler(NamedTuple):
    """Fitted parameters for scaling x to (x - ``shift``) / ``scale``."""

    shift: float
    scale: float


class TargetFit(NamedTuple):
    """Statistics for a target's labels (its finite values above -1) and the transform fitted on them."""

    n: int = 0
    unlabelled: int = 0
    out_of_domain: int = 0
    nonpositive_count: int = 0
    transform: TargetTransform | None = None
    raw_min: float | None = None
    raw_max: float | None = None
    raw_mean: float | None = None
    raw_std: float | None = None

    @property
    def table_rows(self) -> int:
        return self.n + self.unlabelled + self.out_of_domain


def logarithm(value: Column, method: str, shifted: Column) -> Column:
    """Return the natural, base-10 or ``log1p`` logarithm, using 1 + x where ``shifted``, or null if undefined."""
    if method not in LOG_METHODS:
        raise ValueError(
            f"Unknown log method {method!r}; choose from {', '.join(LOG_METHODS)}"
        )
    if method == "log10":
        return F.when(shifted, F.log1p(value) / math.log(10)).otherwise(F.log10(value))
    return (
        F.log1p(value)
        if method == "log1p"
        else F.when(shifted, F.log1p(value)).otherwise(F.ln(value))
    )


def needs_shift(df: DataFrame, columns: Sequence[str]) -> list[bool]:
    """Return whether each column has a finite value <= 0 and must be shifted by 1 before a log transform."""
    stats = _column_moments(df, columns, "min_value")
    return [name in stats and stats[name].min_value <= 0 for name in columns]


def log_transform(
    df: DataFrame, columns: Sequence[str], method: str = "log"
) -> DataFrame:
    """Replace columns with their logarithms, shifting a whole column by 1 if it has non-positive values."""
    shifts = needs_shift(df, columns)
    return df.withColumns(
        {
            c: logarithm(finite(c), method, F.lit(shift))
            for c, shift in zip(columns, shifts)
        }
    )


def fit_standard_scalers(df: DataFrame, columns: Sequence[str]) -> dict[str, Scaler]:
    """Compute the mean and population standard deviation of each column's finite values, with scale 1 if constant."""
    stats = _column_moments(df, columns, "mean", "population_std")
    return {
        c: (
            Scaler(stats[c].mean, stats[c].population_std or 1.0)
            if c in stats
            else Scaler(0, 1)
        )
        for c in columns
    }


def standardize(
    df: DataFrame, columns: Sequence[str], scalers: Mapping[str, Scaler] | None = None
) -> DataFrame:
    """Replace columns with their z-scores, using pre-fitted ``scalers`` if given or fitting them on ``df``."""
    scalers = scalers or fit_standard_scalers(df, columns)
    return _rescale(df, {name: scalers[name] for name in columns})


def minmax_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale each column to [0, 1]. Constant columns become null."""
    scalers = dict.fromkeys(columns, Scaler(0, 1))
    for name, stats in _column_moments(df, columns, "min_value", "max_value").items():
        scalers[name] = Scaler(stats.min_value, stats.max_value - stats.min_value)
    return _rescale(df, scalers)


def fit_targets(
    df: DataFrame, targets: Sequence[str], mode: str = "auto"
) -> dict[str, TargetFit]:
    """Fit the log and z-score transform of every target in one pass.

    Mode ``auto`` uses ln(x) if all labels are positive and ln(1 + x) otherwise; ``log1p`` always uses ln(1 + x).
    """
    if mode not in ("auto", "log1p"):
        raise ValueError(f"Unknown mode {mode!r}; choose auto or log1p")
    require_numeric(df, targets)
    labels = unpivot_finite_values(df, targets).selectExpr(
        "series",
        "value",
        "if(value > -1, value, NULL) AS raw",
        "ln(value) AS log",
        "log1p(value) AS log1p",
    )
    stats = labels.groupBy("series").agg(
        F.expr("count(*) - count(value) AS unlabelled"),
        F.expr("count_if(value <= -1) AS out_of_domain"),
        F.expr("count_if(raw <= 0) AS nonpositive_count"),
        *moments("raw", "n", "min_value", "max_value", "mean", "population_std"),
        *(
            F.array(moment("mean", kind), moment("population_std", kind)).alias(kind)
            for kind in ("log", "log1p")
        ),
    )
    fits = dict.fromkeys(targets, TargetFit())
    for row in stats.collect():
        kind = "log1p" if mode == "log1p" or row.nonpositive_count else "log"
        transform = (
            TargetTransform(kind, row[kind][0], row[kind][1] or 1.0) if row.n else None
        )
        fits[targets[row.series]] = TargetFit(
            row.n,
            row.unlabelled,
            row.out_of_domain,
            row.nonpositive_count,
            transform,
            row.min_value,
            row.max_value,
            row.mean,
            row.population_std,
        )
    return fits


def summarize_targets(
    df: DataFrame, targets: Sequence[str], mode: str = "auto"
) -> DataFrame:
    """Return one row per target with its counts, fitted transform, and raw and normalized label ranges."""
    rows = []
    for target, fit in fit_targets(df, targets, mode).items():
        transform = (
            (fit.transform.log_kind, fit.transform.mean, fit.transform.scale)
            if fit.n
            else (None,) * 3
        )
        counts = fit.n, fit.out_of_domain, fit.nonpositive_count
        rows.append(
            (
                target,
                *counts,
                *transform,
                fit.raw_min,
                fit.raw_max,
                fit.raw_mean,
                fit.raw_std,
            )
        )
    summary = create_local_df(
        df.sparkSession,
        rows,
        "target_name string, n bigint, out_of_domain bigint, nonpositive_count bigint, log_kind string, "
        "target_mean double, target_scale double, raw_min double, raw_max double, raw_mean double, raw_std double",
    )
    return summary.selectExpr(
        "*",
        *(
            f"(if(log_kind = 'log', ln(raw_{bound}), log1p(raw_{bound})) - target_mean) / target_scale AS normalized_{bound}"
            for bound in ("min", "max")
        ),
    )


def normalize_target(
    df: DataFrame,
    target: str,
    mode: str = "auto",
    transform: TargetTransform | None = None,
) -> tuple[DataFrame, TargetTransform]:
    """Normalize the target column, fitting ``transform`` if not given, and return the DataFrame and the transform."""
    transform = transform or fit_targets(df, [target], mode)[target].transform
    if transform is None:
        raise ValueError(f"{target} has no finite value above -1 to fit a transform on")
    return df.withColumn(target, transform.normalize(target)), transform


def inverse_transform_target(
    df: DataFrame, col_name: str, transform: TargetTransform
) -> DataFrame:
    """Convert a column of normalized labels or predictions back to the target's original scale."""
    return df.withColumn(col_name, transform.restore(col_name))


def safe_inverse_transform_target(
    df: DataFrame,
    col_name: str,
    transform: TargetTransform,
    low: float = SAFE_RANGE[0],
    high: float = SAFE_RANGE[1],
) -> DataFrame:
    """Like ``inverse_transform_target``, but clip every result to [``low``, ``high``], including NaN and overflow."""
    return df.withColumn(
        col_name, clip_to_safe_range(transform.restore(col_name), low, high)
    )


def _column_moments(df: DataFrame, columns: Sequence[str], *fields: str) -> dict:
    """Return a row of the requested statistics per column name, omitting columns with no finite values."""
    require_numeric(df, columns)
    values = unpivot_finite_values(df, columns).filter("value IS NOT NULL")
    return {
        columns[row.series]: row
        for row in values.groupBy("series").agg(*moments("value", *fields)).collect()
    }


def _rescale(df: DataFrame, scalers: Mapping[str, Scaler]) -> DataFrame:
    scaled_exprs = {
        name: f"try_divide({finite_sql(name)} - {double_sql(shift)}, {double_sql(scale)}) AS {quote(name)}"
        for name, (shift, scale) in scalers.items()
    }
    return df.selectExpr(*(scaled_exprs.get(name, quote(name)) for name in df.columns))
