"""Detect outliers using IQR fences or z-score thresholds, and filter out the rows that contain them."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import (
    column,
    double_sql,
    nan_to_null_array,
    lookup,
    nan_as_null_sql,
    quote,
)
from tabwright.operators.profile import FENCE_MULTIPLIER, Z_THRESHOLD, Profile
from tabwright.operators.quantiles import (
    QUARTILES,
    exact_quantiles,
    quantile_brackets,
    approximate_quantiles,
)
from tabwright.operators.selection import require_numeric, resolve_names
from tabwright.operators.series import unpivot_finite_values
from tabwright.runtime.parallel import cached, run_concurrently
from tabwright.runtime.small_tables import create_local_df

# IQR multiplier for each named filter strength.
STRENGTHS = {
    "strict": 1.5,
    "moderate": 2.0,
    "loose": 2.5,
    "very_loose": 4.0,
    "super_loose": 8.0,
}
DEFAULT_STRENGTH = "super_loose"

# Expected quartile shift from earlier filter steps, as a fraction of rows. A bad estimate only costs an extra pass.
_EXPECTED_DRIFT = 0.03

Strength = str | float


def resolve_multiplier(strength: Strength) -> float:
    """Return the IQR multiplier for a named or numeric strength."""
    multiplier = (
        STRENGTHS.get(strength, math.nan)
        if isinstance(strength, str)
        else float(strength)
    )
    if not 0 <= multiplier < math.inf:
        raise ValueError(
            f"Unknown strength {strength!r}; give a number from 0 up or one of {', '.join(STRENGTHS)}"
        )
    return multiplier


@dataclass(frozen=True)
class Fence:
    """Bounds for one filter step. A column with no finite values has no bounds and rejects no rows."""

    column: str
    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    @classmethod
    def around(cls, name: str, q1: float, q3: float, multiplier: float) -> Fence:
        if math.isnan(q1):
            return cls(name)
        q1, q3 = float(q1), float(q3)
        return cls(
            name, q1, q3, q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)
        )

    @property
    def passes_sql(self) -> str:
        """Null-safe SQL predicate that is true for null, NaN and values within the inclusive bounds."""
        if self.lower is None:
            return "true"
        bounds_sql = f"{double_sql(self.lower)} AND {double_sql(self.upper)}"
        return f"coalesce({nan_as_null_sql(self.column)} BETWEEN {bounds_sql}, true)"

    @property
    def beyond_sql(self) -> str:
        """SQL predicate that is true for NaN and out-of-bounds values."""
        if self.lower is None:
            return "false"
        return f"{quote(self.column)} < {double_sql(self.lower)} OR {quote(self.column)} > {double_sql(self.upper)}"


class StepCount(NamedTuple):
    """Input and output counts for one filter step. ``remaining`` includes rows with a missing value."""

    value_count: int
    finite_count: int
    removed: int
    remaining: int


@dataclass(frozen=True)
class OutlierFilter:
    """A fitted sequence of fences, applied as a simple predicate to a batch or streaming DataFrame."""

    fences: tuple[Fence, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [fence.column for fence in self.fences]

    @property
    def kept_sql(self) -> str:
        return " AND ".join(fence.passes_sql for fence in self.fences) or "true"

    @property
    def kept(self) -> Column:
        """True for the rows that pass every fence."""
        return F.expr(self.kept_sql)

    def apply(self, df: DataFrame) -> DataFrame:
        return df.filter(self.kept_sql)

    def with_breach(self, df: DataFrame, name_col: str = "column_name") -> DataFrame:
        """Add each row's first failing ``step``, its column name and the ``value``; all null for retained rows."""
        index = F.expr("step - 1")
        return df.withColumn("step", self._first_breach()).withColumns(
            {
                name_col: lookup(self.columns, index, "string"),
                "value": F.get(nan_to_null_array(self.columns), index),
            }
        )

    def removed(
        self, df: DataFrame, key: str, name_col: str = "column_name"
    ) -> DataFrame:
        """Return the key of each rejected row, with the step, column and value that caused the rejection."""
        # Simple comparisons are pushed down to the scan to skip row groups. NaN also matches them but is not an outlier.
        pushdown_sql = " OR ".join(fence.beyond_sql for fence in self.fences) or "false"
        rejected_df = df.filter(pushdown_sql).filter(~self.kept)
        return self.with_breach(rejected_df, name_col).selectExpr(
            quote(key), "step", quote(name_col), "value"
        )

    def tally(self, df: DataFrame) -> list[StepCount]:
        """Compute the counts for every filter step in a single pass."""
        value_exprs = [nan_as_null_sql(name) for name in self.columns]
        step_counts_df = df.groupBy(self._first_breach().alias("step")).agg(
            F.expr("count(*) AS rows"),
            F.array(*(F.expr(f"count({expr})") for expr in value_exprs)).alias(
                "present"
            ),
            F.array(
                *(
                    F.expr(f"count_if(abs({expr}) < double('inf'))")
                    for expr in value_exprs
                )
            ).alias("finite"),
        )
        groups, counts = step_counts_df.collect(), []
        for index in range(len(self.fences)):
            retained_groups = [group for group in groups if group.step != index + 1]
            remaining = sum(group.rows for group in retained_groups)
            present, finite = (
                sum(group[field][index] for group in groups)
                for field in ("present", "finite")
            )
            counts.append(
                StepCount(
                    present,
                    finite,
                    sum(group.rows for group in groups) - remaining,
                    remaining,
                )
            )
            groups = retained_groups
        return counts

    def report(
        self, df: DataFrame, key: str, examples: int = 5, name_col: str = "column_name"
    ) -> DataFrame:
        """Return one row per step with its counts, fences and example outliers from the rows with the lowest keys."""
        # Spark also applies the row_number limit before the shuffle, so each task sends only a few rows per step.
        rank = F.row_number().over(Window.partitionBy("step").orderBy(column(key)))
        sample_df = (
            self.removed(df, key)
            .select("step", rank.alias("place"), "value")
            .filter(f"place <= {examples}")
        )
        counts, samples = run_concurrently(
            df.sparkSession, lambda: self.tally(df), lambda: sorted(sample_df.collect())
        )
        rows = [
            (
                step,
                fence.column,
                count.value_count,
                count.removed,
                100 * count.removed / max(count.value_count, 1),
                count.remaining,
                fence.lower,
                fence.upper,
                [row.value for row in samples if row.step == step],
            )
            for step, (fence, count) in enumerate(zip(self.fences, counts), start=1)
        ]
        return create_local_df(
            df.sparkSession,
            rows,
            f"step int, {quote(name_col)} string, value_count bigint, removed bigint, removed_pct double, "
            "remaining bigint, lower_fence double, upper_fence double, examples array<double>",
        )

    def _first_breach(self) -> Column:
        cases = " ".join(
            f"WHEN NOT {fence.passes_sql} THEN {step}"
            for step, fence in enumerate(self.fences, start=1)
        )
        return F.expr(f"CASE {cases} END")


def fit_outlier_filters(
    df: DataFrame, columns: Sequence[str], strengths: Sequence[Strength]
) -> list[OutlierFilter]:
    """Fit one sequential filter per strength, sharing the passes over the data.

    Each column's quartiles are computed on the rows retained by earlier steps. Columns not in ``df`` are skipped.
    """
    multipliers = [resolve_multiplier(strength) for strength in strengths]
    with cached(_select_present_columns(df, columns)) as selected_df:
        return _fit_exact_filters(
            selected_df, multipliers, _quartile_hints(selected_df)
        )


def fit_outlier_filter(
    df: DataFrame, columns: Sequence[str], strength: Strength = DEFAULT_STRENGTH
) -> OutlierFilter:
    """Fit a sequential filter for a single strength."""
    return fit_outlier_filters(df, columns, [strength])[0]


def fit_approximate_filter(
    df: DataFrame,
    columns: Sequence[str],
    strength: Strength = DEFAULT_STRENGTH,
    rank_error: float = 0.001,
) -> OutlierFilter:
    """Fit a sequential filter using approximate quartiles, in one pass per column regardless of table size."""
    multiplier = resolve_multiplier(strength)
    selected_df = _select_present_columns(df, columns)
    fitted = OutlierFilter()
    for name in selected_df.columns:
        rows = approximate_quantiles(
            unpivot_finite_values(fitted.apply(selected_df), [name]),
            QUARTILES,
            rank_error,
        ).collect()
        q1, q3 = rows[0].estimates if rows and rows[0].n else (math.nan, math.nan)
        fitted = OutlierFilter((*fitted.fences, Fence.around(name, q1, q3, multiplier)))
    return fitted


def iter_filter_passes(
    df: DataFrame, columns: Sequence[str], strength: Strength = DEFAULT_STRENGTH
) -> Iterator[tuple[OutlierFilter, list[StepCount]]]:
    """Refit on the retained rows until no more are removed, yielding each iteration's filter and counts."""
    multiplier = resolve_multiplier(strength)
    selected_df = _select_present_columns(df, columns)
    hints, filters = _quartile_hints(selected_df), []
    while True:
        retained_df = intersect_filters(filters).apply(selected_df)
        filters += _fit_exact_filters(retained_df, [multiplier], hints)
        counts = filters[-1].tally(retained_df)
        yield filters[-1], counts
        if not any(count.removed for count in counts):
            return


def intersect_filters(filters: Sequence[OutlierFilter]) -> OutlierFilter:
    """Intersect the filters' bounds into one fence per column, so the query plan does not grow with each iteration."""
    bounds: dict[str, tuple[float, float]] = {}
    for fence in (
        fence
        for fitted in filters
        for fence in fitted.fences
        if fence.lower is not None
    ):
        lower, upper = bounds.get(fence.column, (-math.inf, math.inf))
        bounds[fence.column] = max(lower, fence.lower), min(upper, fence.upper)
    return OutlierFilter(
        tuple(
            Fence(name, lower=lower, upper=upper)
            for name, (lower, upper) in bounds.items()
        )
    )


def filter_outliers(
    df: DataFrame, column_name: str, strength: Strength = DEFAULT_STRENGTH
) -> DataFrame:
    """Remove rows outside one column's fences. Null, NaN and values equal to a fence are retained."""
    return fit_outlier_filter(df, [column_name], strength).apply(df)


def filter_outliers_sequential(
    df: DataFrame, columns: Sequence[str], strength: Strength = DEFAULT_STRENGTH
) -> DataFrame:
    """Remove outliers one column at a time. The result depends on the column order."""
    return fit_outlier_filter(df, columns, strength).apply(df)


def retention_summary(
    df: DataFrame, columns: Sequence[str], strengths: Sequence[Strength]
) -> DataFrame:
    """Return the row counts before and after sequential filtering, and the percentage retained, for each strength."""
    filters = fit_outlier_filters(df, columns, strengths)
    before, *retained = df.selectExpr(
        "count(*)", *(f"count_if({fitted.kept_sql})" for fitted in filters)
    ).collect()[0]
    return create_local_df(
        df.sparkSession,
        [
            (
                str(strength),
                resolve_multiplier(strength),
                *retention(before, after).values(),
            )
            for strength, after in zip(strengths, retained)
        ],
        "strength string, multiplier double, rows_before bigint, rows_after bigint, rows_removed bigint, "
        "retention_pct double",
    )


def retention(before: int, after: int) -> dict[str, float | None]:
    """Return the row counts before and after filtering, the number removed and the percentage retained."""
    percentage = 100 * after / before if before else None
    return {
        "rows_before": before,
        "rows_after": after,
        "rows_removed": before - after,
        "retention_pct": percentage,
    }


def iqr_outliers(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    strength: Strength = FENCE_MULTIPLIER,
    name_col: str = "column_name",
) -> DataFrame:
    """Return every finite value strictly outside its column's IQR fences, along with both fences."""
    require_numeric(df, columns)
    multiplier = resolve_multiplier(strength)
    values_df = unpivot_finite_values(df, columns, keep=[key])
    q1, q3 = exact_quantiles(values_df, len(columns), QUARTILES).T
    return values_df.select(
        column(key),
        lookup(columns, "series", "string").alias(name_col),
        "value",
        lookup(q1 - multiplier * (q3 - q1), "series").alias("lower_fence"),
        lookup(q3 + multiplier * (q3 - q1), "series").alias("upper_fence"),
    ).filter("value < lower_fence OR value > upper_fence")


def zscore_outliers(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    threshold: float = Z_THRESHOLD,
    name_col: str = "column_name",
) -> DataFrame:
    """Return every finite value more than ``threshold`` population standard deviations from its column's mean."""
    moments = Profile.of_columns(df, columns).moments
    z = F.try_divide(
        F.col("value") - lookup(moments["mean"], "series"),
        lookup(moments.population_std, "series"),
    )
    return (
        unpivot_finite_values(df, columns, keep=[key])
        .select(
            column(key),
            lookup(columns, "series", "string").alias(name_col),
            "value",
            z.alias("z"),
        )
        .filter(F.abs("z") > threshold)
    )


def _select_present_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    present_columns = resolve_names(columns, df.columns)
    require_numeric(df, present_columns)
    return df.selectExpr(*map(quote, present_columns))


def _quartile_hints(df: DataFrame) -> np.ndarray:
    return quantile_brackets(
        unpivot_finite_values(df, df.columns),
        len(df.columns),
        QUARTILES,
        _EXPECTED_DRIFT,
    )


def _fit_exact_filters(
    df: DataFrame, multipliers: Sequence[float], hints: np.ndarray
) -> list[OutlierFilter]:
    filters = [OutlierFilter()] * len(multipliers)
    aliases = [f"lane_{index}" for index in range(len(filters))]
    for name, hint in zip(df.columns, hints):
        masked_df = df.selectExpr(
            *(
                f"if({fitted.kept_sql}, {quote(name)}, NULL) AS {alias}"
                for fitted, alias in zip(filters, aliases)
            )
        )
        quartiles = exact_quantiles(
            unpivot_finite_values(masked_df, aliases),
            len(aliases),
            QUARTILES,
            np.stack([hint] * len(aliases)),
        )
        filters = [
            OutlierFilter((*fitted.fences, Fence.around(name, q1, q3, multiplier)))
            for fitted, (q1, q3), multiplier in zip(filters, quartiles, multipliers)
        ]
    return filters
