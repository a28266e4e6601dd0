"""Column distribution profiling: summary statistics, diagnostics, histograms, box plots and normal curves."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.aggregates import moments
from tabwright.functions.columns import lookup, quote
from tabwright.functions.normal import normal_density
from tabwright.operators.quantiles import exact_quantiles
from tabwright.operators.selection import require_numeric
from tabwright.operators.series import unpivot_finite_values
from tabwright.runtime.parallel import run_concurrently

BOX_PERCENTS = (25, 50, 75)
DIAGNOSIS_PERCENTS = (1, 5, 10, 25, 50, 75, 90, 95, 99)
FENCE_MULTIPLIER = 1.5
Z_THRESHOLD = 3.0
STANDARD_CURVE_MAX_Z = 4.0

SUMMARY_FIELDS = ("mean", "std", "min_value", "q1", "median", "q3", "max_value")
_MOMENT_FIELDS = (
    "n",
    "missing_count",
    "mean",
    "std",
    "population_std",
    "min_value",
    "max_value",
)

# Location statistics, which must be both shifted and scaled in z-scored views.
_LOCATION_FIELDS = {
    "mean",
    "min_value",
    "q1",
    "median",
    "q3",
    "max_value",
    "lower_fence",
    "upper_fence",
    "whisker_low",
    "whisker_high",
    "lower_edge",
    "upper_edge",
    *(f"p{percent}" for percent in range(101)),
}


class ColumnView(NamedTuple):
    """A report entry: its labels, its source column and whether to use raw values or population z-scores."""

    labels: tuple[str | None, ...]
    column: str
    z_scored: bool = False


class Profile:
    """Column statistics, computed once and reused across reports.

    Null, NaN and infinite values count as missing. Z-scoring is affine, so a z-scored view is derived from its
    column's statistics without an extra pass over the data.
    """

    def __init__(
        self,
        df: DataFrame,
        views: Sequence[ColumnView],
        label_names: Sequence[str],
        percents: Sequence[int] = BOX_PERCENTS,
    ):
        self.df = df
        self.views = tuple(views)
        self.label_names = tuple(label_names)
        self.percents = sorted({*percents, *BOX_PERCENTS})
        self.columns = list(dict.fromkeys(view.column for view in views))
        require_numeric(df, self.columns)
        self.values = unpivot_finite_values(df, self.columns)

    @classmethod
    def of_columns(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        name_col: str = "column_name",
        percents: Sequence[int] = BOX_PERCENTS,
    ) -> Profile:
        """Create a profile of raw column values, labelled by column name in the ``name_col`` output column."""
        return cls(
            df,
            [ColumnView((column,), column) for column in columns],
            [name_col],
            percents,
        )

    @cached_property
    def moments(self) -> pd.DataFrame:
        """Counts, mean, standard deviations and range, with one row per column."""
        moments_pdf = (
            self.values.groupBy("series")
            .agg(*moments("value", *_MOMENT_FIELDS))
            .toArrow()
            .to_pandas()
        )
        stats = moments_pdf.set_index("series").reindex(range(len(self.columns)))
        return stats.fillna({"n": 0, "missing_count": 0}).astype(
            {"n": "int64", "missing_count": "int64"}
        )

    @cached_property
    def statistics(self) -> pd.DataFrame:
        """``moments`` extended with exact percentiles and box-plot fences."""
        probabilities = [percent / 100 for percent in self.percents]
        stats, quantiles = run_concurrently(
            self.df.sparkSession,
            lambda: self.moments,
            lambda: exact_quantiles(self.values, len(self.columns), probabilities),
        )
        stats = stats.join(
            pd.DataFrame(
                quantiles, columns=[f"p{percent}" for percent in self.percents]
            )
        )
        margin = FENCE_MULTIPLIER * (stats.p75 - stats.p25)
        return stats.assign(
            q1=stats.p25,
            median=stats.p50,
            q3=stats.p75,
            lower_fence=stats.p25 - margin,
            upper_fence=stats.p75 + margin,
        )

    def describe(self) -> DataFrame:
        """Return the counts, mean, sample standard deviation, range and quartiles for each view."""
        return self._report(
            self._frame(self.statistics), "n", "missing_count", *SUMMARY_FIELDS
        )

    def diagnose(self) -> DataFrame:
        """Return the moments, percentiles, fences, whiskers, and missing and outlier percentages for each view.

        A view with no values has ``n`` = 0 and null statistics.
        """
        stats_df = (
            self._frame(self.statistics)
            .join(F.broadcast(self._tails()), "series", "left")
            .selectExpr(
                "*",
                "below_count + above_count AS outliers_count",
                "try_divide(100D * missing_count, n + missing_count) AS missing_pct",
                "try_divide(100D * (below_count + above_count), n) AS outliers_pct",
                "try_divide(100D * z_outliers_count, n) AS z_outliers_pct",
            )
        )
        return self._report(
            stats_df,
            "n",
            "missing_count",
            "missing_pct",
            *SUMMARY_FIELDS,
            "skewness",
            "kurtosis",
            *(f"p{percent}" for percent in self.percents),
            "lower_fence",
            "upper_fence",
            "whisker_low",
            "whisker_high",
            "below_count",
            "above_count",
            "outliers_count",
            "outliers_pct",
            "z_outliers_count",
            "z_outliers_pct",
        )

    def box_stats(self, diagnostics_df: DataFrame | None = None) -> DataFrame:
        """Return box-plot statistics for each non-empty view. Pass a stored ``diagnose`` result to avoid a scan."""
        return (
            (self.diagnose() if diagnostics_df is None else diagnostics_df)
            .where("n > 0")
            .selectExpr(
                *map(quote, self.label_names),
                "n",
                "q1",
                "median",
                "q3",
                "whisker_low",
                "whisker_high",
                "below_count",
                "above_count",
                "lower_fence",
                "upper_fence",
            )
        )

    def histogram(self, bins: int = 50) -> DataFrame:
        """Return counts and densities for equal-width bins over each view's range, including empty bins.

        Bins include their lower edge, and the last bin also includes its upper edge. The range of a constant
        column is padded by 0.5 on each side.
        """
        if bins < 1:
            raise ValueError("A histogram needs at least one bin")
        stats = self.moments[self.moments.n > 0]
        margin = 0.5 * (stats.min_value == stats.max_value)
        low = stats.min_value - margin
        high = stats.max_value + margin
        ranges_df = F.broadcast(
            self._frame(
                pd.DataFrame(
                    {
                        "low": low,
                        "high": high,
                        "width": (high - low) / bins,
                        "total": stats.n,
                    }
                )
            )
        )
        # Floating-point division can be off by one bin near an edge, so correct the index against the actual edges.
        binned_df = (
            self.values.where("value IS NOT NULL")
            .join(ranges_df, "series")
            .selectExpr(
                "*",
                f"int(least(floor(try_divide(value - low, width)), {bins - 1})) AS guess",
            )
            .selectExpr(
                "series",
                f"""CASE WHEN value < low + guess * width THEN greatest(guess - 1, 0)
                    WHEN guess < {bins - 1} AND value >= low + (guess + 1) * width THEN guess + 1
                    ELSE guess END AS bin_no""",
                "1 AS weight",
            )
        )
        all_bins_df = self._frame(stats).selectExpr(
            "series", f"explode(sequence(0, {bins - 1}))", "0"
        )
        counts_df = (
            binned_df.union(all_bins_df)
            .groupBy("series", "bin_no")
            .agg(F.expr("sum(weight) AS n"))
        )
        histogram_df = counts_df.join(ranges_df, "series").selectExpr(
            "*",
            "low + bin_no * width AS lower_edge",
            f"if(bin_no = {bins - 1}, high, low + (bin_no + 1) * width) AS upper_edge",
            "try_divide(n, total * width) AS density",
        )
        return self._report(
            histogram_df, "bin_no", "lower_edge", "upper_edge", "n", "density"
        )

    def normal_curves(self, points: int = 100) -> DataFrame:
        """Evaluate a normal density at evenly spaced points over each view's range.

        Each curve uses the view's mean and sample standard deviation. Z-scored views use the standard normal from
        -4 to 4. Views with fewer than two distinct values are omitted.
        """
        if points < 2:
            raise ValueError("A curve needs at least two points")
        curves_df = self._by_view(
            self._frame(self.moments).where("min_value < max_value")
        ).selectExpr(
            *map(quote, self.label_names),
            f"if(z_scored, -{STANDARD_CURVE_MAX_Z}D, min_value) AS low",
            f"if(z_scored, {STANDARD_CURVE_MAX_Z}D, max_value) AS high",
            "if(z_scored, 0D, mean) AS mean",
            "if(z_scored, 1D, std) AS std",
            f"explode(sequence(0, {points - 1})) AS point_no",
        )
        x = F.expr(
            f"if(point_no = {points - 1}, high, low + point_no * ((high - low) / {points - 1}))"
        )
        density = normal_density(x, F.col("mean"), F.col("std"))
        return curves_df.select(
            *map(quote, self.label_names),
            "point_no",
            x.alias("x"),
            density.alias("density"),
        )

    def _tails(self) -> DataFrame:
        """Aggregate whiskers, outlier counts, skewness and kurtosis lazily, so Spark can prune unused aggregates."""
        bounds = self.statistics[
            ["q1", "q3", "lower_fence", "upper_fence", "mean", "population_std"]
        ]
        return (
            self.values.join(F.broadcast(self._frame(bounds)), "series")
            .groupBy("series")
            .agg(
                F.expr(
                    "min(if(value >= lower_fence, least(value, q1), NULL)) AS whisker_low"
                ),
                F.expr(
                    "max(if(value <= upper_fence, greatest(value, q3), NULL)) AS whisker_high"
                ),
                F.expr("count_if(value < lower_fence) AS below_count"),
                F.expr("count_if(value > upper_fence) AS above_count"),
                F.expr(
                    f"count_if(abs(try_divide(value - mean, population_std)) > {Z_THRESHOLD}) AS z_outliers_count"
                ),
                *moments("value", "skewness", "kurtosis"),
            )
        )

    def _frame(self, stats: pd.DataFrame) -> DataFrame:
        """Convert per-column pandas statistics to a Spark DataFrame keyed by ``series``, replacing NaN with null."""
        keyed_stats = stats.assign(series=stats.index.astype("int32"))
        return self.df.sparkSession.createDataFrame(
            pa.Table.from_pandas(keyed_stats, preserve_index=False)
        )

    def _by_view(self, stats_df: DataFrame) -> DataFrame:
        """Explode each row into one row per view of its series, adding the view's labels, shift and scale."""
        views = [[] for _ in self.columns]
        for view in self.views:
            series = self.columns.index(view.column)
            stats = self.moments.loc[series]
            should_standardize = view.z_scored and stats.n > 0
            shift, scale = (
                (stats["mean"], stats.population_std or 1.0)
                if should_standardize
                else (0.0, 1.0)
            )
            labels = dict(zip(self.label_names, view.labels))
            views[series].append(
                {**labels, "z_scored": view.z_scored, "shift": shift, "scale": scale}
            )
        label_fields = ", ".join(f"{quote(name)}: string" for name in self.label_names)
        views_schema = f"array<struct<{label_fields}, z_scored: boolean, shift: double, scale: double>>"
        return stats_df.select("*", F.inline(lookup(views, "series", views_schema)))

    def _report(self, stats_df: DataFrame, *fields: str) -> DataFrame:
        rescale_exprs = {"std": "std / scale", "density": "density * scale"}
        rescale_exprs.update(
            {field: f"({field} - shift) / scale" for field in _LOCATION_FIELDS}
        )
        return self._by_view(stats_df).selectExpr(
            *map(quote, self.label_names),
            *(f"{rescale_exprs.get(field, field)} AS {field}" for field in fields),
        )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the counts, mean, sample standard deviation, range and exact quartiles for each column."""
    return Profile.of_columns(df, columns).describe()


def diagnose(
    df: DataFrame, columns: Sequence[str], titles: Mapping[str, str] | None = None
) -> DataFrame:
    """Return moments, nine exact percentiles, fences, and missing and outlier percentages per non-empty column."""
    views = [
        ColumnView((column, (titles or {}).get(column)), column) for column in columns
    ]
    return (
        Profile(df, views, ["column_name", "title"], DIAGNOSIS_PERCENTS)
        .diagnose()
        .where("n > 0")
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 50) -> DataFrame:
    """Return counts and densities for equal-width bins over each column's range."""
    return Profile.of_columns(df, columns).histogram(bins)


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the quartiles, fences, whiskers and outlier counts for each non-empty column."""
    return Profile.of_columns(df, columns).box_stats()


def normal_fit_curve(
    df: DataFrame, columns: Sequence[str], points: int = 100, z_scored: bool = False
) -> DataFrame:
    """Return a normal curve to overlay on each column's histogram, or on its z-score histogram if ``z_scored``."""
    views = [ColumnView((column,), column, z_scored) for column in columns]
    return Profile(df, views, ["column_name"]).normal_curves(points)
