"""Measure column-level data drift relative to a model's training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import lookup
from tabwright.operators.quantiles import compute_bin_edges
from tabwright.operators.selection import require_columns
from tabwright.operators.series import unpivot_finite_values

# Conventional thresholds for the population stability index (PSI).
MODERATE_DRIFT = 0.1
MAJOR_DRIFT = 0.25

# Lower bound on bin fractions, which keeps the PSI finite when a bin is empty.
MIN_BIN_FRACTION = 1e-4


def column_drift(
    baseline: DataFrame,
    tables: Mapping[str, DataFrame],
    columns: Sequence[str],
    bins: int = 10,
) -> DataFrame:
    """Compute drift from the baseline for each ``table_name`` and ``column_name``.

    ``psi`` is the population stability index over up to ``bins`` quantile bins of the baseline, plus one bin for
    missing values; ``drift`` classifies it as ``stable``, ``moderate`` or ``major``. ``mean_shift`` is in baseline
    standard deviations, and is null if the baseline is constant or either side has no finite values. The outer bins
    are unbounded, so a shifted constant shows up only in ``leaves_range``, which flags whether any value falls
    outside the baseline's range.

    ``n`` counts the finite values; ``missing_share`` and ``baseline_missing_share`` are the fractions of null or
    non-finite values. An empty table on either side produces no rows.
    """
    for table in (baseline, *tables.values()):
        require_columns(table, columns)
    edges = compute_bin_edges(
        unpivot_finite_values(baseline, columns), len(columns), bins
    )
    baseline_stats_df = _distributions(baseline, columns, edges).selectExpr(
        "series", "struct(*) AS before"
    )
    stats_dfs = (
        _distributions(df, columns, edges).withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    )
    term = f"(p - q) * ln(greatest(p, {MIN_BIN_FRACTION}D) / greatest(q, {MIN_BIN_FRACTION}D))"
    psi = F.expr(
        f"aggregate(zip_with(shares, before.shares, (p, q) -> {term}), 0D, (total, term) -> total + term)"
    )
    psi_df = (
        reduce(DataFrame.union, stats_dfs)
        .join(baseline_stats_df, "series")
        .withColumn("psi", psi)
    )
    severity_sql = f"if(psi >= {MAJOR_DRIFT}, 'major', if(psi >= {MODERATE_DRIFT}, 'moderate', 'stable'))"
    return psi_df.withColumn(
        "column_name", lookup(columns, "series", "string")
    ).selectExpr(
        "table_name",
        "column_name",
        "n",
        "shares[0] AS missing_share",
        "before.shares[0] AS baseline_missing_share",
        "try_divide(mean - before.mean, before.std) AS mean_shift",
        "low < before.low OR high > before.high AS leaves_range",
        "psi",
        f"{severity_sql} AS drift",
    )


def _distributions(
    df: DataFrame, columns: Sequence[str], edges: np.ndarray
) -> DataFrame:
    """Compute each column's summary statistics and bin fractions (``shares``), with the missing-value bin first.

    Each task shuffles only one row per column.
    """
    value = F.col("value")
    above_edge_flags = (
        F.when(value > lookup(edge.tolist(), "series"), 1).otherwise(0)
        for edge in edges.T
    )
    binned_df = unpivot_finite_values(df, columns).withColumn(
        "bin", sum(above_edge_flags, value.isNotNull().cast("int"))
    )
    fractions_sql = ", ".join(
        f"count_if(bin = {bin_idx}) / count(*)" for bin_idx in range(edges.shape[1] + 2)
    )
    return binned_df.groupBy("series").agg(
        F.expr(f"array({fractions_sql}) AS shares"),
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("std"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
