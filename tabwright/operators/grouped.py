"""Exact per-group statistics for skewed data, where most groups are tiny and a few may hold much of the table."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.aggregates import moments
from tabwright.functions.columns import column, lookup, quote, double_array
from tabwright.operators.ordering import with_places
from tabwright.operators.profile import SUMMARY_FIELDS
from tabwright.operators.quantiles import exact_quantiles
from tabwright.operators.selection import require_numeric
from tabwright.operators.series import unpivot_finite_values
from tabwright.runtime.small_tables import (
    broadcast_if_small,
    collect_small_table,
    create_local_df,
)

MAX_GROUP_SORT_ROWS = 50_000
MAX_GROUP_SORT_CELLS = 2**19
GROUPS_PER_SEARCH = 1024

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_IS_FINITE = "abs(value) < double('inf')"


def describe_by(
    df: DataFrame,
    group: str,
    key: str,
    columns: Sequence[str],
    name: str = "column_name",
    max_group_rows: int = MAX_GROUP_SORT_ROWS,
) -> DataFrame:
    """Compute the count, mean, sample stddev, range and exact quartiles of each column's finite values per group.

    Groups of up to ``max_group_rows`` rows are ranked with a window function, which processes each group in a single
    task. Larger groups are ranked across partitions instead. Rows whose ``group`` is null form one group.
    """
    require_numeric(df, columns)

    def unpivot_values(wide_df: DataFrame) -> DataFrame:
        return unpivot_finite_values(wide_df, columns, keep=[group, key]).filter(
            "value IS NOT NULL"
        )

    group_sizes_df = df.groupBy(column(group).alias("_large")).count()
    large_keys_df = broadcast_if_small(
        group_sizes_df.filter(F.col("count") > max_group_rows).select("_large")
    )
    ranked_dfs, small_groups_df = [], df
    if not large_keys_df.isEmpty():
        is_large = column(group).eqNullSafe(F.col("_large"))
        ranked_dfs.append(
            with_places(
                unpivot_values(df.join(large_keys_df, is_large, "left_semi")),
                [group, "series"],
                ["value", key],
            )
        )
        small_groups_df = df.join(large_keys_df, is_large, "left_anti")
    # Repartition before unpivoting to shuffle each row once, not once per column. The aggregation reuses that shuffle.
    partition_by = f"PARTITION BY {quote(group)}, series"
    ranked_dfs.append(
        unpivot_values(small_groups_df.repartition(column(group))).selectExpr(
            "*",
            f"row_number() OVER ({partition_by} ORDER BY value) AS place",
            f"count(*) OVER ({partition_by}) AS n",
        )
    )
    summary_df = reduce(
        DataFrame.union, (_summarize(ranked_df, group) for ranked_df in ranked_dfs)
    )
    return summary_df.select(
        column(group),
        lookup(columns, "series", "string").alias(name),
        "n",
        *SUMMARY_FIELDS,
    )


def pooled_median_by(
    df: DataFrame,
    group: str,
    columns: Sequence[str],
    max_group_cells: int = MAX_GROUP_SORT_CELLS,
) -> DataFrame:
    """Compute each group's exact ``median`` over all finite values in ``columns``, omitting groups that have none.

    Groups of up to ``max_group_cells`` values are each sorted as a single array. Larger groups go through
    ``exact_quantiles`` in batches, which avoids shuffling or sorting their values.
    """
    require_numeric(df, columns)
    spark = df.sparkSession
    key_type = df.schema[group].dataType.simpleString()
    arrays_df = df.select(
        column(group).alias("key"),
        double_array(columns).cast("array<double>").alias("cells"),
    )
    group_sizes_df = df.groupBy(column(group).alias("key")).count()
    large_keys = collect_small_table(
        group_sizes_df.filter(F.col("count") * len(columns) > max_group_cells)
    )["key"].to_pylist()

    def join_with_keys(keys: Sequence, how: str) -> DataFrame:
        keys_df = create_local_df(
            spark, enumerate(keys), f"series int, listed {key_type}"
        )
        return arrays_df.join(F.broadcast(keys_df), F.expr("key <=> listed"), how)

    large_medians = []
    for keys in itertools.batched(large_keys, GROUPS_PER_SEARCH):
        values_df = (
            join_with_keys(keys, "inner")
            .selectExpr("series", "explode_outer(cells) AS value")
            .filter(_IS_FINITE)
        )
        large_medians += zip(keys, exact_quantiles(values_df, len(keys), [0.5])[:, 0])
    large_medians_df = create_local_df(
        spark, large_medians, f"key {key_type}, median double"
    ).filter("NOT isnan(median)")

    small_groups_df = join_with_keys(large_keys, "anti") if large_keys else arrays_df
    sorted_df = small_groups_df.groupBy("key").agg(
        F.expr(
            f"sort_array(flatten(collect_list(filter(cells, value -> {_IS_FINITE})))) AS cells"
        )
    )
    lower = "get(cells, int((size(cells) - 1) div 2))"
    upper = "get(cells, int(size(cells) div 2))"
    medians_df = sorted_df.selectExpr(
        "key", f"{lower} + ({upper} - {lower}) * 0.5D AS median"
    ).union(large_medians_df)
    return medians_df.filter("median IS NOT NULL").toDF(group, "median")


def _summarize(ranked_df: DataFrame, group: str) -> DataFrame:
    return ranked_df.groupBy(quote(group), "series").agg(
        *moments("value", "n", "mean", "std", "min_value", "max_value"),
        *(
            _quantile_of_ranked(probability).alias(field)
            for field, probability in _QUARTILES.items()
        ),
    )


def _quantile_of_ranked(probability: float) -> Column:
    position = f"{probability}D * (n - 1)"
    lower, upper = (
        f"max(if(place - 1 = {round_func}({position}), value, NULL))"
        for round_func in ("floor", "ceil")
    )
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )
