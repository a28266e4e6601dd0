"""Assign row numbers within groups that are too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import quote
from tabwright.runtime.session import checkpoint
from tabwright.runtime.small_tables import broadcast_if_small


def with_places(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, and ``n``, the group size.

    A window function would send a whole group to one task. Instead, a range-partitioned sort spreads each group over
    as many partitions as it needs, and each partition's row numbers are offset by the group's row count in earlier
    partitions. End ``order_by`` with a unique key so that heavily repeated values do not cause skew. Intended for a
    few large groups, or for ungrouped data.
    """
    group_sql = f"struct({', '.join(map(quote, group_by)) or 'true'})"
    sorted_df = df.orderBy(*map(quote, [*group_by, *order_by])).selectExpr(
        "*",
        f"{group_sql} AS _group",
        "spark_partition_id() AS _part",
        "monotonically_increasing_id() AS _row",
    )
    # Range boundaries are sampled, so checkpoint to ensure that counting and numbering see the same partitions.
    sorted_df = checkpoint(sorted_df)
    counts_df = sorted_df.groupBy("_group", "_part").agg(
        F.expr("min(_row) AS first_row"), F.expr("count(*) AS rows")
    )
    offsets_df = counts_df.selectExpr(
        "_group",
        "_part",
        "sum(rows) OVER (PARTITION BY _group ORDER BY _part) - rows - first_row + 1 AS _shift",
        "sum(rows) OVER (PARTITION BY _group) AS n",
    )
    return sorted_df.join(
        broadcast_if_small(offsets_df), ["_group", "_part"]
    ).selectExpr(*map(quote, df.columns), "_row + _shift AS place", "n")
