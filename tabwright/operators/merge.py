"""Deduplicate versioned records and upsert them into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import column, quote


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordered by the ``version`` columns with nulls treated as oldest.

    Spark applies the window limit in each partition before the shuffle, so a hot key shuffles only one row per task.
    """
    newest_first = Window.partitionBy(*map(column, keys)).orderBy(
        *(column(c).desc_nulls_last() for c in version)
    )
    return (
        df.withColumn("_age", F.row_number().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def upsert(target_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Upsert whole rows from ``changes_df`` into ``target_df``. Keys must be unique in ``changes_df``."""
    unchanged_df = target_df.join(changes_df.select(column(key)), key, "left_anti")
    quoted_columns = [quote(name) for name in target_df.columns]
    return unchanged_df.selectExpr(*quoted_columns).union(
        changes_df.selectExpr(*quoted_columns)
    )


def upsert_outcomes(target_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Add an ``outcome`` to each change: ``updated`` if its key exists in ``target_df``, otherwise ``inserted``."""
    existing_keys_df = target_df.select(column(key), F.lit("updated").alias("outcome"))
    return changes_df.join(existing_keys_df, key, "left").fillna(
        {"outcome": "inserted"}
    )
