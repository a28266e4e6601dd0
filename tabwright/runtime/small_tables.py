"""Helpers for reports and other small tables, with a row limit on what is collected to the driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAX_SMALL_ROWS = 500_000


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that its plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table([pa.array(values) for values in columns], names=struct_type.names),
        struct_type,
    )


def collect_small_table(df: DataFrame, max_rows: int = MAX_SMALL_ROWS) -> pa.Table:
    """Collect a DataFrame to the driver as an Arrow table, raising ValueError if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"Expected a report of at most {max_rows} rows")
    return table


def materialize_small_table(df: DataFrame, max_rows: int = MAX_SMALL_ROWS) -> DataFrame:
    """Materialize a small DataFrame on the driver so that later actions do not rescan its input."""
    return df.sparkSession.createDataFrame(collect_small_table(df, max_rows), df.schema)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_SMALL_ROWS) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if it has at most ``max_rows`` rows; otherwise leave it to a shuffle join."""
    table = df.limit(max_rows + 1).toArrow()
    return (
        F.broadcast(df.sparkSession.createDataFrame(table, df.schema))
        if table.num_rows <= max_rows
        else df
    )
