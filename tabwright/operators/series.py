"""Unpivot wide tables to long format so that one small aggregation can handle any number of columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tabwright.functions.columns import finite_sql, quote

COLUMNS_PER_SCAN = 42


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep``, ``series`` (the column's index in ``columns``) and ``value``.

    Wide tables are scanned in column batches to stay under Spark's field limit for whole-stage code generation.
    Column pruning means a columnar file is still read only once in total. Cache row-oriented input first.
    """
    keep_cols = [quote(name) for name in keep]
    batch_size = math.ceil(len(columns) / math.ceil(len(columns) / COLUMNS_PER_SCAN))
    batches = []
    for start in range(0, len(columns), batch_size):
        values_sql = ", ".join(
            f"double({quote(name)})" for name in columns[start : start + batch_size]
        )
        batch = df.selectExpr(
            *keep_cols, f"posexplode(array({values_sql})) AS (series, value)"
        )
        batches.append(
            batch.selectExpr(*keep_cols, f"series + {start} AS series", "value")
            if start
            else batch
        )
    return reduce(DataFrame.union, batches)


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot with ``unpivot_columns`` and replace non-finite values with null."""
    return unpivot_columns(df, columns, keep).selectExpr(
        *map(quote, keep), "series", f"{finite_sql('value')} AS value"
    )
