"""Read and write CSV files with headers, using the same null tokens and number format for every reader."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
)

from tabwright.functions.columns import nan_as_null_sql, quote

# Strings that represent a missing value.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")

# ASCII decimals with optional sign and exponent, plus inf and -inf.
NUMBER_PATTERN = (
    r"\A(?:[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|-?+inf)\z"
)
INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}


def is_missing_sql(cell: str) -> str:
    """Return a SQL predicate that is true if the cell is null or one of ``NULL_TOKENS``."""
    return f"({cell} IS NULL OR {cell} IN ({', '.join(map(repr, NULL_TOKENS))}))"


def is_number_sql(cell: str) -> str:
    return f"({cell} RLIKE r'{NUMBER_PATTERN}')"


def parse_integer_sql(cell: str) -> str:
    """Return SQL that parses a cell as a plain 64-bit integer, yielding null if it is not one."""
    return f"if({cell} RLIKE r'{INTEGER_PATTERN}', try_cast({cell} AS bigint), NULL)"


def infer_column_type(cell: str) -> Column:
    """Return an aggregate that infers the narrowest data type for a string column, ignoring nulls.

    The type is ``bigint`` if there are values and all are integers, ``double`` if all are numbers or null tokens, and
    ``string`` otherwise.
    """
    return F.expr(
        f"""CASE max(CASE WHEN {cell} IS NULL THEN NULL WHEN {parse_integer_sql(cell)} IS NOT NULL THEN 0
                     WHEN {is_missing_sql(cell)} OR {is_number_sql(cell)} THEN 1 ELSE 2 END)
            WHEN 0 THEN 'bigint' WHEN 2 THEN 'string' ELSE 'double' END"""
    )


def standard_name(header: str) -> str:
    """Normalize a header to a column name by lowercasing it and replacing dots with underscores."""
    return header.lower().replace(".", "_")


def read_table(
    spark: SparkSession, path: str | list[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read well-formed CSV files that share a header.

    If a ``schema`` is given the files must match it, as the output of ``write_table`` does. Otherwise, types are
    inferred from all rows in one extra pass, and null tokens become null. For files with differing headers or
    malformed lines, see ``deliveries``.
    """
    if schema is not None:
        strict_options = {
            "mode": "FAILFAST",
            "enforceSchema": False,
            "positiveInf": "inf",
            "negativeInf": "-inf",
        }
        return spark.read.csv(path, schema, **_CSV_OPTIONS, **strict_options)
    raw_df = spark.read.csv(
        path,
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
    )
    quoted_names = [quote(name) for name in raw_df.columns]
    cells_df = raw_df.selectExpr(
        f"posexplode(array({', '.join(quoted_names)})) AS (place, cell)"
    ).fillna("")
    inferred_types = dict(
        cells_df.groupBy("place").agg(infer_column_type("cell")).collect()
    )
    return raw_df.selectExpr(
        *(
            f"cast(if({is_missing_sql(name)}, NULL, {name}) AS {inferred_types.get(index, 'double')}) AS {name}"
            for index, name in enumerate(quoted_names)
        )
    )


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> None:
    """Write lossless UTF-8 CSV with a header: null and NaN as empty cells, infinities as inf, nested values as JSON."""
    formatted_df = df.selectExpr(*map(_csv_column_sql, df.schema))
    writer = formatted_df.write.partitionBy(*partition_by)
    writer.csv(
        path,
        mode,
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _csv_column_sql(field: StructField) -> str:
    name = quote(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return f"replace(string({nan_as_null_sql(field.name)}), 'Infinity', 'inf') AS {name}"
    return (
        f"to_json({name}) AS {name}"
        if isinstance(field.dataType, ArrayType | MapType | StructType)
        else name
    )
