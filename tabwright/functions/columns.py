"""Expressions for column references, missing values and lookups.

A value is *finite* if it is not null, NaN or infinite. Expressions that span many columns are built as SQL strings,
which takes a single JVM call instead of several per column.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Return the column with exactly this name. A Column argument is returned unchanged."""
    return F.expr(quote(name)) if isinstance(name, str) else name


def double_sql(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"double('{float(value)!r}')"


def finite_sql(name: str, default: float | None = None) -> str:
    """Return SQL that casts a column to double and replaces non-finite values with ``default``."""
    value = f"double({quote(name)})"
    return f"if(abs({value}) < double('inf'), {value}, {'NULL' if default is None else double_sql(default)})"


def nan_as_null_sql(name: str) -> str:
    """Return SQL that casts a column to double and replaces NaN with null."""
    return f"nanvl(double({quote(name)}), double(NULL))"


def is_finite(value: str | Column) -> Column:
    """Test whether a value is finite (null for null). Spark orders NaN above infinity, so one comparison is enough."""
    return F.abs(column(value)) < math.inf


def finite(value: str | Column) -> Column:
    """Replace non-finite values with null."""
    return (
        F.expr(finite_sql(value))
        if isinstance(value, str)
        else F.when(is_finite(value), value)
    )


def nan_as_null(name: str) -> Column:
    """Replace NaN with null, preserving the column name."""
    return F.expr(f"{nan_as_null_sql(name)} AS {quote(name)}")


def array_from_sql(exprs: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return F.expr(f"array({', '.join(exprs)})")


def double_array(names: Iterable[str]) -> Column:
    """Combine the named columns into an array of doubles, preserving non-finite values."""
    return array_from_sql(f"double({quote(name)})" for name in names)


def nan_to_null_array(names: Iterable[str]) -> Column:
    """Combine the named columns into an array of doubles, replacing NaN with null."""
    return array_from_sql(map(nan_as_null_sql, names))


def lookup(
    entries: Iterable, index: str | Column, element_type: str = "double"
) -> Column:
    """Look up ``index`` in a short list, such as one statistic per profiled column.

    The list is constant-folded into the query plan, so no join is needed. None and NaN entries become null.
    """
    json_values = [
        None if isinstance(entry, float) and math.isnan(entry) else entry
        for entry in entries
    ]
    return F.get(
        F.from_json(F.lit(json.dumps(json_values)), f"array<{element_type}>"),
        column(index),
    )
