"""Select and validate columns by position or by name."""

from __future__ import annotations

import difflib
import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from tabwright.functions.columns import nan_as_null_sql, quote

logger = logging.getLogger(__name__)


class ColumnError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def resolve_names(
    names: Iterable[str | None], available: Sequence[str], strict: bool = False
) -> list[str]:
    """Return the names with an exact match in ``available``, deduplicated and in input order.

    Unknown names are logged and skipped, or raise ``ColumnError`` if ``strict``. Always raises if no name matches.
    """
    requested = list(dict.fromkeys(names))
    matched = [name for name in requested if name in available]
    unknown = [name for name in requested if name not in available]
    if not matched or (strict and unknown):
        details = "; ".join(
            _format_with_suggestions(name, available) for name in unknown
        )
        raise ColumnError(f"Missing columns: {details or 'no column was named'}")
    if unknown:
        logger.warning("Skipping unknown columns: %s", unknown)
    return matched


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ColumnError`` if any of the columns is missing from ``df``, suggesting close matches."""
    resolve_names(names, df.columns, strict=True)


def require_numeric(df: DataFrame, names: Sequence[str]) -> None:
    """Raise ``ColumnError`` if any of the columns is missing or non-numeric, listing the offending columns."""
    require_columns(df, names)
    types = {field.name: field.dataType for field in df.schema}
    non_numeric = [
        f"{name} ({types[name].simpleString()})"
        for name in names
        if not isinstance(types[name], NumericType)
    ]
    if non_numeric:
        raise ColumnError(f"Columns are not numeric: {', '.join(non_numeric)}")


def select_features(
    df: DataFrame, start: int = 1, stop: int = 164, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` and ``df.columns[start:stop]``. The range is truncated if ``df`` has fewer columns."""
    return df.selectExpr(*map(quote, dict.fromkeys([*keep, *df.columns[start:stop]])))


def select_columns(
    df: DataFrame, names: Iterable[str | None], strict: bool = False
) -> DataFrame:
    """Select columns by name in the given order, matching them with ``resolve_names``."""
    return df.selectExpr(*map(quote, resolve_names(names, df.columns, strict)))


def drop_missing(df: DataFrame, col_name: str) -> DataFrame:
    """Drop rows where the given column is null or NaN."""
    return df.filter(
        f"{quote(col_name)} IS NOT NULL AND {nan_as_null_sql(col_name)} IS NOT NULL"
    )


def _format_with_suggestions(name: str | None, available: Sequence[str]) -> str:
    by_lowercase_name = {candidate.lower(): candidate for candidate in available}
    close_matches = difflib.get_close_matches(
        (name or "").strip().lower(), by_lowercase_name, n=6
    )
    suggestions = ", ".join(by_lowercase_name[match] for match in close_matches)
    return f"{name!r} (did you mean {suggestions}?)" if close_matches else repr(name)
