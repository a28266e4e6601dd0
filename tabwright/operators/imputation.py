"""Impute missing values with a single median pooled across multiple columns."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import double_sql, nan_as_null_sql, quote
from tabwright.operators.quantiles import quantiles_with_counts
from tabwright.operators.selection import require_numeric
from tabwright.operators.series import unpivot_finite_values


def pooled_median(df: DataFrame, columns: Sequence[str]) -> float | None:
    """Return the exact median of all finite values across ``columns``, or None if there are none."""
    return pooled_median_with_count(df, columns)[1]


def pooled_median_with_count(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> tuple[int, float | None]:
    """Return the count of finite values and their median, with a relative rank error of at most ``rank_error``."""
    require_numeric(df, columns)
    pooled_df = unpivot_finite_values(df, columns).selectExpr("0 AS series", "value")
    [count], [[median]] = quantiles_with_counts(
        pooled_df, 1, [0.5], rank_error=rank_error
    )
    return count, float(median) if count else None


def impute_median(
    df: DataFrame, columns: Sequence[str], fill_value: float | None = None
) -> DataFrame:
    """Replace null and NaN with the pooled median, and clamp infinities to the finite double range.

    Pass a stored ``fill_value`` to make each row's result independent of the other rows.
    """
    require_numeric(df, columns)
    if fill_value is None:
        fill_value = pooled_median(df, columns)
    imputed_exprs = {
        name: f"{_imputed_sql(name, fill_value)} AS {quote(name)}" for name in columns
    }
    return df.selectExpr(*(imputed_exprs.get(name, quote(name)) for name in df.columns))


def count_missing(columns: Sequence[str], infinite: bool = True) -> Column:
    """Count the null and NaN values in each row, including infinities if ``infinite`` is true."""
    is_missing = "cell IS NULL OR " + (
        "abs(cell) >= double('inf')" if infinite else "isnan(cell)"
    )
    values_sql = ", ".join(f"double({quote(name)})" for name in columns)
    return F.expr(f"size(filter(array({values_sql}), cell -> {is_missing}))")


def _imputed_sql(name: str, fill_value: float | None) -> str:
    value_sql = nan_as_null_sql(name)
    max_double = double_sql(sys.float_info.max)
    fill_sql = "NULL" if fill_value is None else double_sql(fill_value)
    return f"if({value_sql} IS NULL, {fill_sql}, greatest(least({quote(name)}, {max_double}), -{max_double}))"
