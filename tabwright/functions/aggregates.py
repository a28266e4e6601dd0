"""Aggregate expressions for moments and regression error metrics, usable in batch and streaming queries.

Merging partial moments of a constant column can give a non-zero result due to floating-point error, so constant
columns are always detected by comparing the minimum with the maximum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.columns import quote

# SQL templates where ``x`` is the column, ``n`` is its non-null count and ``constant`` is the min = max predicate.
_MOMENT_TEMPLATES = {
    "n": "count({x})",
    "missing_count": "count(*) - count({x})",
    "mean": "if({constant}, min({x}), avg({x}))",
    "std": "if({n} > 1 AND {constant}, 0D, sqrt(var_samp({x})))",
    "population_std": "if({constant}, 0D, sqrt(try_divide(var_samp({x}) * ({n} - 1), {n})))",
    "min_value": "min({x})",
    "max_value": "max({x})",
    "skewness": """
        CASE WHEN {n} < 3 THEN NULL WHEN {constant} THEN 0D
        ELSE skewness({x}) * sqrt({n} * ({n} - 1)) / ({n} - 2) END""",
    "kurtosis": """
        CASE WHEN {n} < 4 THEN NULL WHEN {constant} THEN 0D
        ELSE (({n} + 1) * kurtosis({x}) + 6) * ({n} - 1) / (({n} - 2) * ({n} - 3)) END""",
}

# SQL templates where ``x`` is the label and ``error`` is the prediction minus the label.
_ERROR_METRIC_TEMPLATES = {
    "n": "count({x})",
    "mean_error": "avg({error})",
    "r2": """
        CASE WHEN {n} < 2 THEN NULL WHEN {constant} THEN if(avg(abs({error})) = 0, 1D, 0D)
        ELSE 1 - try_divide(avg({error} * {error}), var_pop({x})) END""",
    "rmse": "sqrt(avg({error} * {error}))",
    "mae": "avg(abs({error}))",
}

ERROR_FIELDS = ("r2", "rmse", "mae")


def moment(field: str, col_name: str) -> Column:
    """Return one summary statistic for a column that contains only finite values and nulls.

    Supported fields are ``n``, ``missing_count``, ``mean``, ``std`` (sample standard deviation), ``population_std``,
    ``min_value``, ``max_value``, ``skewness`` and ``kurtosis``. The last two are bias-corrected: they are null for
    fewer than three and four values respectively, and otherwise 0 for a constant column.
    """
    return F.expr(_render_template(_MOMENT_TEMPLATES[field], quote(col_name)))


def moments(col_name: str, *fields: str) -> list[Column]:
    """Return several summary statistics for a column, each aliased to its field name."""
    return [moment(field, col_name).alias(field) for field in fields]


def error_metrics(
    label_col: str, prediction_col: str, *fields: str, suffix: str = ""
) -> list[Column]:
    """Compute any of ``n``, ``mean_error``, ``r2``, ``rmse`` and ``mae`` over rows where both columns are non-null.

    ``r2`` is 1 - SSE/SST, or null for fewer than two rows. For constant labels it is 1 for a perfect fit, else 0.
    """
    error = f"(double({quote(prediction_col)}) - {quote(label_col)})"
    paired_label = f"if({quote(prediction_col)} IS NULL, NULL, {quote(label_col)})"
    return [
        F.expr(
            f"{_render_template(_ERROR_METRIC_TEMPLATES[field], paired_label, error=error)} AS {field}{suffix}"
        )
        for field in fields
    ]


def _render_template(template: str, x: str, **kwargs: str) -> str:
    return template.format(
        x=x, n=f"double(count({x}))", constant=f"min({x}) = max({x})", **kwargs
    )
