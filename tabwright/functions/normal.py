"""Spark expressions for the normal distribution."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_DENSITY = 1e-300

# Numerator and denominator coefficients, highest power first, of the three rational approximations of the normal
# quantile in Wichura (1988), "Algorithm AS 241". They are accurate to about 16 digits.
_CENTRAL_COEFFICIENTS = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.387132872796366608,
    ),
    (
        5226.495278852854561,
        28729.085735721942674,
        39307.89580009271061,
        21213.794301586595867,
        5394.1960214247511077,
        687.1870074920579083,
        42.313330701600911252,
        1.0,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        7.7454501427834140764e-4,
        0.0227238449892691845833,
        0.24178072517745061177,
        1.27045825245236838258,
        3.64784832476320460504,
        5.7694972214606914055,
        4.6303378461565452959,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        5.475938084995344946e-4,
        0.0151986665636164571966,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.05319162663775882187,
        1.0,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        2.01033439929228813265e-7,
        2.71155556874348757815e-5,
        0.0012426609473880784386,
        0.026532189526576123093,
        0.29656057182850489123,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
    (
        2.04426310338993978564e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.868691311456132591e-4,
        0.0148753612908506148525,
        0.13692988092273580531,
        0.59983220655588793769,
        1.0,
    ),
)


def normal_density(x: Column, mean: Column, stddev: Column) -> Column:
    """Evaluate the normal PDF at ``x``. Densities below ``MIN_DENSITY`` are set to 0."""
    z = F.try_divide(x - mean, stddev)
    density = F.try_divide(F.exp(z * z * -0.5), stddev * math.sqrt(2 * math.pi))
    return F.when(density < MIN_DENSITY, 0.0).otherwise(density)


def with_normal_quantile(
    df: DataFrame, probability: Column, output_col: str
) -> DataFrame:
    """Add a column with the standard normal quantile (inverse CDF) of a probability strictly between 0 and 1.

    Intermediate values are stored in temporary columns, so the logarithm is evaluated once per row, not once per term.
    """
    is_central_sql = "abs(_probability - 0.5D) <= 0.425D"
    argument_sql = f"""
        if({is_central_sql}, 0.180625D - (_probability - 0.5D) * (_probability - 0.5D),
           sqrt(-ln(least(_probability, 1 - _probability))))"""
    quantile_sql = f"""
        CASE WHEN {is_central_sql} THEN (_probability - 0.5D) * {_rational_function_sql(_CENTRAL_COEFFICIENTS, "_argument")}
        WHEN _argument <= 5 THEN signum(_probability - 0.5D) * {_rational_function_sql(_TAIL_COEFFICIENTS, "(_argument - 1.6D)")}
        ELSE signum(_probability - 0.5D) * {_rational_function_sql(_FAR_TAIL_COEFFICIENTS, "(_argument - 5D)")} END"""
    return (
        df.withColumn("_probability", probability)
        .withColumn("_argument", F.expr(argument_sql))
        .withColumn(output_col, F.expr(quantile_sql))
        .drop("_probability", "_argument")
    )


def _rational_function_sql(
    coefficients: tuple[Sequence[float], Sequence[float]], x: str
) -> str:
    numerator, denominator = (
        reduce(
            lambda acc, coeff: f"({acc} * {x} + {coeff})",
            (f"{coeff!r}D" for coeff in polynomial),
        )
        for polynomial in coefficients
    )
    return f"{numerator} / {denominator}"
