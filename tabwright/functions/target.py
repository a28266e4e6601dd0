"""Log and z-score transform between a target's original scale and the training label."""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.columns import column, finite

# Exclusive lower bound on the target for each log transform.
DOMAIN_LOWER_BOUNDS = {"log": 0.0, "log1p": -1.0}

# Clipping range for neural network predictions and the labels they are evaluated against.
SAFE_RANGE = (0.0, 1e6)


def in_log_domain(value: str | Column, log_kind: str = "log1p") -> Column:
    """Test whether the value is finite and within the domain of the given log transform."""
    value = column(value)
    return (value > DOMAIN_LOWER_BOUNDS[log_kind]) & (value < math.inf)


def clip_to_safe_range(
    value: str | Column, lower: float = SAFE_RANGE[0], upper: float = SAFE_RANGE[1]
) -> Column:
    """Clip a value to ``[lower, upper]``, treating null and NaN as 0."""
    filled = F.coalesce(F.nanvl(column(value), F.lit(0.0)), F.lit(0.0))
    return F.least(F.greatest(filled, F.lit(lower)), F.lit(upper))


def to_label(
    value: str | Column, log_kind: Column, mean: Column, scale: Column
) -> Column:
    """Return ``(log(value) - mean) / scale``, or null if the value is not finite or its log is undefined."""
    value = finite(value)
    return F.try_divide(
        F.when(log_kind == "log1p", F.log1p(value)).otherwise(F.ln(value)) - mean, scale
    )


def from_label(
    label: str | Column, log_kind: Column, mean: Column, scale: Column
) -> Column:
    """Inverse-transform a label to the target's original scale, without clipping."""
    log_value = column(label) * scale + mean
    return F.when(log_kind == "log1p", F.expm1(log_value)).otherwise(F.exp(log_value))


@dataclass(frozen=True)
class TargetTransform:
    """Fitted ``to_label`` and ``from_label`` parameters for a single target."""

    log_kind: str
    mean: float
    scale: float

    def __post_init__(self):
        if self.log_kind not in DOMAIN_LOWER_BOUNDS:
            raise ValueError(
                f"Unknown log kind {self.log_kind!r}; choose from {', '.join(DOMAIN_LOWER_BOUNDS)}"
            )

    def normalize(self, value: str | Column) -> Column:
        return to_label(value, *map(F.lit, astuple(self)))

    def restore(self, label: str | Column) -> Column:
        return from_label(label, *map(F.lit, astuple(self)))
