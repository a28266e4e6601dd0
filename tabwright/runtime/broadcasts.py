"""Size-checked broadcast of model parameters."""

from __future__ import annotations

from typing import Any

from pyspark import Broadcast
from pyspark.sql import SparkSession

from tabwright.runtime.session import ship_package

MAX_BROADCAST_BYTES = 512 * 2**20


def broadcast_checked(spark: SparkSession, value: Any, size_bytes: int) -> Broadcast:
    """Broadcast a value to the Python workers, or raise if it is too large to fit in memory alongside their batches."""
    if size_bytes > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"Cannot broadcast {size_bytes} bytes; the limit is {MAX_BROADCAST_BYTES}"
        )
    ship_package(spark)
    return spark.sparkContext.broadcast(value)
