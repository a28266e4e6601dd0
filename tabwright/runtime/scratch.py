"""Intermediate tables written to shared storage to truncate lineage and survive executor loss."""

from __future__ import annotations

import itertools
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabwright.runtime.session import new_shared_path
from tabwright.runtime.storage import ManagedFolder


class ScratchFolder(ManagedFolder):
    """A temporary folder for one job's intermediate data.

    When used as a context manager, it is deleted on exit. Otherwise it is kept until the application ends, which is
    useful when a returned DataFrame still reads from it.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, new_shared_path(spark, prefix))
        self._numbers = itertools.count()
        self.create()
        self.remove_at_exit()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def store(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize a DataFrame as Parquet and return a DataFrame that reads it back."""
        path = self.path(f"table-{next(self._numbers)}")
        df.write.parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def store_counted(
        self, df: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Like ``store``, but also count rows during the write (only those matching ``condition``, if given)."""
        observation = Observation()
        stored_df = self.store(
            df.observe(
                observation,
                F.count_if(F.lit(True) if condition is None else condition).alias(
                    "rows"
                ),
            )
        )
        return stored_df, observation.get["rows"]
