"""Write a job's tables and reports to its output folder."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.columns import quote
from tabwright.runtime.parallel import run_concurrently
from tabwright.runtime.session import new_shared_path
from tabwright.runtime.storage import Folder
from tabwright.sources.csv_files import write_table

logger = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED.json"


def write_report(report_df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a small report as a single JSON Lines file, preserving nested structs and null fields."""
    report_df.coalesce(1).write.json(path, mode, ignoreNullFields=False)


class JobOutput(Folder):
    """A job's output folder. Writing to an existing name replaces it and moves the old content to ``_replaced/``."""

    @classmethod
    def of(
        cls, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> JobOutput:
        """Return the output at ``output_dir``, defaulting to a new job folder under the session's shared folder."""
        output = cls(spark, output_dir or new_shared_path(spark, job_name))
        logger.info("%s writes to %s", job_name, output.location)
        return output

    def child(self, name: str) -> JobOutput:
        return JobOutput(self.spark, self.path(name))

    def parquet(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``<name>.parquet`` and read it back, so that downstream steps do not recompute it."""
        path = self.vacate(f"{name}.parquet")
        df.write.parquet(path, partitionBy=partition_by)
        written_df = self.spark.read.schema(df.schema).parquet(path)
        return (
            written_df.selectExpr(*map(quote, df.columns))
            if partition_by
            else written_df
        )

    def publish_parquet(self, name: str, df: DataFrame) -> DataFrame:
        """Like ``parquet``, but write to a staging path and rename it only once the write is complete."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        final_name = f"{name}.parquet"
        df.write.parquet(self.path(staging_name))
        self.vacate(final_name)
        self.move(staging_name, final_name)
        return self.spark.read.schema(df.schema).parquet(self.path(final_name))

    def csv(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write a table of any size as a folder of CSV files with headers, and return its path."""
        path = self.vacate(name)
        write_table(df, path, partition_by=partition_by)
        return path

    def csv_reports(self, **reports: DataFrame) -> None:
        """Write small aggregates concurrently, each as a single CSV file with a header in a folder named after it."""
        run_concurrently(
            self.spark,
            *(partial(self.csv, name, df.coalesce(1)) for name, df in reports.items()),
        )

    def json_report(self, name: str, report_df: DataFrame) -> str:
        path = self.vacate(name)
        write_report(report_df, path)
        return path

    def note(self, name: str, metrics: dict[str, Any]) -> None:
        """Log summary metrics and save them as ``<name>.json``."""
        logger.info("%s: %s", name, metrics)
        self.write_json(f"{name}.json", metrics)

    def run_once(
        self, name: str, settings: dict[str, Any], run_stage: Callable[[JobOutput], Any]
    ) -> JobOutput:
        """Run a stage in its own folder, unless an earlier run completed it, and return that folder.

        The completion marker is written last, so an interrupted stage is rerun and its partial output is never read.
        """
        folder = self.child(name)
        if not folder.exists(FINISHED_MARKER):
            run_stage(folder)
            folder.write_json(FINISHED_MARKER, settings)
        elif folder.read_json(FINISHED_MARKER) == json.loads(json.dumps(settings)):
            logger.info("Skipping the finished stage %s", folder.location)
        else:
            raise ValueError(
                f"{folder.location} was finished with other settings; choose another output folder"
            )
        return folder
