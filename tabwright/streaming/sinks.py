"""Idempotent Parquet sinks for ``foreachBatch`` that tolerate Spark replaying a batch after a restart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tabwright.operators.merge import get_latest_records
from tabwright.runtime.storage import Folder

COMPACT_AFTER_BATCHES = 16

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class BatchTable:
    """A table with one Parquet directory per batch. A batch is committed once its ``_SUCCESS`` marker exists."""

    def __init__(self, parent: Folder, name: str, schema: StructType | str):
        self.folder = Folder(parent.spark, parent.path(name))
        self.schema = schema

    def batch_ids(self) -> list[int]:
        markers = self.folder.matching("batch-*/_SUCCESS")
        return [int(marker.split("/")[0].removeprefix("batch-")) for marker in markers]

    def write(self, rows: DataFrame, batch_id: int) -> None:
        if self.folder.exists(f"{format_batch_name(batch_id)}/_SUCCESS"):
            # The rows are already written, but stateful operators commit their state only if the batch is computed.
            rows.write.format("noop").mode("append").save()
        else:
            rows.write.option(_SUCCESS_MARKER_SETTING, "true").parquet(
                self.folder.vacate(format_batch_name(batch_id))
            )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        paths = [
            self.folder.path(format_batch_name(batch_id)) for batch_id in batch_ids
        ]
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def retire(self, cutoff_batch_id: int) -> None:
        """Delete batches before ``cutoff_batch_id`` that this instance wrote. Batches from earlier runs are kept."""
        for batch_id in self.batch_ids():
            if batch_id < cutoff_batch_id:
                self.folder.discard(format_batch_name(batch_id))

    def latest(self) -> DataFrame:
        """Read the latest batch, for tables where every batch is a full snapshot."""
        return self.read(self.batch_ids()[-1:])


class KeyedTable:
    """A merge-on-read table with one current row per key, for changes that may arrive out of order.

    An upsert appends the batch's changes, so its cost does not grow with the table, and reads return the latest
    version of each key. Changes are periodically compacted into a snapshot to keep reads fast. The previous
    snapshot is retained for in-flight readers; any older data written by this run is deleted.
    """

    def __init__(
        self,
        parent: Folder,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        version_columns: Sequence[str],
    ):
        self.changes = BatchTable(parent, f"{name}/changes", schema)
        self.snapshots = BatchTable(parent, f"{name}/snapshots", schema)
        self.keys, self.version = keys, version_columns

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        self.changes.write(rows, batch_id)
        if (batch_id + 1) % COMPACT_AFTER_BATCHES == 0:
            self.snapshots.write(self.read(), batch_id)
            self.snapshots.retire(batch_id - COMPACT_AFTER_BATCHES)
            self.changes.retire(batch_id - COMPACT_AFTER_BATCHES + 1)

    def read(self) -> DataFrame:
        snapshot_id = max(self.snapshots.batch_ids(), default=-1)
        df = self.changes.read(
            [
                batch_id
                for batch_id in self.changes.batch_ids()
                if batch_id > snapshot_id
            ]
        )
        if snapshot_id >= 0:
            df = df.union(self.snapshots.read([snapshot_id]))
        return get_latest_records(df, self.keys, self.version)


def format_batch_name(batch_id: int) -> str:
    """Return a zero-padded directory or file name that sorts in batch order."""
    return f"batch-{batch_id:010d}"
