"""Read the sample tables as streams and run streaming queries over the available data."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from tabwright.runtime.session import is_local
from tabwright.runtime.storage import Folder
from tabwright.schema import FEED_SCHEMA
from tabwright.sources.tables import FEED, table_path

MAX_BATCH_BYTES = 2**40

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader with a bounded micro-batch size, so that an interruption loses at most one batch of work."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return spark.readStream.options(**rate_limit)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's Parquet files as a stream."""
    # The file source accepts only folders and globs. Braces turn the name into a glob that also matches a single file.
    return (
        create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(table_path(data_dir, "{" + name + "}"))
    )


def stream_messages(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the sample feed, deduplicated by ``message_id``.

    Late messages must never be dropped, so there is no watermark. The state holds message ids only. Streaming
    deduplication has no map-side step, so duplicates are first dropped within each Arrow batch; otherwise a burst of
    redeliveries would all be shuffled to one task.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(message_ids: pa.Array) -> pa.Array:
        return pa.array(~message_ids.to_pandas().duplicated())

    feed_df = stream_table(spark, data_dir, FEED, FEED_SCHEMA, files_per_batch)
    return feed_df.where(
        is_first_in_batch.asNondeterministic()("message_id")
    ).dropDuplicates(["message_id"])


def run_available_now(writer: DataStreamWriter, output: Folder) -> None:
    """Process all data that has arrived since the checkpoint in ``output``, blocking until the query finishes."""
    with _state_store_defaults(output.spark):
        query = (
            writer.option("checkpointLocation", output.path("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily default any unset state store settings to RocksDB, which lets state grow beyond the heap.

    In local mode the state also gets one partition per core instead of the default 200. A query copies the
    session's settings when it starts, so they can be restored immediately afterwards.
    """
    defaults = dict(_ROCKSDB_STATE_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
