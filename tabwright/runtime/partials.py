"""Aggregation of NumPy summaries that SQL aggregates cannot represent, such as matrices and network weights.

Each partition yields a fixed-size partial aggregate. Partials are tree-reduced on the executors in partition order,
so no task merges more than ``FAN_IN`` per key at a time and sums are deterministic.
"""

from __future__ import annotations

import gc
import itertools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from tabwright.runtime.parallel import run_concurrently
from tabwright.runtime.session import ship_package

FAN_IN = 16
_GROUPS_PER_TASK = 256
_CODEC = "lz4"

PARTIAL_SCHEMA = (
    StructType()
    .add("key", LongType())
    .add("part", LongType())
    .add("payload", BinaryType())
)

Batches = Iterator[pa.RecordBatch]


def as_matrix(arrays: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix, with NaN for null elements."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), width)


def emit_partials(
    df: DataFrame, summarize: Callable[[Batches], Iterable[tuple[int, Any]]]
) -> DataFrame:
    """Map each partition to the ``(key, partial)`` pairs that ``summarize`` yields for its Arrow batches."""
    ship_package(df.sparkSession)

    def summarize_partition(batches: Batches) -> Batches:
        _freeze_worker_gc()
        partition_id = TaskContext.get().partitionId()
        for key, partial in summarize(batches):
            yield _to_record_batch(key, partition_id, partial)

    return df.mapInArrow(summarize_partition, PARTIAL_SCHEMA)


def combine_partials(
    partials: DataFrame, combine: Callable[[int, list], Any], *, per: int, tasks: int
) -> DataFrame:
    """Apply ``combine(key, partials)`` to each key's partials within each bucket of ``per`` consecutive partitions."""

    def combine_group(group: pa.Table) -> pa.Table:
        key = group["key"][0].as_py()
        bucket_id = group["band"][0].as_py()
        combined = combine(
            key, [partial for _, partial in _iter_sorted_partials(group)]
        )
        return pa.Table.from_batches([_to_record_batch(key, bucket_id, combined)])

    bucketed_df = partials.withColumn("band", F.expr(f"part div {per}")).repartition(
        tasks, "key", "band"
    )
    return bucketed_df.groupBy("key", "band").applyInArrow(
        combine_group, PARTIAL_SCHEMA
    )


def tree_reduce_partials(
    partials: DataFrame, merge: Callable[[Any, Any], Any], *, parts: int, keys: int = 1
) -> DataFrame:
    """Tree-reduce the partials of ``parts`` partitions until at most ``FAN_IN`` remain per key."""
    cores = (
        partials.sparkSession.sparkContext.defaultParallelism if parts > FAN_IN else 1
    )
    while parts > FAN_IN:
        parts = math.ceil(parts / FAN_IN)
        tasks = max(min(parts * keys, cores), parts * keys // _GROUPS_PER_TASK)
        partials = combine_partials(
            partials, lambda _, group: reduce(merge, group), per=FAN_IN, tasks=tasks
        )
    return partials


def collect_partials(partials: DataFrame) -> Iterator[tuple[int, Any]]:
    """Collect already reduced or combined ``(key, partial)`` pairs to the driver, ordered by key and partition."""
    return _iter_sorted_partials(partials.toArrow())


def aggregate_partitions(
    df: DataFrame,
    summarize: Callable[[Any], Any],
    merge: Callable[[Any, Any], Any],
    *,
    parts: int | None = None,
    unpack: Callable[[Batches], Iterator[Any]] = iter,
) -> Any:
    """Summarize every Arrow batch of ``df`` and return the merged result, or None if there are no rows.

    ``parts`` is the number of partitions, for callers that already know it. ``unpack`` optionally converts a
    partition's batches into the items passed to ``summarize``.
    """

    def summarize_partition(batches: Batches) -> Iterator[tuple[int, Any]]:
        merged = _merge_all(
            merge, map(summarize, unpack(batch for batch in batches if batch.num_rows))
        )
        if merged is not None:
            yield 0, merged

    partials = tree_reduce_partials(
        emit_partials(df, summarize_partition),
        merge,
        parts=parts or df.rdd.getNumPartitions(),
    )
    return _merge_all(merge, (partial for _, partial in collect_partials(partials)))


def aggregate_objects(
    rdd: RDD,
    summarize: Callable[[Any], Any],
    merge: Callable[[Any, Any], Any],
    *,
    parts: int,
) -> Any:
    """Like ``aggregate_partitions``, but for an RDD of Python objects. The scan avoids query planning and Arrow copies."""

    def summarize_partition(
        partition_id: int, items: Iterator[Any]
    ) -> Iterator[tuple[int, int, bytes]]:
        _freeze_worker_gc()
        merged = _merge_all(merge, map(summarize, items))
        if merged is not None:
            yield 0, partition_id, _serialize_partial(merged)

    partials = rdd.mapPartitionsWithIndex(summarize_partition)
    if parts <= FAN_IN:
        return _merge_all(
            merge,
            (
                _deserialize_partial(pa.py_buffer(payload))
                for *_, payload in partials.collect()
            ),
        )
    reduced_df = tree_reduce_partials(partials.toDF(PARTIAL_SCHEMA), merge, parts=parts)
    return _merge_all(merge, (partial for _, partial in collect_partials(reduced_df)))


def aggregate_selected_partitions(
    spark: SparkSession,
    rdd: RDD,
    summarize: Callable[[Iterator[Any]], Any],
    merge: Callable[[Any, Any], Any],
    *,
    parts: Sequence[int],
) -> Any:
    """Summarize each of a small, fixed set of partitions and merge the results. No tasks run for other partitions.

    The summaries are collected and merged in batches of ``FAN_IN``.
    """

    def summarize_partition(items: Iterator[Any]) -> Iterator[bytes]:
        _freeze_worker_gc()
        yield _serialize_partial(summarize(items))

    def aggregate_batch(partition_ids: Sequence[int]) -> Any:
        payloads = spark.sparkContext.runJob(
            rdd, summarize_partition, list(partition_ids)
        )
        return reduce(
            merge, (_deserialize_partial(pa.py_buffer(payload)) for payload in payloads)
        )

    jobs = [
        lambda batch=batch: aggregate_batch(batch)
        for batch in itertools.batched(parts, FAN_IN)
    ]
    return reduce(merge, run_concurrently(spark, *jobs))


def aggregate_groups(
    df: DataFrame,
    summarize: Callable[[pa.Table], Any],
    merge: Callable[[Any, Any], Any],
    *,
    groups: int,
) -> Any:
    """Like ``aggregate_partitions``, but for bounded-size groups identified by the zero-based ``part`` column."""
    ship_package(df.sparkSession)

    def summarize_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_to_record_batch(0, group["part"][0].as_py(), summarize(group))]
        )

    partials = tree_reduce_partials(
        df.groupBy("part").applyInArrow(summarize_group, PARTIAL_SCHEMA),
        merge,
        parts=groups,
    )
    return _merge_all(merge, (partial for _, partial in collect_partials(partials)))


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded modules from the garbage collection Spark runs after every task, to speed up short tasks."""
    gc.freeze()


def _merge_all(merge: Callable[[Any, Any], Any], partials: Iterator[Any]) -> Any:
    return reduce(merge, partials, next(partials, None))


def _serialize_partial(partial: Any) -> bytes:
    """Pickle and compress a partial. Compression helps because histograms of small tree nodes are mostly zeros."""
    return pa.compress(
        pickle.dumps(partial, pickle.HIGHEST_PROTOCOL), _CODEC, asbytes=True
    )


def _deserialize_partial(payload: pa.Buffer) -> Any:
    return pickle.load(pa.input_stream(payload, _CODEC))


def _to_record_batch(key: int, partition_id: int, partial: Any) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": [key],
            "part": [partition_id],
            "payload": pa.array([_serialize_partial(partial)], pa.binary()),
        }
    )


def _iter_sorted_partials(table: pa.Table) -> Iterator[tuple[int, Any]]:
    keys = table["key"].to_numpy()
    for index in np.lexsort((table["part"].to_numpy(), keys)):
        yield int(keys[index]), _deserialize_partial(
            table["payload"][index].as_buffer()
        )
