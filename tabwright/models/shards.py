"""Training data that is sharded once and reused by iterative algorithms.

Rows are encoded compactly, hash-partitioned into shards by key and sorted by that hash. Each block of rows is
therefore a random sample that depends only on the data, not on input partitioning, row order or cluster size. This
makes training reproducible and task retries deterministic.
"""

from __future__ import annotations

import copy
import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import column, double_array
from tabwright.operators.preparation import TrainingSet
from tabwright.runtime.parallel import cached
from tabwright.runtime.partials import (
    Batches,
    as_matrix,
    aggregate_selected_partitions,
    aggregate_objects,
    aggregate_partitions,
)
from tabwright.runtime.session import ship_package, temporary_checkpoint

BLOCK_ROWS = 32_768
MAX_SHARD_ROWS = 2**22

# This many partial results can be merged without a shuffle, and the tasks divide evenly across common core counts.
FEW_SHARDS = 12

# Binned features have few distinct byte values but rarely repeat in runs, so Spark's LZ4 compresses them poorly.
_CODEC = "zstd"


class Block(NamedTuple):
    """A block of training and validation rows. ``number`` is its unique ID; ``row_hashes`` covers the training rows."""

    number: tuple[int, int]
    row_hashes: np.ndarray
    inputs: np.ndarray
    labels: np.ndarray
    val_inputs: np.ndarray
    val_labels: np.ndarray

    def uniforms(self, *seed: int) -> np.ndarray:
        """Return a SplitMix64 uniform sample in [0, 1) per training row, determined only by its key and the seed."""
        bits = self.row_hashes + np.random.SeedSequence(seed).generate_state(
            1, np.uint64
        )
        bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
        bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
        return (bits >> 11) / 2**53


def choose_shard_count(
    n_rows: int, rows_per_merge: int, max_rows: int = MAX_SHARD_ROWS
) -> int:
    """Choose the shard count, given that merging one result costs as much as processing ``rows_per_merge`` rows.

    More shards mean shorter tasks but a longer merge; total time is lowest near ``sqrt(n_rows / rows_per_merge)``.
    Each shard adds a partial result to every pass, so the count exceeds ``FEW_SHARDS`` only when needed to keep
    shards within ``max_rows``.
    """
    optimal_count = 2 ** round(math.log2(max(n_rows / rows_per_merge, 1)) / 2)
    return max(2, min(optimal_count, FEW_SHARDS), math.ceil(n_rows / max_rows))


def iter_blocks(batches: Batches, block_size: int) -> Iterator[pa.Table]:
    """Rechunk a partition's Arrow batches into blocks of ``block_size`` rows.

    A remainder of less than half a block is merged into the last block.
    """
    buffered = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffered = (
            batch_table
            if buffered is None
            else pa.concat_tables([buffered, batch_table])
        )
        while buffered.num_rows >= 1.5 * block_size:
            yield buffered[:block_size]
            buffered = buffered[block_size:]
    if buffered is not None and buffered.num_rows:
        yield buffered


class Shards:
    """A training set stored as blocks. Use it as a context manager to release its cache and checkpoint files on exit.

    ``encode`` converts an imputed row-by-feature matrix to ``dtype``. ``order`` sets the blocks' memory layout: "F"
    for column-major, "C" for row-major. Rows are partitioned into ``turns`` groups of ``n_shards`` shards, for
    algorithms that process the groups sequentially. Blocks are cached lazily on the first pass.
    """

    def __init__(
        self,
        data: TrainingSet,
        n_shards: int,
        encode: Callable,
        dtype: type,
        order: str,
        turns: int = 1,
    ):
        data.require_training_rows()
        spark = data.table.sparkSession
        n_features = len(data.features)
        fill_value = data.fill_value
        ship_package(spark)
        self.data = data
        self.count = n_shards
        self.turns = turns
        self._chosen = range(n_shards * turns)
        labelled_df = data.labelled.select(
            F.xxhash64(column(data.key)).alias("row_hash"),
            data.label.alias("label"),
            data.split.is_validation.alias("is_validation"),
            double_array(data.features).alias("cells"),
        )
        encoded_df = labelled_df.mapInArrow(
            lambda batches: (
                _encode_batch(batch, n_features, fill_value, encode)
                for batch in batches
            ),
            "row_hash bigint, label double, is_validation boolean, cells binary",
        )
        sharded_df = encoded_df.repartitionById(
            n_shards * turns, F.expr(f"int(pmod(row_hash, {n_shards * turns}))")
        )
        blocks_df = sharded_df.sortWithinPartitions("row_hash").mapInArrow(
            lambda batches: _pack_blocks(batches, n_features, dtype, order),
            "shard int, place int, block binary",
        )
        self._storage = ExitStack()
        # Checkpoint so that recovering from a lost executor only rereads its blocks, with no new scan and shuffle.
        checkpointed_df = self._storage.enter_context(temporary_checkpoint(blocks_df))
        self._uncached = checkpointed_df.select("block").rdd
        self.blocks = self._storage.enter_context(cached(checkpointed_df))

    def __enter__(self):
        return self

    def __exit__(self, *_):
        self._storage.close()

    def by_turn(self) -> Iterator[Self]:
        """Yield a view of each shard group in order. The views share storage but aggregate only their own blocks."""
        for turn in range(self.turns):
            yield self._with(_chosen=range(turn * self.count, (turn + 1) * self.count))

    @contextmanager
    def revised(self, transform: Callable[[Block], Block]) -> Iterator[Self]:
        """Yield a copy with ``transform`` applied to every block, intended only for repeated aggregation.

        The first pass caches the blocks in the serialized form that Python reads directly. Lost blocks are recomputed.
        """
        blocks = self._uncached.map(
            lambda row: transform(_deserialize_block(pa.py_buffer(row.block)))
        )
        try:
            yield self._with(blocks=blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        finally:
            blocks.unpersist()

    def fold(
        self, summarize: Callable[[Block], Any], merge: Callable[[Any, Any], Any]
    ) -> Any:
        """Summarize every block and merge the partial results in a single Spark job."""
        blocks = self.blocks
        shard_ids = self._chosen
        n_partitions = self.count * self.turns
        if isinstance(blocks, RDD):
            return aggregate_objects(
                blocks.filter(lambda block: block.number[0] in shard_ids),
                summarize,
                merge,
                parts=n_partitions,
            )
        blocks = blocks.filter(F.col("shard").between(shard_ids[0], shard_ids[-1]))
        return aggregate_partitions(
            blocks, summarize, merge, parts=n_partitions, unpack=_unpack_blocks
        )

    def fold_shards(
        self,
        summarize: Callable[[Iterator[Block]], Any],
        merge: Callable[[Any, Any], Any],
    ) -> Any:
        """Aggregate one shard group of a ``revised`` copy, with one task per shard.

        ``summarize`` receives each shard's blocks in order.
        """
        return aggregate_selected_partitions(
            self.data.table.sparkSession,
            self.blocks,
            summarize,
            merge,
            parts=self._chosen,
        )

    def flat_map(self, convert: Callable[[Block], Batches], schema: str) -> DataFrame:
        """Convert every block to rows of ``schema`` without a shuffle."""
        return self.blocks.mapInArrow(
            lambda batches: (
                batch for block in _unpack_blocks(batches) for batch in convert(block)
            ),
            schema,
        )

    def _with(self, **attributes: Any) -> Self:
        clone = copy.copy(self)
        vars(clone).update(attributes)
        return clone


def _encode_batch(
    batch: pa.RecordBatch, n_features: int, fill_value: float, encode: Callable
) -> pa.RecordBatch:
    features = as_matrix(batch["cells"], n_features)
    encoded = np.ascontiguousarray(
        encode(np.where(np.isfinite(features), features, fill_value))
    )
    rows = pa.Array.from_buffers(
        pa.binary(n_features * encoded.itemsize),
        len(encoded),
        [None, pa.py_buffer(encoded)],
    )
    return batch.drop_columns("cells").append_column("cells", rows.cast(pa.binary()))


def _pack_blocks(batches: Batches, n_features: int, dtype: type, order: str) -> Batches:
    shard_id = TaskContext.get().partitionId()
    for block_idx, rows in enumerate(iter_blocks(batches, BLOCK_ROWS)):
        encoded = (
            rows["cells"]
            .cast(pa.binary(n_features * np.dtype(dtype).itemsize))
            .combine_chunks()
        )
        inputs = np.frombuffer(encoded.buffers()[1], dtype).reshape(-1, n_features)[
            encoded.offset :
        ][: len(encoded)]
        labels, val_mask = rows["label"].to_numpy(), rows["is_validation"].to_numpy()
        train_inputs, val_inputs = (
            np.array(inputs[mask], order=order) for mask in (~val_mask, val_mask)
        )
        hashes = rows["row_hash"].to_numpy()[~val_mask].view(np.uint64)
        yield _serialize_block(
            Block(
                (shard_id, block_idx),
                hashes,
                train_inputs,
                labels[~val_mask],
                val_inputs,
                labels[val_mask],
            )
        )


def _serialize_block(block: Block) -> pa.RecordBatch:
    shard_id, block_idx = np.array(block.number, np.int32)[:, None]
    compressed = pa.compress(
        pickle.dumps(block, pickle.HIGHEST_PROTOCOL), _CODEC, asbytes=True
    )
    return pa.record_batch(
        {"shard": shard_id, "place": block_idx, "block": [compressed]}
    )


def _deserialize_block(compressed: pa.Buffer) -> Block:
    return pickle.load(pa.input_stream(compressed, _CODEC))


def _unpack_blocks(batches: Batches) -> Iterator[Block]:
    for batch in batches:
        for payload in batch["block"]:
            yield _deserialize_block(payload.as_buffer())
