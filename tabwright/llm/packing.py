"""Pack tokenized documents into training sequences with Sum-of-Squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with g free tokens. Each piece is placed to minimize the sum of N(g)^2.
This favors filling sequences exactly, and otherwise keeps a wide range of gap sizes available for later pieces.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwright.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffers,
    slice_batches,
    map_batches,
    select_texts,
)
from tabwright.llm.tokenizing import TextEncoder
from tabwright.llm.word_cache import TOKEN_DTYPE
from tabwright.runtime.scratch import ScratchFolder

SEQUENCE_TOKENS = 4096

# Target size of a pool, a hash partition that is packed independently. Each pool wastes only a few sequences.
PIECES_PER_POOL = 50_000

_NO_FIT = 2**30


class SumOfSquaresPacker:
    """Online bin packer that tracks only the sequences with remaining capacity."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._counts = np.zeros(capacity, np.int32)
        self._by_gap: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Place an item and return its sequence ID and offset. Ties are broken by the tightest fit."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece must have 1 to {self.capacity} tokens, not {length}"
            )
        # Change in the sum of squares, indexed by the remaining gap. The last entry represents a new sequence.
        cost_deltas = 2 * self._counts[: self.capacity - length + 1] + 1
        candidate_counts = self._counts[length:]
        cost_deltas[0] = 0
        cost_deltas[:-1] += np.where(
            candidate_counts, 1 - 2 * candidate_counts, _NO_FIT
        )
        remaining = int(cost_deltas.argmin())
        gap = remaining + length
        if gap == self.capacity:
            sequence_id, self.opened = self.opened, self.opened + 1
        else:
            sequence_id = self._by_gap[gap].pop()
            self._counts[gap] -= 1
        if remaining:
            self._by_gap[remaining].append(sequence_id)
            self._counts[remaining] += 1
        return sequence_id, self.capacity - gap


def tokenize_into_pieces(
    docs: DataFrame, encoder: TextEncoder, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split only the documents that exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``. A null or empty text produces a
    single piece containing only the EOS token.
    """
    encoder_broadcast = encoder.broadcast(docs.sparkSession)

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            data, offsets = to_byte_buffers(
                encoder_broadcast.value.encode(batch["text"], eos_id)
            )
            token_ids = data.view(TOKEN_DTYPE)
            offsets = offsets // TOKEN_DTYPE.itemsize
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_indices = np.repeat(np.arange(batch.num_rows), piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(piece_counts)[doc_indices]
            )
            piece_offsets = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(token_ids, piece_offsets),
                }
            )

    return map_batches(
        select_texts(docs),
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and contiguous ``offset`` based on its ``length``, preserving other columns.

    Pieces are partitioned into pools by a hash of the whole row, and each pool is packed longest first, so the result
    is independent of input order and partitioning. Duplicate rows are packed separately. Existing ``sequence_id`` and
    ``offset`` columns are overwritten. A length that is null or outside 1 to ``capacity`` raises an error.
    """
    stored, num_pieces = ScratchFolder(pieces.sparkSession, "pieces").store_counted(
        pieces.drop("sequence_id", "offset")
    )
    num_pools = max(1, math.ceil(num_pieces / pieces_per_pool))
    row_hash = F.expr("xxhash64(*)")
    hashed = stored.select(F.struct("*").alias("row"), row_hash.alias("hash"))
    partitioned = hashed.repartitionById(
        num_pools, F.pmod("hash", F.lit(num_pools)).cast("int")
    )

    def pack_partition(batches: Batches) -> Batches:
        packer = SumOfSquaresPacker(capacity)
        pool_id = TaskContext.get().partitionId()
        for batch in batches:
            placements = [
                packer.place(length or 0) for length in batch["length"].to_pylist()
            ]
            sequence_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            batch_with_ids = batch.append_column(
                "sequence_id", pa.array(sequence_ids * num_pools + pool_id)
            )
            yield batch_with_ids.append_column("offset", pa.array(offsets))

    schema = (
        StructType(list(stored.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return map_batches(
        partitioned.sortWithinPartitions(F.desc("row.length"), "hash").select("row.*"),
        pack_partition,
        schema,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus per-piece ``doc_ids`` and ``lengths`` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )
