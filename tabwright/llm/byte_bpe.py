"""Byte-level BPE backed by a bucket priority queue, with near-linear cost regardless of pre-token length.

The standard merge loop rescans a pre-token after every merge, which is quadratic on long runs of letters or padding.
Here the symbols form a linked list, each mergeable pair is queued in the bucket for its rank, and a hierarchical bitmap
finds the lowest non-empty bucket. Stale entries invalidated by an adjacent merge are skipped when popped.
Many pre-tokens share one list and one queue, so a whole bucket is merged in a few vectorized operations.
"""

from __future__ import annotations

import base64
import itertools
from collections.abc import Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tabwright.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffers,
    slice_batches,
    map_batches,
    select_texts,
)
from tabwright.llm.word_cache import TOKEN_DTYPE, WordCache
from tabwright.runtime.broadcasts import broadcast_checked

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other characters and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel rank for pairs that are not in the vocabulary. Also used as the separator id between pre-tokens.
_NO_RANK = 2**31 - 1


class RankQueue:
    """Priority queue of positions, bucketed by rank and indexed by a hierarchical bitmap of 64-bit words.

    A set bit marks a non-empty bucket in the first level, and a non-zero child word in higher levels.
    """

    def __init__(self, ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * -(-ranks // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // 64))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping those with rank ``_NO_RANK``."""
        order = ranks.argsort()[: np.count_nonzero(ranks != _NO_RANK)]
        if not len(order):
            return
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(order)]
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest non-empty bucket and return its rank and positions, using one find-first-set per level."""
        rank = 0
        for level in reversed(self._levels):
            rank = 64 * rank + (level[rank] & -level[rank]).bit_length() - 1
        word_index = rank
        for level in self._levels:
            word_index >>= 6
            level[word_index] &= level[word_index] - 1
            if level[word_index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _open(self, rank: int) -> None:
        self._buckets[rank], word_index = [], rank
        for level in self._levels:
            word_index, bit = divmod(word_index, 64)
            level[word_index] |= 1 << bit


class BytePairCodec:
    """BPE encoder and decoder defined by a mapping of token bytes to ranks. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        self.ranks = dict(ranks)
        self.pattern = pattern

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern}

    def broadcast(self, spark: SparkSession) -> Broadcast:
        return broadcast_checked(
            spark, self, sum(map(len, self.ranks)) + 8 * len(self.ranks)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as serialized ids. Words are cached only for ``SPLIT_PATTERN``, where it is known safe."""
        return (
            self._cache.encode(texts)
            if self.pattern == SPLIT_PATTERN
            else self._encode_each(texts.to_pylist())
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each serialized id sequence to bytes."""
        data, offsets = to_byte_buffers(ids)
        if (offsets % TOKEN_DTYPE.itemsize).any():
            raise ValueError("A cell of ids must hold whole 32-bit integers")
        tokens = self._tokens.take(
            np.minimum(data.view(TOKEN_DTYPE), len(self._tokens) - 1)
        )
        if tokens.null_count:
            raise ValueError(f"{tokens.null_count} ids are not in the vocabulary")
        decoded, token_offsets = to_byte_buffers(tokens)
        return to_binary_array(decoded, token_offsets[offsets // TOKEN_DTYPE.itemsize])

    def merge(self, pre_tokens: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return the flattened token ids with the offsets of each pre-token.

        A pre-token that is already in the vocabulary maps directly to its id. Otherwise, the lowest-ranked adjacent
        pair is merged, leftmost first, until no mergeable pairs remain.
        """
        vocab_ids = np.array(
            [self.ranks.get(pre_token, _NO_RANK) for pre_token in pre_tokens], np.int64
        )
        in_vocab = vocab_ids != _NO_RANK
        data, offsets = to_byte_buffers(
            pc.if_else(in_vocab, b"?", pa.array(pre_tokens, pa.binary()))
        )
        ids = self._byte_ids[data]
        ids[offsets[:-1][in_vocab]] = vocab_ids[in_vocab]
        ids = self._merge_list(np.insert(ids, offsets, _NO_RANK))
        separators = np.flatnonzero(ids == _NO_RANK)
        return np.delete(ids, separators).astype(TOKEN_DTYPE), separators - np.arange(
            len(separators)
        )

    def _merge_list(self, ids: np.ndarray) -> np.ndarray:
        """Merge symbols, indexed by start position. ``pair_ranks[i]`` is the rank of symbol i merged with the next."""
        positions = np.arange(len(ids))
        prev_ptr = positions - 1
        next_ptr = positions + 1
        is_active = np.ones(len(ids), bool)
        pair_ranks = np.append(self._pair_ranks(ids[:-1], ids[1:]), _NO_RANK)
        queue = RankQueue(len(self._tokens))
        queue.push(pair_ranks, positions)
        while queue:
            rank, candidates = queue.pop()
            candidates = np.sort(candidates[pair_ranks[candidates] == rank])
            if not len(candidates):
                continue
            starts = _drop_overlapping_pairs(candidates, next_ptr)
            removed = next_ptr[starts]
            prev_pos = prev_ptr[starts]
            next_pos = next_ptr[removed]
            prev_ids = ids[prev_pos]
            adjacent = (next_pos[:-1] == starts[1:]).nonzero()[0]
            if len(adjacent):
                prev_pos[adjacent + 1], prev_ids[adjacent + 1] = starts[adjacent], rank
            left_ranks = self._pair_ranks(prev_ids, rank)
            right_ranks = self._pair_ranks(rank, ids[next_pos])
            # If a merge creates a lower-ranked pair, that pair must be merged next, so requeue the later candidates.
            cutoffs = (np.minimum(left_ranks, right_ranks) < rank).nonzero()[0]
            if len(cutoffs):
                arrays = (starts, removed, prev_pos, next_pos, left_ranks, right_ranks)
                starts, removed, prev_pos, next_pos, left_ranks, right_ranks = (
                    arr[: cutoffs[0] + 1] for arr in arrays
                )
                deferred = candidates[candidates > removed[-1]]
                queue.push(pair_ranks[deferred], deferred)
            ids[starts], next_ptr[starts], prev_ptr[next_pos], is_active[removed] = (
                rank,
                next_pos,
                starts,
                False,
            )
            pair_ranks[removed], pair_ranks[starts], pair_ranks[prev_pos] = (
                _NO_RANK,
                right_ranks,
                left_ranks,
            )
            queue.push(
                np.concatenate([left_ranks, right_ranks]),
                np.concatenate([prev_pos, starts]),
            )
        return ids[is_active]

    def _pair_ranks(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray:
        keys, ranks = self._pair_table
        lookup_keys = left << 32 | right
        indices = keys.searchsorted(lookup_keys)
        return np.where(keys[indices] == lookup_keys, ranks[indices], _NO_RANK)

    def _encode_each(self, texts: list[str]) -> pa.Array:
        # This regex engine uses the same Unicode version as tiktoken, whereas the ``regex`` module uses a newer one.
        pre_tokenize = Split(
            Regex(self.pattern), "removed", invert=True
        ).pre_tokenize_str
        pre_tokens = [
            [pre_token.encode() for pre_token, _ in pre_tokenize(text)]
            for text in texts
        ]
        ids, offsets = self.merge(list(itertools.chain.from_iterable(pre_tokens)))
        return to_binary_array(
            ids, offsets[lengths_to_offsets(list(map(len, pre_tokens)))]
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_each)

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self.ranks[bytes([byte])] for byte in range(256)], np.int64)

    @cached_property
    def _pair_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup table of all valid merges: sorted, bit-packed id pairs and the ranks of their merged tokens."""
        ranks = self.ranks
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        return tuple(
            np.array([*sorted(merges), (2**63 - 1, _NO_RANK)], np.int64).T.copy()
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id. Unused ids are null, as is a trailing sentinel for out-of-range ids."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)],
            pa.binary(),
        )


def _drop_overlapping_pairs(starts: np.ndarray, next_ptr: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in runs of overlapping pairs such as "aaaaa"."""
    overlaps = next_ptr[starts[:-1]] == starts[1:]
    if not overlaps.any():
        return starts
    indices = np.arange(len(starts))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return starts[(indices - run_starts) % 2 == 0]


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Tokenize the full ``text`` of each row and return ``doc_id`` and ``ids``, without a shuffle.

    Null or empty text produces no ids. With ``round_trip``, the same tasks also decode the ids into a binary
    ``decoded`` column, so a corpus can be validated without sending its ids to Python again.
    """
    broadcast_codec = codec.broadcast(docs.sparkSession)

    def encode(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            encoded = pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": broadcast_codec.value.encode(batch["text"]),
                }
            )
            yield (
                encoded.append_column(
                    "decoded", broadcast_codec.value.decode(encoded["ids"])
                )
                if round_trip
                else encoded
            )

    return map_batches(
        select_texts(docs),
        encode,
        "doc_id bigint, ids binary" + ", decoded binary" * round_trip,
    )


def decode_ids(tokens: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``ids`` and return ``doc_id`` and ``decoded``. Null ids give empty bytes; unknown ids raise an error."""
    broadcast_codec = codec.broadcast(tokens.sparkSession)

    def decode(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "ids"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": broadcast_codec.value.decode(batch["ids"]),
                }
            )

    ids_df = tokens.select(
        F.col("doc_id").cast("bigint"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return map_batches(ids_df, decode, "doc_id bigint, decoded binary")
