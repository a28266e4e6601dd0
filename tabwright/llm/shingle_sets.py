"""Build each document's set of distinct shingles, sorted by ascending document frequency across the corpus.

Shuffling one row per shingle and joining the counts back would move many times the corpus size. Instead, documents
are hash-partitioned by ID into blocks of bounded size. Each block sends a four-byte fingerprint and a count per
distinct shingle to the bucket that aggregates it, and receives a one-byte log-scaled frequency. This limits skew:
however common a shingle or text is, a task receives it at most once per block.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabwright.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffers,
    slice_batches,
    lean_worker,
    select_texts,
)
from tabwright.llm.words import ngram_hashes, word_hashes
from tabwright.runtime.session import ship_package

SKETCH_WORDS = 4

_BYTES_PER_ROW = 64
_HASH_SLICE_BYTES = 2**20
_COUNT_SCHEMA = "bucket int, block int, prints binary, docs binary"
_FREQUENCY_SCHEMA = "block int, bucket int, frequencies binary"
_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "shared": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "first_place": pa.int64(),
        "sketch": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for the Jaccard similarity join over shingles of ``shingle_words`` words.

    Two documents match if the similarity of their shingle sets is at least ``percent``. The other settings only limit
    the work per task: ``block_bytes`` bounds the text in a block, and ``tile_sets`` the sets per side of a join tile.
    """

    shingle_words: int = 5
    percent: int = 80
    block_bytes: int = 8 * 2**20
    tile_sets: int = 512

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must lie between 1 and 100 percent"
            )


def build_ordered_sets(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return one row per non-null ``doc_id`` with the ``size`` of its shingle set, merging rows with the same ID.

    Shingles unique to a document sort first and cannot match. If they fill its entire prefix, the document cannot
    match any other and its remaining columns are null. Otherwise, those columns are:

    - ``digest``: a hash of the set, identical for identical sets;
    - ``shared``: the non-unique shingles as ascending 64-bit tokens, with the frequency in the high bits;
    - ``prefix`` and ``first_place``: the shared tokens within the prefix, and the index of the first in the full set;
    - ``sketch``: the parity of the token count in each of 256 hash buckets.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = select_texts(docs).where("doc_id IS NOT NULL")
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + _BYTES_PER_ROW)).first()[0] or 0
    )
    num_blocks = max(
        math.ceil(total_bytes / settings.block_bytes),
        spark.sparkContext.defaultParallelism,
    )
    # The top bits of a hash select one of about ``num_blocks`` buckets, and the next 32 bits are its fingerprint. A
    # rare fingerprint collision only moves a shingle later in the sort order, consistently across all blocks.
    shift = 32 - (num_blocks - 1).bit_length()

    def count_block(block: pa.Table) -> pa.Table:
        with lean_worker():
            return _count_block_shingles(block, settings, shift)

    def order_block(block: pa.Table, bucket_frequencies: pa.Table) -> pa.Table:
        with lean_worker():
            return _order_block_shingles(block, bucket_frequencies, settings, shift)

    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks)).cast("int")
    ).groupBy("block")
    frequencies = (
        blocks.applyInArrow(count_block, _COUNT_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, _FREQUENCY_SCHEMA)
    )
    return blocks.cogroup(frequencies.groupBy("block")).applyInArrow(
        order_block, from_arrow_schema(_SET_SCHEMA)
    )


def _count_block_shingles(
    block: pa.Table, settings: JaccardSettings, shift: int
) -> pa.Table:
    keys = np.sort(
        np.concatenate(
            list(_build_shingle_sets(block, settings.shingle_words).values())
        )
        >> shift
    )
    run_offsets = _run_bounds(keys)
    keys = keys[run_offsets[:-1]]
    bucket_offsets = _run_bounds(keys >> 32)
    return pa.table(
        {
            "bucket": (keys[bucket_offsets[:-1]] >> 32).astype(np.int32),
            "block": pa.repeat(block["block"][0], len(bucket_offsets) - 1),
            "prints": to_binary_array(keys.astype(np.uint32), bucket_offsets),
            "docs": to_binary_array(
                np.diff(run_offsets).astype(np.uint32), bucket_offsets
            ),
        }
    )


def _sum_bucket_counts(counts: pa.Table) -> pa.Table:
    (fingerprints, offsets), (doc_counts, _) = (
        to_byte_buffers(counts[name].combine_chunks()) for name in ("prints", "docs")
    )
    ranks = _dense_ranks(fingerprints.view(np.uint32))
    frequencies = np.ceil(
        4 * np.log2(np.bincount(ranks, doc_counts.view(np.uint32)))
    ).astype(np.uint8)
    frequencies_by_block = to_binary_array(frequencies[ranks], offsets // 4)
    return counts.select(["block", "bucket"]).append_column(
        "frequencies", frequencies_by_block
    )


def _order_block_shingles(
    block: pa.Table, bucket_frequencies: pa.Table, settings: JaccardSettings, shift: int
) -> pa.Table:
    shingle_sets = _build_shingle_sets(block, settings.shingle_words)
    ranks = _dense_ranks(np.concatenate(list(shingle_sets.values())) >> shift)
    frequencies = to_byte_buffers(
        bucket_frequencies.sort_by("bucket")["frequencies"].combine_chunks()
    )[0]
    if len(frequencies) != ranks.max(initial=-1) + 1:
        raise RuntimeError(
            "The documents changed between counting and ordering their shingles"
        )
    frequencies_by_doc = np.split(
        frequencies[ranks],
        lengths_to_offsets(list(map(len, shingle_sets.values())))[1:-1],
    )
    rows = map(
        partial(_build_set_row, percent=settings.percent),
        shingle_sets,
        shingle_sets.values(),
        frequencies_by_doc,
    )
    return pa.Table.from_pylist(list(rows), _SET_SCHEMA)


def _build_set_row(
    doc_id: int, hashes: np.ndarray, frequencies: np.ndarray, percent: int
) -> dict:
    size = len(hashes)
    prefix_length = size - -(-percent * size // 100) + 1
    num_singletons = size - np.count_nonzero(frequencies)
    if not size or num_singletons >= prefix_length:
        return {"doc_id": doc_id, "size": size}
    shared_tokens = np.sort(
        frequencies.astype(np.int64) << 55 | (hashes >> 9).view(np.int64)
    )[num_singletons:]
    parities = (
        np.bincount(shared_tokens % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS)
        % 2
    )
    return {
        "doc_id": doc_id,
        "size": size,
        "digest": xxhash.xxh3_128_digest(hashes),
        "shared": shared_tokens.tobytes(),
        "prefix": shared_tokens[: prefix_length - num_singletons],
        "first_place": num_singletons,
        "sketch": np.packbits(parities).view(np.int64),
    }


def _build_shingle_sets(block: pa.Table, n: int) -> dict[int, np.ndarray]:
    """Return the sorted, distinct shingle hashes for each document ID. Hashing runs in slices to limit memory use."""
    shingle_sets = {}
    for batch in slice_batches(block.to_batches(), "text", _HASH_SLICE_BYTES):
        for doc_id, hashes in zip(
            batch["doc_id"].to_pylist(), _hash_shingles(batch["text"], n)
        ):
            hashes = np.sort(
                np.concatenate([hashes, shingle_sets[doc_id]])
                if doc_id in shingle_sets
                else hashes
            )
            shingle_sets[doc_id] = hashes[_run_start_mask(hashes)]
    return shingle_sets


def _hash_shingles(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Yield the shingle hashes of each text. A non-empty text with fewer than ``n`` words forms a single shingle."""
    words, word_offsets = word_hashes(pc.ascii_lower(texts))
    ngrams, ngram_offsets = ngram_hashes(words, word_offsets, n)
    spans = zip(
        itertools.pairwise(word_offsets.tolist()),
        itertools.pairwise(ngram_offsets.tolist()),
    )
    for (word_start, word_end), (ngram_start, ngram_end) in spans:
        if 0 < word_end - word_start < n:
            yield ngram_hashes(
                words[word_start:word_end],
                np.array([0, word_end - word_start]),
                word_end - word_start,
            )[0]
        else:
            yield ngrams[ngram_start:ngram_end]


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start


def _run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(_run_start_mask(sorted_values)), len(sorted_values))


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value."""
    sort_indices = values.argsort()
    ranks = np.empty(len(values), np.intp)
    ranks[sort_indices] = _run_start_mask(values[sort_indices]).cumsum() - 1
    return ranks
