"""Tests for byte-level BPE, the word cache, token files and sequence packing."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tabwright.llm.addressable_codes import Segment, encode_segment
from tabwright.llm.batches import slice_batches
from tabwright.llm.byte_bpe import BytePairCodec, RankQueue
from tabwright.llm.packing import SumOfSquaresPacker, pack_pieces
from tabwright.llm.word_cache import WordCache
from tests.llm.support import (
    random_text,
    sha256,
    with_edge_case_rows,
)

ROWS = with_edge_case_rows(
    random_text(random.Random(seed), 10 + 17 * seed) for seed in range(40)
)
EDGE_CASE_CHARS = "ab sS't re1 2.,!<=\n\r\t\x0b\x1c\x00\x85\xa0\xe9\u0301\u0338\u03a3\u0130\u2003\u2014\u3000\u4e2d\U0001f600"


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randint(0, 14)))
        for _ in range(count)
    ]


def test_rank_queue_pops_lowest_bucket_across_all_levels():
    ranks = np.array([300_000, 64, 0, 4096, 63, 64, 4095])
    queue = RankQueue(300_001)
    queue.push(ranks, np.arange(len(ranks)))
    popped = [
        (rank, sorted(positions)) for rank, positions in (queue.pop() for _ in range(6))
    ]
    assert (
        popped
        == [(0, [2]), (63, [4]), (64, [1, 5]), (4095, [6]), (4096, [3]), (300_000, [0])]
        and not queue
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text("ab", min_size=2, max_size=5).map(str.encode), unique=True, max_size=25
    ),
    st.lists(st.text("ab", min_size=1, max_size=30).map(str.encode), max_size=4),
)
def test_merge_matches_naive_bpe_for_any_rank_order(tokens, pieces):
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }

    def naive_merge(piece: bytes) -> list[int]:
        parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
        while pairs := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(itertools.pairwise(parts))
            if a + b in ranks
        ]:
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [ranks[part] for part in parts]

    ids, offsets = BytePairCodec(ranks).merge(pieces)
    assert [
        ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)
    ] == list(map(naive_merge, pieces))


def test_full_cache_evicts_words_and_still_encodes_correctly():
    miss_counts = Counter()

    def encode_words(words):
        miss_counts.update(words)
        return pa.array([word.encode() for word in words], pa.binary())

    cache = WordCache(encode_words, capacity=200)
    rng = random.Random(3)
    for texts in (
        [f"first {random_text(rng, 30)}", "", random_text(rng, 5)] for _ in range(20)
    ):
        assert cache.encode(pa.array(texts)).to_pylist() == [
            text.encode() for text in texts
        ]
    assert miss_counts["first"] == 1 and max(miss_counts.values()) > 1


def test_slice_batches_limits_size_and_preserves_all_rows():
    batch = pa.record_batch(
        {"text": ["", "a" * 25, "b", "", "c" * 9, "d" * 9, "e", ""]}
    )
    slices = [
        rows["text"].to_pylist()
        for rows in slice_batches([batch, batch.slice(0, 0)], "text", 10)
    ]
    assert sum(slices, []) == batch["text"].to_pylist() and all(
        len("".join(rows[:-1])) < 10 for rows in slices
    )


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 3000), st.integers(1, 32), st.integers(0, 9))
def test_segment_supports_random_access_with_small_reads(count, bits, seed):
    rng, read_sizes = np.random.default_rng(seed), []
    ids = (rng.integers(0, 2**bits, count) >> rng.integers(0, bits, count)).astype(
        np.uint32
    )
    encoded = encode_segment(ids)

    def read(size: int, offset: int) -> bytes:
        read_sizes.append(size)
        return encoded[offset : offset + size]

    segment = Segment(read)
    assert segment.all_ids().tolist() == ids.tolist()
    for position in [
        *range(0, count, 37),
        *range(511, count, 512),
        *range(512, count, 512),
    ]:
        read_sizes.clear()
        assert segment[position] == ids[position] and max(read_sizes) <= 72
    with pytest.raises(IndexError):
        segment[count]


def test_mostly_small_ids_encode_to_under_two_bytes_each():
    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 100_000), 50_000)
    assert len(encode_segment(ids)) < 1.1 * len(ids)


def test_packer_minimizes_sum_of_squares_at_each_placement():
    rng = random.Random(4)
    packer = SumOfSquaresPacker(20)
    used = Counter()

    def placement_cost(sequence_id: int, length: int) -> int:
        gap_counts = Counter(
            20 - total
            for total in (used + Counter({sequence_id: length})).values()
            if total < 20
        )
        return sum(count**2 for count in gap_counts.values())

    for length in rng.choices(range(1, 21), k=400):
        costs = [
            placement_cost(i, length)
            for i in range(len(used) + 1)
            if used[i] + length <= 20
        ]
        sequence_id, offset = packer.place(length)
        assert offset == used[sequence_id] <= 20 - length and placement_cost(
            sequence_id, length
        ) == min(costs)
        used[sequence_id] += length
    with pytest.raises(ValueError, match="1 to 20"):
        packer.place(21)


def test_packing_is_near_optimal_and_independent_of_input_order(spark):
    lengths = (
        np.random.default_rng(5)
        .lognormal(6.3, 0.9, 4000)
        .astype(int)
        .clip(1, 4096)
        .tolist()
    )
    pieces_df = spark.createDataFrame(
        pa.table({"name": range(4000), "length": lengths, "offset": ["stale"] * 4000})
    )
    packed = sorted(pack_pieces(pieces_df).collect())
    assert len({row.sequence_id for row in packed}) <= 1.005 * sum(lengths) / 4096
    assert (
        sorted(pack_pieces(pieces_df.orderBy("length").repartition(5)).collect())
        == packed
    )
