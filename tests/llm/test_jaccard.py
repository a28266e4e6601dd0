import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from tabwright.llm import jaccard_join, joins
from tabwright.llm.components import connected_components
from tabwright.llm.jaccard_join import (
    jaccard_components,
    jaccard_links,
    hamming_lower_bound,
)
from tabwright.llm.shingle_sets import JaccardSettings, build_ordered_sets
from tabwright.llm.words import word_hashes
from tabwright.runtime.scratch import ScratchFolder
from tabwright.runtime.small_tables import create_local_df
from tests.llm.support import (
    brute_force_jaccard_pairs,
    make_documents_df,
    brute_force_components,
    physical_plan,
    random_text,
    shingle_sets,
    with_edge_case_rows,
    split_words,
)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randint(0, 2)] = rng.choices(
            ["x", "y", f"z{rng.random()}"], k=rng.randint(0, 1)
        )
    return " ".join(words)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build near-duplicate clusters that straddle each threshold, a chain of cumulative edits and tiny shingle sets."""
    rng, texts = random.Random(1), []
    for n_words in (12, 40, 90, 200):
        base = random_text(rng, n_words)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + n_words // 30))
            for _ in range(40)
        ] + [base.upper()]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(80)]
    return with_edge_case_rows(
        [*texts, "\u00c9t\u00e9 a b", "\u00e9t\u00e9 a b", "two  words", None, ""]
    )


@given(
    st.lists(
        st.text("ab \n\x00\u00a0\u00e9", max_size=12)
        | st.text("ab", min_size=7, max_size=40),
        max_size=9,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = word_hashes(pa.array(texts, pa.string()))
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.tolist())))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


@given(st.sets(st.integers(0, 30)), st.sets(st.integers(0, 30)))
def test_hamming_lower_bound_never_exceeds_true_distance(x, y):
    bounds = [
        hamming_lower_bound(np.array(sorted(x)), np.array(sorted(y)), depth)
        for depth in range(7)
    ]
    assert bounds == sorted(bounds) and bounds[-1] == len(x ^ y)


@pytest.mark.parametrize(
    ("words", "percent", "broadcast_rows"),
    [(3, 90, 10_000), (5, 80, -1), (1, 55, 10_000)],
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, words, percent, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = make_near_duplicate_corpus()
    settings = JaccardSettings(words, percent, block_bytes=9000, tile_sets=7)
    sets = shingle_sets(rows, words)
    links = brute_force_jaccard_pairs(sets, percent)
    expected = [
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in brute_force_components(sets, links).items()
    ]
    assert sorted(
        map(
            tuple,
            jaccard_components(make_documents_df(spark, rows), settings).collect(),
        )
    ) == sorted(expected)

    result = jaccard_links(make_documents_df(spark, rows), settings)
    classes = brute_force_components(
        sets, (pair for pair, similarity in links.items() if similarity == 1)
    )
    assert {row.doc_id: row.class_id for row in result.members.collect()} == classes
    expected_links = [
        (a, b, approx(value))
        for (a, b), value in links.items()
        if classes[a] == a and classes[b] == b
    ]
    assert sorted(map(tuple, result.links.collect())) == expected_links


def test_large_near_duplicate_cluster_needs_few_verifications(spark, monkeypatch):
    words = random_text(random.Random(2), 300).split()
    verified_pairs = []
    verify = jaccard_join._PrefixJoin.verify

    def verify_spy(join, pairs_df):
        verified_pairs.extend(map(tuple, pairs_df.select("a", "b").collect()))
        return verify(join, pairs_df)

    monkeypatch.setattr(jaccard_join._PrefixJoin, "verify", verify_spy)
    texts = [
        " ".join([*words[: i % 300], f"edit{i}", *words[i % 300 + 1 :]])
        for i in range(1000)
    ]
    components_df = jaccard_components(
        make_documents_df(spark, enumerate(texts + [" ".join(words)] * 500))
    )
    assert components_df.groupBy("component_id").count().collect() == [(0, 1500)]
    assert len(verified_pairs) == len(set(verified_pairs)) < 3000


def test_build_ordered_sets_reuses_shuffle_exchange(spark, small_dir):
    sets_df = build_ordered_sets(
        spark.read.parquet(f"{small_dir}/documents.parquet"), JaccardSettings()
    )
    assert len(sets_df.collect()) == 200 and "ReusedExchange" in physical_plan(sets_df)


def test_connected_components_merges_long_chains_in_any_order(spark):
    nodes = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(nodes, nodes[1:]),
        *((node, node + 1) for node in range(100, 200)),
        (300, 300),
        (100, 101),
    ]
    with ScratchFolder(spark, "test") as scratch:
        roots = connected_components(
            create_local_df(spark, edges, "a bigint, b bigint"), scratch
        ).collect()
    assert sorted(map(tuple, roots)) == [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in range(101, 201)
    ]
