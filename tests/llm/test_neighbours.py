import numpy as np
import pytest
from pytest import approx
from tabwright.llm.kmeans_tree import KMeansTree
from tabwright.llm.neighbours import IndexSettings, VectorIndex
from tests.llm.support import make_df

SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 8,
    [None] + [1.0] * 7,
    [float("nan")] + [1.0] * 7,
    [float("inf")] * 8,
    [1.0, 2.0],
]


def make_clustered_vectors(n_vectors: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    return rng.normal(0, 3, (30, 8))[rng.integers(0, 30, n_vectors)] + rng.normal(
        size=(n_vectors, 8)
    )


def brute_force_neighbours(vectors: np.ndarray, query_ids, k: int = 10) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest_ids = [
            i for i in distances.argsort(kind="stable").tolist() if i != query_id
        ][:k]
        neighbours += [
            (query_id, rank, i, approx(distances[i], abs=1e-12))
            for rank, i in enumerate(nearest_ids, 1)
        ]
    return neighbours


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    vectors = make_clustered_vectors(900)
    tree = KMeansTree(vectors, branching=4, leaf_rows=20, seed=1)
    assert np.bincount(tree.leaf_of(vectors)).max() <= 20
    for vector, assigned_leaf in zip(vectors[:40], tree.leaf_of(vectors)):
        leaves = list(tree.best_bin_first(vector))
        assert leaves[0] == assigned_leaf and sorted(leaves) == list(range(tree.leaves))


def test_calibrated_recall_generalizes_with_few_leaf_visits(spark):
    vectors = make_clustered_vectors(5000)
    embeddings_df = make_df(spark, enumerate(vectors.tolist()), SCHEMA)
    index = VectorIndex(
        embeddings_df,
        IndexSettings(sample_rows=1500, leaf_rows=12, calibration_queries=100),
    )
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    visits, recall = index.calibrate(queries_df)
    assert (
        1 < visits < index.tree.leaves / 5
        and recall >= 0.96
        and index.leaf_sizes.sum() == 5000
    )
    actual = {(row.query_id, row.vec_id) for row in index.search(queries_df).collect()}
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            vectors, range(0, 5000, 10)
        )
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.93 * len(
        expected
    )


def test_full_recall_matches_brute_force_with_duplicate_and_invalid_rows(spark):
    vectors = make_clustered_vectors(900).round()
    vectors[::3] = vectors[0]
    rows = [
        *enumerate(vectors.tolist()),
        *((1000 + 7 * i + 1, vector) for i, vector in enumerate(INVALID_EMBEDDINGS)),
    ]
    embeddings_df = make_df(
        spark, [*rows, *rows[:50], (None, vectors[7].tolist())], SCHEMA
    )
    index = VectorIndex(
        embeddings_df, IndexSettings(leaf_rows=16, cell_rows=40, recall=1.0)
    )
    neighbours_df = index.search(embeddings_df.filter("vec_id % 7 = 0"))
    assert sorted(map(tuple, neighbours_df.collect())) == brute_force_neighbours(
        vectors, range(0, 900, 7)
    )
    assert (
        index.search(embeddings_df.filter("vec_id = 1"), k=60, visits=1).count() == 60
    )
