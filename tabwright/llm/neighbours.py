"""Approximate nearest neighbour search by Euclidean distance, with empirically calibrated recall.

Each vector is assigned to a leaf of a k-means tree. A query visits leaves in best-bin-first order and is compared
exactly with their vectors. The number of leaves to visit is calibrated against a brute-force search on a query sample.

Leaves are concatenated and partitioned into equal-sized cells, so small leaves share a cell and a large leaf spans
several. Each task holds one cell in memory at a time and streams the queries routed to it.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabwright.functions.columns import lookup
from tabwright.llm.batches import Batches, lengths_to_offsets, map_batches, to_batches
from tabwright.llm.kmeans_tree import KMeansTree
from tabwright.runtime.broadcasts import broadcast_checked
from tabwright.runtime.partials import as_matrix
from tabwright.runtime.scratch import ScratchFolder

logger = logging.getLogger(__name__)

_QUERIES_PER_BLOCK = 256
_PAIRS_PER_BLOCK = 2**14
_PROBE_GROWTH_FACTOR = 1.2

# Upper bound on the rounding error of distances computed by matrix product, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-12

_PROBE_SCHEMA = pa.schema(
    {
        "cell": pa.int64(),
        "id": pa.int64(),
        "vector": pa.list_(pa.float64()),
        "leaves": pa.list_(pa.int32()),
    }
)
_MATCH_SCHEMA = "probe bigint, vec_id bigint, leaf int, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Index settings. The tree is fitted on up to ``sample_rows`` hash-sampled vectors, then all vectors are indexed.

    Each leaf holds up to ``leaf_rows`` sample vectors. The number of leaves visited is increased until a sample of
    ``calibration_queries`` queries (or all of them, if there are fewer) reaches the target ``recall``.
    """

    sample_rows: int = 32_768
    branching: int = 16
    leaf_rows: int = 64
    cell_rows: int = 2048
    recall: float = 0.96
    calibration_queries: int = 256
    seed: int = 42


class Calibration(NamedTuple):
    """The number of leaves to visit per query, and the recall it achieved on the calibration queries."""

    visits: int
    recall: float


class VectorIndex:
    """A nearest neighbour index over the ``vec_id`` and ``embedding`` columns.

    Indexed rows and queries are ignored if the id is null, or if the vector is null, is all zeros, has a null or
    non-finite component, or does not have the most common dimension. Duplicate rows count once.
    """

    def __init__(
        self, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ):
        self.spark = embeddings.sparkSession
        self.settings = settings
        valid_vectors = _filter_valid_vectors(embeddings)
        most_common = (
            valid_vectors.groupBy(F.size("vector").alias("width"))
            .count()
            .orderBy(F.desc("count"), "width")
            .first()
        )
        width, row_count = most_common or (1, 0)
        self.width = width
        valid_vectors = valid_vectors.where(F.size("vector") == width)
        _, sample = self._sample(valid_vectors, row_count, settings.sample_rows)
        self.tree = KMeansTree(
            sample, settings.branching, settings.leaf_rows, settings.seed
        )
        self._shared_tree = tree = broadcast_checked(
            self.spark, self.tree, self.tree.nbytes
        )

        def assign_leaves(batches: Batches) -> Batches:
            for batch in batches:
                yield batch.append_column(
                    "leaf",
                    pa.array(tree.value.leaf_of(as_matrix(batch["vector"], width))),
                )

        assigned = map_batches(
            valid_vectors, assign_leaves, "id bigint, vector array<double>, leaf int"
        )
        self.rows = ScratchFolder(self.spark, "vector-index").store(assigned)
        self.leaf_sizes = np.zeros(self.tree.leaves, np.int64)
        for leaf, size in (
            self.rows.groupBy("leaf").agg(F.count_distinct("id")).collect()
        ):
            self.leaf_sizes[leaf] = size

    def search(
        self, queries: DataFrame, k: int = 10, visits: int | None = None
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query, excluding rows with its own ``vec_id``.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the distance as ``score``; ties are broken by smallest
        id. A query continues beyond ``visits`` leaves until it has scanned ``k`` other rows or the whole index.
        Duplicate query vectors are searched only once.
        """
        visits = visits or self.calibrate(queries, k).visits
        scratch = ScratchFolder(self.spark, "vector-search")
        valid_queries = self._queries(queries).distinct()
        probes = scratch.store(
            valid_queries.select("vector")
            .distinct()
            .withColumn("probe", F.monotonically_increasing_id())
        )
        matches = _top_k_per_key(
            self._scan_cells(self._route(probes, visits, k + 1), k + 1), "probe", k + 1
        )
        matches_by_probe = matches.groupBy("probe").agg(
            F.collect_list(F.struct("vec_id", "score")).alias("found")
        )
        query_matches = valid_queries.join(
            scratch.store(probes.join(matches_by_probe, "probe")), "vector"
        )
        neighbours = query_matches.selectExpr("id AS query_id", "inline(found)").where(
            "vec_id != query_id"
        )
        return _top_k_per_key(neighbours, "query_id", k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def calibrate(self, queries: DataFrame, k: int = 10) -> Calibration:
        """Increase the number of leaves visited until a sample of the queries reaches the target recall at ``k``."""
        valid_queries = self._queries(queries)
        ids, sample = self._sample(
            valid_queries, valid_queries.count(), self.settings.calibration_queries
        )
        ground_truth = self._brute_force(sample, k + 1)
        required_visits = []
        for probe, rows in itertools.groupby(
            sorted(ground_truth, key=itemgetter("probe", "rank")), itemgetter("probe")
        ):
            leaf_ranks = {
                leaf: rank
                for rank, leaf in enumerate(self.tree.best_bin_first(sample[probe]), 1)
            }
            required_visits += [
                leaf_ranks[row.leaf] for row in rows if row.vec_id != ids[probe]
            ][:k]
        required_visits = np.array(required_visits or [1])
        visits = 1
        while (recall := float(np.mean(required_visits <= visits))) < min(
            self.settings.recall, 1
        ):
            visits = min(math.ceil(visits * _PROBE_GROWTH_FACTOR), self.tree.leaves)
        logger.info(
            "Visiting %d of %d leaves gives a recall of %.3f",
            visits,
            self.tree.leaves,
            recall,
        )
        return Calibration(visits, recall)

    def _queries(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).where(F.size("vector") == self.width)

    def _sample(
        self, vectors: DataFrame, row_count: int, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample at most ``limit`` of the ``row_count`` rows by id hash, and return their ids and vectors."""
        hashed = vectors.withColumn(
            "draw",
            F.pmod(
                F.xxhash64("id", F.lit(self.settings.seed)), F.lit(max(row_count, 1))
            ),
        )
        sample = (
            hashed.where(F.col("draw") < limit)
            .orderBy("draw", "id")
            .limit(limit)
            .toArrow()
        )
        return sample["id"].to_numpy(), as_matrix(
            sample["vector"].combine_chunks(), self.width
        )

    def _brute_force(self, queries: np.ndarray, k: int) -> list:
        """Return the exact ``k`` nearest neighbours of a small query set, using one blockwise scan of the index."""
        broadcast_queries = broadcast_checked(self.spark, queries, queries.nbytes)
        width = self.width
        cell_size = self.settings.cell_rows

        def search_batches(batches: Batches) -> Batches:
            probe_ids = np.arange(len(broadcast_queries.value))
            for batch in batches:
                for offset in range(0, batch.num_rows, cell_size):
                    cell = _Cell([batch.slice(offset, cell_size)], width, k)
                    yield cell.nearest(
                        probe_ids, broadcast_queries.value, [(probe_ids, slice(None))]
                    )

        return _top_k_per_key(
            map_batches(self.rows, search_batches, _MATCH_SCHEMA), "probe", k
        ).collect()

    def _route(self, probes: DataFrame, visits: int, min_rows: int) -> DataFrame:
        """Return one row per query and cell, for every cell that overlaps the ``leaves`` the query visits."""
        tree = self._shared_tree
        width = self.width
        leaf_sizes = self.leaf_sizes.tolist()
        cell_size = self.settings.cell_rows
        bounds = itertools.pairwise(lengths_to_offsets(leaf_sizes).tolist())
        cells_by_leaf = [
            range(start // cell_size, -(-stop // cell_size)) if stop > start else ()
            for start, stop in bounds
        ]

        def route_query(probe_id: int, vector: np.ndarray) -> Iterator[dict]:
            leaves_by_cell, row_count = {}, 0
            for rank, leaf in enumerate(tree.value.best_bin_first(vector), 1):
                row_count += leaf_sizes[leaf]
                for cell in cells_by_leaf[leaf]:
                    leaves_by_cell.setdefault(cell, []).append(leaf)
                if rank >= visits and row_count >= min_rows:
                    break
            return (
                {"cell": cell, "id": probe_id, "vector": vector, "leaves": leaves}
                for cell, leaves in leaves_by_cell.items()
            )

        def route_batches(batches: Batches) -> Batches:
            for batch in batches:
                routes = map(
                    route_query,
                    batch["probe"].to_pylist(),
                    as_matrix(batch["vector"], width),
                )
                yield from to_batches(
                    itertools.chain.from_iterable(routes),
                    _PROBE_SCHEMA,
                    lambda row: row["vector"].nbytes,
                )

        return map_batches(probes, route_batches, from_arrow_schema(_PROBE_SCHEMA))

    def _scan_cells(self, routed_queries: DataFrame, k: int) -> DataFrame:
        """Return each query's ``k`` nearest neighbours within every cell it is routed to."""
        leaf_offset, leaf_size = (
            lookup(values.tolist(), "leaf", "bigint")
            for values in (lengths_to_offsets(self.leaf_sizes), self.leaf_sizes)
        )
        position = leaf_offset + F.pmod(F.xxhash64("id"), leaf_size)
        indexed_rows = self.rows.withColumn(
            "cell", F.floor(position / self.settings.cell_rows)
        )
        # Sort each cell's indexed rows before the queries routed to it.
        sort_key = F.expr("2 * cell + int(leaf IS NULL)")
        combined = indexed_rows.unionByName(
            routed_queries, allowMissingColumns=True
        ).withColumn("run", sort_key)
        width = self.width

        def scan_partition(batches: Batches) -> Batches:
            loaded_run, cell = None, None
            for run, run_batches in _group_by_run(batches):
                if run % 2 == 0:
                    loaded_run, cell = run, _Cell(run_batches, width, k)
                elif loaded_run == run - 1:
                    for batch in run_batches:
                        offsets = range(0, batch.num_rows, _QUERIES_PER_BLOCK)
                        yield from (
                            cell.visit(batch.slice(offset, _QUERIES_PER_BLOCK))
                            for offset in offsets
                        )

        return map_batches(
            combined.repartition("cell").sortWithinPartitions("run"),
            scan_partition,
            _MATCH_SCHEMA,
        )


class _Cell:
    """A block of indexed rows, sorted by leaf.

    For duplicate vectors only the ``k`` smallest ids are kept, since the rest can never rank in the top ``k``.
    """

    def __init__(self, batches: Iterable[pa.RecordBatch], width: int, k: int):
        rows = pa.concat_batches(
            [batch.select(["id", "vector", "leaf"]) for batch in batches]
        )
        rows = rows.sort_by([("leaf", "ascending"), ("id", "ascending")])
        ids = rows["id"].to_numpy()
        vectors = as_matrix(rows["vector"], width)
        rows_by_vector = {}
        for i, (row_id, vector) in enumerate(zip(ids.tolist(), vectors)):
            rows_by_vector.setdefault(vector.tobytes(), {}).setdefault(row_id, i)
        indices = sorted(
            i
            for duplicates in rows_by_vector.values()
            for i in itertools.islice(duplicates.values(), k)
        )
        self.ids = ids[indices]
        self.vectors = vectors[indices]
        self.leaves = rows["leaf"].to_numpy()[indices]
        self.k = k
        self.squares = np.square(self.vectors).sum(axis=1)

    def visit(self, probes: pa.RecordBatch) -> pa.RecordBatch:
        """Find each routed query's nearest neighbours among the leaves it visits in this cell."""
        leaves = probes["leaves"].flatten().to_numpy()
        query_idx = np.repeat(
            np.arange(probes.num_rows), probes["leaves"].value_lengths().to_numpy()
        )
        blocks = [
            (
                query_idx[leaves == leaf],
                slice(*self.leaves.searchsorted([leaf, leaf + 1])),
            )
            for leaf in np.unique(leaves)
        ]
        return self.nearest(
            probes["id"].to_numpy(),
            as_matrix(probes["vector"], self.vectors.shape[1]),
            blocks,
        )

    def nearest(
        self, probe_ids: np.ndarray, queries: np.ndarray, blocks: Iterable[tuple]
    ) -> pa.RecordBatch:
        """Select candidates by matrix products over ``blocks`` of queries and rows, then rerank by exact distance."""
        approx_scores = np.full((len(queries), len(self.ids)), np.inf)
        for block_idx, row_idx in blocks:
            approx_scores[block_idx, row_idx] = (
                self.squares[row_idx] - 2 * queries[block_idx] @ self.vectors[row_idx].T
            )
        kth = min(self.k, len(self.ids)) - 1
        tolerance = _ROUNDING_TOLERANCE * (
            np.square(queries).sum(axis=1) + self.squares.max()
        )
        thresholds = np.minimum(
            np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance,
            np.finfo(float).max,
        )
        query_idx, row_idx = np.nonzero(approx_scores <= thresholds[:, None])
        scores = np.empty(len(row_idx))
        for offset in range(0, len(row_idx), _PAIRS_PER_BLOCK):
            chunk = slice(offset, offset + _PAIRS_PER_BLOCK)
            scores[chunk] = np.sqrt(
                np.square(queries[query_idx[chunk]] - self.vectors[row_idx[chunk]]).sum(
                    axis=1
                )
            )
        top_k = np.lexsort((self.ids[row_idx], scores, query_idx))[
            np.arange(len(row_idx)) - query_idx.searchsorted(query_idx) < self.k
        ]
        candidates = {
            "probe": probe_ids[query_idx],
            "vec_id": self.ids[row_idx],
            "leaf": self.leaves[row_idx],
            "score": scores,
        }
        return pa.record_batch(candidates).take(top_k)


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    return vectors.where(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _top_k_per_key(matches: DataFrame, key: str, k: int) -> DataFrame:
    """Keep the ``k`` closest matches per ``key``. Spark applies the limit within each task before the window shuffle."""
    rank = F.expr(f"row_number() OVER (PARTITION BY {key} ORDER BY score, vec_id)")
    return matches.withColumn("rank", rank).where(F.col("rank") <= k)


def _group_by_run(batches: Batches) -> Iterator[tuple[int, Batches]]:
    """Lazily group a stream of batches sorted by ``run``, without materializing any group."""

    def split_batches() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            runs, offsets, lengths = np.unique(
                batch["run"].to_numpy(), return_index=True, return_counts=True
            )
            yield from zip(runs.tolist(), map(batch.slice, offsets, lengths))

    return (
        (run, map(itemgetter(1), group))
        for run, group in itertools.groupby(split_batches(), itemgetter(0))
    )
