"""Exact Jaccard self-join on word shingles using prefix filtering, based on PPJoin+ (Xiao et al., 2008).

When shingles are sorted by ascending frequency, two similar sets must share a shingle within their short prefixes.
Sets are joined on those shingles and pruned by length, position and suffix filters, and each remaining candidate pair
is verified once. Shingles are compared by fingerprints of at least 55 bits.

Finding connected components does not require verifying most pairs in a large cluster of near-duplicates. Each set is
first compared with one anchor per prefix shingle, which connects such a cluster in linear time. The full join then
covers only the pairs that are not yet connected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.batches import Batches, to_byte_buffers, map_batches
from tabwright.llm.components import connected_components, with_root
from tabwright.llm.joins import materialize_join_side
from tabwright.llm.shingle_sets import SKETCH_WORDS, JaccardSettings, build_ordered_sets
from tabwright.runtime.scratch import ScratchFolder

_SUFFIX_DEPTH = 2


class JaccardLinks(NamedTuple):
    """Similarity join result. Documents with identical sets form an equivalence class, identified by its smallest id.

    ``members`` holds each ``doc_id`` with its ``n_shingles`` and ``class_id``. ``links`` holds every pair of classes
    (``a`` < ``b``) that meets the threshold, with its ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def jaccard_components(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    The full ``text`` is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
    size produces one shingle; null or blank text produces none and matches nothing. Rows with the same id are merged
    into one document with the union of their shingles. Rows with a null id are dropped, as links cannot refer to them.
    """
    spark = docs.sparkSession
    with ScratchFolder(spark, "jaccard") as scratch:
        join = _PrefixJoin(docs, settings, scratch)
        anchor_scores = scratch.store(join.verify(join.anchor_pairs()))
        roots = connected_components(anchor_scores.dropna(), scratch)
        remaining_scores = join.verify(
            join.crossing_pairs(roots).join(anchor_scores, ["a", "b"], "anti")
        )
        edges = (
            remaining_scores.dropna().select("a", "b").union(roots).union(join.copies)
        )
        members = with_root(
            join.sizes, connected_components(edges, scratch), "doc_id", "component_id"
        )
        return ScratchFolder(spark, "components").store(members)


def jaccard_links(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> JaccardLinks:
    """Return all similar pairs of distinct sets. Edge cases are handled as in ``jaccard_components``.

    A cluster of n near-duplicates can produce n^2 / 2 links, so use ``jaccard_components`` if only clusters are needed.
    """
    spark = docs.sparkSession
    with ScratchFolder(spark, "jaccard") as scratch:
        join = _PrefixJoin(docs, settings, scratch)
        output_folder = ScratchFolder(spark, "links")
        members = with_root(join.sizes, join.copies, "doc_id", "class_id")
        return JaccardLinks(
            output_folder.store(members),
            output_folder.store(join.verify(join.crossing_pairs()).dropna()),
        )


class _PrefixJoin:
    """Deduplicated candidate sets and their inverted index: one ``posting`` per set and viable prefix ``token``."""

    def __init__(
        self, docs: DataFrame, settings: JaccardSettings, scratch: ScratchFolder
    ):
        self.settings, self.scratch = settings, scratch
        sets = scratch.store(build_ordered_sets(docs, settings))
        self.sizes = sets.selectExpr("doc_id", "size AS n_shingles")
        candidates = sets.filter("digest IS NOT NULL")
        self.copies = self._copies(candidates.select("digest", "doc_id"))
        self.sets = scratch.store(
            candidates.drop("digest").join(self.copies, "doc_id", "anti")
        )
        self.postings = scratch.store(self._anchored_postings())

    def anchor_pairs(self) -> DataFrame:
        """Return candidate pairs between each set and the anchors of its prefix tokens."""
        return self._filtered(
            self.postings.toDF("token", "x", "y").filter("x.doc_id != y.doc_id")
        )

    def crossing_pairs(self, roots: DataFrame | None = None) -> DataFrame:
        """Return candidate pairs that share a prefix token but belong to different components.

        Sets in a token's largest component are joined only to sets outside it, never to each other. To mitigate skew,
        the join for a token with many sets is split into tiles that are distributed across the cluster.
        """
        postings = self.postings.selectExpr(
            "token", "posting", "posting.doc_id AS root"
        )
        if roots is not None:
            postings = with_root(postings, roots, "root", "root")
        tile_size = self.settings.tile_sets
        component_sizes = (
            postings.groupBy("token", "root")
            .agg(F.count("*").alias("sets"))
            .groupBy("token")
        )
        grids = component_sizes.agg(
            F.expr("max(struct(sets, root)).root AS major"),
            F.expr(f"int(ceil((sum(sets) - max(sets)) / {tile_size})) AS height"),
            F.expr(f"int(ceil(sum(sets) / {tile_size})) AS width"),
        )
        multi_component_postings = postings.join(
            materialize_join_side(self.scratch, grids.filter("height > 0")), "token"
        )
        salt_expr = "pmod(hash(posting.doc_id), {})"
        replicate_expr = "explode(sequence(0, {} - 1))"
        left = multi_component_postings.filter("root != major").selectExpr(
            "token",
            f"{salt_expr.format('height')} AS i",
            f"{replicate_expr.format('width')} AS j",
            "posting AS x",
            "root AS x_root",
        )
        right = multi_component_postings.selectExpr(
            "token",
            f"{replicate_expr.format('height')} AS i",
            f"{salt_expr.format('width')} AS j",
            "posting AS y",
            "root",
            "major",
        )
        candidates = left.join(right, ["token", "i", "j"]).filter(
            "root = major OR x_root < root"
        )
        return self._filtered(candidates)

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return each pair (``a``, ``b``) with its ``similarity``, which is null if it is below the threshold."""
        for side in "ab":
            sets = self.sets.selectExpr(
                f"doc_id AS {side}", f"size AS {side}_size", f"shared AS {side}_shared"
            )
            pairs = pairs.join(sets, side)
        percent = self.settings.percent

        def verify_batches(batches: Batches) -> Batches:
            for batch in batches:
                sizes = (
                    batch["a_size"].to_numpy() + batch["b_size"].to_numpy()
                ).tolist()
                candidates = zip(
                    _token_arrays(batch["a_shared"]),
                    _token_arrays(batch["b_shared"]),
                    batch["token"],
                    sizes,
                )
                scores = [
                    _verify_candidate(x, y, token.as_py(), total_size, percent)
                    for x, y, token, total_size in candidates
                ]
                yield batch.select(["a", "b"]).append_column(
                    "similarity", pa.array(scores, pa.float64())
                )

        return map_batches(
            pairs, verify_batches, "a bigint, b bigint, similarity double"
        )

    def _copies(self, digests: DataFrame) -> DataFrame:
        """Map the ``doc_id`` of each exact duplicate to the smallest id with the same set."""
        classes = digests.groupBy("digest").agg(
            F.min("doc_id").alias("root"), F.count("*").alias("members")
        )
        duplicates = digests.join(
            materialize_join_side(self.scratch, classes.filter("members > 1")), "digest"
        )
        return materialize_join_side(
            self.scratch, duplicates.filter("doc_id != root").select("doc_id", "root")
        )

    def _anchored_postings(self) -> DataFrame:
        """Return the postings that could match another posting of the same token, each with the token's ``anchor``.

        The anchor is the set with the fewest shingles rarer than the token, which makes it the most representative
        member of a near-duplicate cluster.
        """
        sketch_fields = ", ".join(
            f"sketch[{word}] AS sketch{word}" for word in range(SKETCH_WORDS)
        )
        tokens_expr = "inline(transform(prefix, (token, at) -> struct(token, at, get(prefix, at - 1) AS previous)))"
        posting_expr = f"struct(first_place + at AS place, doc_id, size, size - first_place AS shared, previous, {sketch_fields})"
        postings = self.sets.selectExpr("*", tokens_expr).selectExpr(
            "token", f"{posting_expr} AS posting"
        )
        anchors = postings.groupBy("token").agg(
            F.min("posting").alias("anchor"),
            F.min("posting.size").alias("least_size"),
            F.count("*").alias("sets"),
        )
        anchored = postings.join(
            materialize_join_side(self.scratch, anchors.filter("sets > 1")), "token"
        )
        may_match = self._can_reach(
            "posting.size - posting.place", "posting.size + least_size"
        )
        return anchored.filter(may_match).select("token", "posting", "anchor")

    def _filtered(self, candidates: DataFrame) -> DataFrame:
        """Return the distinct pairs of postings ``x``, ``y`` that could match with ``token`` as first shared token."""
        differing_bits = " - ".join(
            f"bit_count(x.sketch{word} ^ y.sketch{word})"
            for word in range(SKETCH_WORDS)
        )
        may_be_first = F.expr("x.previous IS NULL OR NOT x.previous <=> y.previous")
        length_filter = self._can_reach("least(x.size, y.size)", "x.size + y.size")
        position_filter = self._can_reach(
            "least(x.size - x.place, y.size - y.place)", "x.size + y.size"
        )
        # Each bit that differs between the sketches implies at least one token in the symmetric difference.
        sketch_filter = self._can_reach(
            f"(x.shared + y.shared - {differing_bits}) div 2", "x.size + y.size"
        )
        pairs = candidates.filter(
            may_be_first & length_filter & position_filter & sketch_filter
        )
        pair_keys = [
            F.expr("least(x.doc_id, y.doc_id) AS a"),
            F.expr("greatest(x.doc_id, y.doc_id) AS b"),
        ]
        return pairs.groupBy(*pair_keys).agg(F.min("token").alias("token"))

    def _can_reach(self, overlap: str, total_size: str) -> Column:
        """Check whether two sets of combined size ``total_size`` sharing ``overlap`` shingles meet the threshold."""
        return F.expr(
            f"{100 + self.settings.percent} * ({overlap}) >= {self.settings.percent} * ({total_size})"
        )


def hamming_lower_bound(
    x: np.ndarray, y: np.ndarray, depth: int = _SUFFIX_DEPTH
) -> int:
    """Return the suffix filter's lower bound on the size of the symmetric difference of two sorted token arrays.

    Both arrays are partitioned around the middle token of ``y``. Tokens on opposite sides cannot match, so the bounds
    of the partitions can be summed.
    """
    if not (depth and len(x) and len(y)):
        return abs(len(x) - len(y))
    mid = len(y) // 2
    split = int(x.searchsorted(y[mid]))
    matched = int(split < len(x) and x[split] == y[mid])
    left_bound = hamming_lower_bound(x[:split], y[:mid], depth - 1)
    return (
        left_bound
        + 1
        - matched
        + hamming_lower_bound(x[split + matched :], y[mid + 1 :], depth - 1)
    )


def _verify_candidate(
    x: np.ndarray, y: np.ndarray, token: int, total_size: int, percent: int
) -> float | None:
    min_overlap = -(-percent * total_size // (100 + percent))
    i = int(x.searchsorted(token)) + 1
    j = int(y.searchsorted(token)) + 1
    if (
        min(i, j) + (len(x) - i + len(y) - j - hamming_lower_bound(x[i:], y[j:])) // 2
        < min_overlap
    ):
        return None
    overlap = np.count_nonzero(y.take(y.searchsorted(x), mode="clip") == x)
    return overlap / (total_size - overlap) if overlap >= min_overlap else None


def _token_arrays(column: pa.Array) -> list[np.ndarray]:
    data, offsets = to_byte_buffers(column)
    return np.split(data.view(np.int64), offsets[1:-1] // 8)
