"""Distributed connected components using hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.joins import broadcast_if_small
from tabwright.runtime.scratch import ScratchFolder


def connected_components(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. Each iteration hooks every node onto its smallest neighbour, flattens the
    resulting trees and passes the edges between different trees to the next iteration. The number of trees at least
    halves every two iterations, so even long chains converge quickly. The result is backed by ``scratch`` and has
    ``broadcast_if_small`` applied.
    """
    roots = edges.selectExpr("a AS node", "b AS root").limit(0)
    while True:
        cross_edges = edges.filter("a != b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        edges, edge_count = scratch.store_counted(cross_edges)
        if not edge_count:
            return roots
        parents = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        roots = _compress_paths(roots.unionByName(parents), scratch)
        edges = with_root(with_root(edges, roots, "a", "a"), roots, "b", "b")


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the root of ``node_col``, defaulting to the node itself."""
    joined = df.join(roots.toDF(node_col, "_root"), node_col, "left")
    return joined.withColumn(output_col, F.coalesce("_root", node_col)).drop("_root")


def _compress_paths(parents: DataFrame, scratch: ScratchFolder) -> DataFrame:
    parents, node_count = scratch.store_counted(parents)
    changed_count = node_count
    while changed_count:
        grandparents = with_root(
            parents.toDF("node", "parent"),
            broadcast_if_small(parents, node_count),
            "parent",
            "root",
        )
        materialized, changed_count = scratch.store_counted(
            grandparents, F.expr("root != parent")
        )
        parents = materialized.select("node", "root")
    return broadcast_if_small(parents, node_count)
