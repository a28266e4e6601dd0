"""Regression trees stored as flat arrays, with vectorized batch prediction."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# A tree is an array of nodes with the root at index 0. A row goes left if its value of ``feature`` is at most
# ``threshold``; a leaf has feature -1. ``weight`` counts the training rows that reached the node, and ``gain`` is
# the split's reduction in squared error. A loaded tree has no weights, and NaN for gains that were not saved.
NODE_DTYPE = np.dtype(
    [
        ("feature", np.int32),
        ("threshold", np.float64),
        ("left", np.int32),
        ("right", np.int32),
        ("value", np.float64),
        ("weight", np.float64),
        ("gain", np.float64),
    ]
)
LEAF = -1

# With this many rows per node in a level, comparing whole uint8 columns is cheaper than gathering a value per row.
_ROWS_PER_COLUMN_TEST = 1024


def allocate_leaves(count: int) -> np.ndarray:
    leaves = np.zeros(count, NODE_DTYPE)
    leaves["feature"] = leaves["left"] = leaves["right"] = LEAF
    return leaves


def tree_depth(tree: np.ndarray) -> int:
    """Return the number of splits on the longest path. Raises ValueError if the nodes do not form a tree."""
    level = np.zeros(1, np.intp)
    for depth in range(len(tree)):
        splits = tree[level][tree["feature"][level] != LEAF]
        if not len(splits):
            return depth
        level = np.unique([splits["left"], splits["right"]])
        if level[0] < 0 or level[-1] >= len(tree):
            break
    raise ValueError("A path of the tree does not end in a leaf")


class Router:
    """Vectorized traversal of one tree. Leaves point to themselves, so all rows can take the same number of steps."""

    def __init__(self, tree: np.ndarray):
        is_leaf = tree["feature"] == LEAF
        node_indices = np.arange(len(tree))
        self.depth = tree_depth(tree)
        self.features = np.where(is_leaf, 0, tree["feature"]).astype(np.intp)
        self.thresholds = np.ascontiguousarray(tree["threshold"])
        self.values = np.ascontiguousarray(tree["value"])
        self.children = np.where(
            is_leaf, node_indices, [tree["left"], tree["right"]]
        ).T.ravel()

    def step(self, nodes: np.ndarray, feature_values: np.ndarray) -> np.ndarray:
        """Return each row's next node, given its value for the current node's split feature."""
        return self.children.take(
            2 * nodes + (feature_values > self.thresholds.take(nodes))
        )

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        """Return each row's leaf index, given a contiguous feature-by-row matrix."""
        row_indices = np.arange(columns.shape[1])
        (nodes, depth), feature_offsets = self._upper_nodes(
            columns
        ), self.features * len(row_indices)
        for _ in range(depth, self.depth):
            nodes = self.step(
                nodes, columns.take(feature_offsets.take(nodes) + row_indices)
            )
        return nodes

    def slots(self, columns: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the position of each row's leaf in ``nodes``, or -1 if it is absent."""
        node_to_slot = np.full(len(self.values), -1)
        node_to_slot[nodes] = np.arange(len(nodes))
        return node_to_slot.take(self.leaves(columns))

    def predict(self, columns: np.ndarray) -> np.ndarray:
        return self.values.take(self.leaves(columns))

    def _upper_nodes(self, columns: np.ndarray) -> tuple[np.ndarray, int]:
        """Traverse the top levels column-wise where that is faster. Return each row's node and the depth reached."""
        n_rows = columns.shape[1]
        depth = min(
            self.depth,
            (n_rows // _ROWS_PER_COLUMN_TEST).bit_length(),
            np.iinfo(np.uint8).bits,
        )
        if not depth or columns.dtype != np.uint8:
            return np.zeros(n_rows, np.intp), 0
        level = np.zeros(1, np.intp)
        slots = np.zeros(n_rows, np.uint8)
        for _ in range(depth):
            thresholds = np.floor(self.thresholds[level].clip(-1, 255))
            goes_right = np.zeros(n_rows, bool)
            for slot, (feature, threshold) in enumerate(
                zip(self.features[level].tolist(), thresholds.tolist())
            ):
                goes_right |= (slots == slot) & (columns[feature] > int(threshold))
            level = self.children.reshape(-1, 2)[level].ravel()
            slots = slots + slots + goes_right.view(np.uint8)
        return level.take(slots), depth


class TreeEnsemble:
    """A forest (mean of the tree outputs) or boosted trees (sum of the tree outputs plus an intercept)."""

    def __init__(
        self, trees: Sequence[np.ndarray], *, averaged: bool, intercept: float = 0.0
    ):
        self.trees = list(trees)
        self.averaged = averaged
        self.intercept = 0.0 if averaged else intercept
        self.routers = [Router(tree) for tree in trees]

    @property
    def nbytes(self) -> int:
        return 2 * sum(tree.nbytes for tree in self.trees)

    @property
    def divisor(self) -> int:
        return len(self.trees) if self.averaged else 1

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(matrix.T)
        total = sum(
            (router.predict(columns) for router in self.routers), np.zeros(len(matrix))
        )
        return self.intercept + total / self.divisor

    def on_ranks(self, n_features: int) -> tuple[TreeEnsemble, list[np.ndarray]]:
        """Return an equivalent ensemble for rank-encoded inputs, along with each feature's thresholds.

        A value's rank is the number of that feature's thresholds below it.
        """
        nodes = np.concatenate([allocate_leaves(0), *self.trees])
        features, thresholds = nodes["feature"].copy(), []
        for feature in range(n_features):
            split_nodes = np.flatnonzero(features == feature)
            distinct, nodes["threshold"][split_nodes] = np.unique(
                nodes["threshold"][split_nodes], return_inverse=True
            )
            thresholds.append(distinct)
        trees = np.split(
            nodes, np.cumsum([len(tree) for tree in self.trees], dtype=np.intp)
        )[:-1]
        return (
            TreeEnsemble(trees, averaged=self.averaged, intercept=self.intercept),
            thresholds,
        )
