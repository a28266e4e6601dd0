"""Minimum-norm least squares from co-moments aggregated in a single Spark scan.

The co-moments of the features and label are sufficient statistics for the full fit, fits on any feature subset, and
all correlations. They also merge exactly, so many models can share one scan and a stream can update a model
incrementally. Unlike Spark ML's solver, the result is well defined when features are constant or duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import double_array
from tabwright.runtime.partials import as_matrix, aggregate_partitions

# Eigenvalues below this fraction of the largest are treated as rounding error.
_RANK_TOLERANCE = 1e-13


@dataclass(frozen=True, eq=False)
class LinearModel:
    """An intercept and one coefficient per feature, applied to standardized features."""

    means: np.ndarray
    scales: np.ndarray
    coefficients: np.ndarray
    intercept: float

    @property
    def nbytes(self) -> int:
        return 3 * self.coefficients.nbytes

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        # Unlike a BLAS product, a row-wise sum rounds identical rows the same way regardless of batch position.
        terms = np.ascontiguousarray(
            (matrix - self.means) / self.scales * self.coefficients
        )
        return self.intercept + terms.sum(axis=1)


@dataclass(frozen=True, eq=False)
class CoMoments:
    """Count, means, centred cross products and ranges of the features and label. The label is the last column."""

    n: int
    mean: np.ndarray
    cross: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> CoMoments:
        mean = matrix.sum(axis=0) / max(len(matrix), 1)
        centred = matrix - mean
        low = matrix.min(axis=0, initial=np.inf)
        high = matrix.max(axis=0, initial=-np.inf)
        return cls(len(matrix), mean, centred.T @ centred, low, high)

    def merge(self, other: CoMoments) -> CoMoments:
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        cross = (
            self.cross + other.cross + np.outer(delta, delta) * (self.n * other.n / n)
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return CoMoments(n, self.mean + delta * (other.n / n), cross, low, high)

    @property
    def varies(self) -> np.ndarray:
        return self.low < self.high

    def subset(self, feature_indices: Sequence[int]) -> CoMoments:
        """Return the co-moments of the selected features and the label."""
        indices = [*feature_indices, -1]
        return CoMoments(
            self.n,
            self.mean[indices],
            self.cross[np.ix_(indices, indices)],
            self.low[indices],
            self.high[indices],
        )

    def label_correlations(self) -> np.ndarray:
        """Return each feature's Pearson correlation with the label, or NaN if either is constant."""
        norms = np.sqrt(np.where(self.varies, np.diagonal(self.cross), np.nan))
        return np.clip(self.cross[:-1, -1] / (norms[:-1] * norms[-1]), -1.0, 1.0)

    def least_squares(self) -> LinearModel:
        """Regress the label on the standardized features, using the minimum-norm solution if the fit is not unique."""
        if not self.n:
            raise ValueError("Least squares needs at least one row")
        means = np.where(self.varies, self.mean, self.low)
        scales = np.where(self.varies, np.sqrt(np.diagonal(self.cross) / self.n), 1.0)[
            :-1
        ]
        coefficients = np.zeros(len(scales))
        non_constant = np.flatnonzero(self.varies[:-1])
        if len(non_constant) and self.varies[-1]:
            correlations = (
                self.cross[np.ix_(non_constant, non_constant)]
                / np.outer(scales[non_constant], scales[non_constant])
                / self.n
            )
            pseudoinverse = np.linalg.pinv(
                correlations, _RANK_TOLERANCE, hermitian=True
            )
            solution = pseudoinverse @ (
                self.cross[non_constant, -1] / scales[non_constant] / self.n
            )
            # Duplicate features split their weight evenly; average their coefficients to remove rounding differences.
            group_ids = (correlations > 1 - _RANK_TOLERANCE).argmax(axis=1)
            coefficients[non_constant] = (
                np.bincount(group_ids, solution)[group_ids]
                / np.bincount(group_ids)[group_ids]
            )
        return LinearModel(means[:-1], scales, coefficients, float(means[-1]))


class RegressionProblem(NamedTuple):
    """The label column and feature fill value for one regression. Rows with a null label are excluded."""

    label: Column
    fill_value: float


def compute_co_moments(
    df: DataFrame, features: Sequence[str], problems: Sequence[RegressionProblem]
) -> list[CoMoments]:
    """Compute the co-moments for every regression problem in a single scan of ``df``."""
    num_features = len(features)
    fill_values = [problem.fill_value for problem in problems]

    def compute_batch_moments(batch: pa.RecordBatch) -> list[CoMoments]:
        feature_matrix = as_matrix(batch["cells"], num_features)
        labels = as_matrix(batch["labels"], len(fill_values))
        moments = []
        for label, fill_value in zip(labels.T, fill_values):
            has_label = np.isfinite(label)
            matrix = np.column_stack([feature_matrix[has_label], label[has_label]])
            moments.append(
                CoMoments.of(np.where(np.isfinite(matrix), matrix, fill_value))
            )
        return moments

    if not problems:
        return []
    labels = F.array(*(problem.label for problem in problems))
    assembled_df = df.select(
        double_array(features).alias("cells"), labels.alias("labels")
    )
    totals = aggregate_partitions(
        assembled_df,
        compute_batch_moments,
        lambda left, right: list(map(CoMoments.merge, left, right)),
    )
    return totals or [CoMoments.of(np.empty((0, num_features + 1)))] * len(problems)
