"""Compute exact column quantiles without sorting or shuffling the values.

Each pass assigns every value to a cell of a monotonic grid and aggregates each cell's count, minimum and maximum.
Cumulative counts identify the cell containing the target rank. If its minimum and maximum do not determine the
quantile, the next pass subdivides only that cell into thousands of slices. Duplicate values share a cell, so skew adds
no cost. Only the grid is shuffled and collected, and its size depends on the constants below, not on the row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import lookup

QUARTILES = (0.25, 0.75)

# The initial grid rounds values to a few leading bits, giving about this many cells per power of two across all series.
CELLS_PER_OCTAVE = 2048
MIN_LEADING_BITS = 5
BINNING_BITS = 8

# Refinement passes subdivide each unresolved interval, with at most MAX_CELLS slices across all intervals.
MAX_SLICES = 16_384
MAX_CELLS = 2**21


@dataclass(frozen=True)
class _Grid:
    """The non-empty cells of one series, in ascending order."""

    low: np.ndarray
    high: np.ndarray
    running_count: np.ndarray

    def bracket(
        self, min_probability: float, max_probability: float
    ) -> tuple[float, float]:
        """Return bounds on all quantiles from ``min_probability`` to ``max_probability``."""
        ranks = np.clip([min_probability, max_probability], 0, 1) * (
            self.running_count[-1] - 1
        )
        lower_cell, upper_cell = self._cell_of(
            [math.floor(ranks[0]), math.ceil(ranks[1])]
        )
        return self.low[lower_cell], self.high[upper_cell]

    def locate(self, probability: float, rank_error: float) -> tuple[float, float]:
        """Return lower and upper bounds on one quantile. The bounds are equal once it is resolved."""
        rank = probability * (self.running_count[-1] - 1)
        tolerance = rank_error * self.running_count[-1]
        lower = self._value_at(math.floor(rank), tolerance)
        upper = self._value_at(math.ceil(rank), tolerance)
        if lower is None or upper is None:
            return self.bracket(probability, probability)
        value = lower + (upper - lower) * (rank - math.floor(rank))
        return value, value

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.running_count, prepend=0)

    def coarse_cells(self, bins: int) -> np.ndarray:
        """Return the indices of cells that need refinement.

        A cell qualifies if it has multiple distinct values and either exceeds the average bin count or the grid
        has fewer cells than bins.
        """
        needs_split = (self.counts * bins > self.running_count[-1]) | (
            len(self.low) < bins
        )
        return np.flatnonzero(needs_split & (self.low < self.high))

    def refined_by(self, other: _Grid) -> _Grid:
        """Merge two grids over the same values, keeping the cell boundaries of both."""
        ends = np.concatenate([self.running_count, other.running_count])
        starts = ends - np.concatenate([self.counts, other.counts])
        low_idx, high_idx = (
            np.unique(ranks, return_index=True)[1] for ranks in (starts, ends)
        )
        return _Grid(
            np.append(self.low, other.low)[low_idx],
            np.append(self.high, other.high)[high_idx],
            ends[high_idx],
        )

    def edges(self, bins: int) -> np.ndarray:
        """Return edges that isolate each high-frequency value and split the rest into equal-frequency bins."""
        splits = np.arange(len(self.low) - 1)
        if len(self.low) > bins:
            is_frequent = self.counts * bins > 2 * self.running_count[-1]
            forced_splits = np.flatnonzero(is_frequent[:-1] | is_frequent[1:])
            cum_counts = np.where(is_frequent, 0, self.counts).cumsum()
            quantile_splits = cum_counts.searchsorted(
                np.linspace(0, cum_counts[-1], bins - len(forced_splits) + 1)[1:-1]
            )
            splits = np.union1d(forced_splits, np.minimum(quantile_splits, splits[-1]))
        lower = self.high[splits]
        upper = self.low[splits + 1]
        return np.clip(lower / 2 + upper / 2, lower, np.nextafter(upper, -np.inf))

    def _cell_of(self, rank):
        return np.searchsorted(self.running_count, rank, side="right")

    def _value_at(self, rank: int, tolerance: float) -> float | None:
        """Return the cell's minimum or maximum if it is within ``tolerance`` positions of ``rank``, otherwise None."""
        cell = self._cell_of(rank)
        first_rank = self.running_count[cell - 1] if cell else 0
        last_rank = self.running_count[cell] - 1
        if last_rank - rank <= tolerance or self.low[cell] == self.high[cell]:
            return self.high[cell]
        return self.low[cell] if rank - first_rank <= tolerance else None


def exact_quantiles(
    df: DataFrame,
    series_count: int,
    probabilities: Sequence[float],
    hints: np.ndarray | None = None,
) -> np.ndarray:
    """Return a quantile matrix of shape (series, probabilities), with NaN for empty series.

    ``df`` has the output schema of ``unpivot_finite_values`` and is read once per pass, so it must be deterministic.
    Quantile p is linearly interpolated at rank p * (n - 1). Accurate ``hints`` from ``quantile_brackets`` save a
    pass; inaccurate ones do not affect the result.
    """
    return quantiles_with_counts(df, series_count, probabilities, hints)[1]


def quantiles_with_counts(
    df: DataFrame,
    series_count: int,
    probabilities: Sequence[float],
    hints: np.ndarray | None = None,
    rank_error: float = 0.0,
) -> tuple[list[int], np.ndarray]:
    """Return each series' non-null count, a by-product of the first pass, and its ``exact_quantiles``.

    If ``rank_error`` is set, refinement stops once a value within ``rank_error`` * n of the target rank is found.
    """
    quantiles = np.full((series_count, len(probabilities)), np.nan)
    bits = _leading_bits(series_count) if hints is None else MIN_LEADING_BITS
    grids = _count_cells(df, bits, hints)
    counts = [
        int(grids[series].running_count[-1]) if series in grids else 0
        for series in range(series_count)
    ]
    while True:
        intervals = np.full((*quantiles.shape, 2), np.nan)
        for series, grid in grids.items():
            for index in np.flatnonzero(np.isnan(quantiles[series])):
                low, high = grid.locate(probabilities[index], rank_error)
                if low == high:
                    quantiles[series, index] = low
                else:
                    intervals[series, index] = low, high
        is_unresolved = ~np.isnan(intervals).all(axis=(1, 2))
        if not is_unresolved.any():
            return counts, quantiles
        grids = _count_cells(
            df.where(lookup(is_unresolved.tolist(), "series", "boolean")),
            None,
            intervals,
        )


def quantile_brackets(
    df: DataFrame, series_count: int, probabilities: Sequence[float], margin: float
) -> np.ndarray:
    """Return (low, high) bounds on the quantiles within ``margin`` of each probability, in a single pass.

    The result has shape (series, probabilities, 2).
    """
    brackets = np.full((series_count, len(probabilities), 2), np.nan)
    for series, grid in _count_cells(df, _leading_bits(series_count), None).items():
        brackets[series] = [grid.bracket(p - margin, p + margin) for p in probabilities]
    return brackets


def compute_bin_edges(df: DataFrame, series_count: int, bins: int) -> np.ndarray:
    """Return a (series, edges) matrix that splits each series into at most ``bins`` roughly equal-frequency bins.

    If a series has at most ``bins`` distinct values, each gets its own bin regardless of frequency. Edges are
    midpoints between adjacent values, and unused edges are infinite.
    """
    grids = _count_cells(df, BINNING_BITS, None)
    while coarse_cells := {
        series: cells
        for series, grid in grids.items()
        if len(cells := grid.coarse_cells(bins))
    }:
        intervals = np.full(
            (series_count, max(map(len, coarse_cells.values())), 2), np.nan
        )
        for series, cells in coarse_cells.items():
            intervals[series, : len(cells)] = np.column_stack(
                [grids[series].low[cells], grids[series].high[cells]]
            )
        finer_grids = _count_cells(
            df.where(F.col("series").isin(*map(int, coarse_cells))), None, intervals
        )
        grids |= {
            series: grids[series].refined_by(grid)
            for series, grid in finer_grids.items()
        }
    edges = np.full((series_count, bins - 1), np.inf)
    for series, grid in grids.items():
        series_edges = grid.edges(bins)
        edges[series, : len(series_edges)] = series_edges
    return edges


def approximate_quantiles(
    df: DataFrame, probabilities: Sequence[float], rank_error: float
) -> DataFrame:
    """Estimate quantiles in a single pass, returning ``series``, ``n``, ``missing_count`` and ``estimates``.

    Each estimate is an input value whose rank is within ``rank_error`` * n of the target rank.
    """
    accuracy = math.ceil(2 / rank_error)
    return df.groupBy("series").agg(
        F.expr("count(value) AS n"),
        F.expr("count(*) - count(value) AS missing_count"),
        F.percentile_approx("value", list(probabilities), accuracy).alias("estimates"),
    )


def _leading_bits(series_count: int) -> int:
    return max(MIN_LEADING_BITS, (CELLS_PER_OCTAVE // series_count).bit_length())


def _rounded_sql(bits: int) -> str:
    """Return SQL that rounds ``value`` to its leading bits using Veltkamp splitting, far cheaper than a logarithm."""
    clamped_sql = "greatest(least(value, 1e290D), -1e290D)"
    scaled_sql = f"{clamped_sql} * {2 ** (53 - bits) + 1}D"
    return f"{scaled_sql} - ({scaled_sql} - {clamped_sql})"


def _with_slice_index(df: DataFrame, intervals: np.ndarray) -> DataFrame:
    """Add a ``slice`` index that is non-decreasing in ``value`` and finely subdivides each series' intervals."""
    widths = intervals[..., 1] - intervals[..., 0]
    is_valid = np.isfinite(widths) & (widths > 0)
    slice_count = int(np.clip(MAX_CELLS // max(1, is_valid.sum()), 2, MAX_SLICES))
    slice_exprs = [
        f"floor(least(greatest((value - lows[{index}]) / widths[{index}] * {slice_count}, -1D), {slice_count + 1}D))"
        for index in range(intervals.shape[1])
    ]
    bounds = {
        "lows": lookup(
            np.where(is_valid, intervals[..., 0], None).tolist(),
            "series",
            "array<double>",
        ),
        "widths": lookup(
            np.where(is_valid, widths, None).tolist(), "series", "array<double>"
        ),
    }
    return df.withColumns(bounds).selectExpr(
        "series", "value", f"{' + '.join(slice_exprs)} AS slice"
    )


def _count_cells(
    df: DataFrame, bits: int | None, intervals: np.ndarray | None
) -> dict[int, _Grid]:
    df = df.where("value IS NOT NULL")
    # Spark's fast hash map indexes by the low bits, which are zero in a rounded double, so hash the key first.
    # The hash is one-to-one, so distinct cells stay distinct.
    group_keys = [] if bits is None else [F.expr(f"xxhash64({_rounded_sql(bits)})")]
    if intervals is not None:
        df = _with_slice_index(df, intervals)
        group_keys.append("slice")
    cells_df = df.groupBy("series", *group_keys).agg(
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("count(*) AS n"),
    )
    cells_pdf = (
        cells_df.selectExpr("series", "low", "high", "n")
        .toArrow()
        .to_pandas()
        .sort_values("low")
    )
    return {
        series: _Grid(
            grid.low.to_numpy(), grid.high.to_numpy(), grid.n.to_numpy().cumsum()
        )
        for series, grid in cells_pdf.groupby("series")
    }
