"""Deterministic, exact-size train/validation split without a global sort.

Rows are ranked by the MD5 digest of ``<seed>:<key>``, and the first ceil(val_fraction * n) form the validation set.
The cutoff is found by counting rows per digest prefix, using longer prefixes on each pass. Once fitted, the split is
a predicate on the key alone, independent of partitioning and row order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import lookup, quote

DEFAULT_VALIDATION_FRACTION = 0.2
DEFAULT_SEED = 42

_DIGITS_PER_PASS = 3
_DIGEST_LENGTH = 32


@dataclass(frozen=True)
class Split:
    """A fitted split that assigns a row to validation if its digest prefix is at most ``last_prefix``."""

    key: str
    seed: int
    last_prefix: str
    train_rows: int
    val_rows: int

    @property
    def is_validation(self) -> Column:
        return F.expr(
            f"left({_digest_sql(self.key, self.seed)}, {len(self.last_prefix)}) <= '{self.last_prefix}'"
        )

    @property
    def name(self) -> Column:
        """The split name for each row: ``train`` or ``validation``."""
        return F.when(self.is_validation, "validation").otherwise("train")


def fit_splits(
    df: DataFrame,
    key: str,
    subsets: Sequence[Column],
    val_fraction: float = DEFAULT_VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> list[Split]:
    """Fit one split per row subset, sharing scans across subsets. ``key`` must be unique and non-null."""
    if not 0 < val_fraction < 1:
        raise ValueError("The validation share must lie between 0 and 1")
    members = df.select(
        F.expr(f"{_digest_sql(key, seed)} AS digest"),
        F.array(*subsets).alias("subsets"),
    )
    members = members.selectExpr(
        "digest", "posexplode_outer(subsets) AS (subset, is_member)"
    ).where("is_member")
    sizes = [0] * len(subsets)
    prefixes = [""] * len(subsets)
    remaining_val_rows: dict[int, int] = {}
    for prefix_length in range(
        _DIGITS_PER_PASS, _DIGEST_LENGTH + _DIGITS_PER_PASS, _DIGITS_PER_PASS
    ):
        is_first_pass = prefix_length == _DIGITS_PER_PASS
        active_prefixes = [
            prefix if is_first_pass or i in remaining_val_rows else None
            for i, prefix in enumerate(prefixes)
        ]
        candidates = members.where(
            F.startswith("digest", lookup(active_prefixes, "subset", "string"))
        )
        counts = candidates.groupBy(
            "subset", F.expr(f"left(digest, {prefix_length}) AS prefix")
        ).count()
        for subset, buckets in (
            counts.toArrow().to_pandas().sort_values("prefix").groupby("subset")
        ):
            cumulative_counts = buckets["count"].cumsum().to_numpy()
            if is_first_pass:
                sizes[subset] = int(cumulative_counts[-1])
                remaining_val_rows[subset] = _validation_size(
                    sizes[subset], val_fraction
                )
            cutoff_index = cumulative_counts.searchsorted(remaining_val_rows[subset])
            prefixes[subset] = buckets.prefix.iloc[cutoff_index]
            if cumulative_counts[cutoff_index] == remaining_val_rows[subset]:
                del remaining_val_rows[subset]
            elif cutoff_index:
                remaining_val_rows[subset] -= cumulative_counts[cutoff_index - 1]
        if not remaining_val_rows:
            break
    val_sizes = [_validation_size(size, val_fraction) for size in sizes]
    return [
        Split(key, seed, prefix, size - n_val, n_val)
        for prefix, size, n_val in zip(prefixes, sizes, val_sizes)
    ]


def train_val_split(
    df: DataFrame,
    key: str,
    val_fraction: float = DEFAULT_VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column: ``validation`` for exactly ceil(val_fraction * n) rows and ``train`` for the rest."""
    [split] = fit_splits(df, key, [F.lit(True)], val_fraction, seed)
    return df.withColumn("split", split.name)


def _digest_sql(key: str, seed: int) -> str:
    return f"md5(concat('{int(seed)}:', string({quote(key)})))"


def _validation_size(row_count: int, val_fraction: float) -> int:
    return math.ceil(Fraction(str(val_fraction)) * row_count)
