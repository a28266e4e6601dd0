"""Join helpers that use one side's known row count to choose a plan that avoids shuffling wide rows unnecessarily."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.runtime.scratch import ScratchFolder

MAX_BROADCAST_ROWS = 100_000

# The Bloom filter's false positive rate is about 1 in 32 until it reaches its 64 MB size limit.
SIEVE_BITS_PER_KEY = 32
MAX_BLOOM_FILTER_BITS = 2**29

# Size of the bitmaps produced by ``bitmap_construct_agg``.
_PAGE_BITS = 32_768


def broadcast_if_small(materialized_df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it has at most ``MAX_BROADCAST_ROWS`` rows.

    A larger table is shuffled. Because it is a plain scan, Spark can split the other side's skewed keys at runtime,
    which it cannot do when a join reuses the partitioning of an aggregate.
    """
    return (
        F.broadcast(materialized_df) if rows <= MAX_BROADCAST_ROWS else materialized_df
    )


def materialize_join_side(scratch: ScratchFolder, df: DataFrame) -> DataFrame:
    """Materialize a narrow table, count its rows and apply ``broadcast_if_small``."""
    return broadcast_if_small(*scratch.store_counted(df))


def join_sparse(
    wide_df: DataFrame,
    lookup_df: DataFrame,
    rows: int,
    join_keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Join wide rows to a materialized table that matches few of them (``inner``, ``semi``, ``left`` or ``anti``).

    A small table is broadcast. For a larger one, only the wide rows that pass a Bloom filter are shuffled, unless its
    row count (``rows``) is so high that most would pass. All three plans return the same result.
    """
    if not MAX_BROADCAST_ROWS < rows <= MAX_BLOOM_FILTER_BITS // 2:
        return wide_df.join(broadcast_if_small(lookup_df, rows), list(join_keys), how)
    candidate_df, unmatched_df = split_by_bloom_filter(
        wide_df, lookup_df, rows, join_keys
    )
    joined_df = candidate_df.join(lookup_df, list(join_keys), how)
    if how in ("inner", "semi"):
        return joined_df
    return joined_df.union(
        unmatched_df.select(
            *(
                name if name in wide_df.columns else F.lit(None)
                for name in joined_df.columns
            )
        )
    )


def split_by_bloom_filter(
    wide_df: DataFrame, lookup_df: DataFrame, rows: int, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``wide_df``, without shuffling it, into rows that may match ``lookup_df`` and rows that definitely do not.

    The ``join_keys`` of the materialized lookup table are hashed into a broadcast bitmap of at most
    ``MAX_BLOOM_FILTER_BITS`` bits. Null is treated like any other key value.
    """
    num_bits = min(SIEVE_BITS_PER_KEY * max(rows, 1), MAX_BLOOM_FILTER_BITS)
    # Cast to the lookup table's key types, because equal numbers of different types hash differently.
    bit_index = F.pmod(
        F.xxhash64(
            *(F.col(key).cast(lookup_df.schema[key].dataType) for key in join_keys)
        ),
        F.lit(num_bits),
    )
    position_cols = [
        F.floor(bit_index / _PAGE_BITS).alias("page"),
        (bit_index % _PAGE_BITS).alias("bit"),
    ]
    bitmap_df = (
        lookup_df.select(*position_cols)
        .groupBy("page")
        .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )
    joined_df = wide_df.select(F.struct("*").alias("row"), *position_cols).join(
        F.broadcast(bitmap_df), "page", "left"
    )
    is_set = F.expr(
        "bit_get(int(conv(hex(substr(bitmap, int(bit div 8) + 1, 1)), 16, 10)), int(bit % 8)) <=> 1"
    )
    return joined_df.filter(is_set).select("row.*"), joined_df.filter(~is_set).select(
        "row.*"
    )
