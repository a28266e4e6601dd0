import pytest

from tabwright.llm import joins
from tabwright.runtime.scratch import ScratchFolder
from tabwright.runtime.small_tables import create_local_df
from tests.llm.support import sorted_rows


@pytest.fixture(scope="module")
def wide(spark):
    """Create the left side of the join, with null and duplicate keys of a narrower type than the right side's.

    The other column names collide with the Bloom filter's internal columns.
    """
    rows = [(key, f"text {key}", 1, 2, 3) for key in [*range(300), 7, 7, 8, None, None]]
    return create_local_df(
        spark, rows, "key int, row string, page int, bit int, bitmap int"
    )


@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
@pytest.mark.parametrize("bits_per_key", [1, 32], ids=["crowded", "roomy"])
def test_bloom_filter_join_matches_regular_join(
    spark, wide, monkeypatch, how, bits_per_key
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "SIEVE_BITS_PER_KEY", bits_per_key)
    right_df = create_local_df(
        spark,
        [(k, str(k)) for k in [*range(0, 400, 7), 7, None]],
        "key bigint, note string",
    )
    actual_df = joins.join_sparse(
        wide, *ScratchFolder(spark, "side").store_counted(right_df), ["key"], how
    )
    expected_df = wide.join(right_df, "key", how)
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted_rows(actual_df.collect()) == sorted_rows(expected_df.collect())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    build_side = ScratchFolder(spark, "side").store_counted(spark.range(0, 100_000, 10))
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        spark.range(100_000), *build_side, ["id"]
    )
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert (
        candidates_df.count() == 100_000 - unmatched_df.count() < 10_000 + 0.04 * 90_000
    )


def test_empty_bloom_filter_rejects_all_rows(spark, wide):
    build_side = ScratchFolder(spark, "side").store_counted(
        create_local_df(spark, [], "key bigint")
    )
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        wide, *build_side, ["key"]
    )
    assert candidates_df.isEmpty() and sorted_rows(
        unmatched_df.collect()
    ) == sorted_rows(wide.collect())
