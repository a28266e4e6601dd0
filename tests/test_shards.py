import operator
import time
from pathlib import Path

import numpy as np
import pytest

from tabwright.models.shards import Shards
from tabwright.operators.preparation import prepare_target
from tests.support import make_numeric_df


@pytest.fixture(scope="module")
def data(spark):
    return prepare_target(
        make_numeric_df(spark, x=range(200), y=range(1, 201)), "id", ["x"], "y"
    )


def test_shard_groups_stay_cached_across_passes(data):
    with Shards(data, 2, np.float32, np.float32, "C", turns=3) as shards:
        for _ in range(2):
            groups = list(shards.by_turn())
            shard_ids = [
                group.fold(lambda block: [block.number[0]], operator.add)
                for group in groups
            ]
            assert shard_ids == [[0, 1], [2, 3], [4, 5]]
            assert all(group.blocks.storageLevel.useMemory for group in groups)
    assert not any(group.blocks.storageLevel.useMemory for group in groups)


def test_revised_shards_skip_query_planning_and_recompute_after_cache_loss(
    spark, data, monkeypatch
):
    call_count = spark.sparkContext.accumulator(0)

    def with_unit_labels(block):
        call_count.add(1)
        return block._replace(labels=np.ones_like(block.labels))

    with Shards(data, 3, np.float32, np.float32, "C") as shards, shards.revised(
        with_unit_labels
    ) as revised:
        monkeypatch.setattr(
            type(shards.blocks),
            "mapInArrow",
            lambda *_: pytest.fail("A query was planned"),
        )
        totals = [
            revised.fold(lambda block: block.labels.sum(), operator.add)
            for _ in range(2)
        ]
        assert call_count.value == 3
        revised.blocks.unpersist(blocking=True)
        totals.append(revised.fold(lambda block: block.labels.sum(), operator.add))
    assert totals == [data.split.train_rows] * 3 and call_count.value == 6


def test_shuffle_files_are_deleted_after_blocks_are_stored(spark, data):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    with Shards(data, 3, np.float32, np.float32, "C") as shards:
        deadline = time.monotonic() + 5
        while list_shuffle_files() - existing_files and time.monotonic() < deadline:
            time.sleep(0.1)
        assert not list_shuffle_files() - existing_files
        assert (
            shards.fold(lambda block: len(block.labels), operator.add)
            == data.split.train_rows
        )


def test_large_shard_group_merges_in_shard_order(data):
    with Shards(
        data, 17, np.float32, np.float32, "C", turns=2
    ) as stored, stored.revised(lambda b: b) as shards:
        _, last_group = shards.by_turn()
        shard_ids = last_group.fold_shards(
            lambda blocks: [block.number[0] for block in blocks], operator.add
        )
        assert (
            shard_ids
            == last_group.fold(lambda block: [block.number[0]], operator.add)
            == list(range(17, 34))
        )


def test_stored_blocks_compress_to_near_bit_packed_size(spark):
    features = np.random.default_rng(4).integers(0, 4, (40, 3000))
    columns = {
        f"x{index}": values.astype(float) for index, values in enumerate(features)
    }
    wide_data = prepare_target(
        make_numeric_df(spark, **columns, y=range(1, 3001)), "id", list(columns), "y"
    )
    with Shards(wide_data, 2, np.uint8, np.uint8, "F") as shards:
        assert (
            shards.blocks.selectExpr("sum(length(block))").first()[0]
            < 0.4 * features.size + 16 * 3000
        )
        assert (
            shards.fold(
                lambda block: block.inputs.sum() + block.val_inputs.sum(), operator.add
            )
            == features.sum()
        )
