import operator
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tabwright.models.shards import MAX_SHARD_ROWS, iter_blocks, choose_shard_count
from tabwright.runtime.broadcasts import MAX_BROADCAST_BYTES, broadcast_checked
from tabwright.runtime.parallel import (
    run_concurrently,
    estimate_idle_cores,
    repartition_small_scan,
)
from tabwright.runtime.partials import FAN_IN, aggregate_partitions
from tabwright.runtime.scratch import ScratchFolder
from tabwright.runtime.session import get_shared_folder
from tabwright.runtime.small_tables import broadcast_if_small, materialize_small_table
from tabwright.runtime.storage import Folder
from tabwright.sources.outputs import JobOutput
from tests.support import physical_plan, read_csv_folder


def fake_cluster_session(settings: dict):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(
            fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_cluster_session({}))


def test_multilevel_aggregation_preserves_partition_order(spark):
    df = spark.range(30, numPartitions=45)
    assert aggregate_partitions(
        df, lambda batch: batch["id"].to_pylist(), operator.add
    ) == list(range(30))
    assert aggregate_partitions(df.filter("id < 0"), len, operator.add) is None


def test_materialize_and_broadcast_enforce_size_limits(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(10)
    assert "Broadcast" in physical_plan(
        spark.range(99).join(broadcast_if_small(df, max_rows=10), "id")
    )
    assert "Broadcast" not in physical_plan(
        spark.range(99).join(broadcast_if_small(df, max_rows=9), "id")
    )
    with pytest.raises(ValueError, match="at most 9"):
        materialize_small_table(df, max_rows=9)
    with pytest.raises(ValueError, match="limit"):
        broadcast_checked(spark, None, MAX_BROADCAST_BYTES + 1)


def test_repartitions_only_scans_that_leave_cores_idle(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" in physical_plan(
        repartition_small_scan(spark.range(99, numPartitions=1), "id")
    )
    assert "Exchange" not in physical_plan(
        repartition_small_scan(spark.range(99, numPartitions=cores + 1), "id")
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(3).count) == [5, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)


def test_output_from_previous_run_is_never_deleted(spark, tmp_path):
    Folder(spark, tmp_path.as_uri()).write_json("figures.json", {"run": 1})
    rerun_folder = Folder(spark, str(tmp_path))
    rerun_folder.discard("figures.json")
    assert rerun_folder.read_json("figures.json") == {"run": 1}
    rerun_folder.write_json("figures.json", {"run": 2})
    rerun_folder.discard("figures.json")
    [backup_path] = rerun_folder.matching("_replaced/*")
    assert not rerun_folder.exists("figures.json") and rerun_folder.read_json(
        backup_path
    ) == {"run": 1}


def test_scratch_folder_counts_rows_and_cleans_up_on_exit(spark):
    with ScratchFolder(spark, "test") as scratch:
        stored_df, even_count = scratch.store_counted(
            spark.range(9).repartition(3), F.expr("id % 2 = 0")
        )
        assert (
            stored_df.count(),
            even_count,
            scratch.store_counted(spark.range(0))[1],
        ) == (9, 5, 0)
    assert scratch.matching("*") == []


def test_job_output_supports_hadoop_file_systems(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.cluster.link./shared", tmp_path.as_uri())
    output = JobOutput(session, "viewfs://cluster/shared/job")
    for run in (1, 2):
        output.write_json("figures.json", {"run": run})
        assert output.publish_parquet("table", session.range(run)).count() == run
    assert (
        output.read_json("figures.json") == {"run": 2}
        and len(output.matching("_replaced/*")) == 2
    )


def test_failed_publish_preserves_existing_table(spark, tmp_path):
    output = JobOutput(spark, str(tmp_path))
    output.publish_parquet("table", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        output.publish_parquet(
            "table",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id"),
        )
    assert spark.read.parquet(output.path("table.parquet")).count() == 3


def test_block_sizes_are_independent_of_arrow_batch_size():
    table = pa.table({"id": range(104)})
    for batch_size in (1, 7, 500):
        assert [
            block.num_rows
            for block in iter_blocks(iter(table.to_batches(batch_size)), 25)
        ] == [25, 25, 25, 29]


@pytest.mark.parametrize("rows", [0, 1, 10**6, 10**11])
def test_shard_count_respects_max_shard_rows(rows):
    assert rows / choose_shard_count(rows, 1000) <= MAX_SHARD_ROWS


@pytest.mark.parametrize("rows", [10**6, 10**7, 5 * 10**7])
def test_shard_count_avoids_merge_shuffle_when_shards_have_capacity(rows):
    assert choose_shard_count(rows, 1000) <= FAN_IN


def test_cli_runs_job(small_dir, tmp_path):
    args = [
        "split_train_validation",
        small_dir,
        "--share",
        "0.5",
        "--result-csv",
        str(tmp_path / "split"),
    ]
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-m", "tabwright", *args],
        cwd=repo_root,
        check=True,
        timeout=300,
    )
    assert read_csv_folder(tmp_path / "split").split.value_counts().nunique() == 1


def test_estimate_idle_cores_subtracts_unfinished_tasks_of_active_stages():
    stages = {
        1: SimpleNamespace(numTasks=5, numCompletedTasks=2),
        2: SimpleNamespace(numTasks=2, numCompletedTasks=0),
    }
    tracker = SimpleNamespace(
        getActiveStageIds=lambda: [1, 2, 3], getStageInfo=stages.get
    )
    context = SimpleNamespace(statusTracker=lambda: tracker, defaultParallelism=12)
    assert estimate_idle_cores(SimpleNamespace(sparkContext=context)) == 7
