"""Concurrency, repartitioning and caching helpers that improve cluster utilization."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def estimate_idle_cores(spark: SparkSession) -> int:
    """Estimate the number of cores not used by active stages.

    Use this only to choose an execution strategy; results must never depend on it.
    """
    tracker = spark.sparkContext.statusTracker()
    stages = filter(None, map(tracker.getStageInfo, tracker.getActiveStageIds()))
    return spark.sparkContext.defaultParallelism - sum(
        stage.numTasks - stage.numCompletedTasks for stage in stages
    )


def repartition_small_scan(df: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition a scan of a few small files by its unique key so that expensive per-row work uses all cores.

    A scan with enough parallelism is returned unchanged, so this never shuffles large tables.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() <= cores and len(df.inputFiles()) < cores:
        return df.repartition(cores, *key_columns)
    return df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory or on disk within a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
