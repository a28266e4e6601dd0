"""Shared fixtures: the Spark session and test tables that include edge-case rows."""

from __future__ import annotations

import os
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabwright.runtime.session import get_session
from tabwright.schema import FEATURES, MEASUREMENTS, TARGETS
from tests.support import INF, NAN, replace_tables, replace_values, write_part_file

APPENDABLE_TABLES = (
    "train_samples",
    "test_samples",
    "holdout_samples",
    "sample_feed",
    "csv_lines",
)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs, which are faster without the optimizing JIT compiler and TCP latency.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = get_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_tables) -> str:
    return str(sample_tables / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(sample_tables, tmp_path_factory) -> str:
    """Stage the sf0.01 tables with edge cases added. Each appendable table is shuffled and split into three files."""
    source_dir = sample_tables / "sf0.01"
    output_dir = tmp_path_factory.mktemp("tables")
    replace_tables(str(source_dir), output_dir, **dict.fromkeys(APPENDABLE_TABLES))
    for name in APPENDABLE_TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name == "sample_feed":
            table = _with_edge_case_messages(table)
        elif name != "csv_lines":
            table = _with_edge_case_values(table)
        for row_indices in np.array_split(
            np.random.default_rng(1).permutation(table.num_rows), 3
        ):
            write_part_file(output_dir, name, table.take(row_indices))
    return str(output_dir)


@pytest.fixture(scope="session")
def tables(data_dir) -> dict[str, pd.DataFrame]:
    names = (*APPENDABLE_TABLES, "saved_models", "saved_trees", "saved_layers")
    return {name: pd.read_parquet(f"{data_dir}/{name}.parquet") for name in names}


@pytest.fixture(scope="session")
def run_sql(data_dir):
    connection = duckdb.connect()
    for name in (*APPENDABLE_TABLES, "feature_shortlists", "target_titles"):
        connection.from_arrow(pq.read_table(f"{data_dir}/{name}.parquet")).create(name)
    return lambda sql: connection.sql(sql).to_arrow_table().to_pandas()


def _with_edge_case_values(table: pa.Table) -> pa.Table:
    """Inject a row of nulls, a row of NaNs, infinite values, and targets on the boundary of the log1p domain."""
    for column in (column for column in MEASUREMENTS if column in table.column_names):
        replacements = {0: None, 1: NAN}
        if column in TARGETS:
            replacements |= {
                2 + TARGETS.index(column): INF,
                8 + TARGETS.index(column): -INF,
                14: -1.0,
            }
        elif FEATURES.index(column) % 40 == 0:
            replacements |= {15: INF, 16: -INF}
        table = replace_values(table, column, replacements)
    return table


def _with_edge_case_messages(feed: pa.Table) -> pa.Table:
    """Append edge-case messages twice each, including many versions of one sample with tied or null timestamps."""
    messages = _with_edge_case_values(feed.slice(0, 40))
    midnight = datetime(2024, 5, 9, tzinfo=timezone.utc)
    messages = replace_values(messages, "message_id", {i: 2**40 + i for i in range(40)})
    messages = replace_values(
        messages, "id", {i: 2**41 for i in range(20, 38)} | {38: None, 39: None}
    )
    messages = replace_values(
        messages,
        "recorded_at",
        {i: midnight if i < 30 else None for i in range(20, 40)},
    )
    return pa.concat_tables([feed, messages, messages])
