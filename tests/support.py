"""Helpers to build small inputs, read job outputs and compare results."""

from __future__ import annotations

import json
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

INF, NAN = float("inf"), float("nan")


def make_numeric_df(
    spark: SparkSession, **columns: Sequence[float | None]
) -> DataFrame:
    """Build a DataFrame with a 1-based ``id`` followed by double columns. None becomes null; NaN is preserved."""
    arrays = {name: pa.array(values, pa.float64()) for name, values in columns.items()}
    ids = pa.array(range(1, len(next(iter(arrays.values()))) + 1), pa.int64())
    return spark.createDataFrame(pa.table({"id": ids, **arrays}))


def to_pandas(df: DataFrame | pd.DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas() if isinstance(df, DataFrame) else df


def collect_column(df: DataFrame, name: str, order_by: str = "id") -> list:
    return df.toArrow().sort_by(order_by)[name].to_pylist()


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert equal columns and rows, ignoring row order. Missing values must match; floats use ``tolerance``."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    if not len(expected):
        return
    array_columns = [
        name
        for name in expected
        if isinstance(expected[name].iloc[0], np.ndarray | list)
    ]
    sort_keys = [name for name in expected if name not in array_columns]
    actual, expected = (
        pdf.sort_values(sort_keys, ignore_index=True) for pdf in (actual, expected)
    )
    for name in expected:
        left, right = actual[name], expected[name]
        if name in array_columns:
            assert left.map(len).tolist() == right.map(len).tolist(), name
            left, right = (
                pd.Series(np.concatenate(series.tolist()).astype(float))
                for series in (left, right)
            )
        if "f" in (left.dtype.kind, right.dtype.kind):
            rtol = 0 if name.endswith("id") else tolerance
            np.testing.assert_allclose(
                left.astype(float), right.astype(float), rtol, rtol / 10, err_msg=name
            )
        else:
            assert left.astype(object).where(left.notna(), None).tolist() == (
                right.astype(object).where(right.notna(), None).tolist()
            ), name


def read_csv_folder(folder: Path) -> pd.DataFrame:
    parts = [
        pd.read_csv(part, float_precision="round_trip")
        for part in sorted(folder.glob("*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def read_json_folder(folder: Path) -> list[dict]:
    return [
        json.loads(line)
        for part in folder.glob("*.json")
        for line in part.read_text().splitlines()
    ]


def read_json(path: Path):
    return json.loads(path.read_text())


def write_part_file(data_dir: Path, table_name: str, table: pa.Table) -> None:
    """Append a Parquet part file to a table's directory."""
    folder = data_dir / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / f"part-{len(list(folder.iterdir())):03d}.parquet")


def replace_tables(source: str, destination: Path, **overrides: pa.Table | None) -> str:
    """Mirror the ``source`` data directory with symlinks, replacing the given tables or omitting those set to None."""
    destination.mkdir(parents=True, exist_ok=True)
    for path in Path(source).glob("*.parquet"):
        if path.stem not in overrides:
            (destination / path.name).symlink_to(path)
    for name, table in overrides.items():
        if table is not None:
            write_part_file(destination, name, table)
    return str(destination)


def replace_values(
    table: pa.Table, name: str, replacements: dict[int, object]
) -> pa.Table:
    """Return a copy of the table with one column's values replaced at the given row indices."""
    values = [
        replacements.get(index, value)
        for index, value in enumerate(table[name].to_pylist())
    ]
    return table.set_column(
        table.schema.get_field_index(name), name, pa.array(values, table[name].type)
    )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan without executing the query."""
    return df._jdf.queryExecution().executedPlan().toString()


def file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
