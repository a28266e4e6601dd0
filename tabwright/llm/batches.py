"""Helpers for processing text in small Arrow batches in Python workers, regardless of the session's batch size."""

from __future__ import annotations

import ctypes
import itertools
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwright.runtime.session import ship_package

SLICE_BYTES = 4 * 2**20

_ROWS_PER_CONVERSION = 256

Batches = Iterator[pa.RecordBatch]


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this package to the executors first."""

    def wrapper(batches: Batches) -> Batches:
        with lean_worker():
            yield from func(batches)

    ship_package(df.sparkSession)
    return df.mapInArrow(wrapper, schema)


@contextmanager
def lean_worker() -> Iterator[None]:
    """Release unused memory to the OS on entry and exit.

    Spark reuses Python workers, and both the Arrow and libc allocators retain freed memory. Without this, a worker
    would hold the peak memory of earlier stages on top of what the current stage needs.
    """
    release_memory()
    try:
        yield
    finally:
        release_memory()


def release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def to_byte_buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of a string or binary array's data buffer, along with its value offsets."""
    if not len(array):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[array.offset :][: len(array) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View a flat array of any dtype as an Arrow binary array, split at the given element ``offsets``."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize).cast(
        pa.int32()
    )
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_batches(
    batches: Batches, col_name: str, target_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries so each slice has at most ``target_bytes`` of ``col_name`` plus one value."""
    for batch in batches:
        row_offsets = to_byte_buffers(batch[col_name])[1][:-1]
        slice_starts = np.unique(row_offsets // target_bytes, return_index=True)[1]
        for start, stop in itertools.pairwise([*slice_starts, batch.num_rows]):
            yield batch[start:stop]
        release_memory()


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as dictionaries, converting them in small chunks."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_CONVERSION):
            yield from batch.slice(start, _ROWS_PER_CONVERSION).to_pylist()


def to_batches(
    rows: Iterator[dict],
    schema: pa.Schema,
    size_fn: Callable[[dict], int] = lambda _: 0,
) -> Batches:
    """Group rows into batches of about ``SLICE_BYTES``. ``size_fn`` returns the byte size of a row's large values."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += size_fn(row) + 64 * len(row)
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)
