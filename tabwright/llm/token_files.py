"""Store a corpus as a single stream of token ids in binary files, with random access to any token.

The directory contains ``tokens-<n>.dac`` files, each a sequence of segments in the ``addressable_codes`` format, and
``index.parquet`` with one row per segment: its ``file``, ``offset``, global ``start`` position, ``n_tokens``, and
the ``doc_ids`` and ``lengths`` of its documents. The index is written last, so it also marks the output as complete.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabwright.llm.addressable_codes import Segment, encode_segment
from tabwright.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffers,
    iter_rows,
    slice_batches,
    map_batches,
    select_texts,
    to_batches,
)
from tabwright.llm.files import new_file, open_file, create_empty_dir
from tabwright.llm.tokenizing import TextEncoder
from tabwright.llm.word_cache import TOKEN_DTYPE
from tabwright.runtime.scratch import ScratchFolder
from tabwright.runtime.storage import Folder

INDEX_FILE = "index.parquet"

# Bucket size in tokens, used to turn the range join between positions and segments into an equi-join.
_CHUNK_TOKENS = 2**20

_SEGMENT_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "file": pa.string(),
        "offset": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)
_LOOKUP_SCHEMA = pa.schema({"position": pa.int64(), "token_id": pa.int64()})


class TokenFiles:
    """Reads and writes a directory of token files."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.address = Folder(spark, location).address
        self.index = spark.read.parquet(f"{self.address}/{INDEX_FILE}")

    @classmethod
    def write(
        cls, docs: DataFrame, encoder: TextEncoder, eos_id: int, location: str
    ) -> TokenFiles:
        """Encode each ``text``, append ``eos_id``, and write the tokens to an empty directory by ascending ``doc_id``.

        A null or empty text produces only the EOS token. Null doc ids sort first, and ties are broken by text hash.
        Sorting happens before encoding because texts are smaller than their token ids and a sort reads its input twice.
        """
        spark = docs.sparkSession
        base_path = create_empty_dir(spark, location)
        broadcast_encoder = encoder.broadcast(spark)

        def write_partition(batches: Batches) -> Batches:
            encoded = (
                (batch, broadcast_encoder.value.encode(batch["text"], eos_id))
                for batch in slice_batches(batches, "text")
            )
            return to_batches(
                _write_file(base_path, TaskContext.get().partitionId(), encoded),
                _SEGMENT_SCHEMA,
            )

        with ScratchFolder(spark, "token-segments") as scratch:
            sorted_docs = select_texts(docs).orderBy("doc_id", F.xxhash64("text"))
            segments = scratch.store(
                map_batches(
                    sorted_docs, write_partition, from_arrow_schema(_SEGMENT_SCHEMA)
                )
            )
            # Aggregate first so that the running total only processes one row per file.
            file_totals = segments.groupBy("part").agg(F.sum("n_tokens").alias("total"))
            file_starts = file_totals.selectExpr(
                "part", "sum(total) OVER (ORDER BY part) - total AS shift"
            )
            index = (
                segments.join(file_starts, "part")
                .withColumn("start", F.expr("start + shift"))
                .drop("part", "shift")
            )
            index.write.parquet(f"{base_path}/{INDEX_FILE}")
        return cls(spark, location)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, global ``start`` position, ``n_tokens`` and ``ids``."""
        base_path = self.address

        def read_documents(batches: Batches) -> Batches:
            for segment, (entry,) in _group_by_segment(base_path, iter_rows(batches)):
                offsets = lengths_to_offsets(entry["lengths"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(entry["doc_ids"], pa.int64()),
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(segment.all_ids(), offsets),
                    }
                )

        # Each index row expands to megabytes of data, so parallelism must not depend on the size of the index.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        entries = self.index.repartition(num_partitions, "start")
        return map_batches(
            entries,
            read_documents,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position``. Null and out-of-range positions are dropped."""
        base_path = self.address

        def look_up_tokens(batches: Batches) -> Batches:
            token_rows = (
                {
                    "position": row["position"],
                    "token_id": segment[row["position"] - row["start"]],
                }
                for segment, rows in _group_by_segment(base_path, iter_rows(batches))
                for row in rows
            )
            return to_batches(token_rows, _LOOKUP_SCHEMA)

        buckets_sql = f"explode(sequence(start div {_CHUNK_TOKENS}, (start + n_tokens - 1) div {_CHUNK_TOKENS}))"
        segments = self.index.selectExpr(
            "file", "offset", "start", "n_tokens", f"{buckets_sql} AS stretch"
        )
        bucketed_positions = positions.selectExpr(
            "bigint(position)", f"position div {_CHUNK_TOKENS} AS stretch"
        ).distinct()
        matched = bucketed_positions.join(segments, "stretch").where(
            "position >= start AND position < start + n_tokens"
        )
        return map_batches(
            matched.sortWithinPartitions("position"),
            look_up_tokens,
            from_arrow_schema(_LOOKUP_SCHEMA),
        )


def _write_file(
    base_path: str,
    partition_id: int,
    encoded: Iterator[tuple[pa.RecordBatch, pa.Array]],
) -> Iterator[dict]:
    """Write one segment per batch of documents and yield its index row, with ``start`` relative to the file."""
    first = next(encoded, None)
    if first is None:
        return
    file_name = f"tokens-{partition_id:06d}.dac"
    offset = 0
    start = 0
    with new_file(f"{base_path}/{file_name}") as stream:
        for batch, encoded_texts in itertools.chain([first], encoded):
            data, doc_offsets = to_byte_buffers(encoded_texts)
            ids = data.view(TOKEN_DTYPE)
            yield {
                "part": partition_id,
                "file": file_name,
                "offset": offset,
                "start": start,
                "n_tokens": len(ids),
                "doc_ids": batch["doc_id"].to_pylist(),
                "lengths": np.diff(doc_offsets) // TOKEN_DTYPE.itemsize,
            }
            offset += stream.write(encode_segment(ids))
            start += len(ids)


def _group_by_segment(
    base_path: str, rows: Iterator[dict]
) -> Iterator[tuple[Segment, Iterator[dict]]]:
    for (file_name, offset), group in itertools.groupby(
        rows, itemgetter("file", "offset")
    ):
        with open_file(f"{base_path}/{file_name}") as stream:
            yield _open_segment(stream, offset), group


def _open_segment(stream: pa.NativeFile, offset: int) -> Segment:
    return Segment(
        lambda size, relative_offset: stream.read_at(size, offset + relative_offset)
    )
