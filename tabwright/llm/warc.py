"""Write WARC archives, make monolithic archives splittable, and read records through offset indexes.

An archive compressed as a single gzip stream can only be read sequentially by one task. Normalising decompresses
it once and rewrites each record as its own gzip member, with a sidecar index of member offsets. This gives every
task random access to any record, while standard gzip tools still read the same records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import itertools
import json
import posixpath
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabwright.llm.batches import (
    Batches,
    iter_rows,
    map_batches,
    text_or_empty,
    to_batches,
)
from tabwright.llm.files import new_file, open_file, create_empty_dir
from tabwright.llm.joins import join_sparse, materialize_join_side
from tabwright.llm.warc_records import (
    RECORD_END,
    Header,
    MalformedArchive,
    record_to_row,
    build_page_record,
    read_block,
    read_header,
)
from tabwright.runtime.scratch import ScratchFolder
from tabwright.runtime.storage import Folder

MIN_REVISIT_BYTES = 100
INDEX_SUFFIX = ".idx"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CORRUPT_ARCHIVE_ERRORS = (MalformedArchive, EOFError, gzip.BadGzipFile, zlib.error)

_INDEX_SCHEMA = "file string, offset bigint, length bigint, record_type string, record_id string, url string"
_WRITE_RESULT_SCHEMA = pa.schema({"path": pa.string(), "records": pa.int64()})
_NORMALISE_RESULT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    location: str,
    date: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write a record per (``page_id``, ``url``, ``html``) row to an empty directory, one monolithic archive per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes the response
    record and the others become revisit records referring to it. Null html is written as an empty payload.
    Duplicates of a response's own row are also written as responses, and a page with a null id is never referenced.
    Returns each archive's ``path`` and number of ``records``.
    """
    spark = pages.sparkSession
    base_path = create_empty_dir(spark, location)
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%FT%TZ}"
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        text_or_empty("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn(
        "page", F.expr("struct(page_id AS id, unhex(sha2(payload, 256)) AS digest)")
    )

    def write_partition(batches: Batches) -> Batches:
        path = f"{base_path}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        return to_batches(
            _write_archive(
                path,
                (
                    build_page_record(**row, date=timestamp)
                    for row in iter_rows(batches)
                ),
            ),
            _WRITE_RESULT_SCHEMA,
        )

    with ScratchFolder(spark, "revisits") as scratch:
        # Find duplicates using only digests, then join back on page so that a common payload is not a hot key.
        digests = scratch.store(
            payloads.where(F.length("payload") >= min_revisit_bytes).select("page.*")
        )
        digest_groups = digests.groupBy("digest").agg(
            F.min("id").alias("refers_to"), F.count("*").alias("copies")
        )
        duplicates = digests.join(
            materialize_join_side(scratch, digest_groups.where("copies > 1")), "digest"
        ).where("!(id <=> refers_to)")
        revisits = scratch.store_counted(
            duplicates.selectExpr("struct(id, digest) AS page", "refers_to").distinct()
        )
        records = join_sparse(payloads, *revisits, ["page"], "left").drop("page")
        return ScratchFolder(spark, "archives").store(
            map_batches(
                records, write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA)
            )
        )


def list_archives(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.gz`` file in a directory."""
    files = spark.read.format("binaryFile").load(
        location, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("path")


def normalise_archives(
    archives: DataFrame, location: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite the archive at each distinct ``path`` to an empty directory, one gzip member per record, with an index.

    Records are preserved byte for byte, and each task buffers one compressed record at a time. If an archive is
    corrupt, the complete records before the corruption are kept and ``error`` describes the failure. Returns
    ``source``, ``path``, ``records`` and ``error`` per archive; null paths are skipped.
    """
    spark = archives.sparkSession
    base_path = create_empty_dir(spark, location)

    def normalise_partition(batches: Batches) -> Batches:
        return to_batches(
            (
                _normalise_archive(row["path"], base_path, compression_level)
                for row in iter_rows(batches)
            ),
            _NORMALISE_RESULT_SCHEMA,
        )

    scratch = ScratchFolder(spark, "normalised")
    sources, num_sources = scratch.store_counted(
        archives.select("path").dropna().distinct()
    )
    return scratch.store(
        map_batches(
            sources.repartition(max(num_sources, 1)),
            normalise_partition,
            from_arrow_schema(_NORMALISE_RESULT_SCHEMA),
        )
    )


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read the sidecar indexes: ``file``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``."""
    return spark.read.schema(_INDEX_SCHEMA).json(
        location, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_records(index: DataFrame, location: str) -> DataFrame:
    """Fetch the records listed in ``index``, using one range read each. Filter the index to read a subset.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` and ``payload``.
    ``page_id`` and ``refers_to`` are null for records not written by ``write_archives``.
    """
    base_path = Folder(index.sparkSession, location).address

    def read_partition(batches: Batches) -> Batches:
        return to_batches(
            _fetch_records(base_path, iter_rows(batches)),
            _RECORD_SCHEMA,
            lambda row: len(row["payload"] or b""),
        )

    return map_batches(
        index.select("file", "offset", "length"),
        read_partition,
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _write_archive(path: str, records: Iterator[bytes]) -> Iterator[dict]:
    first = next(records, None)
    if first is None:
        return
    num_records = 0
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
    with new_file(path) as stream:
        for record in itertools.chain([first], records):
            stream.write(compressor.compress(record))
            num_records += 1
        stream.write(compressor.flush())
    yield {"path": path, "records": num_records}


def _normalise_archive(source: str, base_path: str, compression_level: int) -> dict:
    # Prefix a hash of the source path, since archives from different directories may share a file name.
    file_name = f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{posixpath.basename(source)}"
    path = f"{base_path}/{file_name}"
    offset = 0
    num_records = 0
    error = None
    # Open the index before the archive so that it is committed last and never references a missing archive.
    with open_file(source) as compressed, new_file(
        path + INDEX_SUFFIX
    ) as index, new_file(path) as archive:
        try:
            for header, member in _iter_gzip_members(
                gzip.GzipFile(fileobj=compressed, mode="rb"), compression_level
            ):
                entry = {
                    "file": file_name,
                    "offset": offset,
                    "length": len(member),
                    "record_type": header.fields.get("warc-type"),
                    "record_id": header.fields.get("warc-record-id"),
                    "url": header.fields.get("warc-target-uri"),
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                offset, num_records = offset + archive.write(member), num_records + 1
        except _CORRUPT_ARCHIVE_ERRORS as exc:
            error = str(exc)
    return {"source": source, "path": path, "records": num_records, "error": error}


def _iter_gzip_members(
    decompressed: BinaryIO, compression_level: int
) -> Iterator[tuple[Header, bytes]]:
    while header := read_header(decompressed):
        compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
        chunks = itertools.chain(
            [header.raw], read_block(decompressed, header), [RECORD_END]
        )
        yield header, b"".join(map(compressor.compress, chunks)) + compressor.flush()


def _fetch_records(base_path: str, entries: Iterator[dict]) -> Iterator[dict]:
    for file_name, group in itertools.groupby(entries, itemgetter("file")):
        with open_file(f"{base_path}/{file_name}") as archive:
            for entry in group:
                record = io.BytesIO(
                    zlib.decompress(
                        archive.read_at(entry["length"], entry["offset"]), _GZIP_WBITS
                    )
                )
                header = read_header(record)
                yield record_to_row(header, b"".join(read_block(record, header)))
