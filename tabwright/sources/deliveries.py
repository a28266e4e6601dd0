"""Parse and validate delivered sample files. Each has its own header and column order, and any line may be malformed.

Spark's CSV reader applies one header to all files and cannot report the file and line number of an error. The files
are therefore read as numbered lines, joined to their own file's header and validated with SQL expressions. The
``lines_df`` arguments have the columns ``file_name``, ``line_no`` and ``line_text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.runtime.session import checkpoint
from tabwright.runtime.small_tables import broadcast_if_small
from tabwright.schema import FEATURES, KEY, MEASUREMENT_FIELDS, MEASUREMENTS
from tabwright.sources.csv_files import (
    infer_column_type,
    parse_integer_sql,
    is_missing_sql,
    is_number_sql,
)

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

SAMPLES_SCHEMA = f"file_name string, line_no bigint, {KEY} bigint, {MEASUREMENT_FIELDS}"
REJECTS_SCHEMA = "file_name string, line_no bigint, line_text string, reason string"
FILE_COUNTS_SCHEMA = "file_name string, line_count bigint, skipped bigint, accepted bigint, rejected bigint, missing_cells bigint"

MAX_BROADCAST_HEADER_BYTES = 64 * 2**20
_LINES_PER_SLICE = 50_000
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Matches one cell and its trailing comma. Possessive quantifiers avoid a backtracking stack on very long cells.
_CELL_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'


def with_file_offsets(text: DataFrame) -> DataFrame:
    """Tag each line of a text scan or stream with its file path and the byte offset of its file split."""
    return text.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "value AS line_text",
    )


def number_lines(raw_lines_df: DataFrame) -> DataFrame:
    """Assign per-file line numbers to the output of ``with_file_offsets``.

    A large file is read by many tasks. Each numbers its own split, and the line counts of the earlier splits give
    the offset, so no file has to be processed by a single task.
    """
    # Checkpoint because the IDs encode the partition index, and files may be partitioned differently on every read.
    indexed_df = checkpoint(
        raw_lines_df.withColumn("position", F.monotonically_increasing_id())
    )
    blocks_df = indexed_df.groupBy("file_name", "block").agg(
        F.expr("min(position) AS first"), F.expr("count(*) AS lines")
    )
    offsets_df = blocks_df.selectExpr(
        "file_name",
        "block",
        "sum(lines) OVER (PARTITION BY file_name ORDER BY block) - lines - first + 1 AS shift",
    )
    joined_df = indexed_df.join(broadcast_if_small(offsets_df), ["file_name", "block"])
    return joined_df.selectExpr("file_name", "position + shift AS line_no", "line_text")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder as numbered lines, with each file's URI as its name."""
    return number_lines(
        with_file_offsets(spark.read.options(**TEXT_OPTIONS).text(folder))
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Assign each line a ``status``: ``skipped`` if empty, ``header``, ``accepted`` or ``rejected``.

    An accepted line has its ``id`` and its ``measurements``, the features and targets in table order. A rejected
    line keeps its ``line_text`` and has the first ``reason`` that applies: ``open_quote``, ``extra_cells``,
    ``bad_id`` or ``bad_number``.
    """
    reason_sql = f"""
        CASE WHEN NOT is_data THEN NULL
        WHEN has_open_quote THEN 'open_quote'
        WHEN size(cells) > size(names) THEN 'extra_cells'
        WHEN {KEY} IS NULL THEN 'bad_id'
        WHEN array_contains(numbers, double('NaN')) THEN 'bad_number' END"""
    status_sql = """
        CASE WHEN text = '' THEN 'skipped' WHEN NOT is_data THEN 'header'
        WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END"""
    # NaN tokens in the input parse as null, so NaN is safe to use as a sentinel for an invalid cell.
    cell = "get(cells, place)"
    number_sql = f"CASE WHEN {is_number_sql(cell)} THEN double({cell}) WHEN NOT {is_missing_sql(cell)} THEN double('NaN') END"
    return (
        _with_parsed_cells(lines_df)
        .selectExpr(
            "*",
            f"{parse_integer_sql('get(cells, id_place)')} AS {KEY}",
            f"transform(places, place -> {number_sql}) AS numbers",
        )
        # The generator blocks predicate pushdown of later status filters, which would duplicate the parsing.
        .selectExpr("*", f"explode(array({reason_sql})) AS reason")
        .selectExpr(
            "file_name",
            "line_no",
            f"{status_sql} AS status",
            "reason",
            "if(reason IS NULL, NULL, line_text) AS line_text",
            KEY,
            "if(is_data AND reason IS NULL, numbers, NULL) AS measurements",
        )
    )


def get_accepted_samples(validated_df: DataFrame) -> DataFrame:
    """Return the accepted lines as typed rows: file, line number, id, features and targets."""
    measurement_exprs = (
        f"measurements[{index}] AS {name}" for index, name in enumerate(MEASUREMENTS)
    )
    return validated_df.filter("status = 'accepted'").selectExpr(
        "file_name", "line_no", KEY, *measurement_exprs
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw text of the rejected lines, with file, line number and reason."""
    return validated_df.filter("status = 'rejected'").selectExpr(
        "file_name", "line_no", "line_text", "reason"
    )


def count_lines_by_file(validated_df: DataFrame) -> DataFrame:
    """Count each file's lines by status, and the missing feature values in its accepted rows."""
    missing_count_sql = (
        f"size(filter(slice(measurements, 1, {len(FEATURES)}), cell -> cell IS NULL))"
    )
    return validated_df.groupBy("file_name").agg(
        F.expr("count(*) AS line_count"),
        *(
            F.expr(f"count_if(status = '{status}') AS {status}")
            for status in ("skipped", "accepted", "rejected")
        ),
        F.expr(
            f"sum(if(status = 'accepted', {missing_count_sql}, 0)) AS missing_cells"
        ),
    )


def get_header_columns(lines_df: DataFrame) -> DataFrame:
    """Return one row per ``file_name`` and distinct normalized ``column_name`` in its header."""
    return _extract_headers(_with_clean_text(lines_df)).selectExpr(
        "file_name", "explode(array_distinct(bound)) AS column_name"
    )


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Return the name, row count, missing count and narrowest data type of every column in every file.

    Repeated headers and lines that cannot be split into the header's columns are excluded.
    """
    is_usable = "is_data AND text != header AND NOT has_open_quote AND size(cells) <= size(names)"
    # The header line contributes a null to each column, so that a file without data lines still gets a schema.
    padded_cells_sql = f"""
        CASE WHEN {is_usable} THEN concat(cells, array_repeat('', size(names) - size(cells)))
        WHEN NOT is_data AND text != '' THEN array_repeat(string(NULL), size(names)) END"""
    cells_df = _with_parsed_cells(lines_df).selectExpr(
        "file_name", "names", f"posexplode({padded_cells_sql}) AS (place, cell)"
    )
    return cells_df.groupBy(
        "file_name",
        F.expr("place + 1 AS column_no"),
        F.expr("names[place] AS column_name"),
    ).agg(
        F.expr("count(cell) AS row_count"),
        F.expr(
            f"count_if(cell IS NOT NULL AND {is_missing_sql('cell')}) AS missing_count"
        ),
        infer_column_type("cell").alias("data_type"),
    )


def _with_clean_text(lines_df: DataFrame) -> DataFrame:
    """Add a ``text`` column with any leading byte-order mark and trailing carriage return stripped."""
    strip_bom_sql = f"coalesce(substr(line_text, if(startswith(line_text, '{_BYTE_ORDER_MARK}'), 2, 1)), '') AS text"
    return lines_df.selectExpr(
        "file_name", "line_no", "line_text", strip_bom_sql
    ).withColumn(
        "text", F.expr(r"if(endswith(text, '\r'), left(text, length(text) - 1), text)")
    )


def _with_parsed_cells(lines_df: DataFrame) -> DataFrame:
    """Join each line to its file's header and split it into ``cells``."""
    return _join_headers(_with_clean_text(lines_df)).selectExpr(
        "*",
        "text != '' AND line_no > header_no AS is_data",
        """(octet_length(text) - octet_length(replace(text, '"'))) % 2 = 1 AS has_open_quote""",
        f"{_split_line_sql('text')} AS cells",
    )


def _extract_headers(cleaned_df: DataFrame) -> DataFrame:
    """Return each file's first non-empty line, its column ``names``, and the normalized names as ``bound``."""
    first_lines_df = (
        cleaned_df.filter("text != ''")
        .groupBy("file_name")
        .agg(F.expr("min(struct(line_no, text)) AS first"))
    )
    return (
        first_lines_df.selectExpr(
            "file_name", "first.line_no AS header_no", "first.text AS header"
        )
        .selectExpr("*", f"{_split_line_sql('header')} AS names")
        .selectExpr(
            "*", "transform(names, name -> replace(lower(name), '.', '_')) AS bound"
        )
    )


def _join_headers(cleaned_df: DataFrame) -> DataFrame:
    """Join each line to its file's header and the indices of the id and measurement columns in it."""
    measurement_literals = ", ".join(map(repr, MEASUREMENTS))
    headers_df = checkpoint(
        _extract_headers(cleaned_df).selectExpr(
            "* EXCEPT (bound)",
            f"int(array_position(bound, '{KEY}')) - 1 AS id_place",
            f"transform(array({measurement_literals}), name -> int(array_position(bound, name)) - 1) AS places",
        )
    )
    row_bytes_sql = "octet_length(file_name) + 2 * octet_length(header) + 16 * size(names) + 4 * size(places)"
    if (
        headers_df.selectExpr(f"sum({row_bytes_sql})").collect()[0][0] or 0
    ) <= MAX_BROADCAST_HEADER_BYTES:
        return cleaned_df.join(F.broadcast(headers_df), "file_name", "left")
    # Too many headers to broadcast: salt the join key by line range, so that a huge file does not cause skew.
    salted_df = cleaned_df.selectExpr("*", f"line_no div {_LINES_PER_SLICE} AS slice")
    salted_headers_df = (
        salted_df.select("file_name", "slice").distinct().join(headers_df, "file_name")
    )
    return salted_df.join(salted_headers_df, ["file_name", "slice"], "left")


def _split_line_sql(text: str) -> str:
    """Return SQL that splits a line into trimmed, unquoted cells. Lines without quotes or spaces take a fast path."""
    unquote_sql = """trim(replace(substr(cell, 2, length(cell) - 2), '""', '"'))"""
    return f"""
        if(contains({text}, '"') OR contains({text}, ' '),
           transform(
               transform(regexp_extract_all(concat({text}, ','), r'{_CELL_PATTERN}'), cell -> trim(cell)),
               cell -> if(length(cell) > 1 AND startswith(cell, '"') AND endswith(cell, '"'), {unquote_sql}, cell)),
           split({text}, ','))"""
