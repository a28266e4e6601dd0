"""Jobs that ingest, validate and export samples."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import nan_to_null_array, nan_as_null
from tabwright.operators.audit import column_audit
from tabwright.operators.merge import get_latest_records, upsert, upsert_outcomes
from tabwright.runtime.parallel import cached, run_concurrently, repartition_small_scan
from tabwright.runtime.small_tables import materialize_small_table
from tabwright.schema import (
    FEATURES,
    KEY,
    MEASUREMENTS,
    MESSAGE_VERSION_COLUMNS,
    SITE,
    TARGETS,
)
from tabwright.sources import deliveries
from tabwright.sources.csv_files import read_table, standard_name
from tabwright.sources.outputs import JobOutput
from tabwright.sources.tables import (
    FEED,
    HOLDOUT,
    TEST,
    TRAIN,
    load_delivered_lines,
    load_table,
)


def load_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw lines in ``csv_lines`` into typed samples, mapping columns by each file's header.

    Writes valid rows to ``samples.parquet`` and rejected lines to ``quarantine.parquet``, with their file, line
    number and rejection reason.
    """
    return _ingest_lines(
        load_delivered_lines(spark, data_dir),
        JobOutput.of(spark, output_dir, "load_csv_files"),
    )


def load_csv_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a directory of CSV files, with the same validation and outputs as ``load_csv_files``."""
    return _ingest_lines(
        deliveries.read_lines(spark, data_dir),
        JobOutput.of(spark, output_dir, "load_csv_folder"),
    )


def rejected_csv_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the CSV lines that fail validation, with their rejection reasons."""
    rejected = deliveries.get_rejected_lines(
        deliveries.validate_lines(load_delivered_lines(spark, data_dir))
    )
    return JobOutput.of(spark, output_dir, "rejected_csv_lines").parquet(
        "quarantine", rejected
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's schema from all of its lines."""
    return deliveries.infer_schemas(load_delivered_lines(spark, data_dir))


def import_csv_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str = TRAIN,
) -> DataFrame:
    """Convert a well-formed CSV file or directory to ``<table>.parquet``, inferring types and standardizing names.

    The output directory can be used as the ``data_dir`` of other jobs.
    """
    df = read_table(spark, data_dir)
    renamed = df.toDF(*map(standard_name, df.columns))
    return JobOutput.of(spark, output_dir, "import_csv_table").parquet(table, renamed)


def export_samples_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the training table to the CSV directory ``samples`` and return the rows read back from it."""
    train = load_table(spark, data_dir, TRAIN)
    path = JobOutput.of(spark, output_dir, "export_samples_csv").csv(
        "samples", repartition_small_scan(train, KEY)
    )
    return _pack_features(read_table(spark, path, train.schema), [KEY], [SITE])


def audit_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit each expected column of the four sample tables: presence, type, missing values, infinities and range.

    Writes the number of missing feature values per table to ``missing_feature_cells.json``.
    """
    tables = (TRAIN, TEST, HOLDOUT, FEED)

    def audit_table(table: str) -> DataFrame:
        audit = column_audit(load_table(spark, data_dir, table), MEASUREMENTS)
        return materialize_small_table(
            audit.select(F.lit(table).alias("table_name"), "*")
        )

    audits = run_concurrently(spark, *(partial(audit_table, table) for table in tables))
    missing_counts = {
        table: sum(
            row.missing_count or 0
            for row in audit.collect()
            if row.column_name in FEATURES
        )
        for table, audit in zip(tables, audits)
    }
    JobOutput.of(spark, output_dir, "audit_columns").note(
        "missing_feature_cells", missing_counts
    )
    return reduce(DataFrame.union, audits)


def merge_feed_into_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest message per sample into the training table and return each row with its merge outcome.

    Writes the merged table to ``train_samples.parquet``, the applied messages to ``changes.parquet`` and messages
    with a null id to ``quarantine.parquet``. The merge is idempotent and does not modify its inputs.
    """
    output = JobOutput.of(spark, output_dir, "merge_feed_into_training")
    train = load_table(spark, data_dir, TRAIN)
    feed = load_table(spark, data_dir, FEED)
    latest_messages = get_latest_records(
        feed.filter(f"{KEY} IS NOT NULL"), [KEY], MESSAGE_VERSION_COLUMNS
    )
    null_key_messages = get_latest_records(
        feed.filter(f"{KEY} IS NULL"), ["message_id"], ["received_at"]
    )
    changes, _ = run_concurrently(
        spark,
        lambda: output.parquet("changes", upsert_outcomes(train, latest_messages, KEY)),
        lambda: output.parquet("quarantine", null_key_messages),
    )
    merged = output.publish_parquet(
        TRAIN, upsert(repartition_small_scan(train, KEY), changes, KEY)
    )
    with_outcomes = merged.join(
        changes.select(KEY, "outcome", "message_id"), KEY, "left"
    )
    return _pack_features(with_outcomes, [KEY, "outcome", "message_id"]).fillna(
        {"outcome": "kept"}
    )


def validate_and_write_samples(lines: DataFrame, output: JobOutput) -> DataFrame:
    """Judge delivered lines once, write ``samples.parquet`` and ``quarantine.parquet``, and return the former."""
    with cached(deliveries.validate_lines(lines)) as validated:
        samples, _ = run_concurrently(
            output.spark,
            lambda: output.parquet(
                "samples", deliveries.get_accepted_samples(validated)
            ),
            lambda: output.parquet(
                "quarantine", deliveries.get_rejected_lines(validated)
            ),
        )
    return samples


def _ingest_lines(lines: DataFrame, output: JobOutput) -> DataFrame:
    return _pack_features(
        validate_and_write_samples(lines, output), ["file_name", "line_no", KEY]
    )


def _pack_features(
    samples: DataFrame, leading_cols: Sequence[str], trailing_cols: Sequence[str] = ()
) -> DataFrame:
    """Pack the features into one array column and replace NaN with null in features and targets."""
    return samples.select(
        *leading_cols,
        nan_to_null_array(FEATURES).alias("features"),
        *map(nan_as_null, TARGETS),
        *trailing_cols,
    )
