"""Streaming ingestion jobs that load delivered CSV files and check messages against the outlier fences."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.outliers import (
    DEFAULT_STRENGTH,
    Fence,
    OutlierFilter,
    Strength,
    fit_outlier_filter,
)
from tabwright.runtime.parallel import cached, run_concurrently
from tabwright.schema import KEY, TARGETS
from tabwright.sources import deliveries
from tabwright.sources.outputs import JobOutput
from tabwright.sources.tables import TRAIN, load_table
from tabwright.streaming.runner import (
    create_stream_reader,
    run_available_now,
    stream_messages,
)
from tabwright.streaming.sinks import BatchTable


def stream_load_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each CSV file under ``data_dir`` exactly once, and return line counts per file.

    Files must appear atomically, for example by being moved in. Appends to ``samples``, ``quarantine`` and ``tally``.
    """
    output = JobOutput.of(spark, output_dir, "stream_load_csv_files")
    samples_sink = BatchTable(output, "samples", deliveries.SAMPLES_SCHEMA)
    quarantine_sink = BatchTable(output, "quarantine", deliveries.REJECTS_SCHEMA)
    file_counts_sink = BatchTable(output, "tally", deliveries.FILE_COUNTS_SCHEMA)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            deliveries.validate_lines(deliveries.number_lines(batch_df))
        ) as validated_df:
            run_concurrently(
                validated_df.sparkSession,
                lambda: samples_sink.write(
                    deliveries.get_accepted_samples(validated_df), batch_id
                ),
                lambda: quarantine_sink.write(
                    deliveries.get_rejected_lines(validated_df), batch_id
                ),
                lambda: file_counts_sink.write(
                    deliveries.count_lines_by_file(validated_df), batch_id
                ),
            )

    lines_df = (
        create_stream_reader(spark, files_per_batch)
        .options(**deliveries.TEXT_OPTIONS)
        .text(data_dir)
    )
    run_available_now(
        deliveries.with_file_offsets(lines_df).writeStream.foreachBatch(load_batch),
        output,
    )
    return file_counts_sink.read()


def stream_outlier_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strength: Strength = DEFAULT_STRENGTH,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Check messages against the training table's outlier fences, and return whether each was accepted.

    The fences are fitted once, stored as ``fences.json`` and reused after a restart. Messages are appended with all
    their columns to ``accepted`` or ``quarantine``; quarantined rows include the first outlier target and its value.
    """
    output = JobOutput.of(spark, output_dir, "stream_outlier_gate")
    if not output.exists("fences.json"):
        fitted_filter = fit_outlier_filter(
            load_table(spark, data_dir, TRAIN), TARGETS, strength
        )
        output.write_json(
            "fences.json", [asdict(fence) for fence in fitted_filter.fences]
        )
    outlier_filter = OutlierFilter(
        tuple(Fence(**fence) for fence in output.read_json("fences.json"))
    )

    messages_df = stream_messages(spark, data_dir, files_per_batch)
    checked_df = outlier_filter.with_breach(messages_df, "target_name")
    accepted_sink = BatchTable(output, "accepted", messages_df.schema)
    quarantine_sink = BatchTable(output, "quarantine", checked_df.schema)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            accepted_sink.write(
                batch_df.filter("step IS NULL").drop("step", "target_name", "value"),
                batch_id,
            )
            quarantine_sink.write(batch_df.filter("step IS NOT NULL"), batch_id)

    run_available_now(checked_df.writeStream.foreachBatch(route_batch), output)
    accepted_df = accepted_sink.read().selectExpr("message_id", KEY, "true AS accepted")
    quarantined_df = quarantine_sink.read().selectExpr(
        "message_id", KEY, "false AS accepted", "target_name", "value"
    )
    return accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
