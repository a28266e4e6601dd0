"""Streaming scoring jobs. Imputation uses each model's saved fill value, so results do not depend on batching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.models.model import CLASSIC_KINDS
from tabwright.operators.imputation import count_missing
from tabwright.operators.merge import get_latest_records
from tabwright.operators.scoring import score
from tabwright.runtime.parallel import cached
from tabwright.schema import (
    DEFAULT_TARGET,
    FEATURES,
    FEED_SCHEMA,
    KEY,
    MESSAGE_VERSION_COLUMNS,
)
from tabwright.sources.bundles import load_bundle
from tabwright.sources.outputs import JobOutput
from tabwright.streaming.runner import run_available_now, stream_messages
from tabwright.streaming.sinks import BatchTable, KeyedTable

_CURRENT_PREDICTION_SCHEMA = (
    f"{KEY} bigint, message_id bigint, recorded_at timestamp, prediction double"
)


def stream_score_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str = DEFAULT_TARGET,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score every message once with a target's three models, append to ``predictions`` and return that table."""
    output = JobOutput.of(spark, output_dir, "stream_score_samples")
    models = load_bundle(spark, model_dir or data_dir, [target], CLASSIC_KINDS)
    messages_df = stream_messages(spark, data_dir, files_per_batch).withColumn(
        "filled_count", count_missing(FEATURES)
    )
    scored_df = score(messages_df, models, ["message_id", KEY, "filled_count"])
    predictions_df = scored_df.drop(*(f"{kind}_normalized" for kind in CLASSIC_KINDS))
    run_available_now(
        predictions_df.writeStream.format("parquet").option(
            "path", output.path("predictions")
        ),
        output,
    )
    return spark.read.schema(predictions_df.schema).parquet(output.path("predictions"))


def stream_upsert_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str = DEFAULT_TARGET,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the network's prediction for each sample's latest message into ``predictions`` and return that table.

    Late-arriving older versions are ignored. Messages with a null sample id are appended to ``quarantine``.
    """
    output = JobOutput.of(spark, output_dir, "stream_upsert_predictions")
    models = load_bundle(spark, model_dir or data_dir, [target], ["network"])
    predictions_table = KeyedTable(
        output,
        "predictions",
        _CURRENT_PREDICTION_SCHEMA,
        [KEY],
        MESSAGE_VERSION_COLUMNS,
    )
    quarantine_table = BatchTable(output, "quarantine", FEED_SCHEMA)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            latest_df = get_latest_records(
                batch_df.filter(f"{KEY} IS NOT NULL"), [KEY], MESSAGE_VERSION_COLUMNS
            )
            scored_df = score(
                latest_df, models, [KEY, "message_id", "recorded_at"]
            ).drop("network_normalized")
            predictions_table.upsert(
                scored_df.withColumnRenamed("network_original", "prediction"), batch_id
            )
            quarantine_table.write(batch_df.filter(f"{KEY} IS NULL"), batch_id)

    run_available_now(
        stream_messages(spark, data_dir, files_per_batch).writeStream.foreachBatch(
            upsert_batch
        ),
        output,
    )
    return predictions_table.read()
