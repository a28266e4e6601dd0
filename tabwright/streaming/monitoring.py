"""Streaming jobs that update statistics and models from running aggregates, without rereading earlier rows."""

from __future__ import annotations

import io
from collections.abc import Sequence
from dataclasses import asdict, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.aggregates import ERROR_FIELDS, error_metrics, moments
from tabwright.functions.columns import finite, lookup, double_array
from tabwright.models.linear import CoMoments, RegressionProblem, compute_co_moments
from tabwright.operators.scoring import score_long
from tabwright.operators.selection import require_numeric
from tabwright.plans.training import build_coefficient_table
from tabwright.runtime.small_tables import create_local_df
from tabwright.runtime.storage import Folder
from tabwright.schema import DEFAULT_TARGET, MEASUREMENTS, TARGETS
from tabwright.sources.bundles import load_bundle, save_bundle
from tabwright.sources.outputs import JobOutput
from tabwright.sources.tables import TRAIN, load_table
from tabwright.streaming.runner import run_available_now, stream_messages, stream_table
from tabwright.streaming.sinks import BatchTable, KeyedTable, format_batch_name

_PROFILE_FIELDS = (
    "n",
    "missing_count",
    "mean",
    "std",
    "min_value",
    "max_value",
    "skewness",
    "kurtosis",
)
_SECONDS_PER_DAY = 86_400


def stream_running_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the running counts, moments and range of every feature and target over all messages.

    Writes the complete ``profile`` after each batch and returns the latest one.
    """
    output = JobOutput.of(spark, output_dir, "stream_running_profile")
    messages_df = stream_messages(spark, data_dir, files_per_batch)
    long_df = messages_df.select(
        F.posexplode(double_array(MEASUREMENTS)).alias("series", "value")
    )
    stats_df = (
        long_df.withColumn("value", finite("value"))
        .groupBy("series")
        .agg(*moments("value", *_PROFILE_FIELDS))
    )
    profile_df = stats_df.select(
        lookup(MEASUREMENTS, "series", "string").alias("column_name"), *_PROFILE_FIELDS
    )
    profile_sink = BatchTable(output, "profile", profile_df.schema)
    run_available_now(
        profile_df.writeStream.outputMode("complete").foreachBatch(profile_sink.write),
        output,
    )
    all_columns_df = create_local_df(spark, zip(MEASUREMENTS), "column_name string")
    return all_columns_df.join(profile_sink.latest(), "column_name", "left").fillna(
        0, ["n", "missing_count"]
    )


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    targets: Sequence[str] = TARGETS,
    kind: str = "boosted",
    model_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track error metrics per target and UTC recording day, on normalized labels, as labelled messages arrive.

    A late message updates its day's row in the ``metrics`` table, which is returned.
    """
    output = JobOutput.of(spark, output_dir, "stream_daily_metrics")
    models = load_bundle(spark, model_dir or data_dir, targets, [kind])
    utc_day = F.expr(
        f"date_from_unix_date(int(floor(unix_seconds(recorded_at) / {_SECONDS_PER_DAY})))"
    )
    messages_df = stream_messages(spark, data_dir, files_per_batch).filter(
        "recorded_at IS NOT NULL"
    )
    scored_df = score_long(
        messages_df.withColumn("recorded_day", utc_day), models, ["recorded_day"]
    )
    keys = ["recorded_day", "target_name"]
    daily_metrics_df = (
        scored_df.filter("true_normalized IS NOT NULL")
        .groupBy(*keys)
        .agg(
            *error_metrics(
                "true_normalized", "predicted_normalized", "n", *ERROR_FIELDS
            )
        )
    )

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))

    sink = KeyedTable(
        output, "metrics", with_batch_id(daily_metrics_df, 0).schema, keys, ["batch_id"]
    )
    writer = daily_metrics_df.writeStream.outputMode("update")
    run_available_now(
        writer.foreachBatch(
            lambda df, batch_id: sink.upsert(with_batch_id(df, batch_id), batch_id)
        ),
        output,
    )
    return sink.read().drop("batch_id")


def stream_refresh_linear_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str = DEFAULT_TARGET,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally refit a target's linear model as training rows arrive, matching a batch fit on all rows.

    Reuses the saved model's fill value and target transform. Each batch merges its co-moments into those under
    ``sums`` and publishes a bundle under ``models``. Returns the latest model's coefficients, one row per feature.
    """
    output = JobOutput.of(spark, output_dir, "stream_refresh_linear_model")
    [base_model] = load_bundle(spark, model_dir or data_dir, [target], ["linear"])
    train_df = stream_table(
        spark,
        data_dir,
        TRAIN,
        load_table(spark, data_dir, TRAIN).schema,
        files_per_batch,
    )
    require_numeric(train_df, [target, *base_model.features])
    state_folder = output.child("sums")
    models_folder = output.child("models")

    def refresh_model(batch_df: DataFrame, batch_id: int) -> None:
        [co_moments] = compute_co_moments(
            batch_df,
            base_model.features,
            [
                RegressionProblem(
                    base_model.transform.normalize(target), base_model.fill_value
                )
            ],
        )
        # Merge with the previous batch's state rather than the latest file, so that replaying a batch is idempotent.
        if batch_id:
            co_moments = _read_comoments(
                state_folder, f"{format_batch_name(batch_id - 1)}.npz"
            ).merge(co_moments)
        buffer = io.BytesIO()
        np.savez(buffer, **asdict(co_moments))
        state_folder.write_bytes(
            f"{format_batch_name(batch_id)}.npz", buffer.getvalue()
        )
        if co_moments.n:
            save_bundle(
                spark,
                [replace(base_model, predictor=co_moments.least_squares())],
                models_folder.path(format_batch_name(batch_id)),
            )

    run_available_now(train_df.writeStream.foreachBatch(refresh_model), output)
    co_moments = next(
        (
            _read_comoments(state_folder, name)
            for name in reversed(state_folder.matching("batch-*.npz"))
        ),
        None,
    )
    n = co_moments.n if co_moments else 0
    model = replace(base_model, predictor=co_moments.least_squares()) if n else None
    return build_coefficient_table(spark, model).selectExpr(
        "feature_name", f"{n}L AS n", "* EXCEPT (feature_name)"
    )


def _read_comoments(folder: Folder, name: str) -> CoMoments:
    arrays = dict(np.load(io.BytesIO(folder.read_bytes(name))))
    return CoMoments(**{**arrays, "n": int(arrays["n"])})
