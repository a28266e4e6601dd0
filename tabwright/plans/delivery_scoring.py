"""Batch scoring jobs that generate predictions from delivered CSV files, scoring each file independently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.aggregates import ERROR_FIELDS, error_metrics
from tabwright.functions.columns import finite_sql
from tabwright.models.model import CLASSIC_KINDS, Model
from tabwright.operators.grouped import pooled_median_by
from tabwright.operators.metrics import MODEL_KEYS, rank_models
from tabwright.operators.scoring import SPACES, score_long
from tabwright.plans.ingest import validate_and_write_samples
from tabwright.runtime.parallel import run_concurrently
from tabwright.runtime.scratch import ScratchFolder
from tabwright.runtime.small_tables import broadcast_if_small
from tabwright.schema import FEATURES, KEY, TARGETS
from tabwright.sources import deliveries
from tabwright.sources.bundles import load_bundle
from tabwright.sources.outputs import JobOutput
from tabwright.sources.tables import load_delivered_lines

MODEL_KINDS = (*CLASSIC_KINDS, "network")

_LINE_KEY_COLUMNS = ("file_name", "line_no")


def score_csv_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict all targets for every valid line of ``csv_lines``, once per model kind.

    Missing features are imputed with the per-file pooled median, so no file affects another; a file with no finite
    feature values is not scored. Writes the same outputs as ``load_csv_files``, plus ``predictions.parquet``, the
    ``predictions`` CSV folder partitioned by file and model kind, and ``metrics`` as JSON Lines for every target
    column present in a file.
    """
    models = load_bundle(spark, model_dir or data_dir, TARGETS, MODEL_KINDS)
    output = JobOutput.of(spark, output_dir, "score_csv_deliveries")
    return _score_lines(load_delivered_lines(spark, data_dir), models, output)


def score_csv_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score a folder of delivered CSV files like ``score_csv_deliveries``, using the model bundle in ``model_dir``."""
    if not model_dir:
        raise ValueError("Name the folder of the saved models as model_dir")
    models = load_bundle(spark, model_dir, TARGETS, MODEL_KINDS)
    output = JobOutput.of(spark, output_dir, "score_csv_folder")
    return _score_lines(deliveries.read_lines(spark, data_dir), models, output)


def _score_lines(
    lines_df: DataFrame, models: Sequence[Model], output: JobOutput
) -> DataFrame:
    imputed_df = _impute_by_file(validate_and_write_samples(lines_df, output))
    pivot_exprs = (
        F.expr(f"max(if(target_name = '{name}', predicted_original, NULL)) AS {name}")
        for name in TARGETS
    )
    with ScratchFolder(output.spark, "scored-lines") as scratch:
        scored_df = scratch.store(
            score_long(imputed_df, models, [*_LINE_KEY_COLUMNS, KEY, "fill_value"])
        )
        wide_df = scored_df.groupBy(
            *_LINE_KEY_COLUMNS, "model_kind", KEY, "fill_value"
        ).agg(*pivot_exprs)
        metrics_df = _compute_file_metrics(
            scored_df, deliveries.get_header_columns(lines_df)
        )
        result_df, _ = run_concurrently(
            output.spark,
            lambda: output.parquet("predictions", wide_df),
            lambda: metrics_df.write.json(
                output.vacate("metrics"), ignoreNullFields=False
            ),
        )
    output.csv(
        "predictions",
        result_df.select("file_name", "model_kind", KEY, *TARGETS),
        ["file_name", "model_kind"],
    )
    return result_df


def _impute_by_file(samples_df: DataFrame) -> DataFrame:
    medians_df = pooled_median_by(samples_df, "file_name", FEATURES).withColumnRenamed(
        "median", "fill_value"
    )
    feature_exprs = (
        f"coalesce({finite_sql(name)}, fill_value) AS {name}" for name in FEATURES
    )
    joined_df = samples_df.join(broadcast_if_small(medians_df), "file_name")
    return joined_df.selectExpr(
        *_LINE_KEY_COLUMNS, KEY, "fill_value", *feature_exprs, *TARGETS
    )


def _compute_file_metrics(scored_df: DataFrame, columns: DataFrame) -> DataFrame:
    """Compute each model's normalized and original-scale errors, and the best model, for every target in each file."""
    has_label = F.col("true_normalized").isNotNull()
    evaluation_df = scored_df.withColumn(
        "true_original", F.when(has_label, F.col("true_original"))
    )
    agg_exprs = (
        F.struct(
            *error_metrics(f"true_{s}", f"predicted_{s}", "n", *ERROR_FIELDS)
        ).alias(s)
        for s in SPACES
    )
    metrics_df = evaluation_df.groupBy("file_name", *MODEL_KEYS).agg(*agg_exprs)
    matched_df = metrics_df.join(
        columns.toDF("file_name", "target_name"), ["file_name", "target_name"], "semi"
    )
    ranked_df = rank_models(matched_df, "original.r2", within=["file_name"])
    return ranked_df.groupBy("file_name", "target_name").agg(
        F.expr(
            f"map_from_entries(collect_list(struct(model_kind, struct({', '.join(SPACES)})))) AS models"
        ),
        F.expr("min_by(model_kind, place) AS best_model"),
    )
