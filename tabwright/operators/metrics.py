"""Regression metrics, prediction statistics and model selection.

The ``scored_df`` arguments follow the output schema of ``score_long``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.aggregates import ERROR_FIELDS, error_metrics, moment, moments
from tabwright.functions.columns import lookup, nan_as_null_sql
from tabwright.models.model import MODEL_KINDS, Model
from tabwright.operators.scoring import SPACES, build_model_catalog
from tabwright.operators.selection import require_numeric
from tabwright.operators.series import unpivot_columns

MODEL_KEYS = ["target_name", "model_kind"]
LEADERBOARD_FIELDS = tuple(
    f"{field}_{space}" for space in SPACES for field in ERROR_FIELDS
)


def regression_metrics(
    df: DataFrame, label: str, predictions: Sequence[str]
) -> DataFrame:
    """Compute ``n``, ``r2``, ``rmse`` and ``mae`` per prediction column, skipping rows missing it or the label."""
    require_numeric(df, [label, *predictions])
    pairs_df = unpivot_columns(
        df.selectExpr("*", f"{nan_as_null_sql(label)} AS _label"),
        predictions,
        keep=["_label"],
    )
    pairs_df = pairs_df.withColumn("value", F.expr(nan_as_null_sql("value")))
    metrics_df = pairs_df.groupBy("series").agg(
        *error_metrics("_label", "value", "n", *ERROR_FIELDS)
    )
    return metrics_df.select(
        lookup(predictions, "series", "string").alias("column_name"), "n", *ERROR_FIELDS
    )


def aggregate_by_model(
    scored_df: DataFrame, models: Sequence[Model], *aggregates: Column
) -> DataFrame:
    """Aggregate by model. A null placeholder row per model ensures that models with no scored rows still appear."""
    model_keys_df = build_model_catalog(scored_df.sparkSession, models).select(
        *MODEL_KEYS
    )
    return (
        scored_df.unionByName(model_keys_df, allowMissingColumns=True)
        .groupBy(*MODEL_KEYS)
        .agg(*aggregates)
    )


def evaluate(scored_df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute each model's ``n``, ``r2``, ``rmse`` and ``mae``, with the suffixes ``_normalized`` and ``_original``."""
    by_space = (
        error_metrics(f"true_{s}", f"predicted_{s}", "n", *ERROR_FIELDS, suffix=f"_{s}")
        for s in SPACES
    )
    return aggregate_by_model(
        scored_df,
        models,
        *(aggregate for aggregates in by_space for aggregate in aggregates),
    )


def rank_models(
    metrics_df: DataFrame, by: str, within: Sequence[str] = ()
) -> DataFrame:
    """Rank each target's models, adding ``place`` (the rank) and ``is_best``.

    Models are sorted by ``by`` descending with nulls last, and ties are broken by model kind. Pass ``within`` to
    partition the ranking by additional columns.
    """
    kind_order = F.array_position(F.lit(list(MODEL_KINDS)), F.col("model_kind"))
    window = Window.partitionBy(*within, "target_name").orderBy(
        F.desc_nulls_last(by), kind_order
    )
    return metrics_df.withColumn("place", F.row_number().over(window)).selectExpr(
        "*", "place = 1 AS is_best"
    )


def best_model(metrics_df: DataFrame, space: str) -> DataFrame:
    """Return the metrics row with the highest R2 in the given space for each target."""
    return (
        rank_models(metrics_df, f"r2_{space}")
        .filter("is_best")
        .drop("place", "is_best")
    )


def prediction_stats(scored_df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute each model's prediction count, mean, population stddev and range, and add its ``target`` parameters."""
    stats_df = aggregate_by_model(
        scored_df,
        models,
        *moments("predicted_original", "n", "mean"),
        moment("population_std", "predicted_original").alias("std"),
        *moments("predicted_original", "min_value", "max_value"),
    )
    target_params_df = build_model_catalog(scored_df.sparkSession, models).selectExpr(
        *MODEL_KEYS, "struct(log_kind, target_mean, target_scale) AS target"
    )
    return stats_df.join(F.broadcast(target_params_df), MODEL_KEYS)


def nested_metrics(metrics_df: DataFrame) -> dict:
    """Collect one target's ``evaluate`` output into a nested dict keyed by model kind and space."""
    return {
        row.model_kind: {
            space: {f: row[f"{f}_{space}"] for f in ("n", *ERROR_FIELDS)}
            for space in SPACES
        }
        for row in metrics_df.collect()
    }
