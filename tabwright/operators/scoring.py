"""Batch and streaming model inference.

Scoring is map-only. Models are broadcast, and each row's features are sent to Python once via Arrow, regardless of
the number of models. All other columns stay in the JVM, where the inverse target transform also runs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import column, finite, lookup, quote, double_array
from tabwright.functions.target import clip_to_safe_range, from_label, to_label
from tabwright.models.model import Model
from tabwright.models.network import Network
from tabwright.operators.ordering import with_places
from tabwright.operators.preparation import TrainingSet
from tabwright.operators.selection import require_numeric
from tabwright.runtime import broadcasts
from tabwright.runtime.partials import as_matrix
from tabwright.runtime.small_tables import create_local_df

SPACES = ("normalized", "original")

_CATALOG_FIELDS = {
    "target_name": "string",
    "model_kind": "string",
    "log_kind": "string",
    "target_mean": "double",
    "target_scale": "double",
    "is_clipped": "boolean",
}


def predict_array(
    df: DataFrame,
    models: Sequence[Model],
    fill_value: float | None = None,
    repeatable: bool = True,
) -> Column:
    """Return an array column with each model's normalized prediction for each row of ``df``.

    Features are matched by their saved names. Non-finite values are imputed with ``fill_value`` (by default, each
    model's own), so rows are scored independently. With ``repeatable=False``, networks need a third of the matrix
    multiplications, but a row's last digits may depend on its position in the batch, which is fine for aggregates.
    """
    features = list(dict.fromkeys(name for model in models for name in model.features))
    require_numeric(df, features)
    predictor_specs = [
        (
            model.predictor,
            [features.index(name) for name in model.features],
            model.fill_value if fill_value is None else fill_value,
        )
        for model in models
    ]
    broadcast_specs = broadcasts.broadcast_checked(
        df.sparkSession, predictor_specs, _total_model_bytes(models)
    )

    @F.arrow_udf("array<double>")
    def predict(batch: pa.Array) -> pa.Array:
        matrix = as_matrix(batch, len(features))
        outputs = []
        with np.errstate(over="ignore", invalid="ignore"):
            for predictor, feature_indices, fill in broadcast_specs.value:
                inputs = matrix.take(feature_indices, axis=1)
                options = (
                    {"repeatable": repeatable} if isinstance(predictor, Network) else {}
                )
                outputs.append(
                    predictor.predict(
                        np.where(np.isfinite(inputs), inputs, fill), **options
                    )
                )
        flat = np.column_stack(outputs).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(flat) + 1, len(outputs), dtype=np.int32), flat
        )

    return predict(double_array(features))


def score(
    df: DataFrame,
    models: Sequence[Model],
    keep: Sequence[str],
    fill_value: float | None = None,
) -> DataFrame:
    """Score each row with one target's models, returning ``keep``, ``<kind>_normalized`` and ``<kind>_original``."""
    predictions = []
    for index, model in enumerate(models):
        output = F.expr(f"_outputs[{index}]")
        predictions.append(output.alias(f"{model.kind}_normalized"))
        predictions.append(
            model.in_target_units(output).alias(f"{model.kind}_original")
        )
    keep_cols = [column(name) for name in keep]
    return df.select(
        *keep_cols, predict_array(df, models, fill_value).alias("_outputs")
    ).select(*keep_cols, *predictions)


def score_long(
    df: DataFrame,
    models: Sequence[Model],
    keep: Sequence[str] = (),
    fill_value: float | None = None,
    repeatable: bool = True,
) -> DataFrame:
    """Score ``df`` with models for any number of targets, returning one row per input row and model.

    The result has ``keep``, ``target_name``, ``model_kind`` and the ``true_`` and ``predicted_`` values on both the
    normalized and original scales. True values are null if the target is missing or non-finite; the normalized one is
    also null if the log transform is undefined. Models that together exceed the broadcast limit use separate scans.
    """
    if len(models) > 1 and _total_model_bytes(models) > broadcasts.MAX_BROADCAST_BYTES:
        first, second = (
            score_long(df, half, keep, fill_value, repeatable)
            for half in (models[::2], models[1::2])
        )
        return first.union(second)
    targets = [
        target
        for target in dict.fromkeys(model.target for model in models)
        if target in df.columns
    ]
    target_indices = [
        targets.index(model.target) if model.target in targets else -1
        for model in models
    ]
    entries = [[dict(zip(_CATALOG_FIELDS, _catalog_entry(model)))] for model in models]
    entry_type = ", ".join(
        f"{name}: {data_type}" for name, data_type in _CATALOG_FIELDS.items()
    )
    outputs = df.select(
        *map(column, keep),
        double_array(targets).cast("array<double>").alias("_truths"),
        F.posexplode(predict_array(df, models, fill_value, repeatable)).alias(
            "_model", "predicted_normalized"
        ),
    ).select(
        "*",
        F.get("_truths", lookup(target_indices, "_model", "int")).alias("_truth"),
        F.inline(lookup(entries, "_model", f"array<struct<{entry_type}>>")),
    )
    transform_cols = [
        column(name) for name in ("log_kind", "target_mean", "target_scale")
    ]
    denormalized = from_label("predicted_normalized", *transform_cols)
    return outputs.select(
        *map(column, [*keep, "target_name", "model_kind"]),
        finite("_truth").alias("true_original"),
        to_label("_truth", *transform_cols).alias("true_normalized"),
        "predicted_normalized",
        F.when(column("is_clipped"), clip_to_safe_range(denormalized))
        .otherwise(denormalized)
        .alias("predicted_original"),
    )


def validation_predictions(data: TrainingSet, models: Sequence[Model]) -> DataFrame:
    """Return each validation row's key with its true and predicted values on the normalized and original scales."""
    ground_truth = {"true_normalized": data.label, "true_original": finite(data.target)}
    return score(
        data.validation.withColumns(ground_truth), models, [data.key, *ground_truth]
    )


def to_long_format(predictions: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Unpivot the output of ``score`` to the ``score_long`` format so stored predictions can be summarized."""
    prediction_cols = [f"{model.kind}_{space}" for model in models for space in SPACES]
    stack_args = ", ".join(
        f"'{model.kind}', {model.kind}_normalized, {model.kind}_original"
        for model in models
    )
    return predictions.selectExpr(
        *(quote(name) for name in predictions.columns if name not in prediction_cols),
        f"stack({len(models)}, {stack_args}) AS (model_kind, predicted_normalized, predicted_original)",
    ).withColumn("target_name", F.lit(models[0].target))


def preview_predictions(scored: DataFrame, key: str, n: int | None = 5) -> DataFrame:
    """Return the first ``n`` rows by ``key`` (all rows if ``n`` is None), with the row number in ``place``."""
    if n is None:
        return with_places(scored, [], [key]).selectExpr(
            "place", *map(quote, scored.columns)
        )
    preview = scored.orderBy(column(key)).limit(n).toArrow()
    row_numbers = pa.array(range(1, preview.num_rows + 1), pa.int32())
    return scored.sparkSession.createDataFrame(
        preview.add_column(0, "place", row_numbers)
    )


def build_model_catalog(spark: SparkSession, models: Sequence[Model]) -> DataFrame:
    """Return one row per model with its target, kind and target transform."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _CATALOG_FIELDS.items()
    )
    return create_local_df(spark, map(_catalog_entry, models), schema)


def _total_model_bytes(models: Sequence[Model]) -> int:
    return sum(model.predictor.nbytes for model in models)


def _catalog_entry(model: Model) -> tuple:
    transform = model.transform
    return (
        model.target,
        model.kind,
        transform.log_kind,
        transform.mean,
        transform.scale,
        model.is_clipped,
    )
