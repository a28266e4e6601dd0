"""Jobs that apply saved models to the test, hold-out and training tables.

Models are loaded from the bundle in ``model_dir``, which defaults to ``data_dir``. A job fails before scoring if a
required model is missing or incomplete. Unless documented otherwise, missing values are imputed with the pooled
median of the table being scored. With ``saved_fill``, each model's saved fill value is used instead, which avoids a
scan and makes each row's prediction independent of the other rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.aggregates import ERROR_FIELDS, error_metrics
from tabwright.functions.columns import finite, is_finite
from tabwright.functions.target import clip_to_safe_range, in_log_domain, to_label
from tabwright.models.fitting import TreeSettings, fit_classic_models
from tabwright.models.model import CLASSIC_KINDS, MODEL_KINDS, NETWORK_KINDS, Model
from tabwright.operators import metrics, scoring
from tabwright.operators.imputation import pooled_median
from tabwright.operators.metrics import MODEL_KEYS
from tabwright.operators.profile import Profile, ColumnView
from tabwright.operators.scoring import SPACES
from tabwright.plans.preparation import load_training_set
from tabwright.plans.training import BUNDLE_DIR
from tabwright.runtime.parallel import run_concurrently, repartition_small_scan
from tabwright.runtime.session import checkpoint
from tabwright.runtime.small_tables import materialize_small_table
from tabwright.schema import DEFAULT_TARGET, KEY, SITE, TARGETS
from tabwright.sources.bundles import load_bundle, save_bundle
from tabwright.sources.csv_files import read_table
from tabwright.sources.outputs import JobOutput
from tabwright.sources.tables import (
    HOLDOUT,
    TEST,
    TRAIN,
    get_feature_columns,
    load_table,
)

_STATISTICS_SCHEMA = (
    "target_name string, model_kind string, n bigint, mean double, std double, min_value double, max_value double, "
    "target struct<log_kind: string, target_mean: double, target_scale: double>"
)


class ScoringBatch(NamedTuple):
    """Input rows, models and fill value for scoring. A ``fill_value`` of None uses each model's saved value."""

    rows: DataFrame
    models: list[Model]
    fill_value: float | None

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        table: str,
        model_dir: str | None,
        targets: Sequence[str] | None,
        kinds: Sequence[str],
        saved_fill: bool = False,
    ) -> ScoringBatch:
        rows = load_table(spark, data_dir, table)
        models, median = run_concurrently(
            spark,
            lambda: load_bundle(spark, model_dir or data_dir, targets, kinds),
            lambda: (
                None if saved_fill else pooled_median(rows, get_feature_columns(rows))
            ),
        )
        return cls(rows, models, median)

    def of(self, rows: DataFrame) -> ScoringBatch:
        """Return a batch for ``rows`` with the same models and fill value."""
        return self._replace(rows=rows)

    def score(self, *keep: str) -> DataFrame:
        return scoring.score(self.rows, self.models, keep, self.fill_value)

    def score_long(self, *keep: str) -> DataFrame:
        return scoring.score_long(self.rows, self.models, keep, self.fill_value)


def score_test_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str = DEFAULT_TARGET,
    model_dir: str | None = None,
    saved_fill: bool = False,
) -> DataFrame:
    """Score the test rows with a target's boosted, forest and linear models, in normalized and original units.

    Writes ``predictions.parquet``, one CSV directory per model, the CSV directory ``combined`` in original units,
    and the JSON report ``statistics``.
    """
    output = JobOutput.of(spark, output_dir, "score_test_samples")
    batch = ScoringBatch.load(
        spark, data_dir, TEST, model_dir, [target], CLASSIC_KINDS, saved_fill
    )
    predictions = output.parquet("predictions", batch.score(KEY))
    _write_predictions(output, predictions, batch.models)
    return predictions


def score_from_reloaded_bundle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str = DEFAULT_TARGET,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train the three classic models, save them to ``bundle``, and score the test rows with the reloaded models."""
    bundle_path = JobOutput.of(spark, output_dir, "score_from_reloaded_bundle").path(
        BUNDLE_DIR
    )
    save_bundle(
        spark,
        fit_classic_models(load_training_set(spark, data_dir, target), settings),
        bundle_path,
    )
    predictions = ScoringBatch.load(
        spark, data_dir, TEST, bundle_path, [target], CLASSIC_KINDS
    ).score(KEY)
    return predictions.select(KEY, *(f"{kind}_original" for kind in CLASSIC_KINDS))


def evaluate_holdout_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str = DEFAULT_TARGET,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate the classic models on the hold-out rows, in normalized and original units, and flag the best one.

    Writes the same outputs as ``score_test_samples``, plus ``metrics.json`` and ``labels.json``, which counts the
    rows excluded from evaluation. If the target column is missing, the rows are only scored and the result is empty.
    """
    output = JobOutput.of(spark, output_dir, "evaluate_holdout_samples")
    batch = ScoringBatch.load(
        spark, data_dir, HOLDOUT, model_dir, [target], CLASSIC_KINDS
    )
    models = batch.models
    is_labelled = target in batch.rows.columns
    actual = finite(target) if is_labelled else F.lit(None).cast("double")
    scored = batch.of(batch.rows.withColumn("true_original", actual)).score(
        KEY, "true_original"
    )
    predictions = output.parquet("predictions", scored)

    transform_cols = [
        F.col(field) for field in ("log_kind", "target_mean", "target_scale")
    ]
    long_df = scoring.to_long_format(predictions, models).join(
        F.broadcast(scoring.build_model_catalog(spark, models)), MODEL_KEYS
    )
    labelled = long_df.withColumn(
        "true_normalized", to_label("true_original", *transform_cols)
    ).dropna(subset="true_normalized")
    _, ranked, [counts] = run_concurrently(
        spark,
        lambda: _write_predictions(output, predictions, models),
        lambda: materialize_small_table(
            metrics.rank_models(
                metrics.evaluate(labelled, models), "r2_original"
            ).filter(F.lit(is_labelled))
        ),
        predictions.selectExpr(
            "count(*) AS rows", "count(true_original) AS labelled"
        ).collect,
    )
    if is_labelled:
        model_metrics = metrics.nested_metrics(ranked)
        out_of_domain = {
            kind: counts.labelled - scores["normalized"]["n"]
            for kind, scores in model_metrics.items()
        }
        output.note("metrics", model_metrics)
        output.note(
            "labels",
            {
                "unlabelled_rows": counts.rows - counts.labelled,
                "out_of_domain_labels": out_of_domain,
            },
        )
    stack_args = ", ".join(f"'{s}', n_{s}, r2_{s}, rmse_{s}, mae_{s}" for s in SPACES)
    return ranked.selectExpr(
        "model_kind", f"stack(2, {stack_args}) AS (space, n, r2, rmse, mae)", "is_best"
    )


def score_with_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str = DEFAULT_TARGET,
    model_dir: str | None = None,
    saved_fill: bool = False,
) -> DataFrame:
    """Score the test rows with a target's all-feature network. The prediction column is named after the target.

    Writes the CSV directories ``predictions`` and ``examples``, and the JSON report ``statistics``.
    """
    output = JobOutput.of(spark, output_dir, "score_with_network")
    batch = ScoringBatch.load(
        spark, data_dir, TEST, model_dir, [target], ["network"], saved_fill
    )
    scored = checkpoint(batch.score_long(KEY))
    predictions = scored.select(KEY, F.col("predicted_original").alias(target))
    run_concurrently(
        spark,
        lambda: output.csv("predictions", predictions),
        lambda: output.csv_reports(
            examples=scoring.preview_predictions(predictions, KEY)
        ),
        lambda: output.json_report(
            "statistics", metrics.prediction_stats(scored, batch.models)
        ),
    )
    return predictions


def score_networks_all_targets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    targets: Sequence[str] = TARGETS,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the test rows with both networks of every target, imputing with each model's saved fill value.

    Writes ``predictions.parquet``, partitioned by target.
    """
    output = JobOutput.of(spark, output_dir, "score_networks_all_targets")
    models = load_bundle(spark, model_dir or data_dir, targets, NETWORK_KINDS)
    scored = scoring.score_long(load_table(spark, data_dir, TEST), models, [KEY])
    predictions = scored.selectExpr(
        KEY, *MODEL_KEYS, "predicted_original AS prediction"
    )
    return output.parquet("predictions", predictions, "target_name")


def prediction_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Summarize every saved model's test predictions in the JSON report ``statistics`` and return its contents."""
    batch = ScoringBatch.load(spark, data_dir, TEST, model_dir, None, MODEL_KINDS)
    statistics = metrics.prediction_stats(
        batch.of(repartition_small_scan(batch.rows, KEY)).score_long(), batch.models
    )
    path = JobOutput.of(spark, output_dir, "prediction_statistics").json_report(
        "statistics", statistics
    )
    report = spark.read.json(path, _STATISTICS_SCHEMA, mode="FAILFAST")
    return report.selectExpr(
        "* EXCEPT (target)", "target.target_mean", "target.target_scale"
    )


def prediction_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = DEFAULT_TARGET,
    model_dir: str | None = None,
    bins: int = 30,
) -> DataFrame:
    """Compute a histogram of the test predictions for each of a target's classic models."""
    return (
        _profile_predictions(spark, data_dir, target, model_dir)
        .histogram(bins)
        .drop("density")
    )


def prediction_box_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = DEFAULT_TARGET,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute box plot statistics of the test predictions for each of a target's classic models."""
    return (
        _profile_predictions(spark, data_dir, target, model_dir)
        .box_stats()
        .selectExpr(
            "model_kind",
            "n",
            "q1",
            "median",
            "q3",
            "whisker_low",
            "whisker_high",
            "below_count + above_count AS outside_count",
        )
    )


def preview_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = DEFAULT_TARGET,
    model_dir: str | None = None,
    n: int = 5,
) -> DataFrame:
    """Return actual values and network predictions for the ``n`` labelled hold-out rows with the lowest ids."""
    batch = ScoringBatch.load(
        spark, data_dir, HOLDOUT, model_dir, [target], ["network"]
    )
    first_rows = batch.rows.filter(in_log_domain(target)).orderBy(KEY).limit(n)
    scored = batch.of(
        first_rows.withColumn("actual", clip_to_safe_range(target))
    ).score(KEY, "actual")
    return scoring.preview_predictions(
        scored.selectExpr(KEY, "actual", "network_original AS predicted"), KEY, n
    )


def prediction_series(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = DEFAULT_TARGET,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the classic models' test predictions in long format, with zero-based row numbers by ascending id."""
    batch = ScoringBatch.load(spark, data_dir, TEST, model_dir, [target], CLASSIC_KINDS)
    # Sorting reads its input twice, so checkpoint the predictions to avoid recomputing them.
    numbered = scoring.to_long_format(
        scoring.preview_predictions(checkpoint(batch.score(KEY)), KEY, None),
        batch.models,
    )
    return numbered.selectExpr(
        "model_kind", "place - 1 AS row_no", KEY, "predicted_original AS prediction"
    )


def predicted_versus_actual(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    targets: Sequence[str] = TARGETS,
    model_dir: str | None = None,
) -> DataFrame:
    """Pair each finite hold-out label with its target's classic model predictions, in normalized and original units.

    Writes ``predictions.parquet``, partitioned by target.
    """
    batch = ScoringBatch.load(
        spark, data_dir, HOLDOUT, model_dir, targets, CLASSIC_KINDS
    )
    labelled = batch.score_long(KEY).filter("true_original IS NOT NULL")
    return JobOutput.of(spark, output_dir, "predicted_versus_actual").parquet(
        "predictions", labelled, "target_name"
    )


def evaluate_saved_networks(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Evaluate every saved network on all labelled training rows, clipping labels the same way as predictions.

    Missing values are imputed with each model's saved fill value.
    """
    models = load_bundle(spark, model_dir or data_dir, None, NETWORK_KINDS)
    train = repartition_small_scan(load_table(spark, data_dir, TRAIN), KEY)
    scored = scoring.score_long(train, models, repeatable=False).filter(
        "true_original > -1"
    )
    return metrics.aggregate_by_model(
        scored.withColumn("label", clip_to_safe_range("true_original")),
        models,
        F.expr("count(label) AS n"),
        F.expr("count_if(label != true_original) AS clipped_labels"),
        *error_metrics("label", "predicted_original", *ERROR_FIELDS),
    )


def best_model_per_target(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Rank each target's saved models by their R2 on the hold-out table, in original units."""
    return _rank_on_holdout(
        ScoringBatch.load(spark, data_dir, HOLDOUT, model_dir, None, MODEL_KINDS)
    )


def predict_all_targets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict every target for the test rows, using the saved model with the best hold-out R2 for each.

    Requires a model of every kind for each target. Writes the CSV directories ``predictions`` and ``chosen_models``.
    """
    output = JobOutput.of(spark, output_dir, "predict_all_targets")
    test = load_table(spark, data_dir, TEST)
    holdout = ScoringBatch.load(
        spark, data_dir, HOLDOUT, model_dir, TARGETS, MODEL_KINDS
    )
    best_models, fill_value = run_concurrently(
        spark,
        lambda: materialize_small_table(_rank_on_holdout(holdout).filter("place = 1")),
        lambda: pooled_median(test, get_feature_columns(test)),
    )
    best_kind_by_target = {
        row.target_name: row.model_kind for row in best_models.collect()
    }
    models = [
        model
        for model in holdout.models
        if best_kind_by_target[model.target] == model.kind
    ]
    prediction_cols = {
        m.target: m.in_target_units(F.expr(f"outputs[{index}]"))
        for index, m in enumerate(models)
    }
    scored = test.select(
        KEY, scoring.predict_array(test, models, fill_value).alias("outputs")
    )
    predictions = scored.withColumns(prediction_cols).drop("outputs")
    path, _ = run_concurrently(
        spark,
        lambda: output.csv("predictions", predictions),
        lambda: output.csv_reports(chosen_models=best_models),
    )
    return read_table(spark, path, predictions.schema)


def errors_by_site(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str = DEFAULT_TARGET,
    kind: str = "boosted",
    model_dir: str | None = None,
) -> DataFrame:
    """Compute a model's hold-out error metrics per site to show where it underperforms."""
    batch = ScoringBatch.load(spark, data_dir, HOLDOUT, model_dir, [target], [kind])
    scored = batch.of(batch.rows.filter(is_finite(target))).score(SITE, target)
    return scored.groupBy(SITE).agg(
        *error_metrics(
            target, f"{kind}_original", "n", "mean_error", "rmse", "mae", "r2"
        )
    )


def _write_predictions(
    output: JobOutput, predictions: DataFrame, models: Sequence[Model]
) -> None:
    projections = {
        model.kind: [f"{model.kind}_{space} AS predicted_{space}" for space in SPACES]
        for model in models
    }
    projections["combined"] = [f"{model.kind}_original" for model in models]
    scored = scoring.to_long_format(predictions, models)
    run_concurrently(
        output.spark,
        lambda: output.json_report(
            "statistics", metrics.prediction_stats(scored, models)
        ),
        *(
            partial(output.csv, name, predictions.selectExpr(KEY, *exprs))
            for name, exprs in projections.items()
        ),
    )


def _profile_predictions(
    spark: SparkSession, data_dir: str, target: str, model_dir: str | None
) -> Profile:
    """Profile the test predictions, checkpointing the few prediction columns to avoid rescoring on each pass."""
    predictions = checkpoint(
        ScoringBatch.load(
            spark, data_dir, TEST, model_dir, [target], CLASSIC_KINDS
        ).score()
    )
    return Profile(
        predictions,
        [ColumnView((kind,), f"{kind}_original") for kind in CLASSIC_KINDS],
        ["model_kind"],
    )


def _rank_on_holdout(batch: ScoringBatch) -> DataFrame:
    metric_cols = error_metrics(
        "true_original", "predicted_original", "n", *ERROR_FIELDS
    )
    model_metrics = metrics.aggregate_by_model(
        batch.of(repartition_small_scan(batch.rows, KEY)).score_long(),
        batch.models,
        *metric_cols,
    )
    return metrics.rank_models(model_metrics, "r2").drop("is_best")
