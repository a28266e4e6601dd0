"""Jobs that train and compare the gradient-boosted, random forest and linear models.

All jobs prepare their data like ``prepare_training_set``, so models for a target share one train/validation split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.aggregates import ERROR_FIELDS, error_metrics
from tabwright.functions.columns import column
from tabwright.functions.target import in_log_domain
from tabwright.models import fitting
from tabwright.models.fitting import TreeSettings
from tabwright.models.linear import RegressionProblem, compute_co_moments
from tabwright.models.model import Model
from tabwright.models.spark_ml import fit_estimators
from tabwright.operators import scoring
from tabwright.operators.imputation import pooled_median
from tabwright.operators.metrics import (
    LEADERBOARD_FIELDS,
    evaluate,
    nested_metrics,
    rank_models,
)
from tabwright.operators.outliers import (
    DEFAULT_STRENGTH,
    STRENGTHS,
    Strength,
    fit_outlier_filters,
)
from tabwright.operators.preparation import TrainingSet
from tabwright.operators.split import DEFAULT_SEED
from tabwright.operators.transforms import fit_targets
from tabwright.plans.preparation import cleaned_sets, load_training_set
from tabwright.runtime.parallel import run_concurrently
from tabwright.runtime.small_tables import create_local_df, materialize_small_table
from tabwright.schema import DEFAULT_TARGET, TARGETS
from tabwright.sources.bundles import save_bundle
from tabwright.sources.csv_files import read_table
from tabwright.sources.outputs import JobOutput
from tabwright.sources.tables import HOLDOUT, TRAIN, get_feature_columns, load_table

BUNDLE_DIR = "bundle"

_LEADERBOARD_SCHEMA = (
    "target_name string, model_kind string, log_kind string, train_rows bigint, val_rows bigint, "
    f"{', '.join(f'{field} double' for field in LEADERBOARD_FIELDS)}, is_best boolean"
)


def train_and_compare_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str = DEFAULT_TARGET,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit gradient-boosted, random forest and linear models on the same split and return their validation metrics.

    Writes the ``bundle``, the CSV folders ``validation_predictions`` and ``leaderboard``, ``metrics.json`` and
    ``preparation.json``.
    """
    data = load_training_set(spark, data_dir, target)
    leaderboard = train_and_compare(
        data, JobOutput.of(spark, output_dir, "train_and_compare_models"), settings
    )
    return leaderboard.drop("target_name", "log_kind")


def train_and_compare(
    data: TrainingSet, output: JobOutput, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Like ``train_and_compare_models``, but for an already prepared training set."""
    return _compare_and_save(data, fitting.fit_classic_models(data, settings), output)


def train_spark_ml_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str = DEFAULT_TARGET,
    trees: int = 100,
    forest_depth: int = 8,
    boosted_depth: int = 3,
) -> DataFrame:
    """Like ``train_and_compare_models``, but with Spark ML's GBT and random forest regressors. Writes the same files.

    The forest considers a third of the features at each split. Boosting gives its first tree full weight and fits
    all ``trees``. Spark ML picks candidate split thresholds from a sample, then evaluates them on all rows.
    """
    data = load_training_set(spark, data_dir, target)
    estimators = (
        GBTRegressor(
            maxIter=trees,
            maxDepth=boosted_depth,
            stepSize=0.05,
            subsamplingRate=0.8,
            seed=DEFAULT_SEED,
        ),
        RandomForestRegressor(
            numTrees=trees,
            maxDepth=forest_depth,
            minInstancesPerNode=5,
            seed=DEFAULT_SEED,
        ),
    )
    ensembles, linear = run_concurrently(
        spark,
        lambda: fit_estimators(data, estimators),
        lambda: fitting.fit_linear(data),
    )
    output = JobOutput.of(spark, output_dir, "train_spark_ml_models")
    return _compare_and_save(data, [*ensembles, linear], output).drop(
        "target_name", "log_kind"
    )


def _compare_and_save(
    data: TrainingSet, models: Sequence[Model], output: JobOutput
) -> DataFrame:
    output.note("preparation", data.summary())

    def compare_models() -> DataFrame:
        predictions = scoring.validation_predictions(data, models)
        saved_df = read_table(
            output.spark,
            output.csv("validation_predictions", predictions),
            predictions.schema,
        )
        metrics = materialize_small_table(
            rank_models(
                evaluate(scoring.to_long_format(saved_df, models), models),
                "r2_normalized",
            )
        )
        output.note("metrics", nested_metrics(metrics))
        leaderboard = _with_split_sizes(metrics, [data]).selectExpr(
            "target_name",
            "model_kind",
            "log_kind",
            "train_rows",
            "val_rows",
            *LEADERBOARD_FIELDS,
            "is_best",
        )
        output.csv_reports(leaderboard=leaderboard)
        return leaderboard

    return run_concurrently(
        output.spark,
        compare_models,
        lambda: save_bundle(output.spark, models, output.path(BUNDLE_DIR)),
    )[0]


def train_all_targets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strength: Strength = DEFAULT_STRENGTH,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Clean the training table, then train and compare the three models for every target that has training rows.

    Writes a folder per target, laid out as in ``train_and_compare_models``, plus a combined ``leaderboard``. A rerun
    with the same output folder skips completed targets.
    """
    output = JobOutput.of(spark, output_dir, "train_all_targets")
    run_config = {"data_dir": str(data_dir), "strength": strength, **asdict(settings)}
    with cleaned_sets(spark, data_dir, strength) as training_sets:
        folders = run_per_target(
            training_sets,
            output,
            run_config,
            partial(train_and_compare, settings=settings),
        )
    leaderboard = materialize_small_table(
        read_table(
            spark,
            [folder.path("leaderboard") for folder in folders],
            _LEADERBOARD_SCHEMA,
        )
    )
    output.csv_reports(leaderboard=leaderboard)
    return leaderboard


def run_per_target(
    training_sets: Sequence[TrainingSet],
    output: JobOutput,
    chosen: dict,
    job: Callable[[TrainingSet, JobOutput], object],
) -> list[JobOutput]:
    """Run ``job`` for all targets concurrently, each in its own folder, skipping those completed by an earlier run."""
    return run_concurrently(
        output.spark,
        *(
            partial(output.run_once, d.target, chosen, partial(job, d))
            for d in training_sets
        ),
    )


def fit_linear_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Fit the linear model, save it as a ``bundle`` and return each feature's scaling parameters and coefficient."""
    model = fitting.fit_linear(load_training_set(spark, data_dir, target))
    save_bundle(
        spark,
        [model],
        JobOutput.of(spark, output_dir, "fit_linear_model").path(BUNDLE_DIR),
    )
    return build_coefficient_table(spark, model)


def build_coefficient_table(spark: SparkSession, model: Model | None) -> DataFrame:
    """Return a linear model's parameters as one row per feature, or an empty DataFrame if ``model`` is None."""
    rows = []
    if model:
        predictor = model.predictor
        rows = [
            (*row, predictor.intercept)
            for row in zip(
                model.features,
                predictor.means,
                predictor.scales,
                predictor.coefficients,
            )
        ]
    schema = "feature_name string, feature_mean double, feature_scale double, coefficient double, intercept double"
    return create_local_df(spark, rows, schema)


def fit_forest_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str = DEFAULT_TARGET,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit the random forest, save it as a ``bundle`` and return each validation row's label and prediction."""
    data = load_training_set(spark, data_dir, target)
    model = fitting.fit_forest(data, settings)
    save_bundle(
        spark,
        [model],
        JobOutput.of(spark, output_dir, "fit_forest_model").path(BUNDLE_DIR),
    )
    predictions = scoring.validation_predictions(data, [model])
    return predictions.selectExpr(
        data.key, "true_normalized AS label", "forest_normalized AS prediction"
    )


def fit_boosted_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str = DEFAULT_TARGET,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit boosted trees with early stopping, save them as a ``bundle`` and return the validation RMSE per round."""
    model, val_errors = fitting.fit_boosted(
        load_training_set(spark, data_dir, target), settings
    )
    save_bundle(
        spark,
        [model],
        JobOutput.of(spark, output_dir, "fit_boosted_model").path(BUNDLE_DIR),
    )
    best_index = val_errors.index(min(val_errors))
    rows = [
        (index + 1, error, index == best_index)
        for index, error in enumerate(val_errors)
    ]
    return create_local_df(
        spark, rows, "round_no int, val_rmse double, is_best boolean"
    )


def validation_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str = DEFAULT_TARGET,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train the three models and return validation labels and predictions on the normalized and original scales.

    Writes them to the CSV folder ``validation_predictions``.
    """
    data = load_training_set(spark, data_dir, target)
    predictions = scoring.validation_predictions(
        data, fitting.fit_classic_models(data, settings)
    )
    path = JobOutput.of(spark, output_dir, "validation_predictions").csv(
        "validation_predictions", predictions
    )
    return read_table(spark, path, predictions.schema)


def linear_models_after_filter(
    spark: SparkSession, data_dir: str, *, strength: Strength = DEFAULT_STRENGTH
) -> DataFrame:
    """Clean the training table, then fit and validate a linear baseline for every target.

    All targets are fitted in one scan and validated in another.
    """
    fields = ("target_name", "train_rows", "val_rows", *LEADERBOARD_FIELDS)
    with cleaned_sets(spark, data_dir, strength) as training_sets:
        if not training_sets:
            return create_local_df(spark, [], _LEADERBOARD_SCHEMA).select(*fields)
        models = fitting.fit_linear_models(training_sets)
        val_df = training_sets[0].table.withColumns(
            {
                d.target: F.when(d.split.is_validation, column(d.target))
                for d in training_sets
            }
        )
        scored_df = scoring.score_long(
            val_df.dropna("all", subset=[data.target for data in training_sets]), models
        )
        metrics = materialize_small_table(
            evaluate(scored_df.filter("true_normalized IS NOT NULL"), models)
        )
    return _with_split_sizes(metrics, training_sets).selectExpr(*fields)


def filter_strength_accuracy(
    spark: SparkSession, data_dir: str, *, target: str = DEFAULT_TARGET
) -> DataFrame:
    """For each outlier filter strength, fit a linear model on all retained rows and evaluate it on the holdout table."""
    train_df = load_table(spark, data_dir, TRAIN)
    holdout_df = load_table(spark, data_dir, HOLDOUT)
    features = get_feature_columns(train_df)
    strengths = list(STRENGTHS)
    filters, holdout_fill_value = run_concurrently(
        spark,
        lambda: fit_outlier_filters(train_df, TARGETS, strengths),
        lambda: pooled_median(holdout_df, features),
    )
    # Add one target column per strength, null for the rows it filters out, so that all fits can share their scans.
    labelled_df = train_df.withColumns(
        {
            s: F.when(outlier_filter.kept, column(target))
            for s, outlier_filter in zip(strengths, filters)
        }
    )
    target_fits, *fill_values = run_concurrently(
        spark,
        lambda: fit_targets(labelled_df, strengths),
        *(
            partial(pooled_median, outlier_filter.apply(train_df), features)
            for outlier_filter in filters
        ),
    )
    problems = {
        strength: RegressionProblem(
            target_fits[strength].transform.normalize(strength), fill_value or 0.0
        )
        for strength, fill_value in zip(strengths, fill_values)
        if target_fits[strength].n
    }
    if not problems:
        raise ValueError(f"{target} has no labelled row to train on")
    models = [
        Model(
            target,
            strength,
            tuple(features),
            problem.fill_value,
            target_fits[strength].transform,
            co_moments.least_squares(),
        )
        for (strength, problem), co_moments in zip(
            problems.items(),
            compute_co_moments(labelled_df, features, list(problems.values())),
        )
    ]
    scored_df = scoring.score_long(
        holdout_df.filter(in_log_domain(target)), models, fill_value=holdout_fill_value
    )
    metrics = scored_df.groupBy(F.col("model_kind").alias("strength")).agg(
        *error_metrics("true_original", "predicted_original", "n", *ERROR_FIELDS)
    )
    train_sizes = create_local_df(
        spark,
        [(s, target_fits[s].n) for s in strengths],
        "strength string, train_rows bigint",
    )
    return train_sizes.join(metrics, "strength", "left").selectExpr(
        "strength", "train_rows", "coalesce(n, 0) AS holdout_rows", *ERROR_FIELDS
    )


def _with_split_sizes(
    metrics: DataFrame, training_sets: Sequence[TrainingSet]
) -> DataFrame:
    split_sizes = create_local_df(
        metrics.sparkSession,
        [
            (
                data.target,
                data.transform.log_kind,
                data.split.train_rows,
                data.split.val_rows,
            )
            for data in training_sets
        ],
        "target_name string, log_kind string, train_rows bigint, val_rows bigint",
    )
    return metrics.join(F.broadcast(split_sizes), "target_name")
