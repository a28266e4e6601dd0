"""Preprocessing jobs for feature selection, imputation, transformation and train/validation splitting."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import column, nan_to_null_array, lookup, double_array
from tabwright.functions.target import from_label, to_label
from tabwright.operators.imputation import count_missing, impute_median, pooled_median
from tabwright.operators.merge import get_latest_records
from tabwright.operators.outliers import Strength, filter_outliers_sequential
from tabwright.operators.preparation import TrainingSet, prepare_target, prepare_targets
from tabwright.operators.selection import drop_missing, require_numeric, resolve_names
from tabwright.operators.series import unpivot_finite_values
from tabwright.operators.split import (
    DEFAULT_SEED,
    DEFAULT_VALIDATION_FRACTION,
    train_val_split,
)
from tabwright.operators.transforms import (
    fit_standard_scalers,
    fit_targets,
    logarithm,
    minmax_scale,
    needs_shift,
    standardize,
    summarize_targets,
)
from tabwright.schema import DEFAULT_TARGET, KEY, TARGETS
from tabwright.sources.outputs import JobOutput
from tabwright.sources.tables import (
    FEED,
    HOLDOUT,
    TEST,
    TRAIN,
    get_feature_columns,
    load_shortlist,
    load_table,
    get_target_columns,
)


def prepare_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Turn the training table into model input: id, split, label and filled features. Writes ``preparation.json``."""
    training_set = load_training_set(spark, data_dir, target)
    JobOutput.of(spark, output_dir, "prepare_training_set").note(
        "preparation", training_set.summary()
    )
    return training_set.rows()


def select_shortlisted_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: str = DEFAULT_TARGET,
    k: int = 20,
    strict: bool = False,
) -> DataFrame:
    """Select the labelled training rows and the features in the first ``k`` shortlist entries.

    Unknown feature names are reported in ``shortlist.json``, or fail the job if ``strict`` is set.
    """
    train = load_table(spark, data_dir, TRAIN)
    require_numeric(train, [target])
    output = JobOutput.of(spark, output_dir, "select_shortlisted_features")
    features = resolve_shortlist(
        train, load_shortlist(spark, data_dir, target, k), output, strict
    )
    return drop_missing(train, target).select(
        KEY, column(target), nan_to_null_array(features).alias("features")
    )


def impute_with_training_median(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing feed features with the training table's pooled median, so results do not depend on the batch.

    The median is written to ``fill_value.json`` and read back before it is applied.
    """
    output = JobOutput.of(spark, output_dir, "impute_with_training_median")
    train = load_table(spark, data_dir, TRAIN)
    features = get_feature_columns(train)
    output.note("fill_value", {"fill_value": pooled_median(train, features)})

    messages = get_latest_records(
        load_table(spark, data_dir, FEED), ["message_id"], ["received_at"]
    )
    return _impute_features(
        messages,
        ["message_id", KEY],
        features,
        output.read_json("fill_value.json")["fill_value"],
    )


def impute_with_batch_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing test features with the test table's own pooled median, as the prediction jobs do."""
    test = load_table(spark, data_dir, TEST)
    features = get_feature_columns(test)
    return _impute_features(test, [KEY], features, pooled_median(test, features))


def standardize_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert test features to z-scores using training statistics, to show their deviation from the training data."""
    train = load_table(spark, data_dir, TRAIN)
    features = get_feature_columns(train)
    scaled = standardize(
        load_table(spark, data_dir, TEST),
        features,
        fit_standard_scalers(train, features),
    )
    return scaled.select(KEY, double_array(features).alias("features"))


def minmax_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale training features to [0, 1] so they are comparable across units. Constant features become null."""
    train = load_table(spark, data_dir, TRAIN)
    features = get_feature_columns(train)
    return minmax_scale(train, features).select(
        KEY, double_array(features).alias("features")
    )


def split_train_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = DEFAULT_VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each training row to ``train`` or ``validation`` deterministically by id."""
    return train_val_split(
        load_table(spark, data_dir, TRAIN).select(KEY), KEY, share, seed
    )


def log_transform_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ln, log10 and log1p for every finite target value.

    A target with any non-positive value is marked ``shifted``, and all its logarithms are computed on 1 + x.
    """
    train = load_table(spark, data_dir, TRAIN)
    targets = get_target_columns(train)
    shifted = lookup(needs_shift(train, targets), "series", "boolean")
    methods = {"ln_value": "log", "log10_value": "log10", "log1p_value": "log1p"}
    return (
        unpivot_finite_values(train, targets, keep=[KEY])
        .filter("value IS NOT NULL")
        .select(
            KEY,
            lookup(targets, "series", "string").alias("target_name"),
            shifted.alias("shifted"),
            *(
                logarithm(F.col("value"), method, shifted).alias(name)
                for name, method in methods.items()
            ),
        )
    )


def fit_target_transforms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each target's log and z-score transform and summarize its labels. Writes the JSON report ``transforms``."""
    train = load_table(spark, data_dir, TRAIN)
    summary = summarize_targets(train, get_target_columns(train))
    transforms = summary.select(
        "target_name", "log_kind", "target_mean", "target_scale"
    )
    JobOutput.of(spark, output_dir, "fit_target_transforms").json_report(
        "transforms", transforms
    )
    return summary


def normalize_holdout_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize the hold-out labels with transforms fitted on the training labels, then apply the inverse.

    The transforms are written to ``transforms.json`` and read back before they are applied. The CSV report
    ``out_of_domain`` counts the labels outside the domain of their log transform.
    """
    output = JobOutput.of(spark, output_dir, "normalize_holdout_targets")
    train = load_table(spark, data_dir, TRAIN)
    holdout = load_table(spark, data_dir, HOLDOUT)
    fits = fit_targets(train, get_target_columns(train))
    output.note(
        "transforms",
        {
            target: asdict(fit.transform)
            for target, fit in fits.items()
            if fit.transform
        },
    )

    saved_transforms = output.read_json("transforms.json")
    targets = get_target_columns(holdout)
    log_kind, mean, scale = (
        lookup(
            [saved_transforms.get(target, {}).get(field) for target in targets],
            "series",
            data_type,
        )
        for field, data_type in (
            ("log_kind", "string"),
            ("mean", "double"),
            ("scale", "double"),
        )
    )
    label = to_label("value", log_kind, mean, scale)
    values = unpivot_finite_values(holdout, targets, keep=[KEY]).filter(
        F.isnotnull("value") & log_kind.isNotNull()
    )
    normalized = values.select(
        KEY,
        lookup(targets, "series", "string").alias("target_name"),
        log_kind.alias("log_kind"),
        "value",
        label.alias("normalized"),
        from_label(label, log_kind, mean, scale).alias("restored"),
    )
    out_of_domain_count = F.expr("count_if(normalized IS NULL) AS out_of_domain")
    output.csv_reports(
        out_of_domain=normalized.groupBy("target_name").agg(out_of_domain_count)
    )
    return normalized


def load_training_set(
    spark: SparkSession, data_dir: str, target: str, mode: str = "auto"
) -> TrainingSet:
    """Prepare the training table for one target, with all features."""
    train = load_table(spark, data_dir, TRAIN)
    return prepare_target(
        train,
        KEY,
        [name for name in get_feature_columns(train) if name != target],
        target,
        mode=mode,
    )


@contextmanager
def cleaned_sets(
    spark: SparkSession, data_dir: str, strength: Strength, mode: str = "auto"
) -> Iterator[list[TrainingSet]]:
    """Filter outliers sequentially and yield the training sets of all targets with at least two labelled rows.

    The fitted filter is a predicate on the scan. The filtered rows are not cached: cached doubles take several times
    the space of their Parquet files, and every pass would read all columns instead of only those it needs.
    """
    cleaned = filter_outliers_sequential(
        load_table(spark, data_dir, TRAIN), TARGETS, strength
    )
    training_sets = prepare_targets(
        cleaned, KEY, get_feature_columns(cleaned), get_target_columns(cleaned), mode
    )
    yield [
        training_set for training_set in training_sets if training_set.split.train_rows
    ]


def resolve_shortlist(
    train: DataFrame,
    shortlist: list[str | None],
    output: JobOutput,
    strict: bool = False,
) -> list[str]:
    """Return the shortlist entries that are feature columns, and report unknown names in ``shortlist.json``."""
    features = resolve_names(shortlist, get_feature_columns(train), strict)
    output.note(
        "shortlist",
        {
            "chosen": features,
            "unknown": [name for name in shortlist if name not in features],
        },
    )
    return features


def _impute_features(
    rows: DataFrame, keys: list[str], features: list[str], fill_value: float | None
) -> DataFrame:
    fill_col = F.lit(fill_value).cast("double")
    with_counts = rows.withColumns(
        {
            "fill_value": fill_col,
            "filled_count": count_missing(features, infinite=False),
        }
    )
    imputed = impute_median(with_counts, features, fill_value)
    return imputed.select(
        *keys, "fill_value", "filled_count", double_array(features).alias("features")
    )
