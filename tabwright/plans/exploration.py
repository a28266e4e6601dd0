"""Exploratory analysis jobs that profile the training table before filtering or model fitting.

These jobs do not render charts; they return or write the data needed to plot them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.columns import lookup
from tabwright.operators.audit import column_audit
from tabwright.operators.correlation import correlation_matrix
from tabwright.operators.drift import column_drift
from tabwright.operators.grouped import describe_by
from tabwright.operators.imputation import pooled_median_with_count
from tabwright.operators.normality import SortedValues
from tabwright.operators.profile import DIAGNOSIS_PERCENTS, Profile
from tabwright.operators.quantiles import approximate_quantiles
from tabwright.operators.series import unpivot_finite_values
from tabwright.operators.stages import (
    log_stages,
    transform_summary,
    with_log_stage,
    z_score_stages,
)
from tabwright.runtime.parallel import run_concurrently
from tabwright.runtime.small_tables import create_local_df, materialize_small_table
from tabwright.schema import KEY, SITE, TARGETS
from tabwright.sources.outputs import JobOutput
from tabwright.sources.tables import (
    HOLDOUT,
    TEST,
    TRAIN,
    get_feature_columns,
    load_table,
    get_target_columns,
    with_titles,
)


def explore_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each target as raw values and as z-scores.

    Writes the CSV reports ``audit``, ``histograms``, ``box_plots`` and ``correlations``.
    """
    output = JobOutput.of(spark, output_dir, "explore_targets")
    train, targets = _load_training_targets(spark, data_dir)
    stages = z_score_stages(train, targets, "target_name")
    run_concurrently(
        spark,
        lambda: output.csv_reports(
            box_plots=stages.box_stats(), histograms=stages.histogram(50)
        ),
        lambda: output.csv_reports(audit=column_audit(train, TARGETS)),
        lambda: output.csv_reports(correlations=correlation_matrix(train, targets)),
    )
    return stages.describe()


def diagnose_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each target's moments, tail percentiles, missing-value rate and outlier counts.

    Writes the CSV reports ``summary``, ``histograms``, ``normal_curves``, ``box_plots``, ``qq_points`` and
    ``normality``.
    """
    output = JobOutput.of(spark, output_dir, "diagnose_targets")
    train, targets = _load_training_targets(spark, data_dir)

    def profile_distributions() -> DataFrame:
        profile = Profile.of_columns(
            train, targets, "target_name", percents=(1, 5, 95, 99)
        )
        diagnostics = materialize_small_table(profile.diagnose().filter("n > 0"))
        summary = with_titles(diagnostics, data_dir).selectExpr(
            "target_name",
            "title",
            "n",
            "missing_count",
            "missing_pct",
            "mean",
            "median",
            "std",
            "min_value",
            "max_value",
            "skewness",
            "kurtosis",
            "outliers_count",
            "outliers_pct",
            "z_outliers_count",
            "z_outliers_pct",
            "p1",
            "p5",
            "p95",
            "p99",
        )
        output.csv_reports(
            summary=summary,
            histograms=profile.histogram(50),
            normal_curves=profile.normal_curves(),
            box_plots=profile.box_stats(diagnostics),
        )
        return summary

    def check_normality() -> None:
        sorted_values = SortedValues.of_columns(train, KEY, targets, "target_name")
        run_concurrently(
            spark,
            lambda: output.csv("qq_points", sorted_values.qq_points()),
            lambda: output.csv_reports(normality=sorted_values.shapiro_wilk()),
        )

    return run_concurrently(spark, profile_distributions, check_normality)[0]


def diagnose_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's moments, exact percentiles, IQR fences and outlier counts."""
    train = load_table(spark, data_dir, TRAIN)
    profile = Profile.of_columns(
        train, get_feature_columns(train), "feature_name", DIAGNOSIS_PERCENTS
    )
    return (
        profile.diagnose()
        .filter("n > 0")
        .selectExpr(
            "feature_name",
            "n",
            "missing_count",
            "mean",
            "std",
            "min_value",
            "max_value",
            "skewness",
            "kurtosis",
            *(f"p{percentile}" for percentile in DIAGNOSIS_PERCENTS),
            "lower_fence",
            "upper_fence",
            "outliers_count",
            "z_outliers_count",
        )
    )


def log_normalization_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize how ln(1 + x) and standardization change each target's mean, skewness and kurtosis.

    Writes the CSV reports ``summary``, ``histograms``, ``normal_curves`` and ``box_plots``.
    """
    output = JobOutput.of(spark, output_dir, "log_normalization_summary")
    train, targets = _load_training_targets(spark, data_dir)
    stages = log_stages(train, targets, "target_name")
    summary, box_plots = run_concurrently(
        spark,
        lambda: materialize_small_table(
            with_titles(transform_summary(train, targets, "target_name"), data_dir)
        ),
        stages.box_stats,
    )
    output.csv_reports(
        summary=summary,
        box_plots=box_plots,
        histograms=stages.histogram(50),
        normal_curves=stages.normal_curves(),
    )
    return summary


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full correlation matrix of the targets, with one row per ordered pair."""
    return correlation_matrix(*_load_training_targets(spark, data_dir)).toDF(
        "target_a", "target_b", "n", "r"
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between distinct features to identify redundant columns."""
    train = load_table(spark, data_dir, TRAIN)
    return correlation_matrix(train, get_feature_columns(train), upper_only=True).toDF(
        "feature_a", "feature_b", "n", "r"
    )


def column_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 50
) -> DataFrame:
    """Compute a histogram for every feature and target."""
    train, targets = _load_training_targets(spark, data_dir)
    return Profile.of_columns(train, [*get_feature_columns(train), *targets]).histogram(
        bins
    )


def transform_stage_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 30
) -> DataFrame:
    """Compute histograms of each target's raw, log-transformed and standardized values."""
    return log_stages(
        *_load_training_targets(spark, data_dir), "target_name"
    ).histogram(bins)


def normal_fit_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal density curves to overlay on each target's raw, log-transformed and standardized histograms."""
    return log_stages(
        *_load_training_targets(spark, data_dir), "target_name"
    ).normal_curves()


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each target's raw, log-transformed and standardized values."""
    stages = log_stages(*_load_training_targets(spark, data_dir), "target_name")
    return stages.box_stats().drop("lower_fence", "upper_fence")


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points and the fitted line for each target."""
    train, targets = _load_training_targets(spark, data_dir)
    return SortedValues.of_columns(train, KEY, targets, "target_name").qq_points()


def shapiro_wilk_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk normality test on each target's raw and ln(1 + x) values, without sampling."""
    log_transformed, views = with_log_stage(*_load_training_targets(spark, data_dir))
    return SortedValues(
        log_transformed, KEY, views, ["target_name", "stage"]
    ).shapiro_wilk()


def site_target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each target per site, with exact quartiles even when the site key is heavily skewed."""
    train, targets = _load_training_targets(spark, data_dir)
    return describe_by(train, SITE, KEY, targets, "target_name")


def feature_drift_report(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Measure each feature's drift in the test and holdout tables relative to the training table.

    Models extrapolate on features with major drift, so review this report before relying on their predictions.
    """
    train = load_table(spark, data_dir, TRAIN)
    eval_tables = {
        table: load_table(spark, data_dir, table) for table in (TEST, HOLDOUT)
    }
    return column_drift(
        train, eval_tables, get_feature_columns(train), bins
    ).withColumnRenamed("column_name", "feature_name")


def approximate_column_percentiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate nine percentiles of every feature and target in one pass, with a bounded rank error."""
    train, targets = _load_training_targets(spark, data_dir)
    columns = [*get_feature_columns(train), *targets]
    sketches = approximate_quantiles(
        unpivot_finite_values(train, columns),
        [p / 100 for p in DIAGNOSIS_PERCENTS],
        rank_error,
    )
    return sketches.selectExpr(
        "series", "n", "posexplode(estimates) AS (place, estimate)"
    ).select(
        lookup(columns, "series", "string").alias("column_name"),
        lookup(DIAGNOSIS_PERCENTS, "place", "int").alias("percentile_no"),
        "n",
        "estimate",
    )


def approximate_pooled_median(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.0001
) -> DataFrame:
    """Estimate each sample table's fill value (the median of all its feature values), with a bounded rank error."""

    def estimate_median(table: str) -> tuple:
        samples = load_table(spark, data_dir, table)
        features = get_feature_columns(samples)
        n, median = pooled_median_with_count(samples, features, rank_error)
        return table, n, samples.count() * len(features) - n, median

    rows = run_concurrently(
        spark, *(partial(estimate_median, table) for table in (TRAIN, TEST, HOLDOUT))
    )
    return create_local_df(
        spark,
        rows,
        "table_name string, n bigint, missing_cells bigint, estimate double",
    )


def _load_training_targets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    train = load_table(spark, data_dir, TRAIN)
    return train, get_target_columns(train)
