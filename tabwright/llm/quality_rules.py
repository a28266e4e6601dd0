"""Reject documents whose text statistics are outliers for their language and source.

Fixed thresholds do not generalize across languages. Instead, a robust mean and covariance are estimated for each
language and source, and each document is scored by its Mahalanobis distance under that model.
Uses only built-in Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.batches import text_or_empty
from tabwright.llm.joins import materialize_join_side
from tabwright.llm.robust_covariance import (
    CovarianceSettings,
    chi_squared_quantile,
    fit_robust_models,
    squared_distance,
)
from tabwright.llm.text_statistics import text_statistics
from tabwright.runtime.scratch import ScratchFolder

# Log and square-root transforms make the skewed ratios closer to normal. Each feature also has a standard deviation
# floor: most documents have no symbols or duplicate lines, and a single occurrence must not make one an outlier.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.03),
    "symbols": ("sqrt(n_symbols / n_words)", 0.05),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.05),
    "repeated_lines": ("sqrt(n_dup_lines / n_lines)", 0.15),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.12),
}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualitySettings:
    """Thresholds for the two base rules and for outlier detection.

    ``false_alarm_rate`` is the fraction of normally distributed documents that would be rejected. It is tiny because
    real data has heavier tails. Fitting a cohort's model requires ``min_cohort`` documents that pass the base rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    false_alarm_rate: float = 1e-9
    min_cohort: int = 50
    covariance: CovarianceSettings = CovarianceSettings()


def evaluate_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Evaluate each row's quality from its ``text``, ``lang`` and ``source``. The text is read once and never shuffled.

    Returns ``doc_id``, five counts from ``text_statistics``, ``base_failed`` (whether a base rule failed), ``kept``,
    ``distance``, and a ``text_hash`` that distinguishes rows with the same ID.

    Models are fitted on all documents that pass the base rules. The rest, including null and empty texts, have a null
    distance. A null language or source is treated as a regular value. A source with too few documents falls back to
    the language-level model; if the language also has too few, its documents are kept with a null distance. Duplicate
    rows are counted separately and get identical results.
    """
    spark = docs.sparkSession
    feature_cols = list(FEATURES)
    results_folder = ScratchFolder(spark, "quality")
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.expr(
            "struct(string(lang) AS lang, string(source) AS source, false AS pooled) AS origin"
        ),
        text_or_empty().alias("text"),
        F.xxhash64("text").alias("text_hash"),
    )
    base_failed_sql = f"n_words < {max(settings.min_words, 1)} OR 100 * n_repeat_words > {settings.max_repeat_percent} * n_words"
    stats = results_folder.store(
        text_statistics(texts, ["doc_id", "origin", "text_hash"])
    )
    features = stats.withColumn("base_failed", F.expr(base_failed_sql)).selectExpr(
        "*",
        *(
            f"if(base_failed, NULL, {formula}) AS {name}"
            for name, (formula, _) in FEATURES.items()
        ),
    )
    with ScratchFolder(spark, "covariance") as scratch:
        models = materialize_join_side(
            results_folder,
            _fit_cohort_models(features.filter("NOT base_failed"), settings, scratch),
        )
    threshold = (
        chi_squared_quantile(1 - settings.false_alarm_rate, len(feature_cols)) ** 0.5
    )
    scored = features.join(models, "origin", "left").withColumn(
        "distance", F.sqrt(squared_distance(feature_cols))
    )
    kept_sql = f"NOT base_failed AND coalesce(distance <= {threshold}D, true) AS kept"
    return scored.selectExpr(
        "doc_id", *_COUNT_COLUMNS, "base_failed", kept_sql, "distance", "text_hash"
    )


def _fit_cohort_models(
    features: DataFrame, settings: QualitySettings, scratch: ScratchFolder
) -> DataFrame:
    language_cohort_sql = (
        "struct(origin.lang AS lang, string(NULL) AS source, true AS pooled)"
    )
    cohort_rows = features.selectExpr(
        "origin", f"explode(array(origin, {language_cohort_sql})) AS cohort", *FEATURES
    )
    counts = scratch.store(cohort_rows.groupBy("origin", "cohort").count())
    eligible = (
        counts.groupBy("cohort")
        .agg(F.sum("count").alias("rows"))
        .filter(F.col("rows") >= settings.min_cohort)
    )
    preferred = (
        counts.join(eligible, "cohort")
        .groupBy("origin")
        .agg(F.min_by("cohort", "cohort.pooled").alias("cohort"))
    )
    assignments = scratch.store(preferred)
    training_rows = cohort_rows.join(
        materialize_join_side(scratch, assignments.select("cohort").distinct()),
        "cohort",
    )
    std_floors = {name: floor for name, (_, floor) in FEATURES.items()}
    models = fit_robust_models(
        scratch.store(training_rows.drop("origin")),
        std_floors,
        scratch,
        settings.covariance,
    )
    return assignments.join(models, "cohort").drop("cohort")
