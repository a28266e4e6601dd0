"""Load the Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.selection import resolve_names, select_features
from tabwright.runtime.parallel import repartition_small_scan
from tabwright.runtime.storage import Folder
from tabwright.schema import (
    CSV_LINES_SCHEMA,
    FEATURES,
    KEY,
    SHORTLIST_SCHEMA,
    SITE,
    TARGETS,
    TITLE_SCHEMA,
)

TRAIN = "train_samples"
TEST = "test_samples"
HOLDOUT = "holdout_samples"
FEED = "sample_feed"
CSV_LINES = "csv_lines"
SHORTLISTS = "feature_shortlists"
TITLES = "target_titles"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read ``<name>.parquet``, which may be a file or a folder."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(
        table_path(data_dir, name)
    )


def load_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the numbered lines of the delivered CSV files, repartitioning small inputs to parallelize parsing."""
    return repartition_small_scan(
        load_table(spark, data_dir, CSV_LINES, CSV_LINES_SCHEMA), "file_name", "line_no"
    )


def get_feature_columns(samples_df: DataFrame) -> list[str]:
    """Return the standard features if all are present, otherwise columns 2 to 164 excluding key, targets and site."""
    if set(FEATURES) <= set(samples_df.columns):
        return list(FEATURES)
    return [
        name
        for name in select_features(samples_df).columns
        if name not in (KEY, SITE, *TARGETS)
    ]


def get_target_columns(samples_df: DataFrame) -> list[str]:
    """Return the target columns in the table. Missing targets are skipped, but at least one is required."""
    return resolve_names(TARGETS, samples_df.columns)


def with_titles(report_df: DataFrame, data_dir: str) -> DataFrame:
    """Add each target's display ``title`` after ``target_name``, or null if the data folder has no title for it."""
    spark, titles = report_df.sparkSession, {}
    if Folder(spark, data_dir).exists(f"{TITLES}.parquet"):
        titles_df = load_table(spark, data_dir, TITLES, TITLE_SCHEMA).filter(
            F.col("target_name").isin(*TARGETS)
        )
        titles = dict(titles_df.collect())
    title_col = F.lit(None).cast("string")
    for target, title in titles.items():
        title_col = F.when(F.col("target_name") == target, title).otherwise(title_col)
    columns = report_df.columns
    insert_at = columns.index("target_name") + 1
    return report_df.withColumn("title", title_col).selectExpr(
        *columns[:insert_at], "title", *columns[insert_at:]
    )


def load_shortlist(
    spark: SparkSession, data_dir: str, target: str, k: int = 20
) -> list[str | None]:
    """Return the first ``k`` names in a target's manually curated feature shortlist, without normalizing them."""
    shortlist_df = load_table(spark, data_dir, SHORTLISTS, SHORTLIST_SCHEMA).filter(
        F.col("target_name") == target
    )
    return [
        row.feature_name
        for row in shortlist_df.orderBy("list_place").limit(k).collect()
    ]
