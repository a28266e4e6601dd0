"""Turn raw documents into packed training sequences: filter, select, deduplicate, redact and pack.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last preserve
the input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.jaccard_join import jaccard_components
from tabwright.llm.jobs import DOCUMENTS, LABELS, packing_plan
from tabwright.llm.joins import join_sparse, materialize_join_side
from tabwright.llm.quality_rules import evaluate_quality
from tabwright.llm.resampling import select_by_labels
from tabwright.llm.secret_ledger import BlobLedger, redact
from tabwright.llm.shingle_sets import JaccardSettings
from tabwright.runtime.scratch import ScratchFolder
from tabwright.sources.tables import load_table


def drop_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Duplicate rows get the same decision."""
    return _drop_rejected(docs, evaluate_quality(docs))


def keep_target_like(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample towards the documents labelled good, using this input's positive label rate as the sampling fraction.

    If no input document has a label, all rows are kept. Duplicate rows get the same decision.
    """
    return _drop_rejected(
        docs, select_by_labels(docs, load_table(spark, sf_dir, LABELS))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Documents with no words or a null id never match and are kept. Rows that share an id are deduplicated to one row.
    """
    components = jaccard_components(docs, JaccardSettings(shingle_words=5, percent=80))
    canonical_docs = _anti_join(
        docs,
        components.filter("doc_id != component_id").select("doc_id"),
        F.col("doc_id"),
    )
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    duplicate_ids = materialize_join_side(
        ScratchFolder(spark, "repeated-ids"), duplicate_ids
    )
    min_hash_row = F.min_by(F.struct("*"), F.xxhash64("text")).alias("row")
    deduplicated = (
        canonical_docs.join(duplicate_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(min_hash_row)
    )
    return _anti_join(canonical_docs, duplicate_ids, F.col("doc_id")).unionByName(
        deduplicated.select("row.*")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask each secret and update ``n_chars``. No rows are dropped, and null texts stay null."""
    with ScratchFolder(spark, "ledger") as scratch:
        findings = BlobLedger(spark, scratch.location).scan(docs).findings
    return redact(docs, findings).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences and return each chunk's position. Null text yields only an end token."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", drop_outliers),
    ("quality_classifier", keep_target_like),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written as Parquet and read by the next stage."""
    docs = load_table(spark, sf_dir, DOCUMENTS)
    with ScratchFolder(spark, "stages") as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir))
        name, final_stage = STAGES[-1]
        return ScratchFolder(spark, name).store(final_stage(spark, docs, sf_dir))


def _drop_rejected(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    rejected_keys = decisions.filter("NOT kept").select(F.struct("doc_id", "text_hash"))
    return _anti_join(
        docs,
        rejected_keys,
        F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text")),
    )


def _anti_join(
    docs: DataFrame, excluded_keys: DataFrame, join_key: Column
) -> DataFrame:
    """Return the rows whose ``join_key`` is not in the single-column DataFrame ``excluded_keys``."""
    keys_and_count = ScratchFolder(docs.sparkSession, "unwanted").store_counted(
        excluded_keys.toDF("key")
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), join_key.alias("key"))
    return join_sparse(keyed_docs, *keys_and_count, ["key"], "anti").select("row.*")
