"""Incremental secret scanning across all file versions, using only built-in Spark SQL functions.

Each text is a *blob*, content-addressed by its SHA-256. The ledger records which rule versions have scanned each blob
and what they matched, so later scans process only new blobs and rescan existing ones only for new or modified rules.
The ledger stores match offsets, never the secrets themselves.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import column
from tabwright.llm.batches import text_or_empty
from tabwright.llm.joins import join_sparse
from tabwright.llm.secret_rules import DEFAULT_RULES, Rule, mask_spans
from tabwright.runtime.scratch import ScratchFolder
from tabwright.sources.outputs import JobOutput

MASK = "[REDACTED]"

_VERSION_KEYS = ["path", "blob"]
_ENTRY_SCHEMA = "blob binary, rules array<string>, hits array<struct<rule: string, start: int, end: int>>"


class ScanResult(NamedTuple):
    """Result of a scan. ``findings`` has one row per input row, with its ``path`` struct, ``blob`` and ``spans``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Spans are sorted by start, then by
    rule order. ``scanned_blobs`` is the number of blobs that had to be scanned by at least one rule.
    """

    findings: DataFrame
    scanned_blobs: int


class BlobLedger:
    """An append-only folder of scan results. Batches are written atomically, so a scan is safe to retry."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = JobOutput(spark, location)

    def entries(self) -> DataFrame:
        """Return one row per ``blob`` and batch, with the rule versions applied (``rules``) and their ``hits``."""
        batch_paths = [
            self.folder.path(name) for name in self.folder.matching("batch-*.parquet")
        ]
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(*batch_paths)

    def scan(
        self,
        versions: DataFrame,
        path_cols: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = DEFAULT_RULES,
    ) -> ScanResult:
        """Scan each full ``text`` for secrets. ``path_cols`` identify a version, for example by file and commit.

        A null text is treated as empty and has no spans. Paths may be null or duplicated; every row gets the spans of
        its own text. Other columns are ignored.
        """
        rules = list(dict.fromkeys(rules))
        if not rules:
            raise ValueError("A scan needs at least one rule")
        keyed = _with_version_keys(versions, path_cols)
        blob_refs, num_versions = ScratchFolder(self.spark, "blobs").store_counted(
            keyed.select(*_VERSION_KEYS)
        )
        with ScratchFolder(self.spark, "unseen-blobs") as scratch:
            pending, num_pending = scratch.store_counted(self._unseen(blob_refs, rules))
            if num_pending:
                # Read each blob from a single path to avoid grouping duplicate texts. Join against the smaller key
                # set: the versions to scan or, as in an initial scan, the versions to skip.
                texts = keyed.select(
                    *_VERSION_KEYS, text_or_empty("row.text").alias("text")
                )
                if 2 * num_pending <= num_versions:
                    pending_texts = join_sparse(
                        texts, pending, num_pending, _VERSION_KEYS, "inner"
                    )
                else:
                    pending_texts = _filter_pending_texts(
                        texts,
                        blob_refs.join(pending, _VERSION_KEYS, "left"),
                        rules,
                        scratch,
                    )
                scanned = pending_texts.select(
                    "blob", "rules", _match_rules(rules).alias("hits")
                )
                self.folder.publish_parquet(f"batch-{uuid.uuid4().hex}", scanned)
        blob_spans = ScratchFolder(self.spark, "findings").store(self._spans(rules))
        findings = blob_refs.join(blob_spans, "blob", "left")
        return ScanResult(
            findings.select(
                "path", "blob", F.coalesce("spans", F.array()).alias("spans")
            ),
            num_pending,
        )

    def _unseen(self, blob_refs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return the blobs that still need scanning, each with its pending ``rules`` and a representative ``path``."""
        scanned = self.entries().select("blob", F.col("rules").alias("seen"))
        by_blob = blob_refs.unionByName(scanned, allowMissingColumns=True).groupBy(
            "blob"
        )
        pending_rules = F.array_except(
            F.lit([rule.version for rule in rules]), F.flatten(F.collect_set("seen"))
        )
        pending = by_blob.agg(F.min("path").alias("path"), pending_rules.alias("rules"))
        return pending.filter("path IS NOT NULL AND size(rules) > 0")

    def _spans(self, rules: Sequence[Rule]) -> DataFrame:
        """Return the sorted ``spans`` of each blob matched by at least one of the given rule versions."""
        rule_order = F.array_position(
            F.lit([rule.version for rule in rules]), F.col("rule")
        ).cast("int")
        hits = (
            self.entries()
            .select("blob", F.inline("hits"))
            .withColumn("order", rule_order)
            .filter("order > 0")
        )
        kinds = F.lit([rule.kind for rule in rules])
        spans = F.transform(
            F.sort_array(F.collect_set(F.struct("start", "order", "end"))),
            lambda hit: F.struct(
                kinds[hit.order - 1].alias("kind"),
                hit.start.alias("start"),
                hit.end.alias("end"),
            ),
        )
        return hits.groupBy("blob").agg(spans.alias("spans"))


def redact(versions: DataFrame, findings: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace each secret in the scanned rows' ``text`` with ``mask``, leaving everything else unchanged."""
    affected = findings.filter(F.size("spans") > 0).dropDuplicates(_VERSION_KEYS)
    redactions = ScratchFolder(versions.sparkSession, "redactions").store(affected)
    keyed = _with_version_keys(versions, findings.schema["path"].dataType.names)
    joined = join_sparse(
        keyed,
        redactions,
        redactions.select(F.explode("spans")).count(),
        _VERSION_KEYS,
        "left",
    )
    masked_text = mask_spans(text_or_empty("row.text"), F.col("spans"), mask)
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(masked_text)
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _filter_pending_texts(
    texts: DataFrame, pending: DataFrame, rules: Sequence[Rule], scratch: ScratchFolder
) -> DataFrame:
    """Return the texts with pending ``rules``, joining only against the versions that do not need every rule."""
    overrides = pending.withColumn("rules", F.coalesce("rules", F.array())).filter(
        F.size("rules") < len(rules)
    )
    joined = join_sparse(
        texts, *scratch.store_counted(overrides.distinct()), _VERSION_KEYS, "left"
    )
    all_rules = F.lit([rule.version for rule in rules])
    return joined.withColumn("rules", F.coalesce("rules", all_rules)).filter(
        F.size("rules") > 0
    )


def _with_version_keys(versions: DataFrame, path_cols: Sequence[str]) -> DataFrame:
    """Nest the input in a ``row`` struct and add the ``path`` and ``blob`` join keys.

    Structs make comparisons null-safe and prevent name collisions with the input columns.
    """
    return versions.select(
        F.struct("*").alias("row"),
        F.struct(*map(column, path_cols)).alias("path"),
        F.unhex(F.sha2(text_or_empty(), 256)).alias("blob"),
    )


def _match_rules(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        version = F.lit(rule.version).alias("rule")
        hits = F.transform(
            rule.spans(F.col("text")),
            lambda span: F.struct(
                version, span.start.alias("start"), span.end.alias("end")
            ),
        )
        return F.when(F.array_contains("rules", rule.version), hits).otherwise(
            F.array()
        )

    return F.concat(*map(match_rule, rules))
