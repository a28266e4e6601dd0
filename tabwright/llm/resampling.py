"""Select documents similar to a target corpus using importance resampling (DSIR; Xie et al., 2023).

Two generative bag-of-n-grams models are fitted on hashed unigrams and bigrams: one on the target documents and one
on all documents. A document's importance weight is its likelihood ratio under the two. Adding Gumbel noise to the log
weights and keeping the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.batches import Batches, slice_batches, map_batches, text_or_empty
from tabwright.llm.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from tabwright.llm.words import ngram_hashes, word_hashes
from tabwright.operators.ordering import with_places
from tabwright.runtime.broadcasts import broadcast_checked
from tabwright.runtime.scratch import ScratchFolder


@dataclass(frozen=True)
class ResamplingSettings:
    """Settings for the hashed n-gram models and for sampling.

    ``prior_count`` is a pseudocount added to each bucket of both models, which keeps ratios of rare buckets near 1.
    The target model is fitted on at most ``max_target_docs`` labelled documents, sampled by a hash of their IDs.
    The raw model is always fitted on all documents.
    """

    buckets: int = 2**17
    max_gram: int = 2
    prior_count: float = 30.0
    max_target_docs: int = MAX_BROADCAST_ROWS
    seed: int = 42


def select_by_labels(
    docs: DataFrame,
    labels: DataFrame,
    fraction: float | None = None,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Run ``resample``, using the documents whose ``quality`` in ``labels`` is 1 as the target.

    ``fraction`` defaults to the positive rate among the labelled input documents, so little is dropped from an already
    clean input. Labels with a null ID, a null quality or no matching document are ignored. A document with multiple
    labels is positive only if all of them are. If there are no labels, ``fraction`` defaults to 1.
    """
    with ScratchFolder(docs.sparkSession, "labels") as scratch:
        valid_labels = labels.select(
            "doc_id", (F.col("quality") == 1).alias("good")
        ).dropna()
        doc_labels = valid_labels.groupBy("doc_id").agg(
            F.bool_and("good").alias("good")
        )
        matched_labels, num_labelled = scratch.store_counted(
            doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
        )
        num_positive = matched_labels.filter("good").count()
        if fraction is None:
            fraction = num_positive / num_labelled if num_labelled else 1.0
        # Prefilter to about twice the limit to bound the number of rows that the top-k step collects.
        draws = matched_labels.filter("good").select(
            "doc_id", _hash_to_uniform("doc_id", seed=settings.seed).alias("draw")
        )
        candidates = draws.filter(
            F.col("draw") * num_positive < 2 * settings.max_target_docs + 100
        )
        sample = scratch.store_counted(
            candidates.orderBy("draw").limit(settings.max_target_docs).select("doc_id")
        )
        target = docs.select("doc_id", "text").join(
            broadcast_if_small(*sample), "doc_id", "semi"
        )
        return resample(docs, target, fraction, settings)


def resample(
    docs: DataFrame,
    target: DataFrame,
    fraction: float,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Sample a ``fraction`` of the rows (rounded up), favoring those whose ``text`` is similar to ``target``.

    Returns every row's ``doc_id``, ``kept``, ``log_weight``, ``sampling_key``, ``place`` (one-based rank by descending
    key), and a ``text_hash`` that distinguishes rows with the same ID. The noise is derived from the ID, text and
    seed, so results are deterministic. Null and empty texts have weight 1, as do all texts if the target is empty.
    Duplicate rows get the same key and consecutive ranks.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The share to keep must lie between 0 and 1")
    spark = docs.sparkSession
    ratios = log_ratios(
        count_ngrams(target, settings),
        count_ngrams(docs, settings),
        settings.prior_count,
    )
    ratios_broadcast = broadcast_checked(spark, ratios, ratios.nbytes)

    def compute_log_weights(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            log_weights = np.zeros(batch.num_rows)
            for buckets, offsets in _hash_features(batch["text"], settings):
                nonempty_indices = np.flatnonzero(np.diff(offsets))
                log_weights[nonempty_indices] += np.add.reduceat(
                    ratios_broadcast.value[buckets], offsets[nonempty_indices]
                )
            yield batch.drop_columns("text").append_column(
                "log_weight", pa.array(log_weights)
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("text_hash"),
        text_or_empty().alias("text"),
    )
    weighted = map_batches(
        texts, compute_log_weights, "doc_id bigint, text_hash bigint, log_weight double"
    )
    gumbel_noise = -F.log(
        -F.log(_hash_to_uniform("doc_id", "text_hash", seed=settings.seed))
    )
    with ScratchFolder(spark, "weights") as scratch:
        keyed, num_rows = scratch.store_counted(
            weighted.withColumn("descending", -(F.col("log_weight") + gumbel_noise))
        )
        ranked = with_places(keyed, [], ["descending", "doc_id", "text_hash"])
    kept_sql = f"place <= {math.ceil(round(fraction * num_rows, 6))} AS kept"
    return ranked.selectExpr(
        "doc_id",
        kept_sql,
        "log_weight",
        "-descending AS sampling_key",
        "place",
        "text_hash",
    )


def count_ngrams(docs: DataFrame, settings: ResamplingSettings) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts. Each task shuffles at most one count per bucket."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(settings.buckets, np.int64)
        for batch in slice_batches(batches, "text"):
            for buckets, _ in _hash_features(batch["text"], settings):
                counts += np.bincount(buckets, minlength=settings.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "grams": counts[counts > 0]}
        )

    partial_counts = map_batches(
        docs.select(text_or_empty().alias("text")),
        count_partition,
        "bucket bigint, grams bigint",
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("grams").alias("grams")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["grams"].to_numpy(), settings.buckets
    )


def log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray, prior_count: float
) -> np.ndarray:
    """Return the smoothed log ratio of target probability to raw probability for each bucket."""
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((target_counts + prior_count) / (expected_counts + prior_count))


def _hash_features(
    texts: pa.Array, settings: ResamplingSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = word_hashes(texts, split_punctuation=True)
    for n in range(1, settings.max_gram + 1):
        hashes, offsets = ngram_hashes(*words, n)
        yield ((hashes >> 32) * settings.buckets >> 32).view(np.int64), offsets


def _hash_to_uniform(*cols: str, seed: int) -> Column:
    """Hash the given columns and seed to a deterministic uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 12) + 0.5) / 2.0**52
