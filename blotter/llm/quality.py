"""Score text quality by the n-gram likelihood ratio between trusted documents and the whole corpus.

The features are hashed unigrams and bigrams, as in Xie, Santurkar, Ma and Liang, "Data Selection for Language
Models via Importance Resampling" (2023). Documents are filtered by a fixed threshold instead of being resampled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import hash_windows
from blotter.llm.text_measures import METRICS_SCHEMA, compute_text_metrics
from blotter.llm.texts import (
    build_byte_classes,
    hash_tokens,
    counts_to_row_indices,
    slice_batches,
    sanitize_text,
    with_computed_columns,
)

BUCKETS = 10_000
MAX_TRUSTED_DOCS = 200_000

# Smoothing pseudocount added to each bucket of both distributions, at the scale of the trusted counts.
PRIOR_COUNT = 2.0

# In nats per n-gram: a text is dropped if its typical n-gram is about 20% less frequent in the trusted documents.
MIN_LOG_RATIO = -0.25
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_WORDS_AND_PUNCTUATION = build_byte_classes(apart=string.punctuation.encode())


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    buckets: int = BUCKETS,
    max_trusted: int = MAX_TRUSTED_DOCS,
) -> np.ndarray:
    """Return the log ratio of each n-gram bucket's relative frequency in the trusted documents versus all ``docs``.

    Corpus counts cover every row. Trusted counts cover a hash-based sample of at most ``max_trusted`` ids, small
    enough to broadcast, so both are computed in one pass without shuffling any text. Null and duplicate ids in
    ``trusted_ids`` are ignored. If there is no trusted text, all log ratios are zero.
    """
    ids = trusted_ids.select(F.col(doc_id).alias("id")).dropna().distinct()
    # Each hash slot holds about one id, so only a small multiple of max_trusted reaches the task that applies the limit.
    hash_slot = F.pmod(F.xxhash64("id"), F.lit(max(1, ids.count())))
    sample = (
        ids.filter(hash_slot < 2 * max_trusted + 100)
        .orderBy(hash_slot, "id")
        .limit(max_trusted)
    )
    sample = sample.withColumn("trusted", F.lit(True))
    texts = docs.select(F.col(doc_id).alias("id"), sanitize_text(text).alias("text"))
    labelled = texts.join(F.broadcast(sample), "id", "left").select(
        "text", F.col("trusted").isNotNull().alias("trusted")
    )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, trusted_counts = np.zeros((2, buckets), np.int64)
        for batch in slice_batches(batches):
            features, row_indices = _extract_hashed_features(batch["text"], buckets)
            raw_counts += np.bincount(features, minlength=buckets)
            trusted_counts += np.bincount(
                features[np.asarray(batch["trusted"])[row_indices]], minlength=buckets
            )
        nonzero = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "raw": raw_counts[nonzero],
                "trusted": trusted_counts[nonzero],
            }
        )

    partial_counts = labelled.mapInArrow(
        count_features, "bucket long, raw long, trusted long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
        .toArrow()
    )
    raw_counts, trusted_counts = (
        np.bincount(totals["bucket"], totals[name], buckets)
        for name in ("raw", "trusted")
    )
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((trusted_counts + PRIOR_COUNT) / (expected_counts + PRIOR_COUNT))


def evaluate_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    text: str = "text",
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Add the ``text_measures`` metrics plus ``log_ratio``, ``base_failed`` and ``kept``, without a shuffle.

    ``log_ratio`` is the mean of ``log_ratios`` over a text's n-grams, or zero if it has none. ``base_failed`` flags
    texts with fewer than 50 words (including null and empty ones) or with more than 50% repeated words. The
    remaining texts are ``kept`` if ``log_ratio >= min_log_ratio``. Identical texts get identical results, and texts
    are never truncated. Empty input returns no rows, and existing columns with these names are replaced.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        features, row_indices = _extract_hashed_features(texts, len(log_ratios))
        totals = np.bincount(row_indices, log_ratios[features], len(texts))
        counts = np.bincount(row_indices, minlength=len(texts))
        return [*compute_text_metrics(texts), totals / np.maximum(counts, 1)]

    scored = with_computed_columns(
        docs, sanitize_text(text), score_batch, f"{METRICS_SCHEMA}, log_ratio double"
    )
    word_count = F.col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )
    return scored.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= min_log_ratio),
        }
    )


def drop_low_quality_texts(
    docs: DataFrame,
    log_ratios: np.ndarray,
    text: str = "text",
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept.

    Only the input columns are returned, and they are preserved even if their names collide with the quality columns.
    """
    nested_docs = docs.select(F.struct("*").alias("row"))
    return (
        evaluate_quality(nested_docs, log_ratios, f"row.{text}", min_log_ratio)
        .filter("kept")
        .select("row.*")
    )


def _extract_hashed_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source row index of every unigram and bigram."""
    tokens, counts = hash_tokens(texts, _WORDS_AND_PUNCTUATION)
    row_indices = counts_to_row_indices(counts)
    is_same_row = row_indices[1:] == row_indices[:-1]
    hashes = np.concatenate([tokens, hash_windows(tokens, 2)[is_same_row]])
    return ((hashes >> 32) * buckets >> 32).view(np.int64), np.concatenate(
        [row_indices, row_indices[1:][is_same_row]]
    )
