"""Predefined queries that run the corpus operators with default parameters on a directory of tables.

Large values, such as a document's token ids, are returned as digests so that two runs can be compared row by row.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import bpe
from blotter.llm.credentials import GENERIC_RULES, find_secrets
from blotter.llm.language_model import score_texts
from blotter.llm.near_duplicates import find_near_duplicate_groups
from blotter.llm.neighbours import find_nearest_neighbours
from blotter.llm.packing import chunk_documents, pack_chunks
from blotter.llm.personal_data import KINDS, find_personal_data
from blotter.llm.quality import fit_log_ratios, evaluate_quality
from blotter.llm.spans import format_spans
from blotter.llm.token_counts import count_tokens
from blotter.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Every 20th vector is used as a query, and one of seven document folds is held out from training.
QUERY_SAMPLE_INTERVAL = 20
FOLDS, HELD_OUT_FOLD = 7, 2


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents that are labelled high quality and not labelled toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's unobfuscated PII, plus all spans, including obfuscated ones."""
    docs_with_spans = find_personal_data(_read_documents(spark, data_dir))
    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return docs_with_spans.select(
        "doc_id",
        *_span_report_columns(plain_spans, KINDS),
        (F.size("spans") - F.size(plain_spans)).alias("n_disguised"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of tokens in each document's most likely segmentation."""
    return count_tokens(
        _read_documents(spark, data_dir), get_tokenizer_path(PIECE_MODEL)
    ).select("doc_id", "n_tokens")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, similarity to the trusted documents, and quality filter result."""
    docs = _read_documents(spark, data_dir)
    scored = evaluate_quality(
        docs, fit_log_ratios(docs, read_trusted_ids(spark, data_dir))
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under byte-level and word-level models trained on six of the seven folds."""
    held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD
    )
    return score_texts(_read_documents(spark, data_dir), held_out)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept after deduplication."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's secrets matched by the generic rules, plus spans from all rules."""
    kinds = [rule.kind for rule in GENERIC_RULES]
    generic_spans = F.filter("spans", lambda span: span.kind.isin(kinds))
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id", *_span_report_columns(generic_spans, kinds)
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and its decoded text."""
    return bpe.encode_and_decode(
        _read_documents(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        (F.octet_length("ids") / bpe.ID.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's checksum and its position in a packed 2,048-token sequence."""
    chunks = chunk_documents(
        _read_documents(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER)
    )
    return pack_chunks(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


QUERIES = {
    query.__name__: query
    for query in (
        personal_data_spans,
        secret_spans,
        quality_verdicts,
        language_model_scores,
        near_duplicate_documents,
        nearest_embeddings,
        unigram_token_counts,
        encoded_documents,
        packed_pieces,
    )
}


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _span_report_columns(base_spans: Column, kinds: Iterable[str]) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return [
        *map(count_spans, kinds),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    ]
