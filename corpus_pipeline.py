"""Convert raw documents to training tokens: quality filtering, near-deduplication, secret redaction and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages but the last preserve their input columns, regardless of column names.

Every stage reads texts without truncation, treats null text as empty, passes through nulls in other columns, and
returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.credentials import redact_secrets
from blotter.llm.near_duplicates import drop_near_duplicates
from blotter.llm.packing import chunk_documents, pack_chunks
from blotter.llm.quality import drop_low_quality_texts, fit_log_ratios
from blotter.llm.queries import WORD_TOKENIZER, get_tokenizer_path, read_trusted_ids
from blotter.sources.tables import read_table
from blotter.storage import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or unlike the trusted documents; duplicates get the same result."""
    return drop_low_quality_texts(
        docs, fit_log_ratios(docs, read_trusted_ids(spark, sf_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate group, keeping a single copy of the row with the smallest id."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and update ``n_chars`` where the text changed. No rows are dropped."""
    return redact_secrets(docs, length="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ``ids``, their checksum, and its position in a training sequence."""
    chunks = chunk_documents(docs, get_tokenizer_path(WORD_TOKENIZER))
    return pack_chunks(chunks).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
