"""Helpers for building small test corpora. All texts here are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Tie tie TIE tie",
    "Tie tie TIE tie",
    "  line\n\nline\n \nline\r\n \n  line\n",
    "É é e\N{COMBINING ACUTE ACCENT} İ ß ΟΔΟΣ 漢字かな 🙂 a\xa0b\x1cc\x85d\0e",
    "x" * 20_000,
    "ab cd " * 8_000,
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_words(rng: random.Random, num_words: int) -> list[str]:
    return [f"w{rng.randrange(1_000_000)}" for _ in range(num_words)]


def get_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def apply_random_edits(rng: random.Random, words: list[str], num_edits: int) -> str:
    words = list(words)
    for index, word in zip(
        rng.sample(range(len(words)), num_edits), generate_random_words(rng, num_edits)
    ):
        words[index] = word
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return create_documents_df_with_ids(spark, list(enumerate(texts)))


def create_documents_df_with_ids(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns."""
    return df.withColumns({name: F.lit("clash") for name in names})


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(Path(data_dir, f"{table}.parquet"))
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def collect_column_by_doc_id(result: DataFrame, column: str) -> list:
    """Collect a column's values, sorted by ``doc_id``."""
    return (
        result.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()
    )
