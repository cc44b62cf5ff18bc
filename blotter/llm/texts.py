"""Utilities for processing and tokenizing texts in size-bounded slices within Spark tasks.

Slices contain whole texts, so task memory scales with the slice size or the longest text, not with the table size.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.llm.arrays import to_byte_buffer, hash_spans, find_run_offsets
from blotter.operators.columns import with_columns_once

SLICE_BYTES = 1 << 20

# This byte never occurs in valid UTF-8, so it is a safe separator between texts.
BOUNDARY_BYTE = 0xFF
WHITE_SPACE = b" \t\n\v\f\r"


def sanitize_text(column: str) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"working_{uuid.uuid4().int}"


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``compute`` to each slice of a text or binary column.

    Only ``source`` is sent to Python, so column pruning and predicate pushdown still apply to the other columns.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in _iter_slices(values, slice_bytes):
                yield pa.record_batch(
                    list(compute(values[row_slice])), schema=arrow_schema
                ).to_struct_array()

    result_col = temp_column_name()
    df = with_columns_once(
        df, **{result_col: F.arrow_udf(compute_batches, spark_schema)(source)}
    )
    return df.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    slice_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has either a single row or at most ``slice_bytes`` bytes in ``column``."""
    for batch in batches:
        for row_slice in _iter_slices(batch[column], slice_bytes):
            yield batch[row_slice]


def concat_texts(texts: pa.Array, gap: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with ``gap`` boundary bytes before, between and after them.

    Returns the byte buffer and an array of each text's start offset, followed by the buffer length.
    """
    data, offsets = to_byte_buffer(texts)
    return np.insert(
        data, np.repeat(offsets, gap), BOUNDARY_BYTE
    ), offsets + gap * np.arange(1, len(offsets) + 1)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words, in order, and the word count per text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words if is_word.all() else words.filter(is_word), np.diff(
        offsets
    ) * is_word[offsets[:-1]]


def build_byte_classes(apart: bytes = b"") -> np.ndarray:
    """Build a byte class lookup table: 0 for delimiters, 2 for bytes in ``apart`` (tokenized separately), else 1."""
    byte_classes = np.ones(256, np.uint8)
    byte_classes[list(apart)] = 2
    byte_classes[[*WHITE_SPACE, BOUNDARY_BYTE]] = 0
    return byte_classes


def hash_tokens(
    texts: pa.Array, byte_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes and the token count per text.

    A token is a run of bytes of the same non-delimiter class. ASCII letters are lowercased first.
    """
    data, text_starts = concat_texts(pc.ascii_lower(texts))
    class_ids = byte_classes.take(data)
    run_offsets = find_run_offsets(class_ids)
    token_runs = np.flatnonzero(class_ids[run_offsets[:-1]])
    starts = run_offsets[token_runs]
    return hash_spans(data, starts, run_offsets[token_runs + 1]), np.diff(
        np.searchsorted(starts, text_starts)
    )


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened item, given the item count per row."""
    return np.repeat(np.arange(len(counts)), counts)


def _iter_slices(values: pa.Array, slice_bytes: int) -> Iterator[slice]:
    offsets, start = to_byte_buffer(values)[1], 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end
