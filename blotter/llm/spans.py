"""Formatting and redaction of spans detected in text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import temp_column_name, sanitize_text, with_computed_columns


def format_spans(spans: Column) -> Column:
    """Format an array of spans as a comma-separated string of ``kind:start:end`` values."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def redact(
    docs_df: DataFrame,
    find_spans: Callable[[pa.Array], Sequence[Sequence[tuple]]],
    text_col: str,
    length_col: str | None,
) -> DataFrame:
    """Replace each ``(kind, start, end, ...)`` span returned by ``find_spans`` with ``[KIND]``.

    Overlapping spans are merged into one mask. If given, ``length_col`` is set to the length of the masked text in
    code points. Rows with no spans or a null text are unchanged, and no columns are added.
    """

    def mask_batch(texts: pa.Array) -> list[list[str | None]]:
        return [
            [
                _mask_spans(texts[row].as_py(), spans) if spans else None
                for row, spans in enumerate(find_spans(texts))
            ]
        ]

    masked_col = temp_column_name()
    updates = {text_col: F.coalesce(masked_col, text_col)}
    if length_col is not None:
        updates[length_col] = F.coalesce(F.length(masked_col), length_col)
    return (
        with_computed_columns(
            docs_df, sanitize_text(text_col), mask_batch, f"{masked_col} string"
        )
        .withColumns(updates)
        .drop(masked_col)
    )


def _mask_spans(text: str, spans: Iterable[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
