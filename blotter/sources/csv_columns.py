"""Executor-side parsing of a block of CSV text into columns.

Spark's CSV reader applies one header to all files, cannot split a file that has quoted line breaks, and
does not expose a record's field count. Instead, Spark distributes the blocks and a standard reader parses each.
"""

from __future__ import annotations

import csv
import io
import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv

from blotter.session import register_pickle_by_value
from blotter.sources.upload_bytes import ends_in_quotes

register_pickle_by_value(__name__)

# Arrow's reader can miss a quote after a NUL character, so NULs are escaped. The escape character is escaped first.
_ESCAPES = (("\x01", "\x01\x03"), ("\x00", "\x01\x02"))

_COLUMNS_TYPE = pa.list_(pa.list_(pa.string()))


def parse_block(block: dict, headers: Sequence[str] | None) -> Iterator[dict]:
    """Yield the columns named in ``headers`` (all if None), first for well-formed records, then for ragged ones.

    A value is null if the file lacks the column or the record has too few fields.
    """
    column_names = next(_parse_records(block["header"].decode(errors="replace")), [])
    column_indices = range(len(column_names))
    if headers is not None:
        column_indices = [
            column_names.index(header) if header in column_names else None
            for header in headers
        ]

    columns, unparsed_text = _read_well_formed_records(
        block["text"].decode(errors="replace"), len(column_names), column_indices
    )
    yield {"header": column_names, "ragged_count": 0, "columns": columns}

    records = list(_parse_records(unparsed_text))
    columns_by_index = dict(
        zip(range(len(column_names)), itertools.zip_longest(*records))
    )
    null_column = [None] * len(records)
    yield {
        "header": column_names,
        "ragged_count": sum(len(record) != len(column_names) for record in records),
        "columns": pa.array(
            [[columns_by_index.get(index, null_column) for index in column_indices]],
            _COLUMNS_TYPE,
        ),
    }


def _parse_records(text: str) -> Iterator[list[str]]:
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    return filter(None, csv.reader(io.StringIO(text, newline="")))


def _read_well_formed_records(
    text: str, num_fields: int, column_indices: Sequence[int | None]
) -> tuple[pa.Array, str]:
    """Return the columns of records with ``num_fields`` fields, and the text of the rest, which Arrow cannot parse."""
    if not (num_fields and column_indices):
        return pa.array([[[] for _ in column_indices]], _COLUMNS_TYPE), text
    escapes = _ESCAPES if "\x00" in text else ()
    for character, escaped in escapes:
        text = text.replace(character, escaped)
    # Prepend a blank line so that a leading U+FEFF in the first value is not treated as a byte order mark.
    content, ragged_records = f"\n{text}".encode(), []

    def collect_invalid_row(record: arrow_csv.InvalidRow) -> str:
        ragged_records.append(record.text)
        return "skip"

    selected_cols = [str(index) for index in column_indices]
    table = arrow_csv.read_csv(
        pa.py_buffer(content + b'"' if ends_in_quotes(content) else content),
        arrow_csv.ReadOptions(
            column_names=[*map(str, range(num_fields))],
            block_size=len(content) + 2,
            use_threads=False,
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=collect_invalid_row
        ),
        arrow_csv.ConvertOptions(
            include_columns=selected_cols,
            include_missing_columns=True,
            column_types=dict.fromkeys(selected_cols, pa.string()),
        ),
    )
    values = pa.concat_arrays([column.combine_chunks() for column in table.columns])
    unparsed_text = "\n".join(ragged_records)
    for character, escaped in reversed(escapes):
        values = pc.replace_substring(values, escaped, character)
        unparsed_text = unparsed_text.replace(escaped, character)
    columns = pa.ListArray.from_arrays(
        [index * len(table) for index in range(len(column_indices) + 1)], values
    )
    return pa.ListArray.from_arrays([0, len(column_indices)], columns), unparsed_text
