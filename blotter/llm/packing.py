"""Pack documents into training sequences using best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Chunks of equal length are
interchangeable, so the algorithm can run on a histogram of chunk lengths. This yields the exact packing of the whole
corpus from a table of at most ``window`` rows. Spark then assigns each chunk its position based on its rank.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    expand_ranges,
)
from blotter.llm.bpe import ENCODING_SLICE_BYTES, Encoder, read_tokenizer_definition
from blotter.llm.bpe_merges import ID
from blotter.llm.texts import counts_to_row_indices, slice_batches, sanitize_text
from blotter.session import create_local_dataframe, get_shuffle_partitions
from blotter.storage import materialize

WINDOW = 2048
EOS_TOKEN_ID = 1


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    doc_id: str = "doc_id",
    window: int = WINDOW,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into full windows plus a remainder, without a shuffle.

    Returns ``(doc_id, start, length, doc_tokens, ids)`` per chunk, with ``ids`` encoded as in ``bpe``. Other columns
    are dropped. A null or empty text produces a single one-token chunk. Rows with null or duplicate ids are chunked
    normally, and there is no limit on text length. Empty input returns no rows.
    """
    encoder = Encoder(read_tokenizer_definition(tokenizer_path))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ENCODING_SLICE_BYTES):
            data, offsets = to_byte_buffer(encoder.encode(batch["text"]))
            ids = np.insert(data.view(ID), offsets[1:] // ID.itemsize, eos_id)
            token_counts = np.diff(offsets) // ID.itemsize + 1
            chunk_counts = -(-token_counts // window)
            row_indices = counts_to_row_indices(chunk_counts)
            starts = expand_ranges(0, chunk_counts) * window
            lengths = np.minimum(token_counts[row_indices] - starts, window)
            columns = {
                "doc_id": batch["id"].take(row_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[row_indices],
            }
            yield pa.record_batch(
                {
                    **columns,
                    "ids": to_binary_array(ids, lengths_to_offsets(lengths)).cast(
                        pa.binary()
                    ),
                }
            )

    texts = docs.select(
        F.col(doc_id).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    return texts.mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(chunks: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add or replace each chunk's ``sequence_id`` (consecutive from 0) and its ``offset`` within that sequence.

    ``chunks`` must have ``doc_id``, ``start`` and ``length``; other columns are passed through. Chunks of equal
    length are ordered by hash bucket and ranked within each bucket, to avoid skew on common lengths. Duplicate
    chunks are placed separately. Raises ``ValueError`` if a length is null or not between 1 and ``window``.
    """
    spark = chunks.sparkSession
    length = F.col("length").cast("long").alias("length")
    bucket = F.pmod(
        F.xxhash64("doc_id", "start"), F.lit(get_shuffle_partitions(spark))
    ).alias("bucket")
    chunks = chunks.drop("sequence_id", "offset")
    bucketed = materialize(
        chunks.select(length, bucket, F.struct("*").alias("piece")), "pieces"
    )

    counts = materialize(bucketed.groupBy("length", "bucket").count(), "piece-counts")
    counts_by_length = dict(counts.groupBy("length").sum("count").take(window + 1))
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = create_local_dataframe(
        spark, list(best_fit_decreasing(counts_by_length, window)), schema
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - F.col("count")
    rank_window = Window.partitionBy("length", "bucket").orderBy(
        "piece.doc_id", "piece.start", F.xxhash64("piece")
    )
    ranked = bucketed.join(
        counts.select("length", "bucket", rank_offset.alias("earlier")),
        ["length", "bucket"],
    )
    ranked = ranked.withColumn(
        "rank", F.col("earlier") + F.row_number().over(rank_window) - 1
    )

    relative_rank = F.col("rank") - F.col("first_rank")
    packed = ranked.join(F.broadcast(plan), "length").filter(
        (relative_rank >= 0) & (relative_rank < F.col("sequences") * F.col("each"))
    )
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", relative_rank, F.col("each")
    )
    offset = F.col("filled") + relative_rank % F.col("each") * F.col("length")
    return packed.select(
        "piece.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(
    packed_chunks: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into one ``(sequence_id, n_tokens, doc_ids, offsets, ids)`` row per sequence.

    ``offsets`` holds the start position of each chunk. ``ids`` is padded to ``window`` with ``pad_id``, unless its
    length is already a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        window - F.col("n_tokens")
    )
    padding = F.substring(
        F.lit(np.full(window, pad_id, ID).tobytes()),
        1,
        (pad_length * ID.itemsize).cast("int"),
    )
    ids = F.concat(
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)), padding
    )
    layout_cols = F.col("pieces.doc_id").alias("doc_ids"), F.col("pieces.offset").alias(
        "offsets"
    )
    return sequences.select("sequence_id", "n_tokens", *layout_cols, ids.alias("ids"))


class Placement(NamedTuple):
    """Assigns chunks of one ``length``, starting at ``first_rank``, to consecutive ``sequences``, ``each`` per sequence."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    filled: int


def best_fit_decreasing(
    counts_by_length: Mapping[int, int], window: int
) -> Iterator[Placement]:
    """Assign chunks, longest first, to the open sequence with the smallest sufficient capacity, or to a new one.

    Sequences with the same layout are processed together as a range. Each length splits off at most two ranges, and
    filling a range at least halves its remaining capacity, so there are at most
    ``2 * window * (log2(window) + 2)`` placements.
    """
    if not all(length and 0 < length <= window for length in counts_by_length):
        raise ValueError(f"every piece must hold between 1 and {window} ids")
    open_sequences = _OpenSequences(window)
    next_id = 0
    for length, count in sorted(counts_by_length.items(), reverse=True):
        rank = 0
        while rank < count:
            capacity = open_sequences.tightest(length) or window
            chunks_per_sequence = min(capacity // length, count - rank)
            num_sequences = (count - rank) // chunks_per_sequence
            if capacity == window:
                sequence_ids = range(next_id, next_id + num_sequences)
                next_id = next_id + num_sequences
            else:
                sequence_ids = open_sequences.take(capacity, num_sequences)
            yield Placement(
                length,
                rank,
                sequence_ids.start,
                len(sequence_ids),
                chunks_per_sequence,
                window - capacity,
            )
            open_sequences.add(capacity - chunks_per_sequence * length, sequence_ids)
            rank += len(sequence_ids) * chunks_per_sequence


class _OpenSequences:
    """Segment tree with one leaf per remaining capacity. Each node stores the largest capacity present in its subtree."""

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._ranges: list[deque[range]] = [deque() for _ in range(window)]

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits ``length``, or None if no open sequence has enough."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        return node - self._leaves

    def add(self, capacity: int, sequence_ids: range) -> None:
        self._ranges[capacity].append(sequence_ids)
        self._update(capacity)

    def take(self, capacity: int, limit: int) -> range:
        sequence_ids = self._ranges[capacity].popleft()
        if remaining := sequence_ids[limit:]:
            self._ranges[capacity].appendleft(remaining)
        self._update(capacity)
        return sequence_ids[:limit]

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._most[node] = capacity if self._ranges[capacity] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])
