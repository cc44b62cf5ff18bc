"""Count keys extracted from texts, such as words, and sum lookup table values over each text's keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import to_list_array, dictionary_encode, lengths_to_offsets
from blotter.llm.texts import slice_batches, with_computed_columns
from blotter.operators.joins import detect_hot_keys, join_null_safe
from blotter.storage import materialize

SLICE_BYTES = 2 << 20

# Limits on the number and byte length of the frequent keys broadcast per table: at most 20 MB in total.
MAX_COMMON_KEYS = 1 << 18
COMMON_KEY_BYTES = 64


class KeyExtractor(NamedTuple):
    """A key's Spark type and a function that returns the extracted keys and the key count per text."""

    type: str
    of: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def count_keys(texts: DataFrame, extractor: KeyExtractor) -> DataFrame:
    """Count each ``key`` in ``(text, held_out)`` rows, overall (``uses``) and excluding held-out rows (``learnt``)."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            keys, key_counts = extractor.of(batch["text"])
            distinct_keys, codes = dictionary_encode(keys)
            total_counts = np.bincount(codes, minlength=len(distinct_keys))
            held_out_counts = np.bincount(
                codes[np.repeat(np.asarray(batch["held_out"]), key_counts)],
                minlength=len(distinct_keys),
            )
            yield pa.record_batch(
                {
                    "key": distinct_keys,
                    "uses": total_counts,
                    "learnt": total_counts - held_out_counts,
                }
            )

    partial_counts = texts.select("text", "held_out").mapInArrow(
        count_batches, f"key {extractor.type}, uses long, learnt long"
    )
    return partial_counts.groupBy("key").agg(
        F.sum("uses").alias("uses"), F.sum("learnt").alias("learnt")
    )


def with_key_sums(
    texts: DataFrame,
    tables: Mapping[str, tuple[KeyExtractor, DataFrame]],
    common_keys: int = MAX_COMMON_KEYS,
) -> DataFrame:
    """Replace ``text`` with a ``(keys, found, total)`` struct per named, materialized ``(key, uses, value)`` table.

    Each struct holds the text's key count, the number of those keys found in the table, and the sum of their values.
    All tables share one pass over the texts. The most frequent keys use a size-bounded broadcast lookup and the rest
    use a join, so hot keys are not shuffled and ``common_keys`` never affects the result.
    """
    sc = texts.sparkSession.sparkContext
    lookups = [
        (extractor, sc.broadcast(_get_most_frequent_keys(table, common_keys)))
        for extractor, table in tables.values()
    ]
    schema = ", ".join(
        f"{name} struct<keys: long, found: long, total: double, rest: array<struct<key: {extractor.type}, uses: long>>>"
        for name, (extractor, _) in tables.items()
    )

    def compute_partial_sums(batch: pa.Array) -> list[pa.Array]:
        return [
            _sum_common_keys(*extractor.of(batch), broadcast.value)
            for extractor, broadcast in lookups
        ]

    partial_sums = with_computed_columns(
        texts, F.col("text"), compute_partial_sums, schema, SLICE_BYTES
    ).drop("text")
    result = partial_sums = materialize(
        partial_sums.withColumn("row", F.monotonically_increasing_id()), "partial-sums"
    )
    for name, (_, table) in tables.items():
        remaining_keys = partial_sums.select("row", F.inline(f"{name}.rest"))
        matched_keys = join_null_safe(
            remaining_keys,
            table.select("key", "value"),
            ["key"],
            hot=detect_hot_keys(remaining_keys, ["key"]),
        )
        agg_exprs = F.sum("uses").alias("found"), F.sum(
            F.col("uses") * F.col("value")
        ).alias("total")
        merged_fields = [
            (F.col(name)[field] + F.coalesce(field, F.lit(0))).alias(field)
            for field in ("found", "total")
        ]
        result = result.join(matched_keys.groupBy("row").agg(*agg_exprs), "row", "left")
        result = result.withColumn(name, F.struct(f"{name}.keys", *merged_fields)).drop(
            "found", "total"
        )
    return result.drop("row")


def _get_most_frequent_keys(table: DataFrame, limit: int) -> pa.Table:
    """Return the most frequent keys. A histogram of a few hundred rows sets the cutoff, avoiding a global sort."""
    candidates = table.filter(
        F.octet_length(F.col("key").cast("string")) <= COMMON_KEY_BYTES
    )
    frequency_bin = F.floor(4 * F.log2("uses"))
    for bin_id, num_keys in sorted(
        candidates.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        limit -= num_keys
        if limit < 0:
            candidates = candidates.filter(frequency_bin > bin_id)
            break
    return candidates.select("key", "value").toArrow().combine_chunks()


def _sum_common_keys(
    keys: pa.Array, key_counts: np.ndarray, lookup: pa.Table
) -> pa.Array:
    """Sum each text's values for keys in ``lookup``, and return the unmatched keys with their counts in ``rest``."""
    offsets = lengths_to_offsets(key_counts)
    lookup_indices = pc.index_in(keys, lookup["key"]).fill_null(len(lookup)).to_numpy()
    totals = np.zeros(len(key_counts))
    totals[key_counts > 0] = np.add.reduceat(
        np.append(lookup["value"], 0.0)[lookup_indices], offsets[:-1][key_counts > 0]
    )

    unmatched_indices = np.flatnonzero(lookup_indices == len(lookup))
    distinct_keys, codes = dictionary_encode(keys.take(unmatched_indices))
    row_key_pairs, pair_counts = np.unique(
        (offsets.searchsorted(unmatched_indices, "right") - 1) << 32 | codes,
        return_counts=True,
    )
    remaining_keys = pa.StructArray.from_arrays(
        [distinct_keys.take(row_key_pairs & 0xFFFFFFFF), pair_counts], ["key", "uses"]
    )
    remaining_keys = to_list_array(
        remaining_keys, (row_key_pairs >> 32).searchsorted(np.arange(len(offsets)))
    )
    matched_counts = key_counts - np.diff(unmatched_indices.searchsorted(offsets))
    fields = {
        "keys": key_counts.astype(np.int64),
        "found": matched_counts,
        "total": totals,
        "rest": remaining_keys,
    }
    return pa.record_batch(fields).to_struct_array()
