"""Prune match candidates within large near-duplicate groups without comparing documents pairwise.

A dense cluster of near-duplicates often comes with less similar outliers that match nothing, and comparing each
outlier with the whole cluster takes quadratic time. However, an outlier's edited shingles are rare, so the few
documents that share them can be looked up in an inverted index. All other members can overlap only on the remaining
shingles, so a size filter prunes most of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.arrays import to_byte_buffer, to_list_array, find_run_offsets
from blotter.llm.texts import counts_to_row_indices, slice_batches
from blotter.operators.joins import join_broadcast_or_salted
from blotter.storage import materialize

# Set sizes within one size class differ by less than this factor.
SIZE_CLASS_RATIO = 1.03

_SET_COLUMNS = ["id", "n_shingles"]
_POSTINGS_SCHEMA = "shingle long, key long, lowest long, highest long, sets array<struct<id: long, n_shingles: long, blocks: long>>"


def find_match_candidates(
    outliers: DataFrame, members: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return blocking keys as ``(key, id, n_shingles, seeks)`` rows, where ``seeks`` marks the outliers' probe rows.

    ``outliers`` and ``members`` must be materialized, with columns ``(anchor, blocks, id, n_shingles, component)``.
    An outlier shares a key with every member of its group that it matches, unless both are already in one component.
    """
    postings = _filter_cross_component_postings(
        materialize(_build_postings(outliers, members, shingle_sets), "postings")
    )
    probe_keys = materialize(_select_probe_keys(postings), "leads")

    index_probes = probe_keys.filter("looked_up").select("key", *_SET_COLUMNS)
    matched_postings = join_broadcast_or_salted(
        postings, index_probes.select("key").distinct(), ["key"], "semi"
    )
    index_candidates = (
        matched_postings.select("key", F.inline("sets"))
        .select("key", *_SET_COLUMNS)
        .distinct()
    )

    members_by_size = members.withColumn(
        "key", F.xxhash64("anchor", F.floor(F.log(SIZE_CLASS_RATIO, "n_shingles")))
    )
    size_probes = materialize(
        _find_candidate_size_classes(
            outliers, probe_keys, members_by_size, min_percent
        ),
        "classes-in-reach",
    )
    size_candidates = join_broadcast_or_salted(
        members_by_size, size_probes.select("key").distinct(), ["key"], "semi"
    ).select("key", *_SET_COLUMNS)

    probes = index_probes.union(size_probes).withColumn("seeks", F.lit(True))
    return materialize(
        probes.union(
            index_candidates.union(size_candidates).withColumn("seeks", F.lit(False))
        ),
        "partners",
    )


def _build_postings(
    outliers: DataFrame, members: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Build a posting list (``sets``) per shingle and batch slice, with its ``lowest`` and ``highest`` component ids.

    This map-side aggregation emits a common shingle once per slice rather than once per member. Each set is listed
    once regardless of how many groups contain it, with ``blocks`` summed over the groups in which it is an outlier.
    """
    block_counts = outliers.unionByName(members.withColumn("blocks", F.lit(0)))
    block_counts = block_counts.groupBy(*_SET_COLUMNS, "component").agg(
        F.sum("blocks").alias("blocks")
    )
    sets_with_size = shingle_sets.withColumn(
        "n_shingles", (F.octet_length("shingles") / 8).cast("long")
    )
    member_sets = join_broadcast_or_salted(sets_with_size, block_counts, _SET_COLUMNS)
    member_sets = member_sets.select(
        "shingles",
        "component",
        F.xxhash64("id").alias("key"),
        F.struct(*_SET_COLUMNS, "blocks").alias("set"),
    )
    return member_sets.mapInArrow(_build_inverted_index, _POSTINGS_SCHEMA)


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, column="shingles"):
        data, offsets = to_byte_buffer(batch["shingles"])
        shingles = data.view(np.int64)
        order = shingles.argsort()
        row_indices = counts_to_row_indices(np.diff(offsets) // 8)[order]
        run_offsets = find_run_offsets(shingles[order])
        starts = run_offsets[:-1]
        components = batch["component"].to_numpy()[row_indices]
        yield pa.record_batch(
            {
                "shingle": shingles[order[starts]],
                "key": np.bitwise_xor.reduceat(
                    batch["key"].to_numpy()[row_indices], starts
                ),
                "lowest": np.minimum.reduceat(components, starts),
                "highest": np.maximum.reduceat(components, starts),
                "sets": to_list_array(batch["set"].take(row_indices), run_offsets),
            }
        )


def _filter_cross_component_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings of shingles that occur in more than one component.

    ``holders`` is the shingle's document frequency. Shingles that occur in the same documents share a ``key``.
    """
    shingle_stats = postings.groupBy("shingle").agg(
        F.sum(F.size("sets")).alias("holders"),
        F.bit_xor("key").alias("key"),
        (F.min("lowest") < F.max("highest")).alias("is_bridge"),
    )
    cross_component_shingles = materialize(
        shingle_stats.filter("is_bridge").drop("is_bridge"), "bridging-shingles"
    )
    return join_broadcast_or_salted(
        postings.select("shingle", "sets"), cross_component_shingles, ["shingle"]
    )


def _select_probe_keys(postings: DataFrame) -> DataFrame:
    """Count each outlier's ``shingles`` per key, and flag the keys to probe in the index as ``looked_up``.

    Keys are selected rarest first, as long as probing shuffles no more sets than comparing the outlier with every
    block of its groups would.
    """
    outlier_postings = postings.select(
        "key", "holders", F.inline(F.filter("sets", lambda entry: entry.blocks > 0))
    )
    key_stats = outlier_postings.groupBy(*_SET_COLUMNS, "blocks", "key").agg(
        F.count("*").alias("shingles"), F.max("holders").alias("holders")
    )
    cumulative_cost = F.sum("holders").over(
        Window.partitionBy(*_SET_COLUMNS).orderBy("holders", "key")
    )
    return key_stats.select(
        *_SET_COLUMNS,
        "key",
        "shingles",
        (cumulative_cost <= F.col("blocks")).alias("looked_up"),
    )


def _find_candidate_size_classes(
    outliers: DataFrame,
    probe_keys: DataFrame,
    members_by_size: DataFrame,
    min_percent: int,
) -> DataFrame:
    """Return the size classes in which an outlier could reach the similarity threshold on unprobed shingles alone."""
    unprobed_counts = (
        probe_keys.filter(~F.col("looked_up"))
        .groupBy(*_SET_COLUMNS)
        .agg(F.sum("shingles").alias("remaining"))
    )
    size_bounds = F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias(
        "largest"
    )
    size_classes = members_by_size.groupBy("anchor", "key").agg(*size_bounds)
    candidates = join_broadcast_or_salted(
        outliers.join(unprobed_counts, _SET_COLUMNS), size_classes, ["anchor"]
    )
    max_overlap = F.least("remaining", "largest")
    min_union = F.col("n_shingles") + F.greatest(
        F.col("smallest") - max_overlap, F.lit(0)
    )
    return candidates.filter(100 * max_overlap >= min_percent * min_union).select(
        "key", *_SET_COLUMNS
    )
