"""Near-duplicate document detection based on the Jaccard similarity of word shingles."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import to_binary_array, to_byte_buffer, find_run_offsets
from blotter.llm.blocks import map_groups, assign_tiles
from blotter.llm.chosen_path import ForestConfig, find_candidate_groups
from blotter.llm.partners import find_match_candidates
from blotter.llm.shingles import (
    SUMMARY_SCHEMA,
    count_pairwise_overlaps,
    compute_shingle_sets,
    summarize,
)
from blotter.llm.texts import sanitize_text, with_computed_columns
from blotter.operators.components import (
    connected_components,
    build_group_edges,
    label_local_components,
)
from blotter.operators.joins import broadcast_if_small, join_broadcast_or_salted
from blotter.storage import materialize, short_lived_copies

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
RECALL = 0.99
LEAF_SIZE = 250

# Target number of documents per comparison block. Every 1,000 shingles count as one extra document.
BLOCK_SIZE = 1_000


def find_near_duplicate_groups(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    recall: float = RECALL,
    leaf_size: int = LEAF_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for each input row.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent.
    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. Identical
    sets are deduplicated first. Chosen-path trees then generate candidate groups, finding each edge with probability
    at least ``recall``, and every edge is verified against the full sets of 64-bit shingle hashes.

    Null texts and texts without words have no shingles and no edges. Rows with the same id are treated as one
    document with the edges of all its texts. A row with a null id has no edges and a null component, and is kept.
    Texts are never truncated. Other columns are dropped, and empty input returns no rows.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be between 1 and 100")
    texts = docs.select(
        F.col(doc_id).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    with short_lived_copies(docs.sparkSession):
        summaries = with_computed_columns(
            texts,
            F.col("text"),
            lambda batch: summarize(batch, shingle_words),
            SUMMARY_SCHEMA,
        )
        summaries = materialize(summaries.drop("text"), "summaries")
        valid_summaries = summaries.filter(
            F.col("id").isNotNull() & (F.col("n_shingles") > 0)
        )
        first_aggs = [
            F.first(name).alias(name) for name in ("n_shingles", "tokens", "sketch")
        ]
        distinct_sets = materialize(
            valid_summaries.groupBy("fingerprint").agg(
                F.min("id").alias("id"), *first_aggs
            ),
            "distinct-sets",
        )

        forest_config = ForestConfig.for_recall(
            distinct_sets.count(), min_percent / 100, recall, leaf_size
        )
        groups = materialize(
            find_candidate_groups(distinct_sets, forest_config), "candidates"
        )
        shingle_sets = materialize(
            _compute_candidate_shingles(texts, groups, shingle_words), "shingle-sets"
        )
        edges = _verify_candidate_edges(groups, shingle_sets, min_percent, block_size)
        components = connected_components(
            edges.union(build_group_edges(valid_summaries, "id", ["fingerprint"]))
        )

        labelled = _with_component(summaries.select("id", "n_shingles"), components)
        result = labelled.select(
            F.col("id").alias(doc_id),
            "n_shingles",
            F.col("component").alias("component_id"),
            F.col("id").eqNullSafe(F.col("component")).alias("kept"),
        )
        return materialize(result, "near-duplicates", lasting=True)


def drop_near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **options
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicate_groups`` marks as kept, with all their columns.

    Rows that share a kept id are deduplicated to one row. Only those rows are shuffled, unless the set of dropped
    ids is too large to broadcast.
    """
    groups = find_near_duplicate_groups(docs, text, doc_id, **options).filter(
        F.col(doc_id).isNotNull()
    )
    ids = groups.groupBy(doc_id, "kept").agg((F.count("*") > 1).alias("repeated"))
    ids = materialize(ids.filter(~F.col("kept") | F.col("repeated")), "dropped-ids")
    unique_rows = docs.join(
        broadcast_if_small(ids.select(doc_id)), docs[doc_id] == ids[doc_id], "anti"
    )
    duplicate_ids = ids.filter("kept").select(doc_id)
    if duplicate_ids.isEmpty():
        return unique_rows
    duplicate_rows = docs.join(
        broadcast_if_small(duplicate_ids), docs[doc_id] == ids[doc_id], "semi"
    )
    duplicate_rows = duplicate_rows.select(
        F.col(doc_id).alias("id"), F.struct("*").alias("row")
    )
    return unique_rows.union(
        duplicate_rows.groupBy("id")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def _compute_candidate_shingles(
    texts: DataFrame, groups: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute shingle sets for the candidates only, which is cheaper than storing them for all documents."""
    candidate_texts = join_broadcast_or_salted(
        texts, groups.select("id").distinct(), ["id"], "semi"
    ).distinct()
    shingle_sets = with_computed_columns(
        candidate_texts,
        F.col("text"),
        lambda batch: [to_binary_array(*compute_shingle_sets(batch, shingle_words))],
        "shingles binary",
    )
    return shingle_sets.drop("text")


def _verify_candidate_edges(
    groups: DataFrame, shingle_sets: DataFrame, min_percent: int, block_size: int
) -> DataFrame:
    """Return enough verified edges to produce the same components as an all-pairs comparison within each group.

    The first pass compares the documents in each block with one another and with the group's anchor. This fully
    resolves small groups and connects dense clusters of near-duplicates in linear time. Pairs within a group's
    largest component are then redundant, so the second pass only takes the outliers (documents outside that
    component) and compares them with every member not pruned by an exact similarity bound.
    """

    def find_edges(tiled: DataFrame) -> DataFrame:
        tiled_sets = join_broadcast_or_salted(
            shingle_sets, tiled.select("tile", "id"), ["id"]
        )
        return map_groups(
            tiled_sets,
            "tile",
            lambda batch: _find_edges_in_tiles(batch, min_percent),
            "source long, target long",
        )

    block_counts = groups.groupBy("anchor").agg(
        F.ceil(F.sum(_row_weight()) / block_size).alias("blocks")
    )
    split_groups = materialize(block_counts.filter(F.col("blocks") > 1), "split-groups")
    if split_groups.isEmpty():
        return find_edges(groups.withColumnRenamed("anchor", "tile"))

    anchors = split_groups.select(
        "anchor",
        F.col("anchor").alias("id"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
    )
    groups = join_broadcast_or_salted(groups, split_groups, ["anchor"], "left")
    block = F.pmod(F.xxhash64("anchor", "id"), F.coalesce("blocks", F.lit(1))).alias(
        "block"
    )
    block_assignments = groups.select("anchor", "id", block).union(anchors)
    block_edges = materialize(
        find_edges(block_assignments.withColumn("tile", F.xxhash64("anchor", "block"))),
        "links",
    )

    members = _with_component(
        groups.filter(F.col("blocks") > 1), connected_components(block_edges)
    )
    members = materialize(members, "split-members")
    component_sizes = members.groupBy("anchor", "component").count()
    largest = component_sizes.groupBy("anchor").agg(
        F.max(F.struct("count", "component"))["component"].alias("component")
    )
    outliers = join_broadcast_or_salted(
        members, materialize(largest, "largest-components"), largest.columns, "anti"
    )
    outliers = materialize(outliers, "outsiders")
    if outliers.isEmpty():
        return block_edges
    candidates = find_match_candidates(outliers, members, shingle_sets, min_percent)
    return block_edges.union(
        find_edges(assign_tiles(candidates, "key", "id", _row_weight(), block_size))
    )


def _row_weight() -> Column:
    return 1 + F.col("n_shingles") / 1_000


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = join_broadcast_or_salted(
        df, components.withColumnRenamed("node", "id"), ["id"], "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "id"))


def _find_edges_in_tiles(batch: pa.RecordBatch, min_percent: int) -> pa.RecordBatch:
    """Compare all pairs of sets in each tile. Return at most one edge per row, to the first row of its component."""
    data, offsets = to_byte_buffer(batch["shingles"])
    shingles = data.view(np.uint64)
    offsets = offsets // 8
    roots = np.arange(len(batch))
    for start, end in pairwise(find_run_offsets(batch["tile"].to_numpy())):
        sizes = np.diff(offsets[start : end + 1])
        overlaps = count_pairwise_overlaps(
            shingles[offsets[start] : offsets[end]], sizes
        )
        # Rearranged from 100 * overlap >= min_percent * union, where union = size_a + size_b - overlap.
        is_match = (
            np.int64(100 + min_percent) * overlaps - min_percent * sizes
            >= min_percent * sizes[:, None]
        )
        roots[start:end] = start + label_local_components(
            len(sizes), *np.nonzero(is_match)
        )
    ids = batch["id"].to_numpy()
    non_roots = np.flatnonzero(roots != np.arange(len(batch)))
    return pa.record_batch({"source": ids[non_roots], "target": ids[roots[non_roots]]})
