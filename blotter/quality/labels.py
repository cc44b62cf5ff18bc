"""Canonicalize location labels that differ only by formatting or a typo."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.text import clean_label
from blotter.operators.counting import count_by
from blotter.operators.joins import join_null_safe
from blotter.storage import materialize

# A label is only corrected to one that is at least this many times as frequent.
MIN_PARENT_COUNT_RATIO = 2


def clean_location_labels(incidents: DataFrame) -> DataFrame:
    """Return each raw location label with its normalized form and the row counts of both."""
    raw_counts = _count_raw_labels(incidents)
    clean_counts = raw_counts.groupBy("clean_label").agg(
        F.sum("row_count").alias("clean_count")
    )
    return join_null_safe(raw_counts, clean_counts, ["clean_label"])


def group_spelling_variants(incidents: DataFrame) -> DataFrame:
    """Resolve each normalized label to its canonical ``proper_label`` and count the ``hops`` to reach it.

    A label's parent is the most frequent label at edit distance 1, provided it is at least twice as
    frequent. Ties are broken by ascending label. The canonical label is the root of the parent chain.
    """
    return _resolve_canonical_labels(_count_raw_labels(incidents))


def build_canonical_label_map(incidents: DataFrame) -> DataFrame:
    """Map each non-blank raw location label to the canonical ``proper_label`` of its normalized form."""
    raw_counts = materialize(_count_raw_labels(incidents), "raw-labels")
    return raw_counts.join(_resolve_canonical_labels(raw_counts), "clean_label").select(
        "location_description", "proper_label"
    )


def _resolve_canonical_labels(raw_counts: DataFrame) -> DataFrame:
    clean_counts = raw_counts.groupBy("clean_label").agg(
        F.sum("row_count").alias("row_count")
    )
    # Assign IDs in this sort order so the preferred parent always has the lower ID.
    sorted_labels = clean_counts.orderBy(F.desc("row_count"), "clean_label").withColumn(
        "id", F.monotonically_increasing_id()
    )
    # Drop the null label after materializing, or predicate pushdown would normalize every row at the scan.
    labels = materialize(sorted_labels, "labels").dropna(subset="clean_label")

    roots = _resolve_roots(_find_parent_labels(labels))
    label_lookup = labels.select(
        F.col("id").alias("parent"), F.col("clean_label").alias("root_label")
    )
    return labels.join(roots.join(label_lookup, "parent"), "id", "left").select(
        "clean_label",
        "row_count",
        F.coalesce("root_label", "clean_label").alias("proper_label"),
        F.coalesce("hops", F.lit(0)).alias("hops"),
    )


def _count_raw_labels(incidents: DataFrame) -> DataFrame:
    counts = count_by(incidents, "location_description", name="row_count")
    cleaned = clean_label(F.col("location_description")).alias("clean_label")
    return counts.select("location_description", cleaned, "row_count")


def _find_parent_labels(labels: DataFrame) -> DataFrame:
    """Find each label's ``parent``, if any. Using only the top label per pattern avoids a pairwise join."""
    patterns = _explode_edit_patterns(labels)
    top_per_pattern = (
        patterns.filter(F.col("row_count") >= MIN_PARENT_COUNT_RATIO)
        .groupBy("pattern")
        .agg(F.min("id").alias("parent"), F.max("row_count").alias("parent_count"))
    )
    candidates = patterns.join(top_per_pattern, "pattern").filter(
        F.col("parent_count") >= MIN_PARENT_COUNT_RATIO * F.col("row_count")
    )
    return candidates.groupBy("id").agg(F.min("parent").alias("parent"))


def _explode_edit_patterns(labels: DataFrame) -> DataFrame:
    """Explode each label into patterns with a wildcard substituted or inserted at every position.

    Two distinct labels share a pattern if and only if their edit distance is 1. Each pattern is stored
    as a 128-bit hash: the XOR of the prefix character hashes, indexed from the start, and the suffix
    character hashes, indexed from the end. Cumulative XORs compute all patterns in linear time, whereas
    building the pattern strings would take space quadratic in the label length.
    """
    characters = labels.repartition("id").select(
        "id",
        "row_count",
        F.length("clean_label").alias("length"),
        F.posexplode(F.array_append(F.split("clean_label", ""), "")).alias(
            "place", "character"
        ),
    )
    label_window = Window.partitionBy("id").orderBy("place")
    prefix_window = label_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = label_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def build_hash_half(seed: int) -> tuple[Column, Column]:
        prefix_char_hash = F.xxhash64(F.lit(seed), "character", "place")
        suffix_char_hash = F.xxhash64(
            F.lit(-seed), "character", F.col("length") - F.col("place")
        )
        suffix_char_hash = F.when(
            F.col("place") < F.col("length"), suffix_char_hash
        ).otherwise(0)
        prefix_delta = F.coalesce(
            F.bit_xor(prefix_char_hash.bitwiseXOR(suffix_char_hash)).over(
                prefix_window
            ),
            F.lit(0),
        )
        insertion_hash = (
            F.bit_xor(suffix_char_hash).over(full_window).bitwiseXOR(prefix_delta)
        )
        return insertion_hash.alias(f"half_{seed}"), insertion_hash.bitwiseXOR(
            suffix_char_hash
        ).alias(f"half_{seed}")

    pattern_hashes = F.array(
        *(F.struct(*halves) for halves in zip(build_hash_half(1), build_hash_half(2)))
    )
    return characters.withColumn("both", pattern_hashes).select(
        "id", "row_count", F.explode("both").alias("pattern")
    )


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve each label to its root by pointer jumping, doubling the distance covered in each iteration.

    Row counts at least double with each hop, so a chain has at most 63 edges and six iterations always suffice.
    """
    edges = parents.withColumn("hops", F.lit(1))
    while True:
        edges = materialize(edges, "spelling-links")
        parent_edges = edges.toDF("parent", "grandparent", "more_hops")
        if edges.join(parent_edges, "parent", "left_semi").isEmpty():
            return edges
        edges = edges.join(parent_edges, "parent", "left").select(
            "id",
            F.coalesce("grandparent", "parent").alias("parent"),
            (F.col("hops") + F.coalesce("more_hops", F.lit(0))).alias("hops"),
        )
