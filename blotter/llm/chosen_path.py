"""Generate candidate groups of similar documents using chosen-path trees.

Implements Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each node samples
slightly more than ``1 / threshold`` MinHash tokens on average and assigns each document to one child per sampled
token, keyed by the token's value. Two documents at the threshold that share a node are therefore expected to share
one of its children, while dissimilar documents are separated quickly.

All trees are built together. Spark splits nodes that are too large for a single task, one level per pass, and the
remaining subtrees are built locally within tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import count
from operator import add
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import mix64, expand_ranges, find_run_offsets
from blotter.llm.blocks import map_groups
from blotter.llm.shingles import MINWISE_TOKENS, SKETCH_WORDS
from blotter.operators.components import label_local_components
from blotter.operators.joins import join_broadcast_or_salted
from blotter.storage import materialize

# Probability that the sketch filter rejects a pair of documents at the similarity threshold.
SKETCH_FALSE_NEGATIVE_RATE = 1e-6

# To allow for sampling error, documents count as similar if their tokens agree at this fraction of the threshold.
DENSE_NODE_FRACTION = 0.9

# Maximum number of documents in a node processed by a single task, at about 60 bytes each.
TASK_NODE_SIZE = 20_000

Sizes = TypeVar("Sizes", Column, np.ndarray)


@dataclass(frozen=True)
class ForestConfig:
    """Settings for ``trees`` independent trees, split until nodes fit ``leaf_size`` or reach ``depth``."""

    threshold: float
    leaf_size: int
    depth: int
    trees: int

    @cached_property
    def partner_distance(self) -> int:
        """Maximum Hamming distance between the sketches of a candidate pair."""
        mismatch_prob = 1 - self.threshold
        # When two tokens differ, each of their two sketch bits differs with probability 1/2.
        distance_pmf = _convolve_token_distribution(
            [self.threshold + mismatch_prob / 4, mismatch_prob / 2, mismatch_prob / 4]
        )
        return int(distance_pmf.cumsum().searchsorted(1 - SKETCH_FALSE_NEGATIVE_RATE))

    @property
    def branches(self) -> float:
        """Average number of tokens sampled per node."""
        return 1 / (DENSE_NODE_FRACTION * self.threshold)

    @property
    def alike_distance(self) -> float:
        """Maximum Hamming distance at which a sketch counts as similar to a pivot."""
        return MINWISE_TOKENS * (1 - DENSE_NODE_FRACTION * self.threshold)

    @classmethod
    def for_recall(
        cls, num_documents: int, threshold: float, recall: float, leaf_size: int
    ) -> ForestConfig:
        """Return the smallest forest that achieves ``recall`` for pairs at the threshold, even at maximum depth.

        Most pairs share a leaf on the first level, where the false negative rate is negligible.
        """
        single_tree = cls(
            threshold,
            leaf_size,
            1 + math.ceil(math.log2(max(1, num_documents / leaf_size))),
            trees=1,
        )
        agreement = np.arange(MINWISE_TOKENS + 1) / MINWISE_TOKENS
        int_part, frac_part = divmod(single_tree.branches, 1)
        collision_prob = np.ones_like(agreement)
        for _ in range(single_tree.depth):
            collision_prob = 1 - (1 - agreement * collision_prob) ** int_part * (
                1 - frac_part * agreement * collision_prob
            )
        agreement_pmf = _convolve_token_distribution([1 - threshold, threshold])
        if not 0 < recall < 1 - SKETCH_FALSE_NEGATIVE_RATE - agreement_pmf[0]:
            raise ValueError(f"a recall of {recall} is out of reach")
        num_trees = next(
            n
            for n in count(1)
            if agreement_pmf @ (1 - collision_prob) ** n + SKETCH_FALSE_NEGATIVE_RATE
            <= 1 - recall
        )
        return replace(single_tree, trees=num_trees)


def find_candidate_groups(summaries: DataFrame, forest: ForestConfig) -> DataFrame:
    """Return candidate groups for set comparison as ``(anchor, id, n_shingles)``, given materialized summaries.

    Small nodes compare sketches pairwise and emit the connected components as groups. Large nodes are split further
    unless most of their documents are similar to a pivot. Splitting would not separate those, so the whole node
    becomes one group. Groups are keyed by their minimum id, which deduplicates most results found by multiple trees.
    """
    roots = summaries.withColumn(
        "node", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(forest.trees)))
    )
    members = _assign_child_nodes(roots, forest)
    subtrees = []
    large_groups = []
    is_large = F.col("size") > TASK_NODE_SIZE
    for level in range(1, forest.depth + 1):
        node_sizes = members.groupBy("node").agg(F.count("*").alias("size"))
        shared_nodes = materialize(node_sizes.filter(F.col("size") > 1), "shared-nodes")
        members = join_broadcast_or_salted(members, shared_nodes, ["node"])
        subtrees.append(members.filter(~is_large).withColumn("level", F.lit(level)))
        if shared_nodes.filter(is_large).isEmpty():
            break

        members = materialize(members.filter(is_large), "large-members")
        members = join_broadcast_or_salted(
            members, _compute_pivot_stats(members, forest), ["node"]
        )
        is_terminal = _is_dense_node(F.col("size"), F.col("unlike")) | F.lit(
            level == forest.depth
        )
        large_groups.append(
            members.filter(is_terminal).select("anchor", "id", "n_shingles")
        )
        branching = members.filter(~is_terminal).select("node", "id", "sketch")
        # Only documents that remain in a large node need their tokens again.
        summaries = join_broadcast_or_salted(
            summaries, branching.select("id").distinct(), ["id"], "semi"
        )
        summaries = materialize(summaries, "branching-summaries")
        members = materialize(
            _assign_child_nodes(branching.join(summaries, ["id", "sketch"]), forest),
            "members",
        )

    subtree_groups = map_groups(
        reduce(DataFrame.unionByName, subtrees).drop("size"),
        "node",
        lambda nodes: _grow_subtrees(nodes, forest),
        "anchor long, id long, n_shingles long",
    )
    return reduce(DataFrame.unionByName, large_groups, subtree_groups).distinct()


def _is_dense_node(size: Sizes, num_dissimilar: Sizes) -> Sizes:
    """Check whether at least half a node is similar to its pivot, so splitting would mostly replicate documents."""
    return 2 * num_dissimilar <= size


def _assign_child_nodes(members: DataFrame, forest: ForestConfig) -> DataFrame:
    """Assign documents to child nodes. Tokens are sampled by node hash, so the choice is consistent across tasks."""
    jitter = F.pmod(F.xxhash64("node"), F.lit(1 << 20)) / (1 << 20)
    branches = members.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), F.floor(forest.branches + jitter)))
    )
    token = F.get(
        "tokens",
        F.pmod(F.xxhash64("node", "branch"), F.lit(MINWISE_TOKENS)).cast("int"),
    )
    return branches.select(
        F.xxhash64("node", "branch", token).alias("node"), "id", "n_shingles", "sketch"
    )


def _compute_pivot_stats(members: DataFrame, forest: ForestConfig) -> DataFrame:
    """Return each node's minimum id (``anchor``) and count of documents far from a pseudorandom pivot (``unlike``)."""
    pivots = members.groupBy("node").agg(
        F.min_by("sketch", F.xxhash64("node", "sketch")).alias("pivot")
    )
    is_dissimilar = (
        _hamming_distance(F.col("sketch"), F.col("pivot")) > forest.alike_distance
    )
    by_node = join_broadcast_or_salted(
        members, materialize(pivots, "pivots"), ["node"]
    ).groupBy("node")
    return materialize(
        by_node.agg(
            F.min("id").alias("anchor"), F.count_if(is_dissimilar).alias("unlike")
        ),
        "node-likeness",
    )


def _hamming_distance(left: Column, right: Column) -> Column:
    return reduce(
        add,
        (
            F.bit_count(left[word].bitwiseXOR(right[word]))
            for word in range(SKETCH_WORDS)
        ),
    )


def _convolve_token_distribution(token_pmf: list[float]) -> np.ndarray:
    return reduce(np.convolve, [token_pmf] * MINWISE_TOKENS)


def _grow_subtrees(nodes: pa.RecordBatch, forest: ForestConfig) -> pa.RecordBatch:
    """Split a batch of nodes level by level and return the candidate groups from all terminal nodes."""
    ids, n_shingles, levels = (
        nodes[name].to_numpy() for name in ("id", "n_shingles", "level")
    )
    sketches = (
        nodes["sketch"].flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS).T
    )
    rows = np.arange(len(ids))
    node = nodes["node"].to_numpy().view(np.uint64)
    anchors = []
    grouped_rows = []
    while len(rows):
        # Sort by hash within each node, so the first document is an unbiased pivot that is stable across retries.
        order = np.lexsort((mix64(node ^ sketches[0, rows]), node))
        rows, node = rows[order], node[order]
        row_sketches = sketches[:, rows].copy()
        offsets = find_run_offsets(node)
        node_sizes = np.diff(offsets)
        pivot = np.repeat(offsets[:-1], node_sizes)
        size = np.repeat(node_sizes, node_sizes)
        num_dissimilar = np.add.reduceat(
            _hamming_distance_numpy(row_sketches, row_sketches[:, pivot])
            > forest.alike_distance,
            offsets[:-1],
            dtype=int,
        )

        in_dense_node = (size > forest.leaf_size) & _is_dense_node(
            size, np.repeat(num_dissimilar, node_sizes)
        )
        in_leaf = ~in_dense_node & (
            (size <= forest.leaf_size) | (levels[rows] >= forest.depth)
        )
        group = np.where(
            in_dense_node,
            pivot,
            _link_in_leaves(
                row_sketches, n_shingles[rows], (pivot + size) * in_leaf, forest
            ),
        )
        min_ids = ids[rows]
        has_match = np.bincount(group)[group] > 1
        np.minimum.at(min_ids, group, ids[rows])
        anchors.append(min_ids[group[has_match]])
        grouped_rows.append(rows[has_match])

        should_split = ~in_dense_node & ~in_leaf
        parents, node = _branch(
            node[should_split], row_sketches[:, should_split], forest
        )
        rows = rows[should_split][parents]
        levels = levels + 1
    members = np.concatenate(grouped_rows)
    return pa.record_batch(
        {
            "anchor": np.concatenate(anchors),
            "id": ids[members],
            "n_shingles": n_shingles[members],
        }
    )


def _branch(
    node: np.ndarray, sketches: np.ndarray, forest: ForestConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Split nodes like ``_assign_child_nodes``, using each token's two sketch bits. Equal tokens still collide."""
    branch_counts = (forest.branches + (mix64(node) >> 44) / (1 << 20)).astype(int)
    parents = np.repeat(np.arange(len(node)), branch_counts)
    path_hash = mix64(node[parents] + expand_ranges(1, branch_counts).view(np.uint64))
    word, bit = np.divmod(path_hash % MINWISE_TOKENS, 64)
    low, high = (
        sketches[word + plane, parents] >> bit & 1 for plane in (0, SKETCH_WORDS // 2)
    )
    return parents, mix64(path_hash + 2 * high + low)


def _link_in_leaves(
    sketches: np.ndarray,
    n_shingles: np.ndarray,
    leaf_ends: np.ndarray,
    forest: ForestConfig,
) -> np.ndarray:
    """Compare each row with later rows before its ``leaf_ends`` offset and return its component's lowest row index."""
    root = rows = np.arange(len(leaf_ends))
    for step in range(1, (leaf_ends - rows).max()):
        rows = rows[rows + step < leaf_ends[rows]]
        unlinked = rows[root[rows] != root[rows + step]]
        distance = _hamming_distance_numpy(
            sketches.take(unlinked, axis=1), sketches.take(unlinked + step, axis=1)
        )
        candidates = unlinked[distance <= forest.partner_distance]
        min_size, max_size = np.sort(
            [n_shingles[candidates], n_shingles[candidates + step]], axis=0
        )
        if len(
            candidates := candidates[min_size >= np.floor(forest.threshold * max_size)]
        ):
            root = label_local_components(
                len(root), root[candidates], root[candidates + step]
            )[root]
    return root


def _hamming_distance_numpy(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right).sum(axis=0, dtype=np.int16)
