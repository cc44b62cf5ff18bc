"""Connected components of a graph of any size or diameter."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import HOT_KEY_ROWS, detect_hot_keys, join_null_safe
from blotter.session import register_pickle_by_value
from blotter.storage import materialize

register_pickle_by_value(__name__)

# Graphs with at most this many edges (16 MB) are processed in one task, avoiding a dozen tiny shuffles.
MAX_TASK_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, max_task_edges: int | None = None
) -> DataFrame:
    """Return ``(node, component)`` for each non-isolated node in a ``(source, target)`` edge list of 64-bit ids.

    ``component`` is the minimum node id in the component. Uses randomised contraction
    (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with the lowest hash, which
    removes a constant fraction of the nodes per iteration, even on long chains. Each iteration runs an
    aggregation and two joins, and is materialized to shared storage.
    """
    max_task_edges = MAX_TASK_EDGES if max_task_edges is None else max_task_edges
    edges = materialize(_normalize_edges(edges), "edges")
    mappings = []
    while edges.count() > max_task_edges:
        mappings.append(
            materialize(_map_to_min_hash_neighbour(edges, seed=len(mappings)), "merges")
        )
        contracted = _relabel_nodes(edges, ["source", "target"], mappings[-1])
        edges = materialize(_normalize_edges(contracted), "edges")

    labels = edges.coalesce(1).mapInArrow(
        _label_small_graph, "node long, component long"
    )
    if mappings:
        for mapping in reversed(mappings):
            labels = materialize(
                _relabel_nodes(mapping, ["component"], labels), "labels"
            )
        min_ids = labels.groupBy("component").agg(F.min("node").alias("smallest"))
        labels = _relabel_nodes(
            labels,
            ["component"],
            materialize(min_ids.toDF("node", "component"), "names"),
        )
    return materialize(labels, "components")


def build_group_edges(df: DataFrame, node: str, keys: Sequence[str]) -> DataFrame:
    """Build an edge from each node to the minimum node with the same ``keys``, avoiding all-pairs edges."""
    bounds = F.min(node).alias("target"), F.max(node).alias("largest")
    groups = df.groupBy(*keys).agg(*bounds, F.count("*").alias("rows"))
    # A hot key with a single node connects nothing, but is kept so that its rows get salted.
    is_shared_or_hot = (F.col("target") < F.col("largest")) | (
        F.col("rows") > HOT_KEY_ROWS
    )
    shared_keys = materialize(
        groups.filter(is_shared_or_hot).drop("largest"), "shared-keys"
    )
    joined = join_null_safe(
        df, shared_keys, keys, hot=detect_hot_keys(shared_keys, keys, "rows")
    )
    return joined.select(F.col(node).alias("source"), "target")


def label_local_components(
    num_nodes: int, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each node's component, for an in-memory graph with ids in ``range(num_nodes)``."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[source] != parent[target]).any():
        source = parent[source[unmerged]]
        target = parent[target[unmerged]]
        np.minimum.at(parent, np.maximum(source, target), np.minimum(source, target))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    non_loop_edges = edges.filter(F.col("source") != F.col("target"))
    return non_loop_edges.select(
        F.greatest(*endpoints).alias("source"), F.least(*endpoints).alias("target")
    ).distinct()


def _map_to_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""

    def hash_node(node: str):
        return F.xxhash64(node, F.lit(seed))

    candidate = F.when(
        hash_node("source") < hash_node("target"), F.col("source")
    ).otherwise(F.col("target"))
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"), candidate.alias("lower")
    )
    return candidates.groupBy("node").agg(
        F.min_by("lower", hash_node("lower")).alias("component")
    )


def _relabel_nodes(
    df: DataFrame, columns: Sequence[str], labels: DataFrame
) -> DataFrame:
    """Replace node ids in ``columns`` of a materialized DataFrame with their component in ``labels``, if any."""
    result = df
    for column in columns:
        joined = join_null_safe(
            result,
            labels.toDF(column, "_new"),
            [column],
            "left",
            detect_hot_keys(df, [column]),
        )
        result = joined.withColumn(column, F.coalesce("_new", column)).drop("_new")
    return result


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = [
        np.stack([batch["source"].to_numpy(), batch["target"].to_numpy()])
        for batch in batches
    ]
    if not pairs:
        return
    ids, indices = np.unique(np.hstack(pairs).ravel(), return_inverse=True)
    yield pa.record_batch(
        {
            "node": ids,
            "component": ids[label_local_components(len(ids), *indices.reshape(2, -1))],
        }
    )
