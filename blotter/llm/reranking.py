"""Exact top-k reranking of the vectors that share a bucket with a query."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import to_list_array, expand_ranges, find_run_offsets
from blotter.llm.blocks import map_groups, assign_tiles

BLOCK_ROWS = 1_024

_SCORED_PAIR_DTYPE = np.dtype(
    [("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64)]
)


def find_top_k_in_buckets(
    vectors_df: DataFrame, queries_df: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the top ``k`` matches for each query as ``(query_id, rank, vec_id, score)``.

    Both inputs have the columns ``(id, vector, bucket)``. Large buckets are split into tiles without dropping any
    candidates. Each tile emits one top-k list per query instead of one row per pair.
    """
    combined_df = queries_df.withColumn("seeks", F.lit(True)).unionByName(
        vectors_df.withColumn("seeks", F.lit(False))
    )
    tile_top_k_df = map_groups(
        assign_tiles(combined_df, "bucket", "id", F.lit(1), block_rows),
        "tile",
        lambda batch: _top_k_per_tile(batch, k),
        "query_id long, vec_id array<long>, score array<double>",
    )
    sorted_df = tile_top_k_df.repartition("query_id").sortWithinPartitions("query_id")
    return sorted_df.mapInArrow(
        lambda batches: _merge(batches, k),
        "query_id long, rank int, vec_id long, score double",
    )


def as_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert vectors to rows of doubles, zero-padded or truncated to ``width`` (default: the longest vector)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _top_k_per_tile(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    ids = batch["id"].to_numpy()
    is_query = np.asarray(batch["seeks"])
    matrix = as_matrix(batch["vector"])
    tile_results = [np.empty(0, _SCORED_PAIR_DTYPE)]
    for start, end in pairwise(find_run_offsets(batch["tile"].to_numpy())):
        query_idx = start + np.flatnonzero(is_query[start:end])
        vec_idx = start + np.flatnonzero(~is_query[start:end])
        if len(query_idx) and len(vec_idx):
            tile_results.append(
                _top_k_per_query(
                    _score_candidates(
                        ids[query_idx],
                        matrix[query_idx],
                        ids[vec_idx],
                        matrix[vec_idx],
                        k,
                    ),
                    k,
                )
            )
    pairs = np.concatenate(tile_results)
    offsets = find_run_offsets(pairs["query_id"])
    list_columns = {
        name: to_list_array(pairs[name].copy(), offsets) for name in ("vec_id", "score")
    }
    return pa.record_batch(
        {"query_id": pairs["query_id"][offsets[:-1]], **list_columns}
    )


def _score_candidates(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> np.ndarray:
    """Compute exact scores for all vectors that could be in a query's top ``k``.

    Rounding in a matrix product depends on a vector's position, which would break ties nondeterministically. The
    product is therefore only used to select candidates, with a margin for rounding error. Their dot products are
    then recomputed with a fixed summation order.
    """
    approx_scores = queries @ vectors.T
    num_candidates = min(len(vec_ids), k + 1 + len(vec_ids) - len(np.unique(vec_ids)))
    error_bound = (
        4
        * queries.shape[1]
        * np.finfo(float).eps
        * (np.abs(queries) @ np.abs(vectors).max(axis=0))
    )
    threshold = (
        np.partition(approx_scores, -num_candidates, axis=1)[:, -num_candidates]
        - error_bound
    )
    query_idx, vec_idx = np.nonzero(
        ~(approx_scores < threshold[:, None]) & (query_ids[:, None] != vec_ids)
    )

    scores = np.zeros(len(query_idx))
    for query_component, vec_component in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_component[query_idx] * vec_component[vec_idx]
    return _build_scored_pairs(query_ids[query_idx], vec_ids[vec_idx], scores)


def _merge(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge top-k lists sorted by query. Only the last query's running top ``k`` is buffered between batches."""
    pending = np.empty(0, _SCORED_PAIR_DTYPE)
    for batch in batches:
        query_ids = batch["query_id"].take(pc.list_parent_indices(batch["vec_id"]))
        top_k = _top_k_per_query(
            np.append(
                pending,
                _build_scored_pairs(
                    query_ids, batch["vec_id"].flatten(), batch["score"].flatten()
                ),
            ),
            k,
        )
        complete, pending = np.split(top_k, find_run_offsets(top_k["query_id"])[-2:-1])
        yield _to_ranked_batch(complete)
    yield _to_ranked_batch(pending)


def _top_k_per_query(pairs: np.ndarray, k: int) -> np.ndarray:
    """Deduplicate pairs and return the top ``k`` for each query, ordered by descending score."""
    pairs = pairs[np.lexsort((pairs["vec_id"], pairs["query_id"]))]
    run_starts = find_run_offsets(pairs["query_id"], pairs["vec_id"])[:-1]
    pairs = _build_scored_pairs(
        pairs["query_id"][run_starts],
        pairs["vec_id"][run_starts],
        np.fmax.reduceat(pairs["score"], run_starts),
    )
    pairs = pairs[np.lexsort((-pairs["score"], pairs["query_id"]))]
    return pairs[_ranks(pairs) <= k]


def _build_scored_pairs(query_ids, vec_ids, scores) -> np.ndarray:
    pairs = np.empty(len(scores), _SCORED_PAIR_DTYPE)
    pairs["query_id"], pairs["vec_id"], pairs["score"] = query_ids, vec_ids, scores
    return pairs


def _ranks(pairs: np.ndarray) -> np.ndarray:
    return expand_ranges(1, np.diff(find_run_offsets(pairs["query_id"]))).astype(
        np.int32
    )


def _to_ranked_batch(pairs: np.ndarray) -> pa.RecordBatch:
    query_ids, vec_ids, scores = (
        pairs[name].copy() for name in _SCORED_PAIR_DTYPE.names
    )
    return pa.record_batch(
        {
            "query_id": query_ids,
            "rank": _ranks(pairs),
            "vec_id": vec_ids,
            "score": scores,
        }
    )
