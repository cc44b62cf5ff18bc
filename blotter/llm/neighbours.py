"""Approximate nearest neighbour search by inner product, using cross-polytope LSH and exact reranking."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.arrays import matrix_to_list_array
from blotter.llm.cross_polytope import CrossPolytopeLSH
from blotter.llm.reranking import BLOCK_ROWS, as_matrix, find_top_k_in_buckets
from blotter.storage import materialize, short_lived_copies

log = logging.getLogger(__name__)

NEIGHBOURS = 20
TABLES = 8
RECALL = 0.97
SAMPLE_QUERIES = 200

# Shuffling one probe costs about as much as scoring this many rows, so smaller buckets give no speedup.
BUCKET_ROWS = 256
MIN_BUCKETS = 16

_HASH_BATCH_SIZE = 512


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    num_tables: int = TABLES,
    recall: float = RECALL,
    sample_size: int = SAMPLE_QUERIES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query as ``(query_id, rank, vec_id, score)``.

    ``score`` is the inner product of the original vectors, summed in order in double precision. Ties are broken by
    the smaller id, and a query never matches its own id. The number of probes per hash table is tuned until a sample
    of ``sample_size`` queries reaches the target ``recall`` against an exact search of all rows. Queries whose
    buckets contain too few rows fall back to exact search.

    Rows are skipped if the id or vector is null, or if the vector is zero or contains a null or non-finite value.
    Shorter vectors are zero-padded. Rows with the same id are deduplicated, keeping the best score. Other columns
    are ignored, and empty input returns no rows.
    """
    with short_lived_copies(vectors.sparkSession):
        corpus = materialize(
            _limit_duplicate_vectors(_filter_valid_vectors(vectors, vec_id, vector), k),
            "vectors",
        )
        valid_queries = materialize(
            _filter_valid_vectors(queries, vec_id, vector).distinct(), "queries"
        )
        sample = materialize(
            valid_queries.orderBy(F.xxhash64("id"), "id").limit(sample_size),
            "sample-queries",
        )
        ground_truth = _get_ground_truth(corpus, sample, k, block_rows)
        if not len(ground_truth):
            return materialize(
                _brute_force_search(corpus, valid_queries, k, block_rows),
                "neighbours",
                lasting=True,
            )

        norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
        count, dimensions, max_norm = corpus.agg(
            F.count("*"), F.max(F.size("vector")), F.max(norm)
        ).first()
        lsh = CrossPolytopeLSH(
            dimensions + 1, num_tables, max(MIN_BUCKETS, count / BUCKET_ROWS)
        )

        def get_index_buckets(embeddings: pa.Array) -> np.ndarray:
            return lsh.nearest_buckets(
                _augment_to_unit_sphere(as_matrix(embeddings, dimensions) / max_norm)
            )

        def get_probe_buckets(embeddings: pa.Array, num_probes: int) -> np.ndarray:
            return lsh.nearest_buckets(
                _normalize_rows(as_matrix(embeddings, dimensions)), num_probes
            )

        num_probes = _tune_probe_count(
            ground_truth, get_index_buckets, get_probe_buckets, min(recall, 1)
        )
        bucketed_corpus = _assign_buckets(corpus, get_index_buckets)
        bucketed_queries = _assign_buckets(
            valid_queries, lambda embeddings: get_probe_buckets(embeddings, num_probes)
        )
        neighbours = materialize(
            find_top_k_in_buckets(bucketed_corpus, bucketed_queries, k, block_rows),
            "found",
        )

        complete_ids = neighbours.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id")
        )
        fallback_queries = materialize(
            valid_queries.join(complete_ids, "id", "anti"), "short-queries"
        )
        if not fallback_queries.isEmpty():
            neighbours = neighbours.join(
                complete_ids.toDF("query_id"), "query_id"
            ).union(_brute_force_search(corpus, fallback_queries, k, block_rows))
        return materialize(neighbours, "neighbours", lasting=True)


def find_exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Score every query block against all rows. Equivalent to ``find_nearest_neighbours`` with perfect recall."""
    corpus, valid_queries = (
        _filter_valid_vectors(df, vec_id, vector).distinct()
        for df in (vectors, queries)
    )
    return _brute_force_search(corpus, valid_queries, k, BLOCK_ROWS)


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``approximate``, or 1 if ``exact`` is empty."""
    hits = approximate.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    recall = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.coalesce("hit", F.lit(0.0))))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    df = df.select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    # Spark orders NaN above infinity.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    has_no_nulls = F.size(F.array_compact("vector")) == F.size("vector")
    return df.filter(
        F.col("id").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )


def _limit_duplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids for each distinct vector.

    Identical vectors tie on score, so no other id can appear in a result. Each task prunes locally before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        df.distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )


def _brute_force_search(
    corpus: DataFrame, queries: DataFrame, k: int, block_rows: int
) -> DataFrame:
    # Put all rows in one bucket. Spark would constant-fold a literal, leaving no join key for the tile counts.
    bucket = F.col("id") % 1
    return find_top_k_in_buckets(
        corpus.withColumn("bucket", bucket),
        queries.withColumn("bucket", bucket),
        k,
        block_rows,
    )


def _get_ground_truth(
    corpus: DataFrame, sample: DataFrame, k: int, block_rows: int
) -> pa.Table:
    """Collect each sampled ``query`` vector with the vectors of its ``k`` exact ``neighbours``."""
    pairs = _brute_force_search(corpus, sample, k, block_rows).join(
        sample.toDF("query_id", "query"), "query_id"
    )
    pairs = corpus.toDF("vec_id", "neighbour").join(
        F.broadcast(materialize(pairs, "true-neighbours")), "vec_id"
    )
    return (
        pairs.groupBy("query_id", "query")
        .agg(F.collect_list("neighbour").alias("neighbours"))
        .toArrow()
    )


def _tune_probe_count(
    ground_truth: pa.Table,
    get_index_buckets: Callable,
    get_probe_buckets: Callable,
    target_recall: float,
) -> int:
    queries = ground_truth["query"].combine_chunks()
    neighbours = ground_truth["neighbours"].combine_chunks()
    neighbour_buckets = np.split(
        get_index_buckets(neighbours.flatten()), neighbours.offsets.to_numpy()[1:-1]
    )
    num_probes = 1
    while True:
        hits = [
            np.isin(buckets, probed).any(axis=1)
            for buckets, probed in zip(
                neighbour_buckets, get_probe_buckets(queries, num_probes)
            )
        ]
        if (recall := np.concatenate(hits).mean()) >= target_recall:
            log.info(
                "%d probes per table find %.3f of the neighbours of %d queries",
                num_probes,
                recall,
                len(queries),
            )
            return num_probes
        num_probes = math.ceil(1.15 * num_probes)


def _assign_buckets(
    df: DataFrame, bucket_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    @F.arrow_udf("array<long>")
    def compute_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _HASH_BATCH_SIZE):
                yield matrix_to_list_array(
                    bucket_fn(batch.slice(start, _HASH_BATCH_SIZE))
                )

    hashed = materialize(
        df.withColumn("buckets", compute_buckets("vector")), "hashed-vectors"
    )
    return hashed.select("id", "vector", F.explode("buckets").alias("bucket"))


def _augment_to_unit_sphere(matrix: np.ndarray) -> np.ndarray:
    """Append a coordinate that turns rows with norm at most 1 into unit vectors.

    Queries lack this coordinate, so ranking by angle is equivalent to ranking by inner product.
    """
    return np.column_stack(
        [matrix, np.sqrt(np.maximum(0, 1 - np.square(matrix).sum(axis=1)))]
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.hypot.reduce(matrix, axis=1, keepdims=True, initial=0)
    return matrix / np.where(norms > 0, norms, 1)
