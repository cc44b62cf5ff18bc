"""Deterministic, exact-size stratified sampling, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.counting import count_by
from blotter.operators.joins import join_null_safe
from blotter.session import get_shuffle_partitions
from blotter.storage import materialize

# Approximate number of rows a task handles at a time when sorting a stratum or numbering duplicates.
SAMPLING_BUCKET_ROWS = 10_000


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    one_in: int = 100,
    seed: int = 0,
    urn_rows: int = SAMPLING_BUCKET_ROWS,
) -> DataFrame:
    """Sample ceil(n / ``one_in``) of each stratum's n rows without replacement and add a sampling ``weight``.

    Each row, including each duplicate, gets its own hash. Strata are split into hash buckets of about
    ``urn_rows`` rows, which are consumed in order until the sample size is reached. Only the selected buckets
    are sorted, each independently, so a large stratum is never ranked in a single task.
    """
    distinct_rows = materialize(
        count_by(df, *df.columns, name="_copies"), "distinct-rows"
    )
    stratum_sizes = distinct_rows.groupBy(*strata).agg(F.sum("_copies").alias("_size"))
    hashed = _explode_copies(distinct_rows, urn_rows).withColumn(
        "_lot", F.xxhash64(F.lit(seed), *df.columns, "_copy")
    )
    hashed = join_null_safe(
        hashed, materialize(stratum_sizes, "strata"), strata
    ).withColumns(
        {
            "_urn": F.pmod("_lot", F.ceil(F.col("_size") / urn_rows)),
            "_quota": F.ceil(F.col("_size") / one_in),
        }
    )

    preceding_buckets = (
        Window.partitionBy(*strata)
        .orderBy("_urn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_quota = F.col("_quota") - F.coalesce(
        F.sum("_lots").over(preceding_buckets), F.lit(0)
    )
    buckets = count_by(hashed, *strata, "_quota", "_urn", name="_lots").select(
        *strata, "_urn", remaining_quota.alias("_wanted")
    )
    candidates = join_null_safe(
        hashed,
        materialize(buckets.filter(F.col("_wanted") > 0), "urns"),
        [*strata, "_urn"],
    )

    row_number = F.row_number().over(
        Window.partitionBy(*strata, "_urn").orderBy("_lot", *df.columns)
    )
    sampled = candidates.withColumn("_place", row_number).filter(
        F.col("_place") <= F.col("_wanted")
    )
    return sampled.select(
        *df.columns, (F.col("_size") / F.col("_quota")).alias("weight")
    )


def _explode_copies(distinct_rows: DataFrame, chunk_size: int) -> DataFrame:
    """Explode to one row per duplicate, numbered in ``_copy``. Heavily duplicated rows are split across tasks first."""
    num_copies = F.col("_copies")
    start = F.col("_first")
    single_chunk = distinct_rows.filter(num_copies <= chunk_size).withColumn(
        "_first", F.lit(1)
    )
    chunk_starts = F.sequence(F.lit(1), num_copies, F.lit(chunk_size))
    multi_chunk = distinct_rows.filter(num_copies > chunk_size).withColumn(
        "_first", F.explode(chunk_starts)
    )
    chunks = single_chunk.union(
        multi_chunk.repartition(get_shuffle_partitions(multi_chunk.sparkSession), start)
    )
    return chunks.withColumn(
        "_copy",
        F.explode(F.sequence(start, F.least(start + chunk_size - 1, num_copies))),
    )
