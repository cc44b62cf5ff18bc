"""Ranking and top-k selection over label counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.counting import COUNT_COLUMN, count_by
from blotter.operators.joins import join_null_safe


def rank_by(
    df: DataFrame,
    measure: str = COUNT_COLUMN,
    per: Sequence[str] = (),
    descending: bool = True,
) -> DataFrame:
    """Add each row's ``rank`` within its group, as in SQL ``RANK``; null where ``measure`` is null.

    The cardinality of free-text labels grows with the data, so they are never sorted in one task. The window
    runs over distinct measure values instead: counts that sum to N have at most sqrt(2N) distinct values.
    """
    order = F.desc_nulls_last(measure) if descending else F.asc_nulls_last(measure)
    preceding = (
        Window.partitionBy(*per)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.when(
        F.col(measure).isNotNull(),
        F.coalesce(F.sum("_tied").over(preceding), F.lit(0)) + 1,
    )
    ranks = count_by(df, *per, measure, name="_tied").select(
        *per, measure, rank.cast("int").alias("rank")
    )
    return join_null_safe(df, ranks, [*per, measure])


def top_k_with_ties(counts: DataFrame, k: int, per: Sequence[str] = ()) -> DataFrame:
    """Return the rows ranked 1 to ``k`` by descending count. Ties at the cutoff can yield more than ``k`` rows."""
    return rank_by(counts, per=per).filter(F.col("rank") <= k)


def top_k_limit(
    counts: DataFrame, k: int, label_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return at most ``k`` rows per group by descending count, breaking ties by ``label_col`` with nulls last."""
    order = [F.desc(COUNT_COLUMN), F.asc_nulls_last(label_col)]
    if not per:
        return counts.orderBy(*order).limit(k)
    # Spark applies this limit in each task before the shuffle, which avoids shuffling entire groups.
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    return (
        counts.withColumn("_place", row_number)
        .filter(F.col("_place") <= k)
        .drop("_place")
    )
