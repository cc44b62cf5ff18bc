"""Row counts per label. Partial aggregation reduces a hot key to one row per task before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import join_null_safe

COUNT_COLUMN = "incident_count"


def count_by(df: DataFrame, *keys: Column | str, name: str = COUNT_COLUMN) -> DataFrame:
    """Count rows grouped by ``keys``. Nulls form their own group; missing combinations are not zero-filled."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def having_count(counts: DataFrame, occurrences: int) -> DataFrame:
    """Filter to the groups whose count equals ``occurrences``."""
    return counts.filter(F.col(COUNT_COLUMN) == occurrences)


def with_share(df: DataFrame, per: Sequence[str], of: DataFrame) -> DataFrame:
    """Add a ``share`` column: each row's count divided by its group's total in ``of``.

    The totals are aggregated and joined, because a window would process all of a group's labels in one task.
    """
    totals = of.groupBy(*per).agg(F.sum(COUNT_COLUMN).alias("_total"))
    return (
        join_null_safe(df, totals, per)
        .withColumn("share", F.col(COUNT_COLUMN) / F.col("_total"))
        .drop("_total")
    )


def sum_where(condition: Column, value_col: str) -> Column:
    """Return an aggregate that sums ``value_col`` over the rows matching ``condition``, or 0 if none match."""
    return F.sum(F.when(condition, F.col(value_col)).otherwise(0))
