"""Time-ordered window functions that split skewed keys across tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from blotter.functions.calendar import SECONDS_PER_HOUR, period_number
from blotter.operators.joins import HOT_KEY_ROWS, detect_hot_keys

# Row count above which a key is split across tasks.
SKEWED_KEY_ROWS = HOT_KEY_ROWS


def detect_skewed_keys(
    df: DataFrame, keys: Sequence[str], threshold: int = SKEWED_KEY_ROWS
) -> Column | None:
    """Return a predicate matching keys with more than about ``threshold`` rows, or None if there are none."""
    return detect_hot_keys(df, keys, more_than=threshold)


@dataclass(frozen=True)
class Timeline:
    """Window functions partitioned by ``key`` and ordered by a timestamp, then by tie-breakers.

    Non-skewed keys use a regular window. Skewed keys, which match ``busy``, are split into hourly buckets
    that run in parallel. Each bucket is first aggregated to one row; a window over these rows computes the
    carry-over from earlier buckets, which is then prepended to the bucket as a seed row.
    """

    key: Sequence[str]
    order: Sequence[str]
    busy: Column | None

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition by key if no key is skewed, so that an aggregation and the windows share one shuffle."""
        return df.repartition(*self.key) if self.busy is None else df

    def previous(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add ``value`` from the previous row (lag); null for the first row of each key."""
        return self._neighbour(df, value, name, F.asc, F.max_by)

    def following(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add ``value`` from the next row (lead); null for the last row of each key."""
        if self.busy is None:
            return df.withColumn(
                name,
                F.lead(value).over(Window.partitionBy(*self.key).orderBy(*self.order)),
            )
        return self._neighbour(df, value, name, F.desc, F.min_by)

    def total_before(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the running total of ``value``, excluding the current row; 0 for the first row of each key."""

        def sum_preceding(window: WindowSpec) -> Column:
            preceding = window.rowsBetween(Window.unboundedPreceding, -1)
            return F.coalesce(F.sum("_value").over(preceding), F.lit(0))

        return self._scan(df, value, name, F.asc, sum_preceding, F.sum("_value"))

    def _neighbour(
        self,
        df: DataFrame,
        value: Column,
        name: str,
        direction: Callable,
        last_value_fn: Callable,
    ) -> DataFrame:
        bucket_agg = last_value_fn("_value", F.struct(*self.order))
        return self._scan(df, value, name, direction, F.lag("_value").over, bucket_agg)

    def _scan(
        self,
        df: DataFrame,
        value: Column,
        name: str,
        direction: Callable[[str], Column],
        window_fn: Callable[[WindowSpec], Column],
        bucket_agg: Column,
    ) -> DataFrame:
        df = df.withColumn("_value", value)
        order = [direction(column) for column in self.order]
        if self.busy is None:
            return df.withColumn(
                name, window_fn(Window.partitionBy(*self.key).orderBy(*order))
            ).drop("_value")

        hour_bucket = F.when(self.busy, period_number(self.order[0], SECONDS_PER_HOUR))
        df = df.withColumns({"_hour": hour_bucket, "_seed": F.lit(False)})
        buckets = (
            df.filter(self.busy)
            .groupBy(*self.key, "_hour")
            .agg(bucket_agg.alias("_value"))
        )
        key_window = Window.partitionBy(*self.key).orderBy(direction("_hour"))
        seeds = buckets.withColumns(
            {"_value": window_fn(key_window), "_seed": F.lit(True)}
        )
        bucket_window = Window.partitionBy(*self.key, "_hour").orderBy(
            F.desc("_seed"), *order
        )
        return (
            df.unionByName(seeds, allowMissingColumns=True)
            .withColumn(name, window_fn(bucket_window))
            .filter(~F.col("_seed"))
            .drop("_value", "_hour", "_seed")
        )
