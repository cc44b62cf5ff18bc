"""Repeat-incident and incident concentration metrics for street blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from blotter.functions.calendar import SECONDS_PER_HOUR
from blotter.operators.counting import COUNT_COLUMN, count_by
from blotter.operators.joins import detect_hot_keys, join_null_safe
from blotter.operators.timeline import SKEWED_KEY_ROWS, detect_skewed_keys
from blotter.reports.enrich import filter_dated, enrich
from blotter.storage import materialize


def compute_repeat_gaps(
    incidents: DataFrame, days: int = 30, skew_threshold: int = SKEWED_KEY_ROWS
) -> DataFrame:
    """For each dated incident, compute the seconds since its block's previous one and the count in the prior ``days``.

    Incidents with the same timestamp are excluded from each other's lookback.
    """
    block_incidents = incidents.filter(F.col("block").isNotNull())
    events = filter_dated(enrich(block_incidents, shift_days=0)).select(
        "incident_id", "block", F.unix_seconds("occurred_at").alias("second")
    )
    hours = days * 24

    is_skewed = detect_skewed_keys(block_incidents, ["block"], skew_threshold)
    block_window = Window.partitionBy("block").orderBy("second")
    with_lookback = (
        events if is_skewed is None else events.filter(~is_skewed)
    ).withColumns(_lookback_columns(block_window, F.lit(1), hours * SECONDS_PER_HOUR))
    if is_skewed is not None:
        with_lookback = with_lookback.unionByName(
            _compute_lookback_by_hour(
                materialize(events.filter(is_skewed), "busy-blocks"), hours
            )
        )
    return with_lookback.select(
        "incident_id",
        "block",
        F.timestamp_seconds("second").alias("occurred_at"),
        (F.col("second") - F.col("last_second")).alias("gap_seconds"),
        F.col("recent").alias(f"prior_{days}_days"),
    )


def compute_block_concentration(enriched: DataFrame) -> DataFrame:
    """Compute, per year, the fewest blocks covering half of the incidents and the Gini coefficient across blocks.

    Both are derived from a histogram of per-block counts, which has at most sqrt(2N) rows for N incidents.
    """
    per_block = count_by(
        filter_dated(enriched).filter(F.col("block").isNotNull()),
        "year",
        "block",
        name="hits",
    )
    incident_count = F.col("hits")
    block_count = F.col("blocks")
    year_window = Window.partitionBy("year").orderBy(incident_count.desc())
    preceding_window = year_window.rowsBetween(Window.unboundedPreceding, -1)
    full_year_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = count_by(per_block, "year", "hits", name="blocks").withColumns(
        {
            "busier_blocks": F.coalesce(
                F.sum(block_count).over(preceding_window), F.lit(0)
            ),
            "busier_hits": F.coalesce(
                F.sum(block_count * incident_count).over(preceding_window), F.lit(0)
            ),
            "total": F.sum(block_count * incident_count).over(full_year_window),
        }
    )
    blocks_needed = F.ceil(
        (F.col("total") - 2 * F.col("busier_hits")) / (2 * incident_count)
    )
    pairwise_diffs = block_count.cast("double") * (
        F.col("busier_hits") - incident_count * F.col("busier_blocks")
    )
    return histogram.groupBy("year").agg(
        F.max("total").alias(COUNT_COLUMN),
        F.sum(block_count).alias("block_count"),
        F.sum(F.least(block_count, F.greatest(blocks_needed, F.lit(0)))).alias(
            "blocks_for_half"
        ),
        (F.sum(pairwise_diffs) / F.sum(block_count) / F.max("total")).alias("gini"),
    )


def _lookback_columns(
    window: WindowSpec, count: Column, lookback: int
) -> dict[str, Column]:
    """Build columns for the previous timestamp and the count over the prior ``lookback`` units of the sort key.

    Subtracts running sums because a sliding frame is recomputed per row, which is quadratic on a skewed block.
    """
    preceding = window.rangeBetween(Window.unboundedPreceding, -1)
    expired = window.rangeBetween(Window.unboundedPreceding, -lookback - 1)
    rolling_count = F.coalesce(F.sum(count).over(preceding), F.lit(0)) - F.coalesce(
        F.sum(count).over(expired), F.lit(0)
    )
    return {"last_second": F.max("second").over(preceding), "recent": rolling_count}


def _compute_lookback_by_hour(events: DataFrame, hours: int) -> DataFrame:
    """Compute ``_lookback_columns`` for blocks too large for one task by splitting each into ``hours`` buckets.

    A row's lookback covers part of its own hour, part of the hour ``hours`` earlier, and the full hours in
    between. Partitioning by hour modulo ``hours`` co-locates the two partial hours. The full hours come from
    hourly aggregates.
    """
    counts_by_second = count_by(events, "block", "second", name="hits").withColumn(
        "hour", F.floor(F.col("second") / SECONDS_PER_HOUR)
    )
    bucket_window = Window.partitionBy("block", F.pmod("hour", F.lit(hours))).orderBy(
        "second"
    )
    partial_hours = counts_by_second.withColumns(
        _lookback_columns(bucket_window, F.col("hits"), hours * SECONDS_PER_HOUR)
    )

    hourly = counts_by_second.groupBy("block", "hour").agg(
        F.sum("hits").alias("hits"), F.max("second").alias("second")
    )
    hourly_columns = _lookback_columns(
        Window.partitionBy("block").orderBy("hour"), F.col("hits"), hours - 1
    )
    full_hours = hourly.select(
        "block",
        "hour",
        *(col.alias(f"{name}_between") for name, col in hourly_columns.items()),
    )

    per_second = partial_hours.join(full_hours, ["block", "hour"]).select(
        "block",
        "second",
        F.greatest("last_second", "last_second_between").alias("last_second"),
        (F.col("recent") + F.col("recent_between")).alias("recent"),
    )
    return join_null_safe(
        events,
        per_second,
        ["block", "second"],
        hot=detect_hot_keys(events, ["block", "second"]),
    )
