"""Near-repeat analysis: count recent prior incidents near each incident."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.calendar import SECONDS_PER_DAY, period_number
from blotter.functions.plane import has_coordinates, within_distance
from blotter.operators.counting import count_by, sum_where
from blotter.operators.grid import CELL_COLUMNS, explode_to_cells, with_cell
from blotter.operators.joins import (
    detect_hot_keys,
    join_null_safe,
    join_broadcast_or_salted,
)
from blotter.reports.enrich import filter_dated
from blotter.session import register_pickle_by_value
from blotter.storage import materialize

register_pickle_by_value(__name__)

# Above this many sites per tile, prefix sums are cheaper per site than pairwise comparisons.
DENSE_TILE_SITES = 2_000

_SITE_KEY = ("day", "x", "y")
_TILE_KEY = (*CELL_COLUMNS, "period")


def count_near_repeats(
    enriched_df: DataFrame,
    category: str = "BURGLARY",
    radius_feet: int = 800,
    days: int = 7,
    dense_threshold: int = DENSE_TILE_SITES,
) -> DataFrame:
    """For each incident in a category, count prior incidents at the same point and within ``radius_feet``.

    Only incidents from 1 to ``days`` days earlier are counted. Incidents are pre-aggregated into sites,
    one per point and day, so a high-volume address contributes one row per day. Each site is then
    compared only with earlier sites in range of its tile (grid cell and time period).
    """
    filtered_df = filter_dated(enriched_df).filter(
        (F.col("primary_type") == category) & has_coordinates()
    )
    day = period_number("occurred_at", SECONDS_PER_DAY).cast("int").alias("day")
    events = materialize(
        filtered_df.select("incident_id", day, "x", "y").distinct(), "events"
    )
    counts = _count_prior_events(
        count_by(events, *_SITE_KEY, name="events"), radius_feet, days, dense_threshold
    )
    return join_null_safe(
        events, counts, _SITE_KEY, "left", detect_hot_keys(events, _SITE_KEY)
    ).select(
        "incident_id",
        F.date_from_unix_date("day").alias("day"),
        "x",
        "y",
        F.coalesce("at_point", F.lit(0)).alias("same_point_count"),
        F.coalesce(F.col("in_reach") - F.col("at_point"), F.lit(0)).alias(
            "nearby_count"
        ),
    )


def _count_prior_events(
    sites: DataFrame, radius_feet: int, days: int, dense_threshold: int
) -> DataFrame:
    """Count each site's prior events within the radius (``in_reach``) and at the same point (``at_point``).

    ``in_reach`` includes ``at_point``. Sites with no prior events may be omitted.
    """
    day = F.col("day")
    later = with_cell(sites, 2 * radius_feet).withColumn("period", F.floor(day / days))
    earlier = explode_to_cells(
        sites, ("x", "x"), ("y", "y"), 2 * radius_feet, margin=radius_feet
    ).withColumn(
        "period",
        F.explode(F.sequence(F.floor((day + 1) / days), F.floor((day + days) / days))),
    )
    tile_counts = count_by(later, *_TILE_KEY, name="sites").union(
        count_by(earlier, *_TILE_KEY, name="sites")
    )
    dense_tiles = tile_counts.filter(F.col("sites") > dense_threshold).select(
        *_TILE_KEY
    )
    if dense_tiles.isEmpty():
        return _count_by_join(later, earlier, radius_feet, days)

    dense_tiles = materialize(dense_tiles, "crowded-tiles")
    sparse_sides = (
        join_broadcast_or_salted(side, dense_tiles, _TILE_KEY, "left_anti")
        for side in (later, earlier)
    )
    dense_sides = (
        join_broadcast_or_salted(side, dense_tiles, _TILE_KEY, "left_semi")
        for side in (later, earlier)
    )
    return _count_by_join(*sparse_sides, radius_feet, days).unionByName(
        _count_by_prefix_sums(*dense_sides, radius_feet, days)
    )


def _count_by_join(
    later: DataFrame, earlier: DataFrame, radius_feet: int, days: int
) -> DataFrame:
    earlier = earlier.select(
        *_TILE_KEY,
        *(
            F.col(name).cast("long").alias(f"from_{name}")
            for name in (*_SITE_KEY, "events")
        ),
    )
    dx = F.col("x") - F.col("from_x")
    dy = F.col("y") - F.col("from_y")
    return (
        later.join(earlier, [*_TILE_KEY])
        .filter(
            (F.col("day") - F.col("from_day")).between(1, days)
            & within_distance(dx, dy, radius_feet)
        )
        .groupBy(*_SITE_KEY)
        .agg(
            sum_where((dx == 0) & (dy == 0), "from_events").alias("at_point"),
            F.sum("from_events").alias("in_reach"),
        )
    )


def _count_by_prefix_sums(
    later: DataFrame, earlier: DataFrame, radius_feet: int, days: int
) -> DataFrame:
    """Count prior events by cell and day. Each group has at most one row per point, so cell area bounds its size."""
    affected_day = F.explode(F.sequence(F.col("day") + 1, F.col("day") + days))
    weights = (
        earlier.withColumn("day", affected_day)
        .filter(F.floor(F.col("day") / days) == F.col("period"))
        .groupBy(*CELL_COLUMNS, *_SITE_KEY)
        .agg(F.sum("events").alias("events"))
    )

    def count_group_events(sites: pa.Table, points: pa.Table) -> pa.Table:
        sites = sites.sort_by("y")
        points = points.sort_by([("y", "ascending"), ("x", "ascending")])
        counts = sites.select(_SITE_KEY).append_column(
            "at_point", _sum_within_radius(sites, points, 0)
        )
        return counts.append_column(
            "in_reach", _sum_within_radius(sites, points, radius_feet)
        )

    # Both sides share lineage, so re-alias one side to avoid ambiguous column references in the cogroup.
    centres = later.select(*CELL_COLUMNS, *_SITE_KEY).toDF(*CELL_COLUMNS, *_SITE_KEY)
    groups = centres.groupBy(*CELL_COLUMNS, "day").cogroup(
        weights.groupBy(*CELL_COLUMNS, "day")
    )
    return groups.applyInArrow(
        count_group_events, "day int, x int, y int, at_point bigint, in_reach bigint"
    )


def _sum_within_radius(sites: pa.Table, points: pa.Table, radius: int) -> pa.Array:
    """Sum the event counts of all points within ``radius`` of each site.

    ``sites`` must be sorted by y and ``points`` by (y, x). For each y value, the points within the
    radius form a contiguous range, so their total is the difference of two prefix sums.
    """
    site_x, site_y = (sites[name].to_numpy().astype(np.int64) for name in "xy")
    point_x, point_y = (points[name].to_numpy().astype(np.int64) for name in "xy")
    prefix_sums = np.concatenate([[0], np.cumsum(points["events"].to_numpy())])
    half_widths = np.array([math.isqrt(radius**2 - dy**2) for dy in range(radius + 1)])
    sums = np.zeros(len(sites), np.int64)
    for y, start, length in zip(
        *np.unique(point_y, return_index=True, return_counts=True)
    ):
        nearby = slice(*np.searchsorted(site_y, [y - radius, y + radius + 1]))
        max_dx = half_widths[np.abs(site_y[nearby] - y)]
        lo, hi = np.searchsorted(
            point_x[start : start + length],
            [site_x[nearby] - max_dx, site_x[nearby] + max_dx + 1],
        )
        sums[nearby] += prefix_sums[start + hi] - prefix_sums[start + lo]
    return pa.array(sums)
