"""Cluster incidents that are close in space and time into series."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.calendar import SECONDS_PER_HOUR, period_number
from blotter.functions.plane import cell_index, has_coordinates, within_distance
from blotter.operators.components import connected_components
from blotter.operators.grid import CELL_COLUMNS, explode_to_cells, with_cell
from blotter.operators.joins import (
    detect_hot_keys,
    join_null_safe,
    join_broadcast_or_salted,
)
from blotter.reports.enrich import filter_dated
from blotter.storage import materialize

# Two sub-boxes with at most this many point pairs between them are compared by brute force.
MAX_BRUTE_FORCE_PAIRS = 1_024

_BOX_KEY = ("period", "box_x", "box_y")
_SIDES = ("earlier", "later")


def find_incident_series(
    enriched_df: DataFrame,
    category: str = "ROBBERY",
    radius_feet: int = 800,
    hours: int = 72,
) -> DataFrame:
    """Find series of two or more incidents in a category, linking those within ``radius_feet`` and ``hours``.

    Matching pairs are never enumerated, because their number grows quadratically in dense areas. Instead,
    rows are bucketed into space-time boxes small enough that all rows in a box are linked. Each row gets an
    edge to its box, and neighbouring boxes get an edge once they are known to contain a matching pair.
    """
    box_feet = math.isqrt(radius_feet * radius_feet // 2) + 1
    seconds = hours * SECONDS_PER_HOUR
    filtered_df = filter_dated(enriched_df).filter(
        (F.col("primary_type") == category) & has_coordinates()
    )
    events = materialize(
        filtered_df.select(
            "incident_id",
            F.unix_seconds("occurred_at").alias("second"),
            *(F.col(axis).cast("long").alias(axis) for axis in "xy"),
            *(cell_index(F.col(axis), box_feet).alias(f"box_{axis}") for axis in "xy"),
            period_number("occurred_at", seconds).alias("period"),
        ).distinct(),
        "series-rows",
    )
    boxes = materialize(
        events.groupBy(*_BOX_KEY).agg(
            F.min("incident_id").alias("target"), *_bounds_aggregates()
        ),
        "series-boxes",
    )
    joined_df = join_null_safe(
        events,
        boxes.select(*_BOX_KEY, "target"),
        _BOX_KEY,
        hot=detect_hot_keys(boxes, _BOX_KEY, "size"),
    )
    intra_box_edges = joined_df.select(F.col("incident_id").alias("source"), "target")
    edges = reduce(
        DataFrame.union,
        _build_cross_box_edges(events, boxes, box_feet, radius_feet, seconds),
        intra_box_edges,
    )
    series = connected_components(edges).toDF("incident_id", "series_id")
    return (
        join_null_safe(
            events,
            series,
            ["incident_id"],
            hot=detect_hot_keys(events, ["incident_id"]),
        )
        .groupBy("series_id")
        .agg(
            F.count_distinct("incident_id").alias("incident_count"),
            F.timestamp_seconds(F.min("second")).alias("first_at"),
            F.timestamp_seconds(F.max("second")).alias("last_at"),
        )
    )


def _build_cross_box_edges(
    events: DataFrame, boxes: DataFrame, box_feet: int, radius_feet: int, seconds: int
) -> Iterator[DataFrame]:
    """Yield edges between boxes that contain at least one matching pair of events.

    Each pair of sub-boxes is classified by its space and time bounds alone as out of range, a definite match,
    or unresolved. Both sides of an unresolved pair are split into sixteen sub-boxes and checked again. This
    limits refinement to borderline pairs and distributes a dense box across tasks by sub-box.
    """

    def compute_axis_distances(farthest: bool) -> Iterator[Column]:
        for axis in "xy":
            left_col, right_col = (
                f"{bound}_{axis}"
                for bound in (("max", "min") if farthest else ("min", "max"))
            )
            deltas = (
                F.col(f"{left}.{left_col}") - F.col(f"{right}.{right_col}")
                for left, right in permutations(_SIDES)
            )
            yield F.greatest(*deltas, F.lit(0))

    in_time_window = F.col("later.first") - F.col("earlier.last") <= seconds
    is_candidate = in_time_window & within_distance(
        *compute_axis_distances(farthest=False), radius_feet
    )
    is_definite_match = within_distance(
        *compute_axis_distances(farthest=True), radius_feet
    )
    pairs = _find_candidate_box_pairs(boxes, box_feet, radius_feet)
    shift = box_feet.bit_length()
    while True:
        pairs = materialize(
            pairs.filter(is_candidate).withColumn("sure", is_definite_match),
            "box-pairs",
        )
        yield (edges := pairs.filter("sure").select("source", "target"))
        unresolved_pairs = pairs.filter("NOT sure").join(
            edges.distinct(), ["source", "target"], "left_anti"
        )
        max_point_pairs = unresolved_pairs.agg(
            F.max(F.col("earlier.size").cast("double") * F.col("later.size"))
        ).first()[0]
        if max_point_pairs is None:
            return
        unresolved_boxes = unresolved_pairs.select(
            F.inline(F.array(*(f"{side}.box" for side in _SIDES)))
        ).distinct()
        events = join_broadcast_or_salted(
            events,
            materialize(unresolved_boxes, "undecided-boxes"),
            _BOX_KEY,
            "left_semi",
        )
        next_shift = (
            0 if max_point_pairs <= MAX_BRUTE_FORCE_PAIRS else max(0, shift - 2)
        )
        events = materialize(events, "undecided-rows") if next_shift else events
        pairs = _subdivide_pairs(unresolved_pairs, events, box_feet, shift, next_shift)
        shift = next_shift


def _find_candidate_box_pairs(
    boxes: DataFrame, box_feet: int, radius_feet: int
) -> DataFrame:
    """Pair each box with the boxes that sort after it and may be in range.

    A grid cell holds at most a few dozen boxes per period, which bounds the join fan-out.
    """
    full_box = _box_part_struct(
        F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    )
    corners = with_cell(
        boxes.withColumns({axis: F.col(f"min_{axis}") for axis in "xy"}),
        4 * radius_feet,
    )
    earlier = corners.select(
        *CELL_COLUMNS,
        "period",
        F.col("target").alias("source"),
        full_box.alias("earlier"),
    )
    later = explode_to_cells(
        boxes,
        ("min_x", "max_x"),
        ("min_y", "max_y"),
        4 * radius_feet,
        margin=radius_feet + box_feet,
    )
    periods = F.explode(F.array(F.col("period") - 1, "period")).alias("period")
    pairs = earlier.join(
        later.select(*CELL_COLUMNS, "target", full_box.alias("later"), periods),
        [*CELL_COLUMNS, "period"],
    )
    return pairs.filter(F.col("earlier.box") < F.col("later.box")).select(
        "source", "target", *_SIDES
    )


def _subdivide_pairs(
    pairs: DataFrame, events: DataFrame, box_feet: int, shift: int, next_shift: int
) -> DataFrame:
    """Split both ``2 ** shift``-foot squares of each pair into their non-empty ``2 ** next_shift``-foot squares."""

    def square_index(bits: int) -> Column:
        return F.struct(
            *(
                F.shiftright(F.pmod(axis, F.lit(box_feet)), bits).alias(axis)
                for axis in "xy"
            )
        )

    sub_boxes = events.groupBy(
        *_BOX_KEY,
        square_index(shift).alias("parent"),
        square_index(next_shift).alias("square"),
    ).agg(*_bounds_aggregates())
    for side in _SIDES:
        children = sub_boxes.select(
            "parent", _box_part_struct(F.col("square")).alias("part")
        )
        is_child = (F.col(f"{side}.box") == F.col("part.box")) & (
            F.col(f"{side}.square") == F.col("parent")
        )
        pairs = (
            pairs.join(children, is_child)
            .withColumn(side, F.col("part"))
            .select("source", "target", *_SIDES)
        )
    return pairs


def _bounds_aggregates() -> list[Column]:
    extents = (
        agg_fn(axis).alias(f"{bound}_{axis}")
        for axis in "xy"
        for bound, agg_fn in (("min", F.min), ("max", F.max))
    )
    return [
        *extents,
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        F.count("*").alias("size"),
    ]


def _box_part_struct(square: Column) -> Column:
    bounds = "min_x", "max_x", "min_y", "max_y", "first", "last", "size"
    return F.struct(F.struct(*_BOX_KEY).alias("box"), square.alias("square"), *bounds)
