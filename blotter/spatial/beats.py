"""Point-in-polygon assignment of incidents to patrol beats, and per-capita incident rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.plane import has_coordinates
from blotter.operators.columns import with_columns_once
from blotter.operators.counting import COUNT_COLUMN, count_by
from blotter.operators.grid import CELL_COLUMNS, explode_to_cells, with_cell
from blotter.operators.joins import join_broadcast_or_salted
from blotter.reports.enrich import filter_dated
from blotter.storage import materialize

# Number of cells spanning the widest beat in a lookup grid, which limits the cells per beat. Beats narrower
# than one cell go into a separate, finer grid, which limits the beats per cell.
CELLS_ACROSS_BEAT = 16


def assign_beats(incidents: DataFrame, beats: DataFrame) -> DataFrame:
    """Add ``located_beat_id``, the beat containing each incident, and the assignment ``outcome``.

    Containment uses the even-odd rule and includes points on an edge. Ties resolve to the smallest beat id.
    Each row is joined to its cell in every grid, and only rows near a boundary are tested against the cell's
    few edges. Grids small enough to broadcast avoid shuffling the incidents; otherwise skewed cells are salted.
    """
    assigned = incidents.withColumn(
        "located_beat_id", F.lit(None).cast(beats.schema["beat_id"].dataType)
    )
    for cell_feet, grid in build_lookup_grids(beats).items():
        assigned = _assign_beats_from_grid(assigned, grid, cell_feet)
    located_id = F.col("located_beat_id")
    recorded_id = F.col("beat_id")
    outcome = (
        F.when(~has_coordinates(), "unplaced")
        .when(located_id.isNull(), "outside")
        .when(recorded_id.isNull(), "filled")
        .when(recorded_id == located_id, "confirmed")
        .otherwise("corrected")
    )
    return assigned.withColumn("outcome", outcome)


def build_lookup_grids(beats: DataFrame) -> dict[int, DataFrame]:
    """Materialize one grid per beat size class, keyed by cell size in feet. Similarly sized beats share a grid."""
    extent = (
        F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y")) + 1
    )
    polygons = _build_polygons(beats)
    grids = {}
    parallelism = beats.sparkSession.sparkContext.defaultParallelism
    while max_extent := polygons.agg(F.max(extent)).first()[0]:
        cell_feet = -(-max_extent // CELLS_ACROSS_BEAT)
        grid_polygons = polygons.filter(extent >= cell_feet).repartition(
            parallelism, "beat_id"
        )
        grids[cell_feet] = materialize(
            _build_lookup_grid(grid_polygons, cell_feet), "beat-grid"
        )
        polygons = polygons.filter(extent < cell_feet)
    return grids


def compute_beat_rates(
    enriched: DataFrame, beats: DataFrame, offense_codes: DataFrame
) -> DataFrame:
    """Compute the incident count, total severity and rate per 1,000 residents for each beat and year.

    Incidents with a missing or unknown beat are grouped under a null ``beat_id``.
    """
    counts_by_code = count_by(filter_dated(enriched), "beat_id", "year", "offense_code")
    severity = F.col(COUNT_COLUMN) * F.coalesce("severity", F.lit(0))
    known_beats = beats.select("beat_id", F.col("beat_id").alias("listed_id"))
    counts = materialize(
        counts_by_code.join(
            offense_codes.select("offense_code", "severity"), "offense_code", "left"
        )
        .join(known_beats, "beat_id", "left")
        .groupBy(F.col("listed_id").alias("beat_id"), "year")
        .agg(
            F.sum(COUNT_COLUMN).alias(COUNT_COLUMN),
            F.sum(severity).alias("severity_sum"),
        ),
        "beat-counts",
    )
    years = counts.agg(F.collect_set("year")).scalar()
    beat_years = beats.withColumn("years", years).withColumn("year", F.explode("years"))
    rate = F.when(
        F.col("residents") > 0, F.col(COUNT_COLUMN) * 1000 / F.col("residents")
    )
    return (
        beat_years.join(counts, ["beat_id", "year"], "full")
        .fillna(0, [COUNT_COLUMN, "severity_sum"])
        .select(
            "beat_id",
            "year",
            "district_id",
            COUNT_COLUMN,
            "severity_sum",
            rate.alias("per_1000_residents"),
        )
    )


def _assign_beats_from_grid(
    incidents: DataFrame, grid: DataFrame, cell_feet: int
) -> DataFrame:
    """Set ``located_beat_id`` to the minimum of its current value and the ids of containing beats in ``grid``."""
    matches = F.filter(
        "candidates",
        lambda beat: beat["edges"].isNull() | _contains_point(beat["edges"], cell_feet),
    )
    min_beat_id = F.least(
        "located_beat_id", F.when(has_coordinates(), F.array_min(matches["beat_id"]))
    )
    joined = join_broadcast_or_salted(
        with_cell(incidents, cell_feet), grid, CELL_COLUMNS, "left"
    )
    return joined.withColumn("located_beat_id", min_beat_id).select(*incidents.columns)


def _build_polygons(beats: DataFrame) -> DataFrame:
    """Return the bounding box and edges (oriented from low to high y) of each beat with a valid boundary."""
    ring = F.col("boundary")
    is_valid = (F.size(ring) >= 3) & F.forall(
        ring, lambda vertex: vertex["x"].isNotNull() & vertex["y"].isNotNull()
    )

    def build_edge(vertex: Column, index: Column) -> Column:
        next_vertex = ring[(index + 1) % F.size(ring)]
        is_upward = vertex["y"] <= next_vertex["y"]
        low = F.when(is_upward, vertex).otherwise(next_vertex)
        high = F.when(is_upward, next_vertex).otherwise(vertex)
        return F.struct(
            low["x"].alias("low_x"),
            low["y"].alias("low_y"),
            high["x"].alias("high_x"),
            high["y"].alias("high_y"),
        )

    return beats.filter(is_valid).select(
        "beat_id",
        F.transform(ring, build_edge).alias("edges"),
        *(F.array_min(ring[axis]).cast("long").alias(f"min_{axis}") for axis in "xy"),
        *(F.array_max(ring[axis]).cast("long").alias(f"max_{axis}") for axis in "xy"),
    )


def _build_lookup_grid(polygons: DataFrame, cell_feet: int) -> DataFrame:
    """Index candidate beats by cell, with the edges that a ray cast rightward from the cell can intersect.

    A cell with none of a beat's edges nearby is entirely inside or outside that beat, so testing one corner
    is enough. The beat is listed with null edges if the cell is inside, and omitted otherwise.
    """
    left, bottom = F.col("x"), F.col("y")

    def may_intersect_ray(edge: Column) -> Column:
        overlaps_y = (edge["high_y"] >= bottom) & (edge["low_y"] < bottom + cell_feet)
        return overlaps_y & (F.greatest(edge["low_x"], edge["high_x"]) >= left)

    cells = (
        explode_to_cells(polygons, ("min_x", "max_x"), ("min_y", "max_y"), cell_feet)
        .withColumns({axis: F.col(f"cell_{axis}") * cell_feet for axis in "xy"})
        .transform(with_columns_once, edges=F.filter("edges", may_intersect_ray))
    )
    on_boundary = F.exists(
        "edges", lambda edge: F.least(edge["low_x"], edge["high_x"]) < left + cell_feet
    )
    candidate = F.struct("beat_id", F.when(on_boundary, F.col("edges")).alias("edges"))
    candidate_cells = cells.filter(
        on_boundary | _contains_point(F.col("edges"), cell_feet)
    )
    return candidate_cells.groupBy(*CELL_COLUMNS).agg(
        F.collect_list(candidate).alias("candidates")
    )


def _contains_point(edges: Column, cell_feet: int) -> Column:
    x, y = F.col("x"), F.col("y")
    exact_type = "bigint" if cell_feet * CELLS_ACROSS_BEAT < 2**30 else "decimal(12,0)"

    def cross_product(edge: Column) -> Column:
        """Return a positive value if the point is left of the edge, or 0 if it is collinear."""
        low_x = edge["low_x"].cast(exact_type)
        low_y = edge["low_y"].cast(exact_type)
        return (edge["high_x"] - low_x) * (y - low_y) - (x - low_x) * (
            edge["high_y"] - low_y
        )

    def intersects_ray(edge: Column) -> Column:
        return (edge["low_y"] <= y) & (y < edge["high_y"]) & (cross_product(edge) > 0)

    def is_on_edge(edge: Column) -> Column:
        endpoint_xs = edge["low_x"], edge["high_x"]
        in_bbox = x.between(
            F.least(*endpoint_xs), F.greatest(*endpoint_xs)
        ) & y.between(edge["low_y"], edge["high_y"])
        return in_bbox & (cross_product(edge) == 0)

    return (F.size(F.filter(edges, intersects_ray)) % 2 == 1) | F.exists(
        edges, is_on_edge
    )
