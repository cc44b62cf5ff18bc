"""Hotspot detection on a square grid. Incidents are aggregated by cell before any neighbour expansion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.calendar import in_trailing_years
from blotter.functions.plane import has_coordinates
from blotter.operators.components import connected_components
from blotter.operators.counting import COUNT_COLUMN, count_by, sum_where
from blotter.operators.grid import CELL_COLUMNS, explode_to_neighbours, with_cell
from blotter.operators.joins import broadcast_if_small, join_null_safe
from blotter.storage import materialize

CELL_FEET = 500


def count_by_cell(
    incidents: DataFrame, cell_feet: int = CELL_FEET, per: Sequence[Column | str] = ()
) -> DataFrame:
    """Count incidents with coordinates in each non-empty cell, with optional extra grouping keys in ``per``."""
    cells = with_cell(incidents.filter(has_coordinates()), cell_feet)
    return count_by(
        cells, *(F.col(axis).cast("int").alias(axis) for axis in CELL_COLUMNS), *per
    )


def compute_hotspot_scores(
    incidents: DataFrame, cell_feet: int = CELL_FEET
) -> DataFrame:
    """Compute the Getis-Ord Gi* z-score of each non-empty cell over its 3 x 3 neighbourhood.

    The study area is the bounding box of the non-empty cells. Empty cells inside it count as 0
    without being materialized.
    """
    cells = count_by_cell(incidents, cell_feet)
    neighbourhoods = (
        explode_to_neighbours(cells)
        .groupBy(*CELL_COLUMNS)
        .agg(
            sum_where(F.col("is_own"), COUNT_COLUMN).alias(COUNT_COLUMN),
            F.sum(COUNT_COLUMN).alias("neighbourhood_count"),
        )
        .filter(F.col(COUNT_COLUMN) > 0)
    )
    area = F.col("area")

    def clipped_extent(axis: str) -> Column:
        return (
            F.least(F.col(axis) + 1, area[f"max_{axis}"])
            - F.greatest(F.col(axis) - 1, area[f"min_{axis}"])
            + 1
        )

    num_cells = clipped_extent("cell_x") * clipped_extent("cell_y")
    std_error = area["deviation"] * F.sqrt(
        F.try_divide(num_cells * (area["cells"] - num_cells), area["cells"] - 1)
    )
    z_score = F.try_divide(
        F.col("neighbourhood_count") - area["mean"] * num_cells, std_error
    )
    return (
        neighbourhoods.withColumn("area", _study_area_stats(cells))
        .withColumn("z_score", z_score)
        .drop("area")
    )


def hotspot_regions(
    incidents: DataFrame, cell_feet: int = CELL_FEET, mean_multiplier: int = 2
) -> DataFrame:
    """Merge adjacent dense cells into regions, each identified by its cell with the lowest id.

    A cell is dense if its count is at least ``mean_multiplier`` times the mean count of non-empty cells.
    """
    cells = count_by_cell(incidents, cell_feet)
    threshold = cells.agg(_dense_threshold(mean_multiplier)).scalar()
    dense = materialize(
        cells.filter(F.col(COUNT_COLUMN) >= threshold).withColumn("node", _cell_id()),
        "dense-cells",
    )

    neighbours = explode_to_neighbours(dense).select(
        F.col("node").alias("source"), _cell_id().alias("target")
    )
    edges = neighbours.filter("source < target").join(
        dense.select(F.col("node").alias("target")), "target", "left_semi"
    )
    members = dense.join(connected_components(edges), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    regions = members.groupBy("component").agg(
        F.min_by("cell_x", "node").alias("region_x"),
        F.min_by("cell_y", "node").alias("region_y"),
        F.count("*").alias("region_cells"),
        F.sum(COUNT_COLUMN).alias("region_incidents"),
    )
    return join_null_safe(members, regions, ["component"]).drop("node", "component")


def classify_hotspot_trends(
    enriched: DataFrame,
    last_year: int,
    years: int = 5,
    cell_feet: int = CELL_FEET,
    mean_multiplier: int = 2,
) -> DataFrame:
    """Classify hotspot trends, returning one row per cell that was dense in any of the last ``years`` years.

    Thresholds are computed per year, so a citywide increase does not create hotspots. ``pattern`` is ``persistent``
    if the cell was dense every year, ``former`` if not dense in ``last_year``, ``new`` if dense only in that year,
    ``emerging`` if its dense years are consecutive and end in that year, and ``recurring`` otherwise.
    """
    recent = enriched.filter(in_trailing_years(F.col("year"), years - 1, last_year))
    cells = materialize(count_by_cell(recent, cell_feet, per=["year"]), "cell-years")
    thresholds = cells.groupBy("year").agg(
        _dense_threshold(mean_multiplier).alias("threshold")
    )
    dense_year = F.when(F.col(COUNT_COLUMN) >= F.col("threshold"), F.col("year"))
    histories = (
        cells.join(broadcast_if_small(thresholds), "year")
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.sum(COUNT_COLUMN).alias(COUNT_COLUMN),
            sum_where(F.col("year") == last_year, COUNT_COLUMN).alias(
                "last_year_count"
            ),
            F.count(dense_year).alias("dense_years"),
            F.min(dense_year).alias("first_dense_year"),
            F.max(dense_year).alias("last_dense_year"),
        )
    )
    dense_years = F.col("dense_years")
    pattern = (
        F.when(dense_years == years, "persistent")
        .when(F.col("last_dense_year") < last_year, "former")
        .when(dense_years == 1, "new")
        .when(dense_years == last_year + 1 - F.col("first_dense_year"), "emerging")
        .otherwise("recurring")
    )
    return histories.filter(dense_years > 0).withColumn("pattern", pattern)


def _dense_threshold(mean_multiplier: int) -> Column:
    """Return an aggregate expression for the minimum count at which a cell is dense."""
    return F.ceil(F.try_divide(F.sum(COUNT_COLUMN) * mean_multiplier, F.count("*")))


def _study_area_stats(cells: DataFrame) -> Column:
    """Return the study area's bounds, number of cells, and the mean and standard deviation of per-cell counts."""
    width, height = (
        (F.max(axis).cast("long") - F.min(axis) + 1) for axis in CELL_COLUMNS
    )
    num_cells = width * height
    # Use exact integer arithmetic so that equal counts give a standard deviation of exactly 0.
    count = F.col(COUNT_COLUMN).cast("decimal(15,0)")
    total = F.sum(COUNT_COLUMN).cast("decimal(15,0)")
    scaled_variance = F.sum(count * count) * num_cells - total * total
    return cells.agg(
        F.struct(
            *(F.min(axis).alias(f"min_{axis}") for axis in CELL_COLUMNS),
            *(F.max(axis).alias(f"max_{axis}") for axis in CELL_COLUMNS),
            num_cells.alias("cells"),
            (F.sum(COUNT_COLUMN) / num_cells).alias("mean"),
            (F.sqrt(scaled_variance) / num_cells).alias("deviation"),
        )
    ).scalar()


def _cell_id() -> Column:
    """Encode a cell as a unique 64-bit id that sorts by ``cell_x``, then ``cell_y``."""
    return F.col("cell_x").cast("long") * 2**32 + (F.col("cell_y").cast("long") + 2**31)
