"""Predefined spatial queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.inputs import (
    LAST_EXPORTED_DAY,
    incidents,
    read_shifted_incidents,
    read_unshifted_incidents,
)
from blotter.sources.tables import read_table
from blotter.spatial import beats, blocks, hotspots, near_repeats, series


def beat_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incident to a beat by its coordinates and compare it with the recorded beat."""
    positions = incidents(spark, data_dir).select("incident_id", "x", "y", "beat_id")
    return beats.assign_beats(positions, read_table(spark, data_dir, "beats"))


def beat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly incident counts per beat, normalized by population and weighted by severity."""
    lookup_tables = read_table(spark, data_dir, "beats"), read_table(
        spark, data_dir, "offense_codes"
    )
    return beats.compute_beat_rates(
        read_shifted_incidents(spark, data_dir), *lookup_tables
    )


def repeat_block_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incident, compute the recency and frequency of prior incidents on the same block."""
    return blocks.compute_repeat_gaps(incidents(spark, data_dir))


def block_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each year's incidents are across blocks."""
    return blocks.compute_block_concentration(read_shifted_incidents(spark, data_dir))


def grid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each grid cell by how far its neighbourhood deviates from the citywide baseline."""
    return hotspots.compute_hotspot_scores(incidents(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent high-incident grid cells into regions."""
    return hotspots.hotspot_regions(incidents(spark, data_dir))


def hotspot_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify hotspots in the export's last five years as persistent, emerging, new, recurring or gone."""
    return hotspots.classify_hotspot_trends(
        read_unshifted_incidents(spark, data_dir), LAST_EXPORTED_DAY.year
    )


def near_repeat_burglaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each burglary, count burglaries at the same point and nearby in the preceding week."""
    return near_repeats.count_near_repeats(read_unshifted_incidents(spark, data_dir))


def robbery_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster robberies that are close in space and time into series."""
    return series.find_incident_series(read_unshifted_incidents(spark, data_dir))
