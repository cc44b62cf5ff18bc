"""Predefined queries for each step of the standard reports, for tracing a result back to its source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import calendar
from blotter.inputs import (
    AS_OF_YEAR,
    incidents,
    read_shifted_incidents,
    read_unshifted_incidents,
)
from blotter.operators import counting, ranking
from blotter.reports import standard


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's raw date string and parsed timestamp (null if unparseable)."""
    return read_unshifted_incidents(spark, data_dir).select(
        "incident_id", "date_text", "occurred_at"
    )


def shift_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's original timestamp and the shifted timestamp used in reports."""
    reported_at = calendar.shift_days("occurred_at").alias("reported_at")
    return read_unshifted_incidents(spark, data_dir).select(
        "incident_id", "occurred_at", reported_at
    )


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's reporting year and the export's ``source_year``."""
    return read_shifted_incidents(spark, data_dir).select(
        "incident_id", "source_year", "year"
    )


def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's reporting month."""
    return read_shifted_incidents(spark, data_dir).select("incident_id", "month")


def extract_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's reporting hour."""
    return read_shifted_incidents(spark, data_dir).select("incident_id", "hour")


def current_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by year, with each year's offset from the current year (the default as-of year)."""
    yearly_counts = counting.count_by(read_shifted_incidents(spark, data_dir), "year")
    return yearly_counts.withColumn(
        "years_ago", calendar.resolve_year(None) - F.col("year")
    )


def filter_trailing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly report's input: incidents in the as-of year and the five preceding years."""
    return _read_filtered_incidents(
        spark, data_dir, standard.monthly_incident_counts(AS_OF_YEAR).condition
    )


def filter_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents within the arrest report's year range."""
    in_range = F.col("year").between(
        standard.ARREST_FIRST_YEAR, standard.ARREST_LAST_YEAR
    )
    return _read_filtered_incidents(spark, data_dir, in_range)


def filter_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return theft incidents, using an exact match on category."""
    return _read_filtered_incidents(
        spark, data_dir, F.col("primary_type") == standard.TOP_LOCATIONS_CATEGORY
    )


def filter_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents whose arrest flag is true."""
    return _read_filtered_incidents(spark, data_dir, F.col("arrest"))


def filter_hour_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the night report's input: incidents from 22:00:00 through 04:59:59."""
    return _read_filtered_incidents(
        spark, data_dir, standard.quiet_night_locations().condition
    )


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by location type, before any filtering, ranking or limit."""
    return counting.count_by(incidents(spark, data_dir), "location_description")


def having_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location types that occur exactly once in the export, with the count column."""
    return counting.having_count(count_by(spark, data_dir), 1)


def drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location types that occur exactly once in the export, without the count column."""
    return having_count(spark, data_dir).drop(counting.COUNT_COLUMN)


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort location types by ascending incident count, breaking ties by label with nulls first."""
    return count_by(spark, data_dir).orderBy(
        counting.COUNT_COLUMN, "location_description"
    )


def rank_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank location types by incident count. Ties share a rank and leave gaps."""
    return ranking.rank_by(count_by(spark, data_dir))


def top_k_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten location types across the full export, including ties."""
    return ranking.top_k_with_ties(count_by(spark, data_dir), standard.TOP_LOCATIONS)


def top_k_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 categories by incident count across the full export, regardless of arrest flag."""
    counts = counting.count_by(incidents(spark, data_dir), "primary_type")
    return ranking.top_k_limit(counts, standard.TOP_ARREST_CATEGORIES, "primary_type")


def _read_filtered_incidents(
    spark: SparkSession, data_dir: str, condition: Column
) -> DataFrame:
    filtered = read_shifted_incidents(spark, data_dir).filter(condition)
    return filtered.select(
        "incident_id", "occurred_at", "primary_type", "location_description", "arrest"
    )
