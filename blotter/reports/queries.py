"""Predefined report queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.inputs import (
    AS_OF_YEAR,
    LAST_EXPORTED_DAY,
    read_shifted_incidents,
    read_unshifted_incidents,
)
from blotter.reports import breakdowns, standard, trends
from blotter.sinks.files import write_parquet
from blotter.sinks.warehouse import Warehouse
from blotter.storage import new_scratch_path


def enrich_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident with its shifted timestamp, year, month, hour and arrest flag."""
    raw_columns = ["incident_id", "date_text", "primary_type", "location_description"]
    return read_shifted_incidents(spark, data_dir).select(
        *raw_columns, "arrest", "occurred_at", "year", "month", "hour"
    )


def monthly_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by month of year across the as-of year and the five preceding years."""
    return read_shifted_incidents(spark, data_dir).transform(
        standard.monthly_incident_counts(AS_OF_YEAR)
    )


def top_locations_for_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten location types for theft in the as-of year and the three preceding years, including ties."""
    return read_shifted_incidents(spark, data_dir).transform(
        standard.top_locations_for_category(AS_OF_YEAR)
    )


def yearly_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all incidents by year."""
    return read_shifted_incidents(spark, data_dir).transform(
        standard.yearly_incident_counts()
    )


def quiet_night_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location types with exactly one nighttime incident."""
    return read_shifted_incidents(spark, data_dir).transform(
        standard.quiet_night_locations()
    )


def quiet_night_locations_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date-only night report, flagging incidents that actually occurred at night."""
    return breakdowns.date_only_night_locations(read_shifted_incidents(spark, data_dir))


def top_arrest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 categories by arrest count from 2016 through 2019."""
    return read_shifted_incidents(spark, data_dir).transform(
        standard.top_arrest_categories()
    )


def top_theft_locations_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top ten location types for theft, with their previous year's rank."""
    return breakdowns.top_locations_per_year(read_shifted_incidents(spark, data_dir))


def top_locations_every_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top ten location types, with their share of the category."""
    return breakdowns.top_locations_per_category(
        read_shifted_incidents(spark, data_dir), AS_OF_YEAR
    )


def safest_locations_by_time_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank location types by ascending incident count within the day, evening and night bands."""
    return breakdowns.locations_by_time_band(read_unshifted_incidents(spark, data_dir))


def arrest_rates_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by arrest rate from 2016 through 2019."""
    return breakdowns.arrest_rates(read_shifted_incidents(spark, data_dir))


def arrest_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of category, location type, district and night flag, with their arrest rate lift."""
    return breakdowns.arrest_patterns(read_unshifted_incidents(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's incident distribution by weekday and hour."""
    return breakdowns.weekday_hour_profile(read_unshifted_incidents(spark, data_dir))


def incident_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish counts by year, category and location type, with all subtotals, as a warehouse table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        "incident_cube",
        breakdowns.incident_cube(read_shifted_incidents(spark, data_dir)),
    )
    return warehouse.table("incident_cube")


def monthly_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monthly report for every as-of year and write it to Parquet, partitioned by ``as_of_year``."""
    backfill = trends.backfill_monthly_counts(read_shifted_incidents(spark, data_dir))
    return write_parquet(
        backfill, new_scratch_path(spark, "backfill"), partition_by=["as_of_year"]
    )


def category_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's yearly count, share, rank and year-over-year growth."""
    return trends.compute_category_year_trends(read_shifted_incidents(spark, data_dir))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly time series per category, with running totals."""
    return trends.build_monthly_series(read_shifted_incidents(spark, data_dir))


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each district's daily incident count relative to the preceding four weeks."""
    return trends.detect_daily_spikes(read_unshifted_incidents(spark, data_dir))


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the export's last week, four weeks and year with a year earlier, by district and category."""
    return trends.compare_periods(
        read_unshifted_incidents(spark, data_dir), LAST_EXPORTED_DAY
    )
