"""Predefined model queries over a data directory. The latest years are held out for evaluation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from blotter.inputs import (
    LAST_EXPORTED_DAY,
    changes,
    read_entries,
    incidents,
    read_unshifted_incidents,
)
from blotter.models import (
    arrests,
    change_points,
    forecasts,
    locations,
    nowcast,
    risk_map,
)

LAST_YEAR = LAST_EXPORTED_DAY.year

# One month before the change log ends, so most records still pending on this date have since arrived.
NOWCAST_DAY = date(2019, 5, 31)

# One year before the entry log ends, so the daily counts up to this date are nearly final.
BACKLOG_DAY = date(LAST_YEAR - 1, 12, 31)


def arrest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrest probability for each incident from 2017 onward, training on earlier incidents."""
    return arrests.predict_arrests(
        read_unshifted_incidents(spark, data_dir), LAST_YEAR - 1
    )


def monthly_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's monthly counts for 2018 from prior years."""
    return forecasts.forecast_category_months(
        read_unshifted_incidents(spark, data_dir), LAST_YEAR
    )


def block_risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each street block's count for 2018 from prior years."""
    return forecasts.forecast_blocks(
        read_unshifted_incidents(spark, data_dir), LAST_YEAR
    )


def late_report_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast daily counts per category for the four weeks ending 31 May 2019, adjusting for late reports."""
    return nowcast.nowcast(
        nowcast.get_first_reports(incidents(spark, data_dir), changes(spark, data_dir)),
        NOWCAST_DAY,
    )


def entry_backlog_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast daily counts per category for the last four weeks of 2017, adjusting for the year-end entry backlog."""
    return nowcast.nowcast(
        nowcast.get_first_entries(
            incidents(spark, data_dir), read_entries(spark, data_dir)
        ),
        BACKLOG_DAY,
    )


def location_time_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group location types into four clusters by the hour-of-day distribution of their incidents."""
    return locations.cluster_by_hours(read_unshifted_incidents(spark, data_dir))


def missing_location_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the location type for incidents missing one and for all incidents from 2018 onward."""
    return locations.impute_locations(
        read_unshifted_incidents(spark, data_dir), LAST_YEAR
    )


def trend_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the months in which a category had a persistent level shift."""
    return change_points.detect_level_shifts(read_unshifted_incidents(spark, data_dir))


def self_exciting_risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each grid cell's incident rate into a background rate and risk triggered by recent incidents."""
    return risk_map.build_risk_map(
        read_unshifted_incidents(spark, data_dir),
        on=LAST_EXPORTED_DAY + timedelta(days=1),
    )
