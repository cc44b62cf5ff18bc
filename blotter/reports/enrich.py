"""Enrich raw incidents with a parsed timestamp, calendar fields and an arrest flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import calendar
from blotter.functions.text import parse_flag
from blotter.operators.columns import with_columns_once

# Raw input columns required by the standard reports.
REPORT_COLUMNS = ("date_text", "primary_type", "location_description", "arrest_text")


def enrich(
    incidents: DataFrame,
    shift_days: int = calendar.REPORT_SHIFT_DAYS,
    date_only: bool = False,
) -> DataFrame:
    """Add ``occurred_at``, ``year``, ``month``, ``hour`` and ``arrest``, keeping all rows and columns.

    Timestamps are shifted forward by ``shift_days`` for reporting; pass 0 for unshifted dates.
    Unparseable dates yield nulls. ``date_only`` truncates timestamps to midnight, giving every
    dated row hour 0, for comparison with date-only reports.
    """
    timestamp = calendar.shift_days(calendar.parse_timestamp("date_text"), shift_days)
    if date_only:
        timestamp = calendar.start_of_day(timestamp)
    return with_columns_once(incidents, occurred_at=timestamp).withColumns(
        {
            "year": calendar.extract_year("occurred_at"),
            "month": calendar.extract_month("occurred_at"),
            "hour": calendar.extract_hour("occurred_at"),
            "arrest": parse_flag("arrest_text"),
        }
    )


def filter_dated(enriched: DataFrame) -> DataFrame:
    """Keep rows whose date was parsed successfully."""
    return enriched.filter(F.col("occurred_at").isNotNull())
