"""Nowcast recent daily counts by adjusting for late-arriving records."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.changes.versions import get_latest_versions
from blotter.functions.calendar import extract_date, parse_timestamp
from blotter.operators.counting import COUNT_COLUMN, count_by, sum_where
from blotter.operators.joins import join_null_safe
from blotter.reports.enrich import REPORT_COLUMNS
from blotter.storage import materialize


def get_first_reports(incidents_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the category, ``day`` and ``reported_on`` date from the first version of each record not in the export."""
    grouped_changes = changes_df.filter(~F.col("deleted")).groupBy("incident_id")
    earliest_df = grouped_changes.agg(
        F.min(F.struct("published_at", "change_id", "date_text", "primary_type")).alias(
            "first"
        )
    )
    return earliest_df.join(
        incidents_df.select("incident_id").distinct(), "incident_id", "left_anti"
    ).select(
        "first.primary_type",
        extract_date(parse_timestamp("first.date_text")).alias("day"),
        extract_date("first.published_at").alias("reported_on"),
    )


def get_first_entries(incidents_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return each exported record's latest category and ``day``, with its first entry date as ``reported_on``.

    ``reported_on`` is null if the log has no timestamp for the record. Drafts that were never exported are
    excluded. Both tables are reduced to one row per id before the join to avoid key skew.
    """
    latest_df = get_latest_versions(
        incidents_df.select("incident_id", "updated_at", *REPORT_COLUMNS)
    )
    first_entries_df = entries_df.groupBy("incident_id").agg(
        F.min("entered_at").alias("entered_at")
    )
    return latest_df.join(first_entries_df, "incident_id", "left").select(
        "primary_type",
        extract_date(parse_timestamp("date_text")).alias("day"),
        extract_date("entered_at").alias("reported_on"),
    )


def nowcast(
    reports_df: DataFrame, as_of_date: date, days: int = 28, until: date = date.max
) -> DataFrame:
    """Estimate each category's final daily counts for the ``days`` days ending on ``as_of_date``.

    Recent days are undercounted because records arrive late. ``nowcast_count`` adds the unreported share of
    the category's recent daily level to ``reported_count`` (the Cape Cod method from claims reserving).
    The fit uses all records reported by ``as_of_date``, regardless of delay; ``actual_count`` also
    includes those reported afterwards. Negative reporting delays are clamped to zero.

    If ``until`` is set, adjust only for records expected by that date, as needed when backtesting against a log.
    """
    age, delay = F.col("age"), F.col("delay")
    delays_df = reports_df.dropna(subset="reported_on").select(
        "primary_type",
        F.datediff(F.lit(as_of_date), "day").alias("age"),
        F.greatest(F.datediff("reported_on", "day"), F.lit(0)).alias("delay"),
    )
    counts_df = materialize(
        count_by(delays_df.filter(age >= 0), "primary_type", "age", "delay"),
        "report-delays",
    )
    delay_cdf = _estimate_delay_cdf(counts_df.filter(delay <= age), days)
    shares = [delay_cdf(age_days) for age_days in range(days)]
    pending_shares = [
        delay_cdf(age_days + (until - as_of_date).days) - share
        for age_days, share in enumerate(shares)
    ]

    aggregates = sum_where(delay <= age, COUNT_COLUMN).alias("reported_count"), F.sum(
        COUNT_COLUMN
    ).alias("actual_count")
    daily_df = (
        counts_df.filter(age < days).groupBy("primary_type", "age").agg(*aggregates)
    )
    levels_df = daily_df.groupBy("primary_type").agg(
        F.try_divide(F.sum("reported_count"), F.lit(sum(shares))).alias("level")
    )
    date_spine_df = levels_df.select(
        "*", F.posexplode(F.lit(shares)).alias("age", "completeness")
    )
    filled_df = join_null_safe(
        date_spine_df, daily_df, ["primary_type", "age"], "left"
    ).fillna(0)
    return filled_df.select(
        "primary_type",
        F.date_sub(F.lit(as_of_date), age).alias("day"),
        "reported_count",
        "completeness",
        (
            F.col("reported_count") + F.get(F.lit(pending_shares), age) * F.col("level")
        ).alias("nowcast_count"),
        "actual_count",
    )


def _estimate_delay_cdf(observed_df: DataFrame, days: int) -> Callable[[int], float]:
    """Estimate the reporting delay CDF (the share of a day's records received by a given age) from per-delay totals.

    Beyond ``days``, each delay's count is normalized by the number of days on which it could have been observed.
    This estimates the full tail, even for delays longer than the period the log covers.
    """
    logged_days, max_age = observed_df.agg(
        F.max(F.col("age") - F.col("delay")), F.max("age")
    ).first()
    totals = observed_df.groupBy("delay").agg(F.sum(COUNT_COLUMN)).collect()
    rate_by_delay = {
        delay: count / (min(logged_days, max_age - delay) + 1)
        for delay, count in totals
    } or {0: 1.0}
    completeness = [
        *_estimate_completeness(
            observed_df.filter(
                (F.col("delay") <= days) & (F.col("age") <= logged_days)
            ),
            days,
        ),
        1.0,
    ]

    def delay_cdf(age: int) -> float:
        cumulative_rate = sum(
            rate for delay, rate in rate_by_delay.items() if delay <= max(age, days)
        )
        return (
            completeness[min(age, days)] * cumulative_rate / sum(rate_by_delay.values())
        )

    return delay_cdf


def _estimate_completeness(observed_df: DataFrame, days: int) -> list[float]:
    """Estimate the share received at each age below ``days``, among records delayed by at most ``days`` days.

    Uses the chain-ladder method: each age-to-age factor is estimated only from days that have reached the later
    age, so recent days do not bias delays downward. Requires ``(days + 1) ** 2`` totals.
    """
    triangle = np.zeros((days + 1, days + 1))
    for age, delay, count in (
        observed_df.groupBy(F.least("age", F.lit(days)), "delay")
        .agg(F.sum(COUNT_COLUMN))
        .collect()
    ):
        triangle[age, delay:] += count
    shares = [1.0]
    for age in range(days, 0, -1):
        previous_total, current_total = triangle[age:, age - 1 : age + 1].sum(axis=0)
        shares.insert(
            0, shares[0] * float(previous_total / current_total if current_total else 1)
        )
    return shares[:days]
