"""Breakdowns of the enriched incidents by location type, category, arrest and time of day."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import calendar
from blotter.operators.counting import (
    COUNT_COLUMN,
    count_by,
    having_count,
    sum_where,
    with_share,
)
from blotter.operators.ranking import rank_by, top_k_with_ties
from blotter.reports import standard
from blotter.reports.enrich import filter_dated

# Inclusive (first, last) hour range of each time band.
TIME_BANDS = {
    "day": (5, 15),
    "evening": (16, 21),
    "night": (calendar.NIGHT_FIRST_HOUR, calendar.NIGHT_LAST_HOUR),
}

HOURS_PER_WEEK = 7 * 24


def date_only_night_locations(enriched: DataFrame) -> DataFrame:
    """Reproduce the night report for date-truncated timestamps and check it against the actual hour.

    After truncation every dated row has hour 0 and counts as night, so the report lists location types
    with exactly one incident at any hour. ``really_at_night`` flags whether that incident occurred at night.
    """
    at_night = F.bool_or(calendar.in_hour_window(F.col("hour"))).alias(
        "really_at_night"
    )
    counts = (
        filter_dated(enriched)
        .groupBy("location_description")
        .agg(F.count("*").alias(COUNT_COLUMN), at_night)
    )
    return having_count(counts, 1).drop(COUNT_COLUMN)


def top_locations_per_year(
    enriched: DataFrame,
    category: str = standard.TOP_LOCATIONS_CATEGORY,
    k: int = standard.TOP_LOCATIONS,
) -> DataFrame:
    """Return each year's top ``k`` location types for one category, with their previous year's rank."""
    counts = count_by(
        filter_dated(enriched).filter(F.col("primary_type") == category),
        "year",
        "location_description",
    )
    previous_year_window = (
        Window.partitionBy("location_description").orderBy("year").rangeBetween(-1, -1)
    )
    ranked = rank_by(counts, per=["year"]).withColumn(
        "previous_rank", F.max("rank").over(previous_year_window)
    )
    return ranked.filter(F.col("rank") <= k)


def top_locations_per_category(
    enriched: DataFrame,
    as_of_year: int | None = None,
    years_back: int = standard.TOP_LOCATIONS_YEARS_BACK,
    k: int = standard.TOP_LOCATIONS,
) -> DataFrame:
    """Return each category's top ``k`` location types over the trailing years, with their share of the category."""
    recent = enriched.filter(
        calendar.in_trailing_years(F.col("year"), years_back, as_of_year)
    )
    counts = count_by(recent, "primary_type", "location_description")
    return with_share(
        top_k_with_ties(counts, k, per=["primary_type"]), ["primary_type"], of=counts
    )


def locations_by_time_band(enriched: DataFrame) -> DataFrame:
    """Rank location types by ascending incident count within each time band, including zero counts."""
    hour = F.col("hour")
    band_aggs = [
        F.count_if(calendar.in_hour_window(hour, *hours)).alias(band)
        for band, hours in TIME_BANDS.items()
    ]
    counts = filter_dated(enriched).groupBy("location_description").agg(*band_aggs)
    total = functools.reduce(operator.add, map(F.col, TIME_BANDS))
    unpivoted = counts.withColumn("total", total).unpivot(
        ["location_description", "total"], [*TIME_BANDS], "band", COUNT_COLUMN
    )
    shares = unpivoted.select(
        "location_description",
        "band",
        COUNT_COLUMN,
        (F.col(COUNT_COLUMN) / F.col("total")).alias("share"),
    )
    return rank_by(shares, per=["band"], descending=False)


def arrest_rates(
    enriched: DataFrame,
    first_year: int = standard.ARREST_FIRST_YEAR,
    last_year: int = standard.ARREST_LAST_YEAR,
) -> DataFrame:
    """Rank categories by arrest rate among incidents with a non-null arrest flag."""
    counts = (
        enriched.filter(F.col("year").between(first_year, last_year))
        .groupBy("primary_type", "arrest")
        .count()
        .groupBy("primary_type")
        .agg(
            F.sum("count").alias(COUNT_COLUMN),
            sum_where(F.col("arrest").isNotNull(), "count").alias("known_count"),
            sum_where(F.col("arrest"), "count").alias("arrest_count"),
        )
    )
    return rank_by(
        counts.withColumn("arrest_rate", F.try_divide("arrest_count", "known_count")),
        "arrest_rate",
    )


def arrest_patterns(enriched: DataFrame, support_denominator: int = 200) -> DataFrame:
    """Find frequent combinations of category, location type, district and night flag, with their arrest rate lift.

    A pattern fixes one or more dimensions to non-null values and needs a minimum support of
    ``1 / support_denominator`` among rows with a non-null arrest flag. Rows are pre-aggregated by all
    four dimensions, so the cube runs only on those counts.
    """
    dimensions = ["primary_type", "location_description", "district_id", "night"]
    known_outcomes = enriched.filter(F.col("arrest").isNotNull()).withColumn(
        "night", calendar.in_hour_window(F.col("hour"))
    )
    base_counts = known_outcomes.groupBy(*dimensions).agg(
        F.count("*").alias("rows"), F.count_if("arrest").alias("arrests")
    )
    sum_aggs = [
        F.sum("rows").alias("row_count"),
        F.sum("arrests").alias("arrest_count"),
    ]
    grand_totals = base_counts.agg(F.struct(*sum_aggs)).scalar()

    is_pattern = functools.reduce(
        operator.and_,
        (
            (F.grouping(dimension) == 1) | F.col(dimension).isNotNull()
            for dimension in dimensions
        ),
        F.grouping_id() != 2 ** len(dimensions) - 1,
    )
    patterns = (
        base_counts.cube(*dimensions)
        .agg(*sum_aggs, is_pattern.alias("is_pattern"))
        .withColumn("overall", grand_totals)
    )
    lift = F.try_divide(
        F.col("arrest_count") / F.col("row_count"),
        F.col("overall.arrest_count") / F.col("overall.row_count"),
    )
    has_min_support = F.col("row_count") * support_denominator >= F.col(
        "overall.row_count"
    )
    return patterns.filter(F.col("is_pattern") & has_min_support).select(
        *dimensions, "row_count", "arrest_count", lift.alias("lift")
    )


def weekday_hour_profile(enriched: DataFrame) -> DataFrame:
    """Count each district's incidents and arrests for all 168 hours of the week, for shift planning."""
    hour_of_week = (calendar.extract_weekday("occurred_at") - 1) * 24 + F.col("hour")
    counts = (
        filter_dated(enriched)
        .groupBy("district_id", hour_of_week.alias("slot"))
        .agg(
            F.struct(
                F.count("*").alias("incidents"), F.count_if("arrest").alias("arrests")
            ).alias("counts")
        )
    )
    district_profiles = counts.groupBy("district_id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "counts"))).alias("slots"),
        F.sum("counts.incidents").alias("total"),
    )
    slot = F.col("slot")
    incident_count = F.coalesce(F.col("slots")[slot]["incidents"], F.lit(0))
    return district_profiles.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    ).select(
        "district_id",
        (F.floor(slot / 24) + 1).cast("int").alias("weekday"),
        (slot % 24).alias("hour"),
        incident_count.alias(COUNT_COLUMN),
        F.coalesce(F.col("slots")[slot]["arrests"], F.lit(0)).alias("arrest_count"),
        (incident_count / F.col("total")).alias("share"),
    )


def incident_cube(enriched: DataFrame) -> DataFrame:
    """Count incidents and arrests by year, category and location type, with all subtotals.

    The ``all_*`` flags distinguish subtotals from null values. Rows are pre-aggregated before the cube.
    """
    subtotal_flags = {
        "year": "all_years",
        "primary_type": "all_categories",
        "location_description": "all_locations",
    }
    base_counts = enriched.groupBy(*subtotal_flags).agg(
        F.count("*").alias("rows"), F.count_if("arrest").alias("arrests")
    )
    cube = base_counts.cube(*subtotal_flags).agg(
        *(
            (F.grouping(column) == 1).alias(flag)
            for column, flag in subtotal_flags.items()
        ),
        F.sum("rows").alias(COUNT_COLUMN),
        F.sum("arrests").alias("arrest_count"),
    )
    return cube.select(
        *subtotal_flags.values(), *subtotal_flags, COUNT_COLUMN, "arrest_count"
    )
