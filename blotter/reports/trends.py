"""Time series and trend reports over enriched incidents.

Rows are always pre-aggregated by day, month or year, so every window partition is bounded by the date range.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from blotter.functions.calendar import extract_date
from blotter.operators.counting import COUNT_COLUMN, count_by, with_share
from blotter.operators.ranking import rank_by
from blotter.reports.enrich import filter_dated
from blotter.reports.standard import MONTHLY_YEARS_BACK

# Period lengths in days for the commanders' comparison report; year to date starts on 1 January.
COMPARISON_PERIODS = {"week": 7, "four_weeks": 28, "year_to_date": None}


def backfill_monthly_counts(
    enriched_df: DataFrame, years_back: int = MONTHLY_YEARS_BACK
) -> DataFrame:
    """Compute the monthly report as of every year that has an incident, in a single pass."""
    monthly_df = count_by(filter_dated(enriched_df), "year", "month")
    years = monthly_df.agg(
        F.collect_set(F.when(F.col(COUNT_COLUMN) > 0, F.col("year")))
    ).scalar()
    as_of_years = F.array_intersect(
        F.sequence("year", F.col("year") + years_back), "years"
    )
    return (
        monthly_df.withColumn("years", years)
        .withColumn("as_of_year", F.explode(as_of_years))
        .groupBy("as_of_year", "month")
        .agg(F.sum(COUNT_COLUMN).alias(COUNT_COLUMN))
    )


def compute_category_year_trends(enriched_df: DataFrame) -> DataFrame:
    """Compute each category's yearly count, share, rank and year-over-year growth."""
    counts_df = count_by(filter_dated(enriched_df), "year", "primary_type")
    prior_year_window = (
        Window.partitionBy("primary_type").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        with_share(rank_by(counts_df, per=["year"]), ["year"], of=counts_df)
        .select(
            "year",
            "primary_type",
            COUNT_COLUMN,
            "share",
            "rank",
            _sum_counts_over(prior_year_window).alias("previous_count"),
        )
        .withColumn(
            "growth",
            F.try_divide(
                F.col(COUNT_COLUMN) - F.col("previous_count"), "previous_count"
            ),
        )
    )


def build_monthly_series(enriched_df: DataFrame) -> DataFrame:
    """Build a gap-filled monthly series per category, with trailing 12-month, year-to-date and prior-year counts."""
    month = F.col("month_number")
    category_window = Window.partitionBy("primary_type").orderBy(month)
    counts_df = count_by(
        filter_dated(enriched_df), "primary_type", month_number().alias("month_number")
    )

    # Fill gaps: each month with incidents also emits the empty months up to the next one.
    spans_df = counts_df.withColumn(
        "last_month", F.coalesce(F.lead(month).over(category_window) - 1, month)
    )
    filled_df = spans_df.select(
        "primary_type",
        COUNT_COLUMN,
        F.posexplode(F.sequence(month, "last_month")).alias("offset", "month_number"),
    ).withColumn(
        COUNT_COLUMN, F.when(F.col("offset") == 0, F.col(COUNT_COLUMN)).otherwise(0)
    )
    return filled_df.select(
        "primary_type",
        month_start(month).alias("month_start"),
        COUNT_COLUMN,
        _sum_counts_over(category_window.rangeBetween(-11, 0)).alias(
            "trailing_12_months"
        ),
        _sum_counts_over(
            Window.partitionBy("primary_type", F.floor(month / 12)).orderBy(month)
        ).alias("year_to_date"),
        _sum_counts_over(category_window.rangeBetween(-12, -12)).alias("year_earlier"),
    )


def detect_daily_spikes(
    enriched_df: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_count: int = 3,
) -> DataFrame:
    """Find days when a district's count is more than ``z_threshold`` standard deviations above its rolling mean."""
    counts_df = count_by(
        filter_dated(enriched_df),
        "district_id",
        extract_date("occurred_at").alias("day"),
    )
    district_window = Window.partitionBy("district_id").orderBy(F.unix_date("day"))
    baseline_window = district_window.rangeBetween(-baseline_days, -1)

    # Both sides of the inequality are multiplied by the baseline length and squared to keep the arithmetic exact.
    count = F.col(COUNT_COLUMN).cast("decimal(15,0)")
    total = _sum_counts_over(baseline_window).cast("decimal(15,0)")
    sum_of_squares = F.coalesce(F.sum(count * count).over(baseline_window), F.lit(0))
    daily_stats_df = counts_df.withColumns(
        {
            "history_days": F.datediff("day", F.first("day").over(district_window)),
            "baseline_mean": _sum_counts_over(baseline_window) / baseline_days,
            "excess": count * baseline_days - total,
            "spread": sum_of_squares * baseline_days - total * total,
        }
    )
    excess = F.col("excess")
    scaled_variance = F.col("spread")
    is_spike = (excess > 0) & (excess * excess > scaled_variance * z_threshold**2)
    return daily_stats_df.filter(
        (F.col("history_days") >= baseline_days)
        & (F.col(COUNT_COLUMN) >= min_count)
        & is_spike
    ).select(
        "district_id",
        "day",
        COUNT_COLUMN,
        "baseline_mean",
        (F.sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
    )


def compare_periods(enriched_df: DataFrame, end_date: date) -> DataFrame:
    """Compare district and category counts year over year for the week, four weeks and year up to ``end_date``.

    Weekly periods are offset by 52 weeks so that weekdays align. Percentage changes are volatile for small
    counts, so ``z_score`` measures the change against Poisson noise; a magnitude above 3 is worth investigating.
    """
    end = F.lit(end_date)
    day = extract_date("occurred_at")

    def in_period(days: int | None, period_end: Column) -> Column:
        return day.between(
            F.date_sub(period_end, days - 1) if days else F.trunc(period_end, "year"),
            period_end,
        )

    def build_period_counts(period: str, days: int | None) -> Column:
        prior_end = F.date_sub(end, 52 * 7) if days else F.add_months(end, -12)
        return F.struct(
            F.lit(period).alias("period"),
            F.count_if(in_period(days, end)).alias(COUNT_COLUMN),
            F.count_if(in_period(days, prior_end)).alias("year_earlier"),
        )

    recent_df = enriched_df.filter(
        F.col("year").between(end_date.year - 2, end_date.year)
    )
    periods = F.array(
        *(
            build_period_counts(period, days)
            for period, days in COMPARISON_PERIODS.items()
        )
    )
    counts_df = recent_df.groupBy("district_id", "primary_type").agg(
        periods.alias("periods")
    )
    current = F.col(COUNT_COLUMN)
    prior = F.col("year_earlier")
    return (
        counts_df.select("district_id", "primary_type", F.inline("periods"))
        .filter(current + prior > 0)
        .withColumns(
            {
                "change": F.try_divide(current - prior, prior),
                "z_score": (current - prior) / F.sqrt(current + prior),
            }
        )
    )


def month_number() -> Column:
    """Return an enriched row's month as an offset from January of year 0, for month arithmetic."""
    return F.col("year") * 12 + F.col("month") - 1


def month_start(month_index: Column) -> Column:
    """Convert a ``month_number`` value to the first day of that month."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"),
        (month_index % 12 + 1).cast("int"),
        F.lit(1),
    )


def _sum_counts_over(window: WindowSpec) -> Column:
    return F.coalesce(F.sum(COUNT_COLUMN).over(window), F.lit(0))
