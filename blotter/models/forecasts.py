"""Forecasts of next year's incident counts. All series are fitted in parallel using column expressions."""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.columns import with_columns_once
from blotter.operators.counting import COUNT_COLUMN, count_by, sum_where
from blotter.operators.joins import join_null_safe
from blotter.reports.enrich import filter_dated
from blotter.storage import materialize

# A year whose total row count is below this fraction of the latest year's is treated as partially recorded. It is
# still used in the fit, with proportionally lower exposure.
FULL_YEAR_SHARE = 0.5

# Typical year-over-year relative drift of the underlying rate.
CATEGORY_DRIFT = 0.04
BLOCK_DRIFT = 0.12

# Shrinkage constants: the incidents per year (trend) and in total (seasonality) at which a series' own estimate
# gets half the weight. The trend shrinks toward zero, and seasonality toward the citywide profile.
TREND_HALF_WEIGHT = 200
SEASON_HALF_WEIGHT = 2_000

_MONTHS = range(1, 13)


def forecast_blocks(enriched: DataFrame, year: int) -> DataFrame:
    """Forecast each block's count for ``year`` from prior years only, alongside its actual and previous-year counts."""
    incidents_df = filter_dated(enriched).filter(
        F.col("block").isNotNull() & (F.col("year") <= year)
    )
    counts_df = materialize(count_by(incidents_df, "block", "year"), "block-years")
    return _forecast_totals(counts_df, "block", year, BLOCK_DRIFT)


def forecast_category_months(enriched: DataFrame, year: int) -> DataFrame:
    """Forecast each month of ``year`` as annual total times seasonal share, for categories seen the previous year."""
    incidents_df = filter_dated(enriched).filter(F.col("year") <= year)
    counts_df = materialize(
        count_by(incidents_df, "primary_type", "year", "month"), "category-months"
    )
    totals_df = _forecast_totals(
        counts_df, "primary_type", year, CATEGORY_DRIFT
    ).filter(F.col("last_year_count") > 0)

    def sum_by_month(year_filter: Column) -> Column:
        return F.array(
            *(
                sum_where(year_filter & (F.col("month") == month), COUNT_COLUMN)
                for month in _MONTHS
            )
        )

    historical_counts = sum_by_month(F.col("year") < year)
    monthly_df = counts_df.groupBy("primary_type").agg(
        historical_counts.alias("own"),
        sum_by_month(F.col("year") == year).alias("actual"),
        sum_by_month(F.col("year") == year - 1).alias("last_year"),
    )
    monthly_df = monthly_df.withColumn(
        "city", counts_df.agg(historical_counts).scalar()
    ).withColumn("month", F.explode(F.lit([*_MONTHS])))

    def get_month_count(name: str) -> Column:
        return F.element_at(name, F.col("month"))

    def sum_all_months(name: str) -> Column:
        return F.aggregate(name, F.lit(0.0), lambda acc, count: acc + count)

    city_prior = SEASON_HALF_WEIGHT * get_month_count("city") / sum_all_months("city")
    seasonal_share = (get_month_count("own") + city_prior) / (
        sum_all_months("own") + SEASON_HALF_WEIGHT
    )
    return join_null_safe(monthly_df, totals_df, ["primary_type"]).select(
        "primary_type",
        "month",
        (F.col("forecast_count") * seasonal_share).alias("forecast_count"),
        get_month_count("actual").alias("actual_count"),
        get_month_count("last_year").alias("last_year_count"),
    )


def _forecast_totals(
    counts_df: DataFrame, series_key: str, year: int, drift: float
) -> DataFrame:
    """Forecast ``year`` for every series with historical counts, using exponential smoothing with a trend.

    The smoothing factor comes from a steady-state Kalman filter with Poisson noise: low-volume series average over
    many years, while high-volume series favor the latest. The trend is the median annual growth, so a one-off
    change in recording practice is not extrapolated. Both estimates use all prior years.
    """
    totals = dict(
        counts_df.filter(F.col("year") < year)
        .groupBy("year")
        .agg(F.sum(COUNT_COLUMN))
        .collect()
    ) or {year - 1: 1}
    years = sorted(totals)
    exposures = [
        min(1.0, totals[obs_year] / (FULL_YEAR_SHARE * totals[years[-1]]))
        for obs_year in years
    ]
    total_step_weight = sum(map(min, itertools.pairwise(exposures)))
    # Apply the trend over observed time only; otherwise one mistyped year could extrapolate it back by centuries.
    trend_ages = [
        year - years[-1] + sum(exposures[index + 1 :], 0.0)
        for index in range(len(years))
    ]

    def get_year_count(obs_year: Column | int) -> Column:
        return F.coalesce(F.col("by_year")[obs_year], F.lit(0))

    def build_observation(obs_year: Column, index: Column) -> Column:
        shared_fields = F.get(F.lit(exposures), index).alias("exposure"), F.get(
            F.lit(trend_ages), index
        ).alias("trend_age")
        return F.struct(
            (year - obs_year).alias("age"),
            get_year_count(obs_year).alias("rows"),
            *shared_fields,
        )

    def sum_history(term: Callable[[Column], Column]) -> Column:
        return F.aggregate("history", F.lit(0.0), lambda acc, obs: acc + term(obs))

    def compute_growth(earlier: Column, later: Column) -> Column:
        log_growth = F.log(
            (later.rows / later.exposure + 0.5)
            / (earlier.rows / earlier.exposure + 0.5)
        )
        weight = F.least(earlier.exposure, later.exposure)
        return F.struct(
            (log_growth / (earlier.age - later.age)).alias("value"),
            weight.alias("weight"),
        )

    grouped_counts = (
        counts_df.groupBy(series_key, "year")
        .agg(F.sum(COUNT_COLUMN).alias(COUNT_COLUMN))
        .groupBy(series_key)
    )
    counts_by_year = F.map_from_entries(
        F.collect_list(F.struct("year", COUNT_COLUMN))
    ).alias("by_year")
    histories_df = with_columns_once(
        grouped_counts.agg(counts_by_year, F.min("year").alias("first_year")).filter(
            F.col("first_year") < year
        ),
        history=F.transform(F.lit(years), build_observation),
        steps=F.sort_array(
            F.zip_with(
                *(F.slice("history", start, len(years) - 1) for start in (1, 2)),
                compute_growth,
            )
        ),
        size=sum_history(lambda obs: obs.rows) / sum(exposures),
    )

    annual_rate = F.col("size")
    signal_to_noise = annual_rate * drift**2
    trend = _weighted_median(F.col("steps"), total_step_weight) * min(
        1.0, total_step_weight
    )
    fitted_df = with_columns_once(
        histories_df,
        decay=2
        / (2 + signal_to_noise + F.sqrt(signal_to_noise * (signal_to_noise + 4))),
        growth=F.exp(trend * annual_rate / (annual_rate + TREND_HALF_WEIGHT)),
    )

    def log_weight(obs: Column) -> Column:
        return (obs.age - (year - years[-1])) * F.log("decay")

    weighted_count = sum_history(lambda obs: obs.rows * F.exp(log_weight(obs)))
    weighted_exposure = sum_history(
        lambda obs: obs.exposure
        * F.exp(log_weight(obs) - obs.trend_age * F.log("growth"))
    )
    return fitted_df.select(
        series_key,
        (weighted_count / weighted_exposure).alias("forecast_count"),
        get_year_count(year).alias("actual_count"),
        get_year_count(year - 1).alias("last_year_count"),
    )


def _weighted_median(sorted_pairs: Column, total_weight: float) -> Column:
    """Average sorted ``(value, weight)`` pairs over the central unit of cumulative weight, or return 0 if empty.

    With unit weights this equals the ordinary median, and a low-weight value has only a small effect.
    """
    width = min(1.0, total_weight) or 1.0
    low = F.lit((total_weight - width) / 2)
    high = F.lit((total_weight + width) / 2)

    def accumulate(acc: Column, item: Column) -> Column:
        overlap = F.greatest(
            F.least(acc[0] + item.weight, high) - F.greatest(acc[0], low), F.lit(0.0)
        )
        return F.array(acc[0] + item.weight, acc[1] + overlap * item.value)

    return F.aggregate(sorted_pairs, F.lit([0.0, 0.0]), accumulate)[1] / width
