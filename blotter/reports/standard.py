"""The five standard reports.

Each report filters the enriched rows and counts them by label, then ranks, filters or sorts the counts.
Separating aggregation from post-processing allows counting for all reports in a single pass, and lets
streams and corrections update the counts incrementally instead of recomputing them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import calendar
from blotter.operators.counting import COUNT_COLUMN, count_by, having_count
from blotter.operators.ranking import top_k_limit, top_k_with_ties

# Default filters and top-k limits for the standard reports.
MONTHLY_YEARS_BACK = 5
TOP_LOCATIONS_YEARS_BACK = 3
TOP_LOCATIONS_CATEGORY = "THEFT"
TOP_LOCATIONS = 10
ARREST_FIRST_YEAR = 2016
ARREST_LAST_YEAR = 2019
TOP_ARREST_CATEGORIES = 15


@dataclass(frozen=True, eq=False)
class Report:
    """A report that counts rows matching ``condition``, grouped by ``label``. Use with ``DataFrame.transform``.

    ``finish`` post-processes the counts into the report output. It also receives any extra grouping
    columns, and produces a separate report per group. ``scope`` holds the parameters of ``condition``
    and is used to identify stored counts.
    """

    name: str
    label: str
    condition: Column
    finish: Callable[[DataFrame, Sequence[str]], DataFrame]
    scope: Mapping[str, int | str] = field(default_factory=dict)

    def __call__(self, enriched: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        return self.finish(
            count_by(enriched.filter(self.condition), *per, self.label), per
        )


def monthly_incident_counts(
    as_of_year: int | None = None, years_back: int = MONTHLY_YEARS_BACK
) -> Report:
    """Build a report of incident counts by month of year across the as-of and trailing years, sorted by month."""
    as_of_year = calendar.resolve_year(as_of_year)
    return Report(
        name="monthly_incident_counts",
        label="month",
        condition=calendar.in_trailing_years(F.col("year"), years_back, as_of_year),
        finish=lambda counts, per: _sort_chronologically(counts, "month", per),
        scope={"as_of_year": as_of_year, "years_back": years_back},
    )


def top_locations_for_category(
    as_of_year: int | None = None,
    years_back: int = TOP_LOCATIONS_YEARS_BACK,
    category: str = TOP_LOCATIONS_CATEGORY,
    k: int = TOP_LOCATIONS,
) -> Report:
    """Build a report ranking the top ``k`` location types for one category over the trailing years, including ties."""
    as_of_year = calendar.resolve_year(as_of_year)
    is_recent = calendar.in_trailing_years(F.col("year"), years_back, as_of_year)
    return Report(
        name="top_locations_for_category",
        label="location_description",
        condition=(F.col("primary_type") == category) & is_recent,
        finish=lambda counts, per: top_k_with_ties(counts, k, per),
        scope={
            "as_of_year": as_of_year,
            "years_back": years_back,
            "category": category,
        },
    )


def yearly_incident_counts() -> Report:
    """Build a report of yearly incident counts, sorted by year. Undated incidents sort first, under a null year."""
    return Report(
        name="yearly_incident_counts",
        label="year",
        condition=F.lit(True),
        finish=lambda counts, per: _sort_chronologically(counts, "year", per),
    )


def quiet_night_locations(
    first_hour: int = calendar.NIGHT_FIRST_HOUR,
    last_hour: int = calendar.NIGHT_LAST_HOUR,
    occurrences: int = 1,
) -> Report:
    """Build a report of location types with exactly ``occurrences`` nighttime incidents."""
    return Report(
        name="quiet_night_locations",
        label="location_description",
        condition=calendar.in_hour_window(F.col("hour"), first_hour, last_hour),
        finish=lambda counts, per: having_count(counts, occurrences).drop(COUNT_COLUMN),
        scope={"first_hour": first_hour, "last_hour": last_hour},
    )


def top_arrest_categories(
    first_year: int = ARREST_FIRST_YEAR,
    last_year: int = ARREST_LAST_YEAR,
    k: int = TOP_ARREST_CATEGORIES,
) -> Report:
    """Build a report of the top ``k`` categories by arrest count in a year range, sorted descending."""
    return Report(
        name="top_arrest_categories",
        label="primary_type",
        condition=F.col("arrest") & F.col("year").between(first_year, last_year),
        finish=lambda counts, per: top_k_limit(counts, k, "primary_type", per),
        scope={"first_year": first_year, "last_year": last_year},
    )


def standard_reports(as_of_year: int | None = None) -> tuple[Report, ...]:
    """Return the five reports in run order, resolving the as-of year once in case the year rolls over."""
    year = calendar.resolve_year(as_of_year)
    return (
        monthly_incident_counts(year),
        top_locations_for_category(year),
        yearly_incident_counts(),
        quiet_night_locations(),
        top_arrest_categories(),
    )


def _sort_chronologically(
    counts: DataFrame, period_column: str, per: Sequence[str]
) -> DataFrame:
    """Sort counts by ``per`` and then ``period_column``.

    An ungrouped report has only one row per calendar period, so it is sorted in a single partition to
    avoid the sampling pass of a global sort.
    """
    return (
        counts.orderBy(*per, period_column)
        if per
        else counts.repartition(1).sortWithinPartitions(period_column)
    )
