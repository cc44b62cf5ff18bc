"""The five reports with legacy table names, columns and results, for compatibility with existing dashboards.

Legacy results are based on date-truncated timestamps: use these reports with ``enrich(..., date_only=True)``.
"""

from __future__ import annotations

import dataclasses

from blotter.reports.standard import Report, standard_reports

# Map standard report and column names to their legacy equivalents.
LEGACY_TABLE_NAMES = {
    "monthly_incident_counts": "total_crimes_during_the_past_5_years_per_month",
    "top_locations_for_category": "top_10_theft_crimes_location_past_3y",
    "yearly_incident_counts": "total_crimes_per_year",
    "quiet_night_locations": "safest_locations_4pm_to_10pm",
    "top_arrest_categories": "types_of_crimes_most_arrested_from_2016_to_2019",
}
LEGACY_COLUMN_NAMES = {
    "year": "Year",
    "month": "Month",
    "primary_type": "Primary Type",
    "location_description": "Location Description",
    "incident_count": "count",
}


def classic_reports(as_of_year: int | None = None) -> tuple[Report, ...]:
    """Return the standard reports with their legacy table and column names."""
    return tuple(map(_with_classic_names, standard_reports(as_of_year)))


def _with_classic_names(report: Report) -> Report:
    return dataclasses.replace(
        report,
        name=LEGACY_TABLE_NAMES[report.name],
        finish=lambda counts, per: report.finish(counts, per).withColumnsRenamed(
            LEGACY_COLUMN_NAMES
        ),
    )
