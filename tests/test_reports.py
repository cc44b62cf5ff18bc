"""Tests for enrichment and the five standard reports, using manually verified edge cases."""

from datetime import UTC, datetime, timedelta

import pytest

from blotter.functions.calendar import parse_timestamp
from blotter.reports import standard
from blotter.reports.enrich import enrich
from blotter.reports.tally import finalize_report, aggregate_report_counts
from blotter.session import create_local_dataframe
from blotter.sources.csv_records import INCIDENT_HEADERS
from blotter.sources.files import read_csv
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, collect_rows

# Synthetic data: each record is at or near a boundary condition of a report.
EDGE_CASE_CSV = """ID,Date,Primary Type,Location Description,Arrest
1,01/01/2013 12:00:00 AM,THEFT,STREET,true
2,12/31/2012 11:59:59 PM,THEFT,STREET,true
3,12/31/2016 12:00:00 PM,BATTERY,ALLEY,true
4,01/01/2017 10:00:00 PM,BATTERY,ALLEY,true
5,03/01/2015 04:59:59 AM,THEFT,"SCHOOL, PUBLIC",false
6,02/29/2016 05:00:00 AM,THEFT,PARK,true
7,06/15/2014 09:59:59 PM,THEFT,GARAGE,false
8,01/01/2012 01:00:00 AM,ASSAULT,,false
9,01/01/2018 03:00:00 PM,THEFT,PARK,false
10,01/02/2018 03:00:00 PM,THEFT,PARK,true
11,not a date,THEFT,DOCK,true
12,,THEFT,PIER,true
13,03/08/2015 02:30:00 AM,theft,STREET,true
14,12/31/2013 01:00:00 PM,THEFT,PARK,
"""

EXPECTED_YEARLY_COUNTS = {
    None: 2,
    2014: 1,
    2015: 1,
    2016: 2,
    2017: 1,
    2018: 2,
    2019: 2,
    2020: 2,
    2021: 1,
}
EXPECTED_REPORTS = {
    "monthly_incident_counts": [(1, 2), (2, 2), (3, 1), (6, 1), (12, 4)],
    "top_locations_for_category": [
        ("PARK", 2, 1),
        ("GARAGE", 1, 2),
        ("SCHOOL, PUBLIC", 1, 2),
    ],
    "yearly_incident_counts": list(EXPECTED_YEARLY_COUNTS.items()),
    "quiet_night_locations": [("ALLEY",), ("SCHOOL, PUBLIC",), (None,)],
    "top_arrest_categories": [("THEFT", 2), ("BATTERY", 1), ("theft", 1)],
}


@pytest.fixture(scope="module")
def edge_cases(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "cases.csv"
    path.write_text(EDGE_CASE_CSV)
    return read_csv(spark, str(path)).withColumnsRenamed(INCIDENT_HEADERS)


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_is_correct_standalone_and_from_shared_aggregate(edge_cases, name):
    reports = standard.standard_reports(2020)
    (report,) = (report for report in reports if report.name == name)
    assert_same_rows(enrich(edge_cases).transform(report), EXPECTED_REPORTS[name])
    assert_same_rows(
        finalize_report(aggregate_report_counts(enrich(edge_cases), reports), report),
        EXPECTED_REPORTS[name],
    )


def test_date_shift_adds_days_and_preserves_time_of_day(edge_cases):
    timestamps = dict(
        collect_rows(enrich(edge_cases).select("incident_id", "occurred_at"))
    )
    assert timestamps[1] == datetime(2016, 1, 1)
    assert timestamps[3] == datetime(2019, 12, 31, 12)
    assert timestamps[5] == datetime(2018, 2, 28, 4, 59, 59)
    assert timestamps[13] == datetime(2018, 3, 7, 2, 30)
    assert timestamps[11] is timestamps[12] is None


def test_date_only_mode_counts_every_dated_row_as_night(edge_cases):
    report_df = enrich(edge_cases, date_only=True).transform(
        standard.quiet_night_locations()
    )
    assert_same_rows(report_df, [("GARAGE",), ("SCHOOL, PUBLIC",), (None,)])


def test_report_parameters(edge_cases):
    unshifted_df = enrich(edge_cases, shift_days=0)
    assert collect_rows(
        standard.monthly_incident_counts(2012, years_back=0)(unshifted_df)
    ) == [(1, 1), (12, 1)]
    assert collect_rows(
        standard.top_locations_for_category(2017, category="BATTERY")(unshifted_df)
    ) == [("ALLEY", 2, 1)]
    assert collect_rows(
        standard.quiet_night_locations(13, 15, occurrences=3)(unshifted_df)
    ) == [("PARK",)]
    assert collect_rows(
        standard.top_arrest_categories(2016, 2017, k=1)(unshifted_df)
    ) == [("BATTERY", 2)]


def test_as_of_year_defaults_to_current_year(spark):
    year = datetime.now(UTC).year
    rows = [
        made_up.make_incident(1, datetime(year - years_back, month, 1))
        for month, years_back in enumerate([-1, 0, 5, 6], 1)
    ]
    enriched_df = enrich(made_up.create_df(spark, "incidents", rows), shift_days=0)
    assert collect_rows(standard.monthly_incident_counts()(enriched_df)) == [
        (2, 1),
        (3, 1),
    ]


def test_parse_timestamp_requires_exact_format(spark):
    timestamps = [
        datetime(1899, 12, 1) + timedelta(days=step * 17, seconds=step * 3_671)
        for step in range(4_500)
    ]
    date_strings = [
        *made_up.UNPARSEABLE_DATES,
        *(made_up.make_incident(1, timestamp)["date_text"] for timestamp in timestamps),
    ]
    date_strings += [
        f"{month:02d}/{day:02d}/{year} 12:00:00 pm"
        for year in (1900, 2000, 2015)
        for month in range(14)
        for day in range(33)
    ]
    # Synthetic data: mutate a valid timestamp string one character at a time.
    valid_date = "10/21/2015 10:29:00 PM"
    date_strings += [
        valid_date[:i] + char + valid_date[i + 1 :]
        for i in range(len(valid_date))
        for char in "01369 +-./:aAmpPx\té"
    ]
    parsed_df = create_local_dataframe(
        spark, [(text,) for text in date_strings], "text string"
    ).select("text", parse_timestamp("text"))
    assert_same_rows(
        parsed_df, [(text, brute_force.strict_time(text)) for text in date_strings]
    )
