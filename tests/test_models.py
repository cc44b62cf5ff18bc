"""Tests that the models beat simple baselines on held-out years, recover synthetic patterns and avoid data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from operator import itemgetter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.inputs import changes, incidents, read_unshifted_incidents
from blotter.models import (
    arrests,
    change_points,
    convergence,
    forecasts,
    locations,
    nowcast,
    queries,
    risk_map,
)
from blotter.reports.enrich import enrich
from blotter.session import create_local_dataframe
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import BASE_TIMESTAMP, make_incident

# Last day of the sample change log. Later arrivals are missing from the counts used to evaluate a nowcast.
LOG_END_DATE = date(2019, 6, 30)


def create_enriched_df(spark, rows):
    return enrich(made_up.create_df(spark, "incidents", rows), shift_days=0)


def dated_rows(data_dir):
    return [
        row for row in brute_force.read_timestamped_incidents(data_dir) if row["time"]
    ]


def compute_relative_mae(forecast_rows):
    """Return the forecast's mean absolute error relative to a naive baseline that repeats the previous year."""
    errors = np.abs(np.diff([row[-3:] for row in forecast_rows])).sum(axis=0)
    return errors[0] / errors[1]


def test_arrest_model_scores_every_recent_row(spark, awkward_dir):
    scored_rows = collect_rows(queries.arrest_prediction(spark, awkward_dir))
    recent_rows = [row for row in dated_rows(awkward_dir) if row["time"].year >= 2017]
    expected = [
        (row["incident_id"], row["time"], brute_force.flag(row["arrest_text"]))
        for row in recent_rows
    ]
    assert Counter(row[:3] for row in scored_rows) == Counter(expected)
    assert all(0 <= row[3] <= 1 for row in scored_rows)


def test_arrest_model_beats_category_rate_baseline(spark, sample_dir):
    labeled_rows = [
        row | {"arrest": brute_force.flag(row["arrest_text"])}
        for row in dated_rows(sample_dir)
    ]
    labeled_rows = [row for row in labeled_rows if row["arrest"] is not None]
    training_labels = defaultdict(list)
    for row in labeled_rows:
        if row["time"].year < 2017:
            training_labels[row["primary_type"]].append(row["arrest"])
    category_rates = {
        category: fmean(labels) for category, labels in training_labels.items()
    }
    overall_rate = fmean(
        label for labels in training_labels.values() for label in labels
    )
    holdout_rows = [row for row in labeled_rows if row["time"].year >= 2017]
    baseline_brier = fmean(
        (category_rates.get(row["primary_type"], overall_rate) - row["arrest"]) ** 2
        for row in holdout_rows
    )

    scored_rows = collect_rows(queries.arrest_prediction(spark, sample_dir))
    assert (
        fmean(
            (probability - label) ** 2
            for *_, label, probability in scored_rows
            if label is not None
        )
        < baseline_brier
    )


@pytest.mark.parametrize(
    ("training_flag", "expected"), [(None, 0.5), ("true", 1.0), ("false", 0.0)]
)
def test_arrest_model_ignores_labels_of_scored_rows(spark, training_flag, expected):
    rows = [make_incident(1, datetime(2016, 12, 31), arrest_text=training_flag)] * 200
    rows += [
        make_incident(2, datetime(2017, 1, 1), arrest_text=flag, primary_type=flag)
        for flag in ("true", "false")
    ] * 50
    probabilities = {
        row[3]
        for row in collect_rows(
            arrests.predict_arrests(create_enriched_df(spark, rows), 2017)
        )
    }
    assert [*probabilities] == [pytest.approx(expected, abs=0.01)]


def test_block_forecast_covers_every_known_block(spark, data_dir):
    counts = Counter((row["block"], row["time"].year) for row in dated_rows(data_dir))
    known_blocks = {
        block for block, year in counts if block is not None and year < 2018
    }
    result_df = queries.block_risk_forecast(spark, data_dir)
    expected = [
        (block, counts[block, 2018], counts[block, 2017]) for block in known_blocks
    ]
    assert_same_rows(result_df.drop("forecast_count"), expected)
    assert all(
        0 <= forecast < math.inf
        for (forecast,) in collect_rows(result_df.select("forecast_count"))
    )


def test_monthly_forecast_covers_every_current_category(spark, data_dir):
    counts = Counter(
        (row["primary_type"], row["time"].year, row["time"].month)
        for row in dated_rows(data_dir)
    )
    expected = [
        (category, month, counts[category, 2018, month], counts[category, 2017, month])
        for category in {category for category, year, _ in counts if year == 2017}
        for month in range(1, 13)
    ]
    result_df = queries.monthly_count_forecast(spark, data_dir)
    assert_same_rows(result_df.drop("forecast_count"), expected)
    assert all(
        0 <= forecast < math.inf
        for (forecast,) in collect_rows(result_df.select("forecast_count"))
    )


def test_forecasts_beat_previous_year_baseline(spark, sample_dir):
    block_forecasts = collect_rows(queries.block_risk_forecast(spark, sample_dir))
    assert compute_relative_mae(block_forecasts) <= 0.95
    assert sum(row[1] for row in block_forecasts) == pytest.approx(
        sum(row[2] for row in block_forecasts), rel=0.25
    )
    assert (
        compute_relative_mae(
            collect_rows(queries.monthly_count_forecast(spark, sample_dir))
        )
        < 1
    )


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_blocks, forecasts.forecast_category_months]
)
def test_forecasts_do_not_leak_future_data(spark, sample_dir, forecast):
    incidents_df = read_unshifted_incidents(spark, sample_dir)
    expected_df = forecast(incidents_df.where("year < 2018"), 2018).drop("actual_count")
    assert_same_rows(
        forecast(incidents_df, 2018).drop("actual_count"), collect_rows(expected_df)
    )


def test_block_forecast_carries_single_year_forward_and_includes_outlier_year(spark):
    rows = [make_incident(1, datetime(2017, 5, 1), block="A")] * 40 + [
        make_incident(2, datetime(2001, 5, 1), block="B")
    ]
    rows.append(make_incident(3, datetime(1017, 5, 1), block="A"))
    forecast = {
        block: count
        for block, count, *_ in collect_rows(
            forecasts.forecast_blocks(create_enriched_df(spark, rows), 2018)
        )
    }
    assert forecast["A"] == pytest.approx(40, rel=0.01) and 0 < forecast["B"] < 0.5


def test_block_forecast_uses_full_history(spark):
    rows = [
        make_incident(1, datetime(year, 5, 1), block="CITY")
        for year in range(1990, 2018)
        for _ in range(20)
    ]
    rows += [make_incident(2, datetime(2017, 5, 1), block=block) for block in "AB"]
    rows += [make_incident(3, datetime(1995, 5, 1), block="B")]
    forecast = {
        block: count
        for block, count, *_ in collect_rows(
            forecasts.forecast_blocks(create_enriched_df(spark, rows), 2018)
        )
    }
    assert forecast["CITY"] == pytest.approx(20) and forecast["B"] > 1.2 * forecast["A"]


def test_fit_raises_on_non_convergence(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(convergence, "MAX_STEPS", 1)
    for query in (
        queries.arrest_prediction,
        queries.self_exciting_risk_map,
        queries.trend_change_points,
    ):
        with pytest.raises(Exception, match="did not converge"):
            query(spark, sample_dir).collect()


def test_first_reports_keep_earliest_change_per_new_incident(spark, awkward_dir):
    exported_ids = {
        row["incident_id"] for row in made_up.read_rows(awkward_dir, "incidents")
    }
    first_reports = {}
    for row in sorted(
        made_up.read_rows(awkward_dir, "incident_changes"),
        key=itemgetter("published_at", "change_id"),
    ):
        if not row["deleted"] and row["incident_id"] not in exported_ids:
            occurred_at = brute_force.strict_time(row["date_text"])
            dates = occurred_at and occurred_at.date(), row["published_at"].date()
            first_reports.setdefault(row["incident_id"], (row["primary_type"], *dates))
    assert_same_rows(
        nowcast.get_first_reports(
            incidents(spark, awkward_dir), changes(spark, awkward_dir)
        ),
        first_reports.values(),
    )


def test_first_entries_deduplicate_to_latest_version_and_earliest_entry(spark):
    occurred_at = datetime(2018, 12, 31, 23)
    later_timestamp = BASE_TIMESTAMP + timedelta(9)
    records = [
        make_incident(
            1,
            occurred_at - timedelta(1),
            primary_type="THEFT",
            updated_at=BASE_TIMESTAMP,
        ),
        *[
            make_incident(
                1, occurred_at, primary_type="ROBBERY", updated_at=later_timestamp
            )
        ]
        * 2,
        make_incident(2, None),
        make_incident(3, occurred_at, primary_type="UNTIMED"),
        make_incident(4, occurred_at, primary_type="UNLOGGED"),
    ]
    entry_log = [
        (1, later_timestamp),
        (1, None),
        (1, BASE_TIMESTAMP),
        (1, BASE_TIMESTAMP),
        (2, later_timestamp),
        (3, None),
        (5, BASE_TIMESTAMP),
    ]
    entries_df = create_local_dataframe(
        spark, entry_log, "incident_id long, entered_at timestamp"
    )
    expected = [
        ("ROBBERY", occurred_at.date(), BASE_TIMESTAMP.date()),
        (None, None, later_timestamp.date()),
        ("UNTIMED", occurred_at.date(), None),
        ("UNLOGGED", occurred_at.date(), None),
    ]
    assert_same_rows(
        nowcast.get_first_entries(
            made_up.create_df(spark, "incidents", records), entries_df
        ),
        expected,
    )


def test_backlog_nowcast_corrects_most_of_the_undercount(spark, largest_dir):
    daily_pdf = (
        queries.entry_backlog_nowcast(spark, largest_dir)
        .toPandas()
        .groupby("day")
        .sum(numeric_only=True)
    )
    undercount = daily_pdf.actual_count - daily_pdf.reported_count
    error = daily_pdf.actual_count - daily_pdf.nowcast_count
    assert len(daily_pdf) == 28 and error.abs().sum() < undercount.sum()
    assert abs(error.sum()) < undercount.sum() / 2


def test_backlog_nowcast_is_empty_without_entry_log(spark, awkward_dir):
    assert collect_rows(queries.entry_backlog_nowcast(spark, awkward_dir)) == []


@pytest.mark.parametrize("sees_the_future", [False, True])
def test_nowcast_recovers_constant_level_from_stationary_delays(spark, sees_the_future):
    today, delays = date(2019, 3, 1), [0, 1, 1, 3, 9]
    date_pairs = [
        (today - timedelta(age), today + timedelta(delay - age))
        for age in range(-2, 20)
        for delay in delays
    ]
    rows = [
        (category, *dates)
        for category in ("A", "A", None)
        for dates in date_pairs
        if sees_the_future or dates[1] <= today
    ]
    reports_df = create_local_dataframe(
        spark, rows, "primary_type string, day date, reported_on date"
    )
    final_count = len(delays) if sees_the_future else 0
    expected = [
        (
            category,
            today - timedelta(age),
            scale * reported_count,
            reported_count / 5,
            scale * 5.0,
            scale * max(reported_count, final_count),
        )
        for category, scale in {"A": 2, None: 1}.items()
        for age, reported_count in enumerate([1, 3, 3, 4])
    ]
    assert_same_rows(nowcast.nowcast(reports_df, today, days=4), expected)


def test_nowcast_handles_delays_longer_than_log_window(spark):
    today = date(2019, 3, 1)
    delays = [0, 0, 2, 45, 400]
    rows = [
        ("A", today - timedelta(days_ago + delay), today - timedelta(days_ago))
        for days_ago in range(60)
        for delay in delays
    ]
    result_df = nowcast.nowcast(
        create_local_dataframe(
            spark, rows, "primary_type string, day date, reported_on date"
        ),
        today,
    )
    assert collect_rows(result_df.select("nowcast_count")) == [(pytest.approx(5),)] * 28


def test_nowcast_counts_every_record_in_window(spark, largest_dir):
    reports_df = nowcast.get_first_reports(
        incidents(spark, largest_dir), changes(spark, largest_dir)
    )
    in_window_df = reports_df.where(
        F.col("day").between(queries.NOWCAST_DAY - timedelta(27), queries.NOWCAST_DAY)
    )
    assert (
        queries.late_report_nowcast(spark, largest_dir)
        .agg(F.sum("actual_count"))
        .first()[0]
        == in_window_df.count()
    )


@pytest.mark.parametrize(
    ("tables", "until"),
    [
        ("sample_dir", LOG_END_DATE),
        ("largest_dir", LOG_END_DATE),
        ("largest_dir", date.max),
    ],
)
def test_nowcast_beats_reported_count_baseline(spark, request, tables, until):
    data_dir = request.getfixturevalue(tables)
    reports_df = nowcast.get_first_reports(
        incidents(spark, data_dir), changes(spark, data_dir)
    )
    result_df = nowcast.nowcast(reports_df, queries.NOWCAST_DAY, until=until)
    daily_pdf = result_df.toPandas().groupby("day").sum(numeric_only=True)
    assert (daily_pdf.nowcast_count - daily_pdf.actual_count).abs().sum() < (
        daily_pdf.reported_count - daily_pdf.actual_count
    ).abs().sum()


def test_clusters_converge_and_explain_profile_variance(spark, data_dir):
    hours_by_location = defaultdict(list)
    for row in dated_rows(data_dir):
        hours_by_location[row["location_description"]].append(row["time"].hour)
    location_counts = {
        name: len(hours)
        for name, hours in hours_by_location.items()
        if name is not None and len(hours) >= 50
    }
    names, counts, clusters, distances = zip(
        *collect_rows(queries.location_time_clusters(spark, data_dir))
    )
    assert sorted(zip(names, counts)) == sorted(location_counts.items())
    assert set(clusters) == {1, 2, 3, 4}

    profiles = np.array(
        [
            np.bincount(hours_by_location[name], minlength=24) / location_counts[name]
            for name in names
        ]
    )
    centroids = np.array(
        [profiles[np.equal(clusters, cluster)].mean(axis=0) for cluster in (1, 2, 3, 4)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        squared_distances[range(len(names)), np.subtract(clusters, 1)]
    )
    assert distances == pytest.approx(squared_distances.min(axis=1))
    assert sum(distances) <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("profiles", [1, 2, 4])
def test_few_distinct_profiles_get_one_cluster_each(spark, profiles):
    hours = [0] * 60 + list(range(1, profiles))
    rows = [
        make_incident(1, datetime(2015, 1, 1, hour), location_description=str(i))
        for i, hour in enumerate(hours)
    ]
    clusters = collect_rows(
        locations.cluster_by_hours(create_enriched_df(spark, rows), min_rows=1)
    )
    assert {row[2] for row in clusters} == set(range(1, profiles + 1))
    assert max(row[3] for row in clusters) == pytest.approx(0)


def test_imputation_scores_unlabeled_and_holdout_rows_with_training_labels(
    spark, data_dir
):
    rows = brute_force.read_timestamped_incidents(data_dir)
    training_labels = {
        row["location_description"]
        for row in rows
        if row["time"] and row["time"].year < 2018
    } - {None, ""}
    scored_rows = [
        row
        for row in rows
        if not row["location_description"] or (row["time"] and row["time"].year >= 2018)
    ]
    predictions = collect_rows(queries.missing_location_imputation(spark, data_dir))
    expected = [
        (row["incident_id"], row["date_text"], row["location_description"])
        for row in scored_rows
    ]
    assert Counter(row[:3] for row in predictions) == Counter(expected)
    assert {row[3] for row in predictions} <= training_labels


def test_imputation_doubles_majority_class_accuracy_without_label_leakage(
    spark, sample_dir
):
    incidents_df = read_unshifted_incidents(spark, sample_dir)
    predictions = collect_rows(locations.impute_locations(incidents_df, 2018))
    majority_class_count = max(
        Counter(label for *_, label, _ in predictions if label).values()
    )
    assert (
        sum(label == predicted for *_, label, predicted in predictions)
        >= 2 * majority_class_count
    )

    masked_label = F.when(F.col("year") >= 2018, "HIDDEN").otherwise(
        F.col("location_description")
    )
    masked_predictions_df = locations.impute_locations(
        incidents_df.withColumn("location_description", masked_label), 2018
    )
    assert_same_rows(
        masked_predictions_df.drop("location_description"),
        [(*row[:2], row[3]) for row in predictions],
    )


def test_detects_level_shifts_but_not_trend_seasonality_or_spikes(spark):
    rng = np.random.default_rng(1)
    month = np.arange(96)
    seasonality = 1 + 0.3 * np.sin(month * np.pi / 6)
    rates = {
        "UP": np.where(month >= 40, 90, 50),
        "ENDED": np.where(month >= 60, 0, 40),
        "TREND": 40 * 1.01**month,
        "SPIKE": np.where(month == 30, 200, 50),
        None: np.full(96, 50),
    }
    rows = [
        make_incident(1, datetime(2001, 1, 1), primary_type="TREND"),
        make_incident(1, datetime(2028, 1, 1), primary_type="UP"),
    ]
    for category, rate in rates.items():
        for offset, count in enumerate(rng.poisson(rate * seasonality)):
            rows += [
                make_incident(
                    1,
                    datetime(2010 + offset // 12, offset % 12 + 1, 15),
                    primary_type=category,
                )
            ] * count

    shifts_df = change_points.detect_level_shifts(
        create_enriched_df(spark, rows)
    ).select("primary_type", "month_start", "relative_change")
    assert sorted(collect_rows(shifts_df)) == [
        ("ENDED", date(2015, 1, 1), pytest.approx(-1, abs=0.01)),
        ("UP", date(2013, 5, 1), pytest.approx(0.8, abs=0.2)),
    ]


@pytest.mark.parametrize(
    ("before", "after", "others"), [(200, 30, 0), (400, 8, 0), (0.9, 0, 50)]
)
def test_detects_large_drop_in_single_or_sparse_category(spark, before, after, others):
    falling_counts = (
        np.random.default_rng(4).poisson(np.repeat([before, after], 120)).tolist()
    )
    series = {"FALLING": falling_counts, "OTHER": [others] * 240}
    rows = [
        (name, 2000 * 12 + offset, count)
        for name in series
        for offset, count in enumerate(series[name])
        if count
    ]
    counts_df = create_local_dataframe(
        spark, rows, "primary_type string, month_number int, incident_count bigint"
    )
    shifts_df = change_points.detect_shifts_in_counts(
        counts_df, min_months=12, min_z_score=4, min_change=0.1
    )
    ((month, change),) = collect_rows(
        shifts_df.select("month_start", "relative_change")
    )
    assert abs(month - date(2010, 1, 1)) < timedelta(70) and change == pytest.approx(
        after / before - 1, abs=0.05
    )


def test_detects_all_shifts_in_high_volume_series_and_ignores_autocorrelated_noise(
    spark,
):
    rng = np.random.default_rng(3)
    month = np.arange(120)
    patterns = {
        "STAIRS": 1.35 ** (month // 40),
        **{f"WANDERING {i}": 1 for i in range(10)},
    }
    rows = []
    for category, pattern in patterns.items():
        autocorrelated_noise = np.convolve(
            rng.normal(0, 0.01, 160), 0.85 ** np.arange(41), "valid"
        )
        counts = rng.poisson(
            10_000_000 * pattern * np.exp(autocorrelated_noise)
        ).tolist()
        rows += [
            (category, 2010 * 12 + offset, count) for offset, count in enumerate(counts)
        ]
    counts = create_local_dataframe(
        spark, rows, "primary_type string, month_number int, incident_count bigint"
    )
    shifts_df = change_points.detect_shifts_in_counts(
        counts, min_months=12, min_z_score=4, min_change=0.1
    )
    expected = [("STAIRS", date(2013, 5, 1)), ("STAIRS", date(2016, 9, 1))]
    assert_same_rows(shifts_df.select("primary_type", "month_start"), expected)


@pytest.mark.parametrize("offspring", [0.0, 0.4])
def test_risk_map_recovers_simulated_branching_ratio(spark, offspring):
    rng, num_days = np.random.default_rng(2), 1_000
    rates = {
        (x, y): 0.3 if x == 10 else 0.1 for x in range(10, 18) for y in range(10, 18)
    }
    events = [
        (*cell, day)
        for cell, rate in rates.items()
        for day in rng.integers(num_days, size=int(rate * num_days))
    ]
    for x, y, day in events:
        events += [
            (x, y, child_day)
            for child_day in day + rng.integers(1, 4, rng.poisson(offspring))
            if child_day < num_days
        ]
    rows = [
        make_incident(
            1, datetime(2012, 1, 1) + timedelta(int(day)), x=x * 500, y=y * 500
        )
        for x, y, day in events
    ]
    rows.append(make_incident(2, datetime(2028, 1, 1), x=5_000, y=5_000))

    cells_pdf = risk_map.build_risk_map(
        create_enriched_df(spark, rows), on=date(2012, 1, 1) + timedelta(num_days)
    ).toPandas()
    assert cells_pdf.incident_count.sum() == len(rows)
    assert cells_pdf.triggered_count.sum() / len(events) == pytest.approx(
        offspring, abs=0.04
    )
    assert cells_pdf[cells_pdf.cell_x == 10].background_per_day.mean() == pytest.approx(
        0.3, rel=0.1
    )
    assert cells_pdf[cells_pdf.cell_x > 10].background_per_day.mean() == pytest.approx(
        0.1, rel=0.1
    )
    recent_event_count = sum(day >= num_days - 3 for *_, day in events)
    assert cells_pdf.triggered_per_day.sum() == pytest.approx(
        recent_event_count * offspring / 3, abs=0.5
    )


def test_risk_map_accounts_for_all_incidents_per_cell(spark, data_dir):
    cells_pdf = queries.self_exciting_risk_map(spark, data_dir).toPandas()
    expected_counts = Counter(
        (row["x"] // 500, row["y"] // 500)
        for row in dated_rows(data_dir)
        if brute_force.is_placed(row)
    )
    assert sorted(
        zip(zip(cells_pdf.cell_x, cells_pdf.cell_y), cells_pdf.incident_count)
    ) == sorted(expected_counts.items())
    assert np.allclose(
        cells_pdf.background_count + cells_pdf.triggered_count, cells_pdf.incident_count
    )
    assert (cells_pdf.drop(columns=["cell_x", "cell_y"]) >= 0).all(axis=None)


def test_risk_map_retains_incidents_with_placeholder_date(spark, sample_dir):
    incidents_df = read_unshifted_incidents(spark, sample_dir).where(
        "occurred_at IS NOT NULL"
    )
    placeholder_col = F.when(
        F.col("incident_id") % 12 == 0, F.lit(datetime(2013, 1, 1))
    ).otherwise(F.col("occurred_at"))
    baseline_pdf = risk_map.build_risk_map(incidents_df).toPandas()
    placeholder_pdf = risk_map.build_risk_map(
        incidents_df.withColumn("occurred_at", placeholder_col)
    ).toPandas()
    assert (len(placeholder_pdf), placeholder_pdf.incident_count.sum()) == (
        len(baseline_pdf),
        baseline_pdf.incident_count.sum(),
    )
    assert placeholder_pdf.background_per_day.sum() == pytest.approx(
        baseline_pdf.background_per_day.sum(), rel=0.2
    )


def test_change_points_are_significant_and_finite(spark, largest_dir):
    shifts = collect_rows(queries.trend_change_points(spark, largest_dir))
    assert shifts
    for _, _, before, after, change, z_score in shifts:
        assert (
            abs(z_score) >= 4
            and 0 < before < math.inf
            and after == pytest.approx(before * (1 + change))
        )
