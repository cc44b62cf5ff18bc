"""Tests that sketch and sample estimates stay within their error bounds of the exact results."""

import bisect
import math
import random
from collections import Counter, defaultdict
from datetime import UTC, timedelta

import pytest
from pyspark.sql import functions as F

from blotter.estimates import queries, sampling, sketches
from blotter.session import create_local_dataframe
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows


def get_reported_year(row):
    return row["time"] and (row["time"] + timedelta(1_095)).year


def test_approx_distinct_cases_and_blocks_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in brute_force.read_timestamped_incidents(data_dir):
        for year in (get_reported_year(row), None) if row["time"] else ():
            groups[row["district_id"], year].append(row)
    estimates = collect_rows(queries.approx_distinct_cases(spark, data_dir))
    assert Counter(row[:3] for row in estimates) == Counter(
        (*key, len(rows)) for key, rows in groups.items()
    )
    for district, year, _, *approx_counts in estimates:
        for estimate, column in zip(approx_counts, ("case_number", "block")):
            exact_count = len(
                {row[column] for row in groups[district, year]} - {None, ""}
            )
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_stored_sketches_estimate_arbitrary_year_range(spark, tmp_path):
    df = spark.range(600_000).selectExpr(
        "1L AS district_id",
        "int(2010 + id DIV 200000) AS year",
        "current_timestamp() AS occurred_at",
        "concat('K', id % 300000) AS case_number",
        "'' AS block",
    )
    stored_sketches = sketches.store_case_sketches(df, str(tmp_path))
    assert collect_rows(sketches.estimate_year_range(stored_sketches, 2011, 2012)) == [
        (1, 400_000, pytest.approx(300_000, 0.03), 0)
    ]


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    lags = defaultdict(list)
    for row in brute_force.read_timestamped_incidents(data_dir):
        if (
            row["time"]
            and row["updated_at"]
            and (lag := row["updated_at"] - row["time"].replace(tzinfo=UTC)).days >= 0
        ):
            bisect.insort(lags[row["primary_type"]], lag // timedelta(seconds=1))
    estimates = collect_rows(queries.approx_update_lag_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in estimates) == Counter(
        (category, len(values)) for category, values in lags.items()
    )
    for category, size, *quantiles in estimates:
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99)):
            min_rank = bisect.bisect_left(lags[category], estimate) + 1
            max_rank = bisect.bisect(lags[category], estimate)
            tolerance = 0.002 * size + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * size <= max_rank + tolerance
            )


def test_finds_heavy_hitters_among_many_rare_keys(spark):
    is_evenly_spread = F.col("id") % 1_000 == 0
    is_contiguous = F.col("id") <= 200
    is_below_threshold = F.col("id") >= 199_801
    key = (
        F.when(is_evenly_spread, "thin")
        .when(is_contiguous, "run")
        .when(is_below_threshold, "short")
        .otherwise(F.hex("id"))
    )
    heavy_hitters_df = sketches.find_heavy_hitters(
        spark.range(200_000, numPartitions=7).select(key.alias("key")), ["key"]
    )
    assert_same_rows(heavy_hitters_df, [("thin", 200, 200_000), ("run", 200, 200_000)])


def test_stratified_sample_fills_each_quota_with_input_rows(spark, data_dir):
    population = Counter(
        (
            row["incident_id"],
            get_reported_year(row),
            row["primary_type"],
            row["location_description"],
            row["arrest_text"],
        )
        for row in brute_force.read_timestamped_incidents(data_dir)
    )
    stratum_sizes = Counter(row[1:3] for row in population.elements())
    sample = collect_rows(queries.stratified_incident_sample(spark, data_dir))
    assert Counter(row[:5] for row in sample) <= population
    assert Counter(row[1:3] for row in sample) == {
        stratum: math.ceil(size / 100) for stratum, size in stratum_sizes.items()
    }
    assert all(
        row[5] == stratum_sizes[row[1:3]] / math.ceil(stratum_sizes[row[1:3]] / 100)
        for row in sample
    )
    for column_index in (3, 4):
        for value, count in Counter(
            row[column_index] for row in population.elements()
        ).items():
            weighted_count = sum(row[5] for row in sample if row[column_index] == value)
            assert abs(weighted_count - count) <= 20 * math.sqrt(population.total())


def test_stratified_sample_is_deterministic_and_unbiased_for_duplicates_across_buckets(
    spark,
):
    values = [-1] * 10_000 + list(range(20_001))

    def draw_sample(num_partitions):
        random.Random(num_partitions).shuffle(values)
        df = create_local_dataframe(
            spark, [(None, value) for value in values], "stratum string, value int"
        )
        return collect_rows(
            sampling.stratified_sample(
                df.repartition(num_partitions), ["stratum"], one_in=10, urn_rows=300
            )
        )

    sample = Counter(value for _, value, _ in draw_sample(3))
    assert Counter(value for _, value, _ in draw_sample(11)) == sample
    assert sample.total() == 3_001
    assert sample.pop(-1) == pytest.approx(1_000, abs=100)
    assert set(sample.values()) == {1}
    assert sum(sample) / len(sample) == pytest.approx(10_000, abs=500)
