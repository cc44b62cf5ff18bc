"""Tests for spatial analysis: police beats, blocks, hotspots and incident proximity."""

import itertools
import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from blotter.inputs import incidents
from blotter.session import create_local_dataframe
from blotter.sources.tables import read_table
from blotter.spatial import blocks, near_repeats, queries, series
from blotter.storage import materialize
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import make_incident

START_TIME = datetime(2015, 6, 1)
MAX_COORDINATE = 2**31 - 1


def compute_expected_robbery_series(data_dir):
    rows = brute_force.read_timestamped_incidents(data_dir)
    robberies = [
        row
        for row in rows
        if row["primary_type"] == "ROBBERY"
        and row["time"]
        and brute_force.is_placed(row)
    ]
    edges = [
        (first["incident_id"], second["incident_id"])
        for first, second in itertools.combinations(robberies, 2)
        if abs(first["time"] - second["time"]) <= timedelta(hours=72)
        and (first["x"] - second["x"]) ** 2 + (first["y"] - second["y"]) ** 2 <= 800**2
    ]
    series_by_incident = brute_force.find_components(
        (row["incident_id"] for row in robberies), edges
    )
    for series_id, size in Counter(series_by_incident.values()).items():
        timestamps = [
            row["time"]
            for row in robberies
            if series_by_incident[row["incident_id"]] == series_id
        ]
        if size > 1:
            yield series_id, size, min(timestamps), max(timestamps)


def test_robberies_are_clustered_into_series(spark, data_dir):
    assert_same_rows(
        queries.robbery_series(spark, data_dir),
        compute_expected_robbery_series(data_dir),
    )


def test_series_distance_and_time_thresholds_are_inclusive(spark, tmp_path):
    rng, rows = random.Random(2), []
    offsets = [
        (800, 0),
        (801, 0),
        (-480, 640),
        (-480, 641),
        (565, 565),
        (566, 566),
        (1, -800),
        (0, 0),
    ]
    for incident_id in range(0, 1_200, 2):
        timestamp = START_TIME + timedelta(
            days=5 * incident_id, seconds=rng.randrange(300_000)
        )
        x, y, (dx, dy) = (
            rng.randrange(-9_000, 9_000),
            rng.randrange(-9_000, 9_000),
            rng.choice(offsets),
        )
        gap = rng.choice(
            [timedelta(0), timedelta(hours=72), timedelta(hours=72, seconds=1)]
        )
        rows.append(
            make_incident(incident_id, timestamp, primary_type="ROBBERY", x=x, y=y)
        )
        rows.append(
            make_incident(
                incident_id + 1,
                timestamp + gap,
                primary_type="ROBBERY",
                x=x + dx,
                y=y + dy,
            )
        )
    data_dir = made_up.write_tables(tmp_path, incidents=rows)
    assert_same_rows(
        queries.robbery_series(spark, data_dir),
        compute_expected_robbery_series(data_dir),
    )


@pytest.mark.parametrize("bridged", [False, True])
def test_dense_clusters_just_out_of_range_generate_few_candidate_pairs(
    spark, monkeypatch, bridged
):
    # Two filled triangles whose facing hypotenuses are 800.4 feet apart, although their bounding boxes are much closer.
    points_df = (
        spark.range(500 * 500)
        .selectExpr("id", "id % 500 + 1 AS x", "id DIV 500 + 1 AS y")
        .filter("x + y <= 500")
    )
    points_df = points_df.union(
        points_df.selectExpr("id + 1000000", "1066 - x", "1066 - y")
    )
    points_df = points_df.union(
        create_local_dataframe(
            spark, [(-1, 250, 251)] * bridged, "id long, x long, y long"
        )
    )
    incidents_df = points_df.withColumnRenamed("id", "incident_id").withColumns(
        {
            "primary_type": F.lit("ROBBERY"),
            "occurred_at": F.lit(START_TIME),
            "year": F.lit(START_TIME.year),
        }
    )
    pair_counts = []

    def materialize_and_count_pairs(df, label):
        materialized_df = materialize(df, label)
        pair_counts.append(materialized_df.count() if label == "box-pairs" else 0)
        return materialized_df

    monkeypatch.setattr(series, "materialize", materialize_and_count_pairs)
    sizes = sorted(
        size
        for (size,) in collect_rows(
            series.find_incident_series(incidents_df).select("incident_count")
        )
    )
    assert sizes == ([249_501] if bridged else [124_750, 124_750])
    assert 0 < sum(pair_counts) < 50_000


def test_dense_cells_merge_into_regions(spark, data_dir):
    geocoded_rows = filter(
        brute_force.is_placed, made_up.read_rows(data_dir, "incidents")
    )
    cell_counts = Counter((row["x"] // 500, row["y"] // 500) for row in geocoded_rows)
    dense_cells = {
        cell: count
        for cell, count in cell_counts.items()
        if count * len(cell_counts) >= 2 * cell_counts.total()
    }
    regions = brute_force.find_components(
        dense_cells,
        (
            pair
            for pair in itertools.combinations(dense_cells, 2)
            if math.dist(*pair) < 2
        ),
    )
    expected = []
    for cell, region in regions.items():
        member_counts = [
            dense_cells[other] for other in dense_cells if regions[other] == region
        ]
        expected.append(
            (*cell, dense_cells[cell], *region, len(member_counts), sum(member_counts))
        )
    assert_same_rows(queries.hotspot_regions(spark, data_dir), expected)


def test_gini_coefficient_matches_pairwise_definition(spark, tmp_path):
    counts = [1, 1, 2, 4, 4, 12]
    rows = [
        make_incident(1, START_TIME, block=str(block))
        for block, count in enumerate(counts)
        for _ in range(count)
    ]
    gini = sum(abs(first - second) for first in counts for second in counts) / (
        2 * len(counts) * sum(counts)
    )
    result_df = queries.block_concentration(
        spark, made_up.write_tables(tmp_path, incidents=rows)
    )
    assert_same_rows(result_df, [(2018, 24, 6, 1, gini)])


def test_uniform_grid_has_null_z_scores(spark, tmp_path):
    rows = [
        make_incident(1, x=500 * column + 1, y=500 * row)
        for column in range(4)
        for row in range(5)
    ]
    scores_df = queries.grid_hotspots(
        spark, made_up.write_tables(tmp_path, incidents=rows)
    )
    assert collect_rows(scores_df.select("z_score")) == [(None,)] * 20
