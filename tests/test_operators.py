"""Tests for the generic operators, using inputs that force their distributed code paths."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from blotter.operators import ranking, timeline
from blotter.operators.components import MAX_TASK_EDGES, connected_components
from blotter.operators.counting import having_count
from blotter.operators.joins import broadcast_if_small, join_null_safe
from blotter.session import create_local_dataframe
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import BASE_TIMESTAMP


@pytest.fixture
def counts(spark):
    return create_local_dataframe(
        spark,
        [("D", 1), (None, 3), ("B", 3), ("A", 5)],
        "key string, incident_count bigint",
    )


def test_ties_share_a_rank_and_leave_a_gap(counts):
    assert_same_rows(
        ranking.rank_by(counts), [("A", 5, 1), ("B", 3, 2), (None, 3, 2), ("D", 1, 4)]
    )


@pytest.mark.parametrize("k", [2, 3])
def test_top_k_with_ties_includes_ties_at_cutoff(counts, k):
    assert_same_rows(
        ranking.top_k_with_ties(counts, k).select("key"), [("A",), ("B",), (None,)]
    )


def test_top_k_limit_breaks_ties_with_nulls_last(counts):
    assert collect_rows(ranking.top_k_limit(counts, 2, "key")) == [("A", 5), ("B", 3)]


def test_having_count_requires_exact_count(counts):
    assert collect_rows(having_count(counts, 2)) == []


def test_null_safe_join_matches_null_keys(counts):
    joined_df = join_null_safe(counts, counts.toDF("key", "again"), ["key"])
    assert_same_rows(
        joined_df, [(key, count, count) for key, count in collect_rows(counts)]
    )


def test_broadcast_if_small_respects_size_threshold(counts):
    assert broadcast_if_small(counts, max_bytes=10) is counts
    assert broadcast_if_small(counts, max_bytes=1_000) is not counts


@pytest.mark.parametrize("max_task_edges", [MAX_TASK_EDGES, 100])
def test_connected_components_on_chains_stars_and_random_edges(spark, max_task_edges):
    rng = random.Random(4)
    shuffled_nodes = rng.sample(range(10_000, 12_000), 2_000)
    edges = [
        *((node, node + 1) for node in range(2_000)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2**63 - 1, node) for node in range(20_000, 21_000)),
        *((-rng.randrange(1, 3_000), -rng.randrange(1, 3_000)) for _ in range(1_500)),
        (-(2**63), 20_000),
        (30_000, 30_000),
    ]
    edges_df = create_local_dataframe(
        spark, edges + edges[:50], "source bigint, target bigint"
    )
    non_loop_edges = [edge for edge in edges if edge[0] != edge[1]]
    expected = brute_force.find_components(
        {node for edge in non_loop_edges for node in edge}, non_loop_edges
    )
    assert_same_rows(connected_components(edges_df, max_task_edges), expected.items())


@pytest.mark.parametrize("busy_rows", [0, 100, 10_000])
def test_timeline_matches_native_window_functions(spark, busy_rows):
    rng = random.Random(6)
    events = [
        (
            rng.choice([None, -1, i // 2]),
            BASE_TIMESTAMP + timedelta(minutes=20 * rng.randrange(-200, 200)),
            i,
            value,
        )
        for i, value in enumerate(rng.choices([None, 1, 2, 5], k=4_000))
    ]
    df = create_local_dataframe(
        spark, events, "key int, at timestamp, number int, value bigint"
    )
    event_timeline = timeline.Timeline(
        ["key"], ["at", "number"], timeline.detect_skewed_keys(df, ["key"], busy_rows)
    )
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("at", "number")
    native_exprs = {
        event_timeline.previous: F.lag(value).over(window),
        event_timeline.following: F.lead(value).over(window),
        event_timeline.total_before: F.coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    }
    for method, expected in native_exprs.items():
        assert_same_rows(
            method(df, value, "result"), collect_rows(df.withColumn("result", expected))
        )


def test_detects_skewed_keys_above_threshold(spark):
    df = spark.range(900).select(
        F.when(F.col("id") >= 300, F.col("id")).otherwise(-1).alias("key")
    )
    assert timeline.detect_skewed_keys(df, ["key"], 300) is None
    assert collect_rows(
        df.filter(timeline.detect_skewed_keys(df, ["key"], 299)).distinct()
    ) == [(-1,)]
