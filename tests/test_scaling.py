"""Tests for behavior at scale: column pruning, single-pass reads, avoiding pairwise joins, and task retries."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from blotter.catalog import QUERIES
from blotter.inputs import incidents, landing_files
from blotter.operators import components, joins
from blotter.plans.report_batch import read_reports, run_report_batch
from blotter.reports.enrich import enrich
from blotter.reports.standard import standard_reports
from blotter.reports.tally import (
    finalize_reports,
    union_reports,
    aggregate_report_counts,
)
from blotter.session import create_local_dataframe, temporary_settings
from blotter.sources import uploads
from blotter.statements import load_statement
from blotter.storage import materialize
from tests import brute_force, made_up
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.measuring import work_done

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def inject_first_attempt_failure(df):
    """Return the rows unchanged, but fail each task's first attempt after it has emitted all its rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost on purpose")

    return df.mapInArrow(yield_then_fail_once, df.schema)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("monthly_incident_counts", ["date_text"]),
        (
            "top_locations_for_category",
            ["date_text", "primary_type", "location_description"],
        ),
        ("top_arrest_categories", ["date_text", "primary_type", "arrest_text"]),
        ("grid_hotspots", ["x", "y"]),
    ],
)
def test_query_prunes_unused_columns(spark, sample_dir, plan_of, name, columns):
    schemas = set(
        re.findall(
            r"ReadSchema: struct<(.*)>", plan_of(QUERIES[name](spark, sample_dir))
        )
    )
    assert [re.findall(r"(\w+):", schema) for schema in schemas] == [columns]


def test_category_filter_is_pushed_down(spark, sample_dir, plan_of):
    assert "EqualTo(primary_type,THEFT)" in plan_of(
        QUERIES["top_locations_for_category"](spark, sample_dir)
    )


def test_date_is_parsed_once_without_python_udf(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["monthly_incident_counts"](spark, sample_dir))
    assert plan.count("MM/dd/yyyy") == 1
    assert "Python" not in plan


def test_report_job_reads_input_once(spark, awkward_dir, tmp_path):
    incidents_df = incidents(spark, awkward_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert run_report_batch(
        incidents_df.mapInArrow(count_rows, incidents_df.schema), str(tmp_path), 2020
    ).succeeded
    assert rows_read.value == incidents_df.count()


@pytest.mark.parametrize("name", ["monthly_incident_counts", "yearly_incident_counts"])
def test_sorted_report_reads_aggregated_counts_once(spark, awkward_dir, name):
    reports = standard_reports(2020)
    counts_df = materialize(
        aggregate_report_counts(enrich(incidents(spark, awkward_dir)), reports), "tally"
    )
    with work_done(spark) as metrics:
        rows = collect_rows(finalize_reports(counts_df, reports)[name])
    assert rows == collect_rows(run_sql(awkward_dir, load_statement("reports", name)))
    assert metrics["rows_read"] == counts_df.count()


def test_skew_join_is_optimized_even_when_followed_by_aggregation(spark, plan_of):
    scaled_down_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    key = F.when(F.col("id") % 3 != 0, F.col("id")).alias("key")
    skewed_df = spark.range(60_000, numPartitions=6).select(
        key, F.xxhash64("id").alias("value")
    )
    with temporary_settings(spark, NO_BROADCAST_CONF | scaled_down_conf):
        joined_df = joins.join_null_safe(
            skewed_df, spark.range(100).toDF("key"), ["key"], "left_anti"
        )
        aggregated_df = (
            joined_df.groupBy("key")
            .agg(F.max("value").alias("value"))
            .agg(F.count("value"))
        )
        aggregated_df.collect()
        assert "skew=true" in plan_of(aggregated_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salting_spreads_duplicate_rows_across_partitions(spark, how):
    skewed_df = spark.range(600_000, numPartitions=12).select(
        F.when(F.col("id") % 3 != 0, F.col("id")).alias("key")
    )
    lookup_df = create_local_dataframe(spark, [(None,), (1,), (-1,)], "key bigint")
    with temporary_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = joins.join_null_safe(
            skewed_df,
            lookup_df,
            ["key"],
            how,
            joins.detect_hot_keys(skewed_df, ["key"]),
        )
        partition_counts_df = (
            joined_df.withColumn("task", F.spark_partition_id())
            .filter("key IS NULL")
            .groupBy("task")
            .count()
        )
        row_counts = [count for _, count in collect_rows(partition_counts_df)]
    assert sum(row_counts) == 200_000 and max(row_counts) <= 100_000


@pytest.mark.parametrize(
    "name",
    [
        "incident_upsert",
        "incremental_report_refresh",
        "report_restatement",
        "duplicate_incident_groups",
        "robbery_series",
        "near_repeat_burglaries",
        "curated_incidents",
        "missing_location_imputation",
    ],
)
def test_salting_preserves_results(spark, awkward_dir, monkeypatch, name):
    unsalted_rows = collect_rows(QUERIES[name](spark, awkward_dir))
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    with temporary_settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(QUERIES[name](spark, awkward_dir), unsalted_rows)


def test_all_hot_keys_are_salted_regardless_of_cardinality(spark):
    df = spark.range(40_000).selectExpr("IF(id < 30000, id % 3000, id) AS key")
    hot_keys_df = df.filter(joins.detect_hot_keys(df, ["key"], more_than=5)).distinct()
    assert (
        hot_keys_df.filter("key < 3000").count() == 3_000
        and hot_keys_df.count() < 3_020
    )


@pytest.mark.parametrize(
    "name", ["duplicate_incident_groups", "hotspot_regions", "robbery_series"]
)
def test_graph_contraction_preserves_results(spark, sample_dir, monkeypatch, name):
    single_task_rows = collect_rows(QUERIES[name](spark, sample_dir))
    monkeypatch.setattr(components, "MAX_TASK_EDGES", 0)
    assert single_task_rows
    assert_same_rows(QUERIES[name](spark, sample_dir), single_task_rows)


def test_reports_do_not_double_count_on_task_retry(spark, awkward_dir, tmp_path):
    manifest = run_report_batch(
        inject_first_attempt_failure(incidents(spark, awkward_dir)), str(tmp_path), 2020
    )
    reports_df = union_reports(read_reports(spark, str(tmp_path), manifest))
    assert_matches_sql(reports_df, awkward_dir, load_statement("plans", "report_batch"))


def test_retried_extraction_writes_complete_files(spark, awkward_dir, tmp_path):
    uploads.extract_archives(
        inject_first_attempt_failure(
            uploads.deduplicate_uploads(landing_files(spark, awkward_dir))
        ),
        str(tmp_path),
    )
    datasets = brute_force.datasets(made_up.generate_edge_case_uploads())
    expected = {
        tmp_path / name: content
        for name, (outcome, content) in datasets.items()
        if outcome == "extracted"
    }
    assert {path: path.read_bytes() for path in tmp_path.rglob("*.csv")} == expected
