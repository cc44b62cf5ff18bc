"""Tests for change merges and report refreshes, including out-of-order changes and crash recovery."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from blotter import cli
from blotter.changes import export_diff, queries, versions
from blotter.changes.export_diff import write_change_feed
from blotter.changes.incident_table import IncidentTable
from blotter.changes.refresh import ReportRefresher
from blotter.inputs import changes, incidents
from blotter.reports.enrich import REPORT_COLUMNS
from blotter.reports.standard import standard_reports
from blotter.reports.tally import union_reports
from blotter.session import create_local_dataframe, temporary_settings
from blotter.sources.tables import table_location
from blotter.statements import load_statement
from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.measuring import work_done


def assert_matches_upsert_sql(table, data_dir):
    stored_df = table.read().select(
        "incident_id", *REPORT_COLUMNS, "updated_at", "change_id"
    )
    assert_matches_sql(
        stored_df, data_dir, load_statement("changes", "incident_upsert")
    )


def build_input_args(data_dir):
    return [
        f"--incidents={table_location(data_dir, 'incidents')}",
        f"--changes={table_location(data_dir, 'incident_changes')}",
    ]


def make_record(incident_id, year, updated_day=None):
    """Build a test incident in the given year, last updated on day `updated_day` of January 2019."""
    updated_at = updated_day and datetime(2019, 1, updated_day, tzinfo=UTC)
    return {
        "incident_id": incident_id,
        "date_text": year and f"06/01/{year} 11:00:00 PM",
        "updated_at": updated_at,
    }


def make_change(change_id, month, row, deleted=False):
    return {
        "change_id": change_id,
        "published_at": datetime(2019, month, 1, tzinfo=UTC),
        "deleted": deleted,
        **row,
    }


def test_latest_versions_are_intact_input_rows_regardless_of_order(spark, awkward_dir):
    export_df = incidents(spark, awkward_dir)
    latest_df = versions.get_latest_versions(export_df)
    assert set(collect_rows(latest_df.drop("row_count"))) <= set(
        collect_rows(export_df)
    )
    assert_same_rows(
        versions.get_latest_versions(export_df.repartition(7)), collect_rows(latest_df)
    )


def test_history_handles_skewed_incident_id(spark, awkward_dir):
    history_df = versions.build_history(
        incidents(spark, awkward_dir), changes(spark, awkward_dir), busy_rows=5
    )
    assert_matches_sql(
        history_df, awkward_dir, load_statement("changes", "incident_history")
    )


def test_merge_result_is_unaffected_by_batching_replays_and_interruption(
    spark, awkward_dir, tmp_path
):
    export_df = incidents(spark, awkward_dir)
    changes_df = changes(spark, awkward_dir)
    IncidentTable(spark, str(tmp_path)).load_export(export_df)
    with temporary_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        IncidentTable(spark, str(tmp_path)).merge(changes_df)

    table = IncidentTable(spark, str(tmp_path))
    assert table.read().count() == export_df.count()
    for batch_id in (2, 0, 1, 0):
        table.merge(changes_df.filter(F.pmod("change_id", F.lit(3)) == batch_id))
    assert table.merge(changes_df).isEmpty()
    assert_matches_upsert_sql(table, awkward_dir)
    input_df = export_df.union(changes_df.select(*export_df.columns))
    assert set(collect_rows(table.read().select(*export_df.columns))) <= set(
        collect_rows(input_df)
    )


def test_cli_merge_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        assert (
            cli.main(["merge", f"--state={tmp_path}", *build_input_args(awkward_dir)])
            == 0
        )
    assert_matches_upsert_sql(IncidentTable(spark, str(tmp_path)), awkward_dir)


@pytest.mark.parametrize(
    ("part", "step"), [("counts", "overwrite"), ("warehouse", "replace_all")]
)
def test_refresh_resumes_after_crash(
    spark, awkward_dir, tmp_path, warehouse, monkeypatch, part, step
):
    reports = standard_reports(2020)
    refresher = ReportRefresher(warehouse, str(tmp_path), reports)
    refresher.start_from(incidents(spark, awkward_dir))

    def read_published_reports():
        return union_reports(warehouse.tables(report.name for report in reports))

    def simulate_crash(*_):
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(getattr(refresher, part), step, simulate_crash)
        refresher.take_in_by_month(changes(spark, awkward_dir))
    assert_matches_sql(
        read_published_reports(), awkward_dir, load_statement("plans", "report_batch")
    )

    options = [
        f"--state={tmp_path}",
        f"--database={warehouse.database}",
        "--as-of-year=2020",
    ]
    assert cli.main(["refresh", *options, *build_input_args(awkward_dir)]) == 0
    assert_matches_sql(
        read_published_reports(),
        awkward_dir,
        load_statement("changes", "incremental_report_refresh"),
    )

    refresher.take_in(changes(spark, awkward_dir))
    assert_matches_sql(
        read_published_reports(),
        awkward_dir,
        load_statement("changes", "incremental_report_refresh"),
    )


def test_multi_month_refresh_scans_stored_records_once(spark, tmp_path, warehouse):
    row_count = 20_000
    refresher = ReportRefresher(warehouse, str(tmp_path), standard_reports(2020))
    refresher.start_from(
        made_up.create_df(
            spark, "incidents", [make_record(i, 2015) for i in range(row_count)]
        )
    )
    sparse_changes = [
        make_change(i, 1 + i % 3, make_record(i, 2016))
        for i in range(0, row_count, 100)
    ]
    with work_done(spark) as metrics:
        refresher.take_in_by_month(
            made_up.create_df(spark, "incident_changes", sparse_changes)
        )
    assert row_count <= metrics["rows_read"] < 1.5 * row_count
    assert_same_rows(
        warehouse.table("yearly_incident_counts"), [(2018, 19_800), (2019, 200)]
    )


def test_monthly_refreshes_are_cumulative_with_nulls_and_duplicates(spark, tmp_path):
    export_rows = [
        make_record(None, 2001),
        make_record(1, 2001, 5),
        make_record(2, 2001, 5),
        make_record(3, None),
        make_record(4, 2002, 9),
    ] * 2
    change_log = [
        make_change(1, 1, make_record(None, 2003)),
        make_change(2, 3, make_record(None, 2004)),
        make_change(3, 1, make_record(1, 2005, 7)),
        make_change(4, 2, make_record(1, 2006, 6)),
        make_change(5, 1, make_record(2, 2001, 8), deleted=True),
        make_change(6, 3, make_record(2, 2007, 6)),
        make_change(7, 2, make_record(4, 2008, 8)),
        make_change(8, 2, make_record(5, 2009, 1)),
        make_change(9, 3, make_record(5, 2010, 2)),
    ]
    data_dir = made_up.write_tables(
        tmp_path, incidents=export_rows, incident_changes=change_log * 2
    )
    yearly_df = queries.incremental_report_refresh(spark, data_dir).filter(
        "table_name = 'yearly_incident_counts'"
    )
    expected = [(None, 2), ("2005", 2), ("2007", 1), ("2008", 1), ("2013", 1)]
    assert_same_rows(yearly_df.select("label", "incident_count"), expected)


def test_refresher_rejects_state_from_different_as_of_year(tmp_path, warehouse):
    ReportRefresher(warehouse, str(tmp_path), standard_reports(2020))
    with pytest.raises(ValueError, match="other settings"):
        ReportRefresher(warehouse, str(tmp_path), standard_reports(2021))


def test_export_diff_writes_change_feed_and_rerun_overwrites_it(spark, tmp_path):
    unchanged_rows = [(1, "a", None), (1, "b", "c")]
    old_rows = [
        *unchanged_rows,
        (2, "a", None),
        (3, "a", "b"),
        (4, "a", "x"),
        (4, "b", "y"),
        (5, None, "a"),
    ] + [(6, "a", "b")] * 2
    new_rows = [
        (2, None, "a"),
        (3, "a", "b"),
        (3, "a", "b"),
        (4, "a", "y"),
        (4, "b", "x"),
        (5, "", "a"),
        (7, None, None),
    ]
    schema = "incident_id bigint, block string, beat string"
    export_dfs = [
        create_local_dataframe(spark, rows, schema)
        for rows in (old_rows, new_rows + unchanged_rows[::-1])
    ]
    expected = [
        (2, "changed", 1, 1, "block,beat"),
        (3, "changed", 1, 2, ""),
        (4, "changed", 2, 2, ""),
        (5, "changed", 1, 1, "block"),
        (6, "removed", 2, 0, None),
        (7, "added", 0, 1, None),
    ]
    feed_path = str(tmp_path / "feed")
    export_path = str(tmp_path / "export")
    assert_same_rows(write_change_feed(*export_dfs, feed_path), expected)
    assert_same_rows(
        spark.read.parquet(feed_path),
        [*((False, *row) for row in new_rows), (True, 6, None, None)],
    )

    export_dfs[0].write.parquet(export_path)
    assert (
        cli.main(
            [
                "diff",
                f"--older={export_path}",
                f"--incidents={export_path}",
                f"--output={feed_path}",
            ]
        )
        == 0
    )
    assert spark.read.parquet(feed_path).isEmpty()


def test_export_diff_summarizes_null_and_duplicate_ids_in_one_scan(spark, tmp_path):
    old_rows = [
        (None, None),
        (None, None),
        ("a", 1),
        ("a", 1),
        ("b", 1),
        ("a", 2),
        ("b", 2),
        ("a", 4),
        ("a", 4),
    ]
    new_rows = [("a", 1), ("", 1), (None, 3), ("c", 3), ("a", 4)]
    export_dfs = [
        create_local_dataframe(spark, rows, "block string, incident_id bigint")
        for rows in (old_rows, new_rows)
    ]
    expected = [
        (None, "removed", 2, 0, None),
        (1, "changed", 3, 2, "block"),
        (2, "removed", 2, 0, None),
        (3, "added", 0, 2, None),
        (4, "changed", 2, 1, ""),
    ]
    summary_df = write_change_feed(*export_dfs, str(tmp_path))
    with work_done(spark) as metrics:
        assert_same_rows(summary_df, expected)
    expected_feed = [
        *((False, *row) for row in new_rows),
        (True, None, None),
        (True, None, 2),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected_feed)
    assert metrics["rows_read"] == len(old_rows) + len(new_rows)


@pytest.mark.parametrize(
    ("incident_id", "value", "sizes"),
    [
        ("id", "id", dict.fromkeys(range(3_000), 1)),
        ("NULL", "id", {None: 3_000}),
        ("7", "0", {7: 3_000}),
    ],
    ids=["many ids", "versions of one id", "copies of one row"],
)
def test_changed_values_are_compared_in_bounded_partitions(
    spark, tmp_path, monkeypatch, incident_id, value, sizes
):
    columns = [
        f"bigint({incident_id}) AS incident_id",
        *(f"{value} AS column_{i}" for i in range(15)),
    ]
    old_df = spark.range(3_000, numPartitions=1).selectExpr(*columns)
    new_df = old_df.withColumns(
        {name: F.col(name) + 1 for name in ("column_2", "column_11")}
    )
    captured_dfs = []
    original_group_by = type(old_df).groupBy

    def spy_group_by(df, *keys):
        captured_dfs.append(df)
        return original_group_by(df, *keys)

    monkeypatch.setattr(export_diff, "VALUES_PER_TASK", 4_000)
    monkeypatch.setattr(type(old_df), "groupBy", spy_group_by)
    expected = [
        (key, "changed", size, size, "column_2,column_11")
        for key, size in sizes.items()
    ]
    assert_same_rows(write_change_feed(old_df, new_df, str(tmp_path)), expected)
    partition_sizes = [
        size
        for df in captured_dfs
        for _, size in collect_rows(
            original_group_by(df, F.spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) <= 6_000
