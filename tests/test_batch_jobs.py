"""Tests for the report job, the warehouse load job, the end-to-end pipeline and their CLI commands."""

import json

import pytest
from pyspark.sql import functions as F

from blotter import cli
from blotter.inputs import incidents, read_shifted_incidents
from blotter.plans.manifest import Manifest, TableEntry, read_completion_message
from blotter.plans.publish import publish
from blotter.plans.queries import archive_to_warehouse_run
from blotter.plans.report_batch import (
    make_single_pass_builders,
    read_reports,
    run_report_batch,
    write_reports,
)
from blotter.reports.standard import standard_reports
from blotter.reports.tally import union_reports
from blotter.sources.files import UncommittedFolderError
from blotter.sources.tables import table_location
from blotter.statements import load_statement
from tests import brute_force, made_up
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

NO_SUCCESS_MARKER_CONF = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
REPORT_SCHEMAS = {
    "monthly_incident_counts": {"month": "int", "incident_count": "bigint"},
    "top_locations_for_category": {
        "location_description": "string",
        "incident_count": "bigint",
        "rank": "int",
    },
    "yearly_incident_counts": {"year": "int", "incident_count": "bigint"},
    "quiet_night_locations": {"location_description": "string"},
    "top_arrest_categories": {"primary_type": "string", "incident_count": "bigint"},
}


def read_manifest(output_dir):
    return json.loads((output_dir / "_manifest.json").read_text())


def message(status, *table_names):
    return Manifest(status, [TableEntry(name) for name in table_names]).to_message()


def assert_reports_match_uploads(reports_df, uploads, tmp_dir):
    export_dir = made_up.write_tables(
        tmp_dir, incidents=brute_force.parse_upload_records(uploads)
    )
    assert_matches_sql(reports_df, export_dir, load_statement("plans", "report_batch"))


def test_report_batch_writes_five_tables_then_manifest_with_schemas(
    spark, awkward_dir, tmp_path
):
    manifest = run_report_batch(incidents(spark, awkward_dir), str(tmp_path), 2020)
    expected_tables = [
        {
            "table_name": name,
            "columns": {"names": [*schema], "types": [*schema.values()]},
        }
        for name, schema in REPORT_SCHEMAS.items()
    ]
    assert read_manifest(tmp_path) == {"status": "SUCCESS", "tables": expected_tables}
    assert (
        Manifest.from_message(spark, read_completion_message(spark, str(tmp_path)))
        == manifest
    )
    for name, schema in REPORT_SCHEMAS.items():
        assert spark.read.parquet(str(tmp_path / name)).dtypes == [*schema.items()]
        assert (tmp_path / name / "_SUCCESS").stat().st_mtime <= (
            tmp_path / "_manifest.json"
        ).stat().st_mtime


def test_district_partition_can_be_read_independently(spark, awkward_dir, tmp_path):
    run_report_batch(
        incidents(spark, awkward_dir), str(tmp_path), 2020, per=["district_id"]
    )
    district_df = read_shifted_incidents(spark, awkward_dir).filter("district_id = 1")
    for report in standard_reports(2020):
        assert_same_rows(
            spark.read.parquet(str(tmp_path / report.name / "district_id=1")),
            collect_rows(report(district_df)),
        )


def test_failed_run_aborts_with_failed_manifest_and_leaves_warehouse_unchanged(
    spark, tmp_path, warehouse
):
    output_dir = str(tmp_path)
    success_manifest = write_reports(
        spark, dict.fromkeys("abc", lambda: spark.range(3)), output_dir
    )
    assert publish(success_manifest.to_message(), output_dir, warehouse) == {
        "a": 3,
        "b": 3,
        "c": 3,
    }

    failing_df = spark.range(1).select(
        F.raise_error("on purpose").cast("int").alias("id")
    )
    failed_manifest = write_reports(
        spark,
        {"a": lambda: spark.range(9), "b": lambda: failing_df, "c": pytest.fail},
        output_dir,
    )
    assert (read_manifest(tmp_path)["status"], failed_manifest.table_names) == (
        "FAILED",
        ["a", "b"],
    )
    assert (
        publish(read_completion_message(spark, output_dir), output_dir, warehouse) == {}
    )
    with pytest.raises(UncommittedFolderError, match="FAILED"):
        publish(message("SUCCESS", "a", "c"), output_dir, warehouse)
    assert [warehouse.table(name).count() for name in "abc"] == [3, 3, 3]
    with pytest.raises(RuntimeError, match="FAILED"):
        read_reports(spark, output_dir, failed_manifest)


def test_unreadable_input_produces_failed_manifest(spark, awkward_dir, tmp_path):
    unreadable_df = incidents(spark, awkward_dir).withColumn(
        "date_text", F.raise_error("on purpose").cast("string")
    )
    assert run_report_batch(unreadable_df, str(tmp_path)).table_names == [
        "monthly_incident_counts"
    ]
    assert read_manifest(tmp_path)["status"] == "FAILED"


def test_killed_run_leaves_no_success_manifest_and_restarts_without_cleanup(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path)
    third_report = "yearly_incident_counts"
    Manifest("SUCCESS").write(spark, output_dir)
    builders = make_single_pass_builders(
        read_shifted_incidents(spark, awkward_dir), standard_reports(2020)
    )

    def crash_during_write():
        builders[third_report]().write.options(**NO_SUCCESS_MARKER_CONF).parquet(
            f"{output_dir}/{third_report}"
        )
        raise SystemExit

    with pytest.raises(SystemExit):
        write_reports(spark, {**builders, third_report: crash_during_write}, output_dir)
    assert read_manifest(tmp_path)["status"] != "SUCCESS"
    uncommitted_files = set((tmp_path / third_report).glob("*.parquet"))

    manifest = run_report_batch(incidents(spark, awkward_dir), output_dir, 2020)
    assert uncommitted_files and not any(path.exists() for path in uncommitted_files)
    reports_df = union_reports(read_reports(spark, output_dir, manifest))
    assert_matches_sql(reports_df, awkward_dir, load_statement("plans", "report_batch"))


def test_publish_loads_all_files_and_leaves_unlisted_tables_unchanged(
    spark, tmp_path, warehouse
):
    warehouse.replace_all(
        {"listed": spark.range(2).toDF("old"), "unlisted": spark.range(4)}
    )
    for name, row_count in {"listed": 9, "hollow": 0, "unlisted": 1}.items():
        spark.range(0, row_count, numPartitions=3).write.parquet(str(tmp_path / name))
    entries = [{"table_name": name} for name in ("listed", "hollow", "listed")]
    single_quoted_message = made_up.encoded(
        repr({"status": "SUCCESS", "tables": entries})
    )
    for _ in range(2):
        assert publish(single_quoted_message, str(tmp_path), warehouse) == {
            "listed": 9,
            "hollow": 0,
        }
    assert (warehouse.table("listed").columns, warehouse.table("unlisted").count()) == (
        ["id"],
        4,
    )


def test_publish_loads_nothing_unless_entire_run_is_valid(spark, tmp_path, warehouse):
    warehouse.replace("whole", spark.range(2))
    spark.range(9).write.parquet(str(tmp_path / "whole"))
    spark.range(9).write.options(**NO_SUCCESS_MARKER_CONF).parquet(
        str(tmp_path / "unfinished")
    )

    for skipped_message in (
        message("success", "whole"),
        message("", "whole"),
        message("SUCCESS"),
    ):
        assert publish(skipped_message, str(tmp_path), warehouse) == {}
    with pytest.raises(UncommittedFolderError, match="unfinished"):
        publish(message("SUCCESS", "whole", "unfinished"), str(tmp_path), warehouse)
    for invalid_message in (
        "%%% lost %%%",
        message("SUCCESS", "whole", "../whole"),
        message("SUCCESS", "whole", None),
    ):
        with pytest.raises(ValueError):
            publish(invalid_message, str(tmp_path), warehouse)
    assert warehouse.table("whole").count() == 2


def test_pipeline_publishes_reports_for_all_uploads(spark, data_dir, tmp_path):
    uploads = made_up.read_rows(data_dir, "landing_files")
    assert_reports_match_uploads(
        archive_to_warehouse_run(spark, data_dir), uploads, tmp_path
    )


def test_cli_pipeline_can_be_rerun_on_same_directory(spark, tmp_path, warehouse):
    paths = ("zipped.csv.zip", "plain.csv", "cut.csv.zip")
    uploads = [
        row for row in made_up.generate_edge_case_uploads() if row["path"] in paths
    ]
    bucket = tmp_path / "bucket"
    bucket.mkdir()
    for row in uploads:
        (bucket / row["path"]).write_bytes(row["content"])

    in_place_args = [f"--uploads={bucket}", f"--output={bucket}"]
    pipeline_args = [
        "run",
        *in_place_args,
        f"--database={warehouse.database}",
        "--as-of-year=2020",
    ]
    for arguments in (pipeline_args, ["extract", *in_place_args], pipeline_args):
        assert cli.main(arguments) == 0
    assert (bucket / "zipped.csv").exists()
    assert collect_rows(spark.read.parquet(str(bucket / "unusable_archives"))) == [
        ("cut.csv", "damaged")
    ]
    assert_reports_match_uploads(
        union_reports(warehouse.tables(REPORT_SCHEMAS)), uploads, tmp_path
    )


def test_empty_upload_directory_does_not_truncate_warehouse(tmp_path, warehouse):
    with pytest.raises(FileNotFoundError, match="no zipped or plain CSV"):
        cli.main(
            [
                "run",
                f"--uploads={tmp_path}",
                f"--output={tmp_path}",
                f"--database={warehouse.database}",
            ]
        )
    assert not list(tmp_path.iterdir())


def test_classic_run_publishes_dashboard_compatible_tables(
    spark, awkward_dir, tmp_path, warehouse
):
    upload_args = [
        f"--uploads={table_location(awkward_dir, 'landing_files')}",
        "--dataset=plain.csv",
    ]
    target_args = [f"--output={tmp_path}", f"--database={warehouse.database}"]
    assert (
        cli.main(["run", *upload_args, *target_args, "--as-of-year=2020", "--classic"])
        == 0
    )
    expected = {
        "total_crimes_during_the_past_5_years_per_month": [{"Month": 12, "count": 1}],
        "top_10_theft_crimes_location_past_3y": [
            {"Location Description": "STREET", "count": 1, "rank": 1}
        ],
        "total_crimes_per_year": [
            {"Year": None, "count": 1},
            {"Year": 2017, "count": 1},
        ],
        "safest_locations_4pm_to_10pm": [{"Location Description": "STREET"}],
        "types_of_crimes_most_arrested_from_2016_to_2019": [
            {"Primary Type": "THEFT", "count": 1}
        ],
    }
    assert {
        name: df.toArrow().to_pylist()
        for name, df in warehouse.tables(expected).items()
    } == expected


def test_cli_report_publish_and_verify(spark, awkward_dir, tmp_path, warehouse, capsys):
    export_path = table_location(awkward_dir, "incidents")
    assert (
        cli.main(
            [
                "report",
                f"--incidents={export_path}",
                f"--output={tmp_path}",
                "--as-of-year=2020",
            ]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out) == read_manifest(tmp_path)
    assert (
        cli.main(
            ["publish", f"--output={tmp_path}", f"--database={warehouse.database}"]
        )
        == 0
    )
    assert_matches_sql(
        union_reports(warehouse.tables(REPORT_SCHEMAS)),
        awkward_dir,
        load_statement("plans", "report_batch"),
    )

    verify_args = [
        "verify",
        f"--incidents={export_path}",
        f"--database={warehouse.database}",
    ]
    assert [
        cli.main([*verify_args, f"--as-of-year={year}"]) for year in (2020, 2018)
    ] == [0, 1]


def test_cli_query_writes_result(spark, awkward_dir, tmp_path):
    assert (
        cli.main(
            ["query", "count_by", f"--data-dir={awkward_dir}", f"--output={tmp_path}"]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)),
        awkward_dir,
        load_statement("reports", "count_by"),
    )


@pytest.mark.parametrize(
    "arguments",
    [[], ["report"], ["report", "--incidents=a"], ["run", "--uploads=a", "--output=b"]],
)
def test_cli_rejects_missing_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)
