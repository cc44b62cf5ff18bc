"""Tests for output folders, warehouse tables, keyed tables and scratch storage."""

import logging
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from blotter import storage
from blotter.inputs import changes, incidents
from blotter.plans import exports
from blotter.reports.enrich import enrich
from blotter.session import create_local_dataframe, temporary_settings
from blotter.sinks.files import write_csv, write_parquet
from blotter.sinks.keyed_table import KeyedTable
from blotter.sinks.warehouse import Warehouse
from blotter.sources.files import (
    UncommittedFolderError,
    read_committed,
    read_csv,
    summarize_incident_folders,
)
from blotter.sources.tables import table_location
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.made_up import EDGE_CASE_LABELS, create_df, make_incident


def test_read_csv_infers_types_and_unescapes_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'id,share,seen,note\r\n1,0.5,true,"a ""b"", c"\r\n2,1,FALSE,C:\\\r\n'
    )
    df = read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == ["int", "double", "boolean", "string"]
    assert collect_rows(df) == [(1, 0.5, True, 'a "b", c'), (2, 1.0, False, "C:\\")]


@pytest.mark.parametrize(
    "columns", [["label", "number"], ["number", "label"], ["label"]]
)
def test_csv_export_overwrites_previous_output_and_round_trips(
    spark, tmp_path, columns
):
    labels = [label for label in EDGE_CASE_LABELS if label != ""] + [
        "label",
        "NUL \0",
        "\n",
        "null",
        "x" * 30_000,
    ]
    report_df = (
        create_local_dataframe(
            spark, list(enumerate(labels)), "number int, label string"
        )
        .repartition(3)
        .select(*columns)
    )
    write_csv(spark.range(5), str(tmp_path), single_file=False)
    assert_same_rows(write_csv(report_df, str(tmp_path)), collect_rows(report_df))
    (csv_file,) = tmp_path.glob("*.csv")
    assert csv_file.read_text().startswith(",".join(columns) + "\n")


def test_exported_label_counts_sum_to_total_and_have_unique_keys(
    spark, awkward_dir, tmp_path
):
    incidents_df = incidents(spark, awkward_dir)
    rows = collect_rows(exports.export_label_counts(incidents_df, str(tmp_path)))
    assert sum(row[-1] for row in rows) == incidents_df.count()
    assert len({row[:-1] for row in rows}) == len(rows)


def test_write_enriched_overwrites_output_and_preserves_all_columns(
    spark, awkward_dir, tmp_path
):
    incidents_df = incidents(spark, awkward_dir)
    exports.write_enriched(changes(spark, awkward_dir), str(tmp_path))
    stored_df = exports.write_enriched(incidents_df, str(tmp_path))
    assert stored_df.columns == [
        *incidents_df.columns,
        "occurred_at",
        "year",
        "month",
        "hour",
        "arrest",
    ]
    assert_matches_sql(
        stored_df.select(*incidents_df.columns), awkward_dir, "SELECT * FROM incidents"
    )
    assert (
        exports.summarize_months(stored_df).agg(F.sum("row_count")).first()[0]
        == incidents_df.count()
    )


def test_monthly_control_totals(spark):
    rows = [
        make_incident(1, datetime(2015, 3, 1, 23), description="né🙂"),
        make_incident(2, datetime(2015, 2, 10, 4), description="ab"),
        make_incident(3, datetime(2015, 3, 2), description=None),
        make_incident(4, description="undated"),
    ]
    expected = [
        (2018, 2, 2, datetime(2018, 2, 9, 4), datetime(2018, 2, 28, 23), 5),
        (2018, 3, 1, datetime(2018, 3, 1), datetime(2018, 3, 1), 0),
        (None, None, 1, None, None, 7),
    ]
    assert_same_rows(
        exports.summarize_months(enrich(create_df(spark, "incidents", rows))), expected
    )


def test_failed_write_leaves_no_success_marker(spark, tmp_path):
    folder = str(tmp_path / "report")
    write_parquet(spark.range(5), folder)
    with pytest.raises(Exception, match="on purpose"):
        write_parquet(
            spark.range(5).select(F.raise_error("on purpose").cast("int").alias("id")),
            folder,
        )
    with pytest.raises(UncommittedFolderError, match="report"):
        read_committed(spark, folder)


def test_write_removes_stale_partitions_despite_dynamic_overwrite_mode(spark, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for rows in ([(1, "a"), (2, "b")], [(1, "c"), (None, "d")]):
            stored_df = write_parquet(
                create_local_dataframe(spark, rows, "part bigint, text string"),
                str(tmp_path),
                ["part"],
            )
    assert_same_rows(stored_df, [(1, "c"), (None, "d")])


def test_folders_are_read_in_full_and_only_if_committed(spark, tmp_path):
    id_ranges_by_folder = {
        "district_1": (0, 9),
        "district_10": (50, 52),
        "a+b c%": (7, 8),
        "hollow": (0, 0),
        "unfinished": (0, 5),
    }
    for name, id_range in id_ranges_by_folder.items():
        write_options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": name != "unfinished"
        }
        spark.range(*id_range, numPartitions=3).toDF("incident_id").write.options(
            **write_options
        ).parquet(str(tmp_path / name))
    assert_same_rows(
        summarize_incident_folders(
            spark, str(tmp_path), [*id_ranges_by_folder, "absent"]
        ),
        [
            ("district_1", "committed", 9, 0, 8),
            ("district_10", "committed", 2, 50, 51),
            ("a+b c%", "committed", 1, 7, 7),
            ("hollow", "committed", 0, None, None),
            ("unfinished", "refused", None, None, None),
            ("absent", "refused", None, None, None),
        ],
    )


def test_load_replaces_rows_and_schema_and_logs_row_count(
    spark, awkward_dir, warehouse, caplog
):
    with caplog.at_level(logging.INFO, "blotter"):
        for source in ("incident_changes", "incidents", "incidents"):
            row_count = exports.load_table(
                warehouse, "loaded", table_location(awkward_dir, source)
            )
    assert_matches_sql(
        warehouse.table("loaded"), awkward_dir, "SELECT * FROM incidents"
    )
    assert row_count == incidents(spark, awkward_dir).count()
    assert caplog.messages[-1].endswith(f"loaded now holds {row_count} rows")


def test_replace_supersedes_files_not_registered_in_catalog(spark, tmp_path):
    location = tmp_path / "my warehouse"
    Warehouse(spark, "first_session", str(location)).replace("report", spark.range(5))
    assert (
        Warehouse(spark, "second_session", str(location)).replace(
            "report", spark.range(2)
        )
        == 2
    )
    second_warehouse = Warehouse(spark, "second_session")
    assert_same_rows(second_warehouse.table("report"), [(0,), (1,)])
    assert [
        spark.read.parquet(folder).count()
        for folder in second_warehouse.superseded_folders("report")
    ] == [5]


def test_failed_load_preserves_existing_rows_and_schema(spark, warehouse):
    warehouse.replace("report", spark.range(3))
    text_col = (
        F.when(F.col("id") == 700, F.raise_error("on purpose"))
        .otherwise("new")
        .alias("text")
    )
    with pytest.raises(Exception, match="on purpose"):
        warehouse.replace("report", spark.range(1_000).select(text_col))
    assert spark.table(f"{warehouse.database}.report").columns == ["id"]
    assert_same_rows(warehouse.table("report"), [(0,), (1,), (2,)])

    previous_df = warehouse.table("report")
    assert warehouse.replace("report", spark.range(2).select(text_col)) == 2
    assert (warehouse.table("report").columns, previous_df.count()) == (["text"], 3)
    assert [table.name for table in spark.catalog.listTables(warehouse.database)] == [
        "report"
    ]


def test_repeated_loads_replace_preexisting_table_and_retain_one_previous_version(
    spark, warehouse
):
    spark.range(9).write.saveAsTable(f"{warehouse.database}.report")
    for row_count in range(4):
        warehouse.replace("report", spark.range(row_count))
        assert warehouse.table("report").count() == row_count
    assert [
        spark.read.parquet(folder).count()
        for folder in warehouse.superseded_folders("report")
    ] == [2]


@pytest.mark.parametrize("name", ["../escape", "other.table", "a`b", "", "_hidden"])
def test_unsafe_table_names_are_rejected(spark, warehouse, name):
    with pytest.raises(ValueError, match="not a usable name"):
        warehouse.replace(name, spark.range(1))


def test_keyed_table_upserts_and_deletes_across_snapshots(spark, tmp_path):
    patches = [
        [("a", 1), ("a", 1), ("b", 2), (None, 3)],
        [("a", 4), ("c", 5), ("c", 6)],
        [(None, None), ("unknown", None)],
        [("b", None), ("c", 7)],
        [("b", 8), (None, 9)],
        [],
    ]
    expected = []
    for version, patch in enumerate(patches):
        table = KeyedTable(spark, str(tmp_path), ["key"], max_patches=2)
        table.patch(
            create_local_dataframe(spark, patch, "key string, value int"),
            version,
            removed=F.col("value").isNull(),
        )
        expected = [row for row in expected if row[0] not in dict(patch)] + [
            row for row in patch if row[1]
        ]
        assert_same_rows(KeyedTable(spark, str(tmp_path), ["key"]).read(), expected)

    referenced_folders = {
        Path(file).parent.name
        for version in (4, 5)
        for file in table.read(version).inputFiles()
    }
    superseded_folders = {Path(folder).name for folder in table.superseded_folders()}
    assert (
        superseded_folders
        == {path.name for path in tmp_path.iterdir()} - referenced_folders
        != set()
    )


def test_small_patches_are_compacted_without_rewriting_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_patches=2)
    original_files = set(table.overwrite(spark.range(50_000), 0).inputFiles())
    for version in range(1, 6):
        table.patch(
            create_local_dataframe(spark, [(version,)], "id bigint"),
            version,
            removed=F.lit(True),
        )
    files = set(table.read().inputFiles())
    assert original_files < files and len({Path(file).parent for file in files}) == 3
    assert_same_rows(table.lookup(spark.range(8)), [(0,), (6,), (7,)])


def test_sparse_key_lookup_skips_most_row_groups(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    keys_df = spark.range(7, 2_000_000, 199_999)
    # Scale down the row group size to match the small test table.
    with temporary_settings(spark, {"parquet.block.size": "20000"}):
        table.overwrite(spark.range(2_000_000), 0)
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.lookup(keys_df)
        assert sorted(matched_df.collect()) == keys_df.collect()
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        "parquet" in scan.nodeName()
        and scan.metrics().apply("numOutputRows").value() < 200_000
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_lookup_with_excerpt_reflects_later_patches_and_snapshots(
    spark, tmp_path, broadcast_limit
):
    schema = "id bigint, value int"
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.overwrite(
        create_local_dataframe(
            spark, [(None, 0), (1, 1), (1, 1), (2, 2), (3, 3), (4, 4)], schema
        ),
        0,
    )
    keys_df = create_local_dataframe(
        spark, [(None,), (1,), (1,), (2,), (3,), (5,)], "id bigint"
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    with temporary_settings(spark, settings), table.excerpt(keys_df) as excerpt:
        assert spark.read.parquet(excerpt.path).count() == 5
        table.patch(
            create_local_dataframe(spark, [(2, 6), (3, None), (5, 7)], schema),
            1,
            removed=F.col("value").isNull(),
        )
        table.overwrite(create_local_dataframe(spark, [(2, 8)], schema), 2)

        reopened_table = KeyedTable(spark, str(tmp_path), ["id"])
        assert_same_rows(
            reopened_table.lookup(keys_df, 0, excerpt),
            [(None, 0), (1, 1), (1, 1), (2, 2), (3, 3)],
        )
        assert_same_rows(
            reopened_table.lookup(keys_df, 1, excerpt),
            [(None, 0), (1, 1), (1, 1), (2, 6), (5, 7)],
        )
        assert_same_rows(reopened_table.lookup(keys_df, 2, excerpt), [(2, 8)])
    assert not storage.exists(spark, excerpt.path)


def test_keyed_table_ignores_uncommitted_write_and_allows_retry(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.overwrite(spark.range(3), 0)
    with temporary_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        table.patch(spark.range(9), 1)
    assert (table.latest_version(), table.read().count()) == (0, 3)
    table.patch(spark.range(5), 1)
    assert (table.latest_version(), table.read().count()) == (1, 5)


def test_materialize_uses_checkpoint_dir_and_only_temporary_copies_are_removed(spark):
    def get_folder(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    persistent_folder = get_folder(storage.materialize(spark.range(3), "lasting"))
    with storage.short_lived_copies(spark):
        temporary_folder = get_folder(storage.materialize(spark.range(3), "brief"))
        assert temporary_folder.exists()
    assert persistent_folder.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert (persistent_folder.exists(), temporary_folder.exists()) == (True, False)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )
