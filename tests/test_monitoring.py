"""Tests for completion message decoding, run monitoring, load planning and schema drift detection."""

import itertools

import pytest

from blotter.monitoring import folders, queries, runs
from blotter.operators.timeline import SKEWED_KEY_ROWS
from blotter.sources import messages
from blotter.sources.tables import read_table
from blotter.statements import load_statement
from tests import brute_force, made_up
from tests.comparing import assert_matches_sql, assert_same_rows

parametrize_skew_threshold = pytest.mark.parametrize("busy_rows", [SKEWED_KEY_ROWS, 50])


def test_manifest_decode_returns_one_row_per_column(spark, data_dir):
    expected = [
        (
            row["message_id"],
            row["deployment_id"],
            row["status"],
            table_pos,
            entry.get("table_name"),
            column_pos,
            *column,
        )
        for row in brute_force.read_completions(data_dir)
        for table_pos, entry in enumerate(row["tables"], 1)
        for column_pos, column in enumerate(
            itertools.zip_longest(*entry.get("columns", {}).values()), 1
        )
    ]
    assert_same_rows(queries.manifest_decode(spark, data_dir), expected)


def test_unreadable_messages_are_quarantined_with_raw_payload(spark, data_dir):
    unreadable_df = messages.unreadable(
        messages.decode_completions(read_table(spark, data_dir, "run_messages"))
    )
    expected = [
        (row["message_id"], row["data"])
        for row in brute_force.read_completions(data_dir)
        if row["status"] is None
    ]
    assert_same_rows(unreadable_df.select("message_id", "data"), expected)


def test_malformed_entry_does_not_invalidate_manifest(spark):
    # Synthetic data: malformed entries followed by a valid one.
    entries = '1, null, "t", {"columns": 3, "table_name": "u"}, {"table_name": "v", "columns": {"types": ["int"]}}'
    payload = made_up.encoded(f'{{"status": "SUCCESS", "tables": [{entries}]}}')
    rows = [{"message_id": 1, "deployment_id": 2, "topic": "load", "data": payload}]
    decoded_df = messages.decode_completions(
        made_up.create_df(spark, "run_messages", rows)
    )
    assert decoded_df.select("tables.table_name").first()[0] == [
        None,
        None,
        None,
        "u",
        "v",
    ]
    assert_same_rows(
        messages.explode_manifest_columns(decoded_df),
        [(1, 2, "SUCCESS", 5, "v", 1, None, "int")],
    )


def test_every_completion_gets_a_load_decision(spark, data_dir):
    expected = []
    for row in brute_force.build_load_plan(data_dir):
        sizes = [size for files in row["files"].values() for size in files.values()]
        load_stats = len(row["files"]), len(sizes), sum(sizes)
        expected.append(
            (row["message_id"], row["deployment_id"], row["decision"], *load_stats)
        )
    assert_same_rows(queries.load_plan_from_messages(spark, data_dir), expected)


def test_all_data_files_of_a_loadable_run_are_listed(spark, awkward_dir):
    listings_df = read_table(spark, awkward_dir, "bucket_listings")
    plan_df = folders.plan_loads(
        messages.decode_completions(read_table(spark, awkward_dir, "run_messages")),
        listings_df,
    )
    expected = [
        (row["message_id"], table, *file)
        for row in brute_force.build_load_plan(awkward_dir)
        for table, files in row["files"].items()
        for file in files.items()
    ]
    assert_same_rows(folders.list_files_to_load(plan_df, listings_df), expected)


@parametrize_skew_threshold
def test_run_outcomes_and_unsuccessful_streaks(spark, data_dir, busy_rows):
    runs_by_deployment = {}
    for row in brute_force.read_completions(data_dir):
        runs_by_deployment.setdefault(row["deployment_id"], []).append(row)
    expected = []
    for deployment_id, rows in runs_by_deployment.items():
        status_codes = "".join(
            {"SUCCESS": "S", None: "U"}.get(row["status"], "F") for row in rows
        )
        last_success = (
            rows[status_codes.rindex("S")]["published_at"]
            if "S" in status_codes
            else None
        )
        expected.append(
            (
                deployment_id,
                *map(status_codes.count, "SFU"),
                max(map(len, status_codes.split("S"))),
                last_success,
            )
        )
    assert_same_rows(
        runs.summarize_run_outcomes(
            read_table(spark, data_dir, "run_messages"), busy_rows
        ),
        expected,
    )


def test_run_durations_with_skewed_deployments(spark, data_dir):
    durations_df = runs.run_durations(
        read_table(spark, data_dir, "run_messages"), busy_rows=50
    )
    assert_matches_sql(
        durations_df, data_dir, load_statement("monitoring", "run_durations")
    )


@parametrize_skew_threshold
def test_schema_drift(spark, data_dir, busy_rows):
    last_seen, expected = {}, []
    for row in brute_force.read_completions(data_dir):
        entries = {
            entry.get("table_name"): entry
            for entry in reversed(row["tables"])
            if row["status"] == "SUCCESS"
        }
        for table in entries.keys() - {None}:
            columns = list(
                itertools.zip_longest(*entries[table].get("columns", {}).values())
            )
            new_schema = {
                name: dtype for name, dtype in reversed(columns) if name is not None
            }
            previous_id, old_schema = last_seen.get(
                (row["deployment_id"], table), (None, new_schema)
            )
            last_seen[row["deployment_id"], table] = row["message_id"], new_schema
            for name in {name for name, _ in old_schema.items() ^ new_schema.items()}:
                change = (
                    "added"
                    if name not in old_schema
                    else "removed" if name not in new_schema else "retyped"
                )
                details = (
                    change,
                    old_schema.get(name),
                    new_schema.get(name),
                    previous_id,
                )
                expected.append(
                    (row["message_id"], row["deployment_id"], table, name, *details)
                )
    assert_same_rows(
        runs.detect_schema_drift(
            read_table(spark, data_dir, "run_messages"), busy_rows
        ),
        expected,
    )
