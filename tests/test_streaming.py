"""Test that streaming job results are independent of arrival order, batch size, crashes and restarts."""

import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from blotter import cli
from blotter.reports.enrich import REPORT_COLUMNS
from blotter.reports.standard import standard_reports
from blotter.sources.tables import stream_table, table_location
from blotter.sources.uploads import stream_uploads, uploads_from_objects
from blotter.statements import load_statement
from blotter.streaming import queries
from blotter.streaming.changes import CurrentRecordsJob
from blotter.streaming.incidents import BlockBurstsJob, LiveReportsJob
from blotter.streaming.messages import PublishStateJob, RunTimeoutAlertsJob
from blotter.streaming.uploads import UploadIngestJob
from tests import brute_force, made_up
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


class FileStreamFeed:
    """A streaming source that writes one Parquet file per delivery and reads one file per micro-batch."""

    def __init__(self, spark, folder, name):
        self.name = name
        self.files = folder / f"{name}.parquet"
        self.files.mkdir()
        self.stream = stream_table(spark, str(folder), name, micro_batch_bytes=1)

    def deliver(self, rows):
        file_index = len(list(self.files.iterdir()))
        pq.write_table(
            made_up.create_arrow_table(self.name, rows),
            self.files / f"{file_index}.parquet",
        )


def run_with_crash_and_restart(
    job, folder, data_dir, name, transform=lambda stream_df: stream_df
):
    """Stream a shuffled table in four batches, with a restart and a simulated crash after a batch is written."""
    rows = made_up.read_rows(data_dir, name)
    feed = FileStreamFeed(job.spark, folder, name)
    random.Random(8).shuffle(rows)
    stream_df = transform(feed.stream)
    process_batch = job.take_in

    def process_batch_and_crash(batch_df, version):
        process_batch(batch_df, version)
        raise RuntimeError("crash on purpose")

    feed.deliver(rows[0::4])
    job.catch_up(stream_df)
    feed.deliver(rows[1::4])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(job, "take_in", process_batch_and_crash)
        job.catch_up(stream_df)
    feed.deliver(rows[2::4])
    feed.deliver(rows[3::4])
    return job.catch_up(stream_df)


def compute_expected_datasets(uploads):
    records = brute_force.parse_upload_records(uploads)
    record_counts = Counter((row["dataset"], row["source"]) for row in records)
    arrest_counts = Counter(
        row["dataset"] for row in records if brute_force.flag(row["arrest_text"])
    )
    return [
        (name, source, total, arrest_counts[name])
        for (name, source), total in record_counts.items()
    ]


def compute_expected_publish_state(data_dir):
    latest_messages, load_counts = {}, Counter()
    for row in brute_force.build_load_plan(data_dir):
        for table in row["files"]:
            latest_messages[row["deployment_id"], table] = (
                row["message_id"],
                row["published_at"],
            )
            load_counts[row["deployment_id"], table] += 1
    return [(*key, *latest_messages[key], load_counts[key]) for key in latest_messages]


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "job")


def test_live_reports_recover_from_crash(awkward_dir, tmp_path, location, warehouse):
    result_df = run_with_crash_and_restart(
        LiveReportsJob(warehouse, location, standard_reports(2020)),
        tmp_path,
        awkward_dir,
        "incidents",
    )
    assert_matches_sql(
        result_df, awkward_dir, load_statement("streaming", "stream_reports")
    )


def test_current_records_recover_from_crash(spark, awkward_dir, tmp_path, location):
    result_df = run_with_crash_and_restart(
        CurrentRecordsJob(spark, location), tmp_path, awkward_dir, "incident_changes"
    )
    actual_df = result_df.select(
        "incident_id", *REPORT_COLUMNS, "updated_at", "change_id"
    )
    assert_matches_sql(
        actual_df, awkward_dir, load_statement("streaming", "stream_change_upsert")
    )


def test_publish_state(spark, data_dir):
    assert_same_rows(
        queries.stream_publish_state(spark, data_dir),
        compute_expected_publish_state(data_dir),
    )


def test_publish_state_recovers_from_crash_and_quarantines_malformed_messages(
    spark, awkward_dir, tmp_path, location
):
    job = PublishStateJob(
        spark, location, table_location(awkward_dir, "bucket_listings")
    )
    assert_same_rows(
        run_with_crash_and_restart(job, tmp_path, awkward_dir, "run_messages"),
        compute_expected_publish_state(awkward_dir),
    )
    malformed_ids = [
        (row["message_id"],)
        for row in brute_force.read_completions(awkward_dir)
        if row["status"] is None
    ]
    assert_same_rows(job.unreadable.read().select("message_id"), malformed_ids)


def test_upload_ingest(spark, data_dir):
    expected = compute_expected_datasets(made_up.read_rows(data_dir, "landing_files"))
    assert_same_rows(queries.stream_file_ingest(spark, data_dir), expected)


def test_upload_ingest_recovers_from_crash(spark, sample_dir, tmp_path, location):
    result_df = run_with_crash_and_restart(
        UploadIngestJob(spark, location),
        tmp_path,
        sample_dir,
        "landing_files",
        uploads_from_objects,
    )
    assert_same_rows(
        result_df,
        compute_expected_datasets(made_up.read_rows(sample_dir, "landing_files")),
    )


@pytest.mark.parametrize("endings", [(".zip", ".csv"), (".csv", ".zip")])
def test_plain_file_takes_precedence_over_archive_in_any_arrival_order(
    spark, tmp_path, location, endings
):
    uploads = made_up.generate_edge_case_uploads()
    feed = FileStreamFeed(spark, tmp_path, "landing_files")
    job = UploadIngestJob(spark, location)
    for extension in endings:
        feed.deliver([row for row in uploads if row["path"].endswith(extension)])
        job.catch_up(uploads_from_objects(feed.stream))
    assert_same_rows(
        job.records.read(),
        [tuple(row.values()) for row in brute_force.parse_upload_records(uploads)],
    )
    assert_same_rows(
        job.unusable_archives().select("dataset"),
        [("cut.csv",), ("flipped.csv",), ("misnamed.csv",)],
    )


def test_streams_uploads_from_folder(spark, tmp_path, location):
    bucket = tmp_path / "bucket"
    job = UploadIngestJob(spark, location)
    bucket.mkdir()
    stream_df = stream_uploads(spark, str(bucket))
    (bucket / "a b.csv.zip").write_bytes(
        made_up.make_zip_archive({"a b.csv": made_up.CSV_HEADER + b"1\n2\n"})
    )
    assert collect_rows(job.catch_up(stream_df)) == [("a b.csv", "archive", 2, 0)]
    (bucket / "a b.csv").write_bytes(made_up.CSV_HEADER + b"3,,,,true\n")
    assert collect_rows(job.catch_up(stream_df)) == [("a b.csv", "plain", 1, 1)]


def test_late_row_merges_two_bursts(spark, tmp_path, location):
    feed = FileStreamFeed(spark, tmp_path, "incidents")
    job = BlockBurstsJob(spark, location)
    start = datetime(2015, 1, 1)

    def ingest_and_get_bursts(day_offsets):
        feed.deliver(
            [
                made_up.make_incident(day, start + timedelta(day), block="A")
                for day in day_offsets
            ]
        )
        return job.catch_up(feed.stream).select("first_at", "incident_count")

    assert_same_rows(
        ingest_and_get_bursts([0, 1, 2, 4, 5, 6]),
        [(start, 3), (start + timedelta(4), 3)],
    )
    assert_same_rows(ingest_and_get_bursts([3]), [(start, 7)])


def test_small_batch_rewrites_only_nearby_bursts_and_alerts(spark, tmp_path):
    def process_batches(job, table, first_batch, second_batch):
        for version, rows in enumerate([first_batch, second_batch]):
            job.take_in(job.prepare(made_up.create_df(spark, table, rows)), version)
        return job.result()

    def count_latest_patch_rows(table):
        return spark.read.parquet(str(max(Path(table.location).iterdir()))).count()

    timestamps = [made_up.BASE_TIMESTAMP + timedelta(day) for day in range(1_000)]
    bursts_job = BlockBurstsJob(spark, str(tmp_path / "bursts"))
    rows = [
        made_up.make_incident(1, timestamp, block="A")
        for i, timestamp in enumerate(timestamps)
        if i % 50
    ]
    bursts_df = process_batches(
        bursts_job,
        "incidents",
        rows,
        [made_up.make_incident(1, timestamps[500], block="A")],
    )
    assert Counter(collect_rows(bursts_df.select("incident_count"))) == {
        (49,): 18,
        (99,): 1,
    }
    assert count_latest_patch_rows(bursts_job.stretches) < 10

    alerts_job = RunTimeoutAlertsJob(spark, str(tmp_path / "alerts"))
    start_messages = [
        {
            "message_id": i,
            "deployment_id": 1,
            "topic": "extract_transform",
            "published_at": timestamp,
        }
        for i, timestamp in enumerate(timestamps)
    ]
    active_alerts_df = process_batches(
        alerts_job,
        "run_messages",
        start_messages,
        [start_messages[500] | {"message_id": -1, "topic": "load"}],
    )
    assert (
        active_alerts_df.count() == 998
        and count_latest_patch_rows(alerts_job.unanswered) == 1
    )


def test_alert_fires_after_timeout_and_is_cleared_by_late_arriving_completion(
    spark, tmp_path, location
):
    feed = FileStreamFeed(spark, tmp_path, "run_messages")
    job = RunTimeoutAlertsJob(spark, location)

    def publish_and_count_alerts(message_id, topic, minutes):
        published_at = made_up.BASE_TIMESTAMP + timedelta(minutes=minutes)
        feed.deliver(
            [
                {
                    "message_id": message_id,
                    "deployment_id": 1,
                    "topic": topic,
                    "published_at": published_at,
                }
            ]
        )
        return job.catch_up(feed.stream).count()

    assert publish_and_count_alerts(1, "extract_transform", 10) == 0
    assert publish_and_count_alerts(2, "other", 70) == 0
    assert publish_and_count_alerts(3, "load", 71) == 1
    assert publish_and_count_alerts(4, "load", 70) == 0


def test_cli_resumes_stream_from_checkpoint(
    spark, awkward_dir, tmp_path, location, warehouse
):
    rows = made_up.read_rows(awkward_dir, "incidents")
    feed = FileStreamFeed(spark, tmp_path, "incidents")
    output_dir = tmp_path / "reports"
    command = [
        "stream",
        "reports",
        f"--data-dir={tmp_path}",
        f"--state={location}",
        f"--database={warehouse.database}",
    ]
    for batch in (rows[::2], rows[1::2]):
        feed.deliver(batch)
        assert cli.main([*command, "--as-of-year=2020", f"--output={output_dir}"]) == 0
    assert_matches_sql(
        spark.read.parquet(str(output_dir)),
        awkward_dir,
        load_statement("streaming", "stream_reports"),
    )
    with pytest.raises(ValueError, match="other settings"):
        cli.main([*command, "--as-of-year=2021"])


def test_stream_table_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="incidents.parquet"):
        stream_table(spark, str(tmp_path), "incidents")
