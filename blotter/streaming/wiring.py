"""Input sources for the streaming jobs. Each factory returns a job and its input stream, ready to be started."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blotter.reports.standard import standard_reports
from blotter.sinks.warehouse import Warehouse
from blotter.sources.tables import stream_table, table_location
from blotter.sources.uploads import stream_uploads, uploads_from_objects
from blotter.streaming.changes import CorrectedCountsJob, CurrentRecordsJob
from blotter.streaming.incidents import (
    BlockBurstsJob,
    LiveReportsJob,
    SlidingDistrictCountsJob,
)
from blotter.streaming.job import StreamJob
from blotter.streaming.messages import PublishStateJob, RunTimeoutAlertsJob
from blotter.streaming.uploads import UploadIngestJob

JobAndStream = tuple[StreamJob, DataFrame]


@dataclass(frozen=True)
class StreamSettings:
    """The input table directory, the job's ``state`` directory, and optional job-specific settings."""

    data_dir: str
    state: str
    database: str | None = None
    as_of_year: int | None = None
    upload_folder: str | None = None


def reports(spark: SparkSession, settings: StreamSettings) -> JobAndStream:
    """Build the job that updates the five report tables from incidents; requires a database and an as-of year."""
    if settings.database is None or settings.as_of_year is None:
        raise ValueError("live reports need a database and an as-of year")
    job = LiveReportsJob(
        Warehouse(spark, settings.database),
        settings.state,
        standard_reports(settings.as_of_year),
    )
    return job, stream_table(spark, settings.data_dir, "incidents")


def sliding_counts(spark: SparkSession, settings: StreamSettings) -> JobAndStream:
    """Build the job that counts incidents per district over a seven-day sliding window."""
    return SlidingDistrictCountsJob(spark, settings.state), stream_table(
        spark, settings.data_dir, "incidents"
    )


def bursts(spark: SparkSession, settings: StreamSettings) -> JobAndStream:
    """Build the job that detects bursts of incidents on a single street block."""
    return BlockBurstsJob(spark, settings.state), stream_table(
        spark, settings.data_dir, "incidents"
    )


def records(spark: SparkSession, settings: StreamSettings) -> JobAndStream:
    """Build the job that maintains the current records from the change feed."""
    return CurrentRecordsJob(spark, settings.state), stream_table(
        spark, settings.data_dir, "incident_changes"
    )


def corrected_counts(spark: SparkSession, settings: StreamSettings) -> JobAndStream:
    """Build the job that maintains counts per year and category from the change feed."""
    return CorrectedCountsJob(spark, settings.state), stream_table(
        spark, settings.data_dir, "incident_changes"
    )


def uploads(spark: SparkSession, settings: StreamSettings) -> JobAndStream:
    """Build the job that ingests uploads from ``upload_folder`` if set, otherwise from the landing files table."""
    if settings.upload_folder:
        stream = stream_uploads(spark, settings.upload_folder)
    else:
        stream = uploads_from_objects(
            stream_table(spark, settings.data_dir, "landing_files")
        )
    return UploadIngestJob(spark, settings.state), stream


def publish_state(spark: SparkSession, settings: StreamSettings) -> JobAndStream:
    """Build the job that reads run messages to track which run to publish for each warehouse table."""
    job = PublishStateJob(
        spark, settings.state, table_location(settings.data_dir, "bucket_listings")
    )
    return job, stream_table(spark, settings.data_dir, "run_messages")


def silent_runs(spark: SparkSession, settings: StreamSettings) -> JobAndStream:
    """Build the job that maintains timeout alerts for runs with no completion message."""
    return RunTimeoutAlertsJob(spark, settings.state), stream_table(
        spark, settings.data_dir, "run_messages"
    )


STREAMS = {
    factory.__name__: factory
    for factory in (
        reports,
        sliding_counts,
        bursts,
        records,
        corrected_counts,
        uploads,
        publish_state,
        silent_runs,
    )
}
