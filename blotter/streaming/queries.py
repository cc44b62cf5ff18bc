"""Predefined streaming queries. Each runs a job over all available input and returns its result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.inputs import AS_OF_YEAR
from blotter.reports.enrich import REPORT_COLUMNS
from blotter.sinks.warehouse import Warehouse
from blotter.storage import new_scratch_path
from blotter.streaming import wiring


def stream_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five reports incrementally from the incident stream."""
    return _run_until_caught_up(
        wiring.reports, spark, data_dir, Warehouse.scratch(spark).database
    )


def stream_sliding_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated incidents per district in seven-day windows that slide daily."""
    return _run_until_caught_up(wiring.sliding_counts, spark, data_dir)


def stream_block_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more incidents on the same street block."""
    return _run_until_caught_up(wiring.bursts, spark, data_dir)


def stream_change_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current incident records, built solely by upserting the change stream."""
    return _run_until_caught_up(wiring.records, spark, data_dir).select(
        "incident_id", *REPORT_COLUMNS, "updated_at", "change_id"
    )


def stream_corrected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts per year and category from the change stream, with retractions for updates and deletes."""
    return _run_until_caught_up(wiring.corrected_counts, spark, data_dir)


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploads and summarize the stored incident records per dataset."""
    return _run_until_caught_up(wiring.uploads, spark, data_dir)


def stream_publish_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run to publish for each deployment's warehouse tables."""
    return _run_until_caught_up(wiring.publish_state, spark, data_dir)


def stream_silent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that sent no completion message within an hour of starting."""
    return _run_until_caught_up(wiring.silent_runs, spark, data_dir)


def _run_until_caught_up(
    wire: Callable, spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    job, stream = wire(
        spark,
        wiring.StreamSettings(
            data_dir, new_scratch_path(spark, "stream"), database, AS_OF_YEAR
        ),
    )
    return job.catch_up(stream)
