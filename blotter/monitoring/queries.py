"""Predefined queries over the control messages and bucket listings in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.monitoring import folders, runs
from blotter.sinks.files import write_parquet
from blotter.sources import messages
from blotter.sources.tables import read_table
from blotter.storage import materialize, new_scratch_path


def manifest_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables and columns in each run's manifest, and write unreadable messages to a scratch path."""
    decoded_df = materialize(
        messages.decode_completions(read_table(spark, data_dir, "run_messages")),
        "manifests",
    )
    write_parquet(
        messages.unreadable(decoded_df), new_scratch_path(spark, "unreadable-messages")
    )
    return messages.explode_manifest_columns(decoded_df)


def load_plan_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load decision for each completion message, and write the list of files to load to a scratch path."""
    listings_df = read_table(spark, data_dir, "bucket_listings")
    decoded_df = messages.decode_completions(
        read_table(spark, data_dir, "run_messages"), names_only=True
    )
    plan_df = materialize(folders.plan_loads(decoded_df, listings_df), "load-plan")
    write_parquet(
        folders.list_files_to_load(plan_df, listings_df),
        new_scratch_path(spark, "files-to-load"),
    )
    return plan_df.select(
        "message_id",
        "deployment_id",
        "decision",
        "table_count",
        "file_count",
        "total_bytes",
    )


def output_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the commit state, data files and leftover temporary bytes of each listed output folder."""
    return folders.audit_folders(read_table(spark, data_dir, "bucket_listings"))


def stale_output_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find output folders that appeared committed when a run ended, but were written by an earlier run."""
    return folders.find_stale_folders(
        run_durations(spark, data_dir), read_table(spark, data_dir, "bucket_listings")
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run outcomes for each deployment."""
    return runs.summarize_run_outcomes(read_table(spark, data_dir, "run_messages"))


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run durations by pairing each start message with the completion that follows it."""
    return runs.run_durations(read_table(spark, data_dir, "run_messages"))


def manifest_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes to a warehouse table's columns or types between successful runs."""
    return runs.detect_schema_drift(read_table(spark, data_dir, "run_messages"))
