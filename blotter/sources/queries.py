"""Predefined queries over the uploads in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import parse_flag
from blotter.inputs import landing_files
from blotter.sources import uploads
from blotter.sources.csv_records import extract_incident_records, infer_column_types
from blotter.storage import new_scratch_path


def archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract archives that have no plain CSV counterpart and return each dataset's outcome, size and digest."""
    datasets = uploads.deduplicate_uploads(landing_files(spark, data_dir))
    return uploads.extract_archives(datasets, new_scratch_path(spark, "extracted"))


def zip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read incident records from all zipped or plain uploads, listing unusable archives in a side output."""
    scan = uploads.scan_datasets(
        uploads.deduplicate_uploads(landing_files(spark, data_dir))
    )
    scan.list_unusable_archives(new_scratch_path(spark, "unusable-archives"))
    records = extract_incident_records(scan.blocks)
    return records.withColumn("arrest", parse_flag("arrest_text")).drop(
        "source", "arrest_text"
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every plain CSV upload."""
    plain_datasets = uploads.identify_datasets(landing_files(spark, data_dir)).filter(
        F.col("source") == "plain"
    )
    return infer_column_types(
        uploads.scan_datasets(plain_datasets, headers=None).blocks
    )
