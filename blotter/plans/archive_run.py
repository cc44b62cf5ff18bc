"""End-to-end pipeline from zipped or plain CSV uploads to fully refreshed warehouse tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from blotter.plans.manifest import Manifest
from blotter.plans.publish import publish
from blotter.plans.report_batch import run_report_batch
from blotter.sinks.warehouse import Warehouse
from blotter.sources import uploads
from blotter.sources.csv_records import extract_incident_records
from blotter.storage import join_path


def run_archives_to_warehouse(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    database: str,
    as_of_year: int | None = None,
    dataset: str | None = None,
    classic: bool = False,
    allow_empty: bool = False,
) -> Manifest:
    """Build reports from the uploads at ``input_path``, or from one ``dataset``, and publish to ``database``.

    Each archive is decompressed once, and no extracted files are left behind. Writes the list of unusable
    archives, one directory per report, and the manifest to ``output_dir``, and returns the manifest. Tables
    are replaced only if its status is SUCCESS. See ``run_report_batch`` for ``classic``.

    An input with no datasets is rejected unless ``allow_empty`` is set, since it would empty every table.
    """
    if not (input_path and output_dir):
        raise ValueError("an input and an output location are required")
    warehouse = Warehouse(spark, database)
    files = uploads.read_uploads(spark, input_path)
    if not allow_empty and uploads.identify_datasets(files).isEmpty():
        raise FileNotFoundError(f"there is no zipped or plain CSV file at {input_path}")
    datasets = (
        uploads.deduplicate_uploads(files)
        if dataset is None
        else uploads.require_dataset(files, dataset)
    )
    scan = uploads.scan_datasets(datasets)
    scan.list_unusable_archives(join_path(output_dir, uploads.UNUSABLE_ARCHIVES_FOLDER))
    manifest = run_report_batch(
        extract_incident_records(scan.blocks), output_dir, as_of_year, classic=classic
    )
    publish(manifest.to_message(), output_dir, warehouse)
    return manifest
