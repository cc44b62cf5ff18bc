"""Predefined queries that run the batch jobs on a directory of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.changes.versions import get_current_versions
from blotter.functions.text import empty_to_null
from blotter.inputs import AS_OF_YEAR, changes, incidents
from blotter.operators.counting import COUNT_COLUMN
from blotter.plans.archive_run import run_archives_to_warehouse
from blotter.plans.publish import publish
from blotter.plans.report_batch import read_reports, run_report_batch
from blotter.plans.upload_table import write_incident_table
from blotter.plans.verify import find_report_differences
from blotter.reports.classic import LEGACY_COLUMN_NAMES
from blotter.reports.enrich import REPORT_COLUMNS, enrich
from blotter.reports.standard import standard_reports
from blotter.reports.tally import union_reports
from blotter.sinks.warehouse import Warehouse
from blotter.sources.tables import table_location
from blotter.storage import new_scratch_path


def report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job on the export and read back all five reports."""
    return _run_and_read_back(spark, data_dir, per=())


def district_report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job partitioned by district and read back all reports."""
    return _run_and_read_back(spark, data_dir, per=["district_id"])


def archive_to_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the uploads and return all five reports from the published tables."""
    warehouse = Warehouse.scratch(spark)
    input_path = table_location(data_dir, "landing_files")
    output_dir = new_scratch_path(spark, "reports")
    manifest = run_archives_to_warehouse(
        spark, input_path, output_dir, warehouse.database, AS_OF_YEAR, allow_empty=True
    )
    return union_reports(warehouse.tables(manifest.table_names))


def uploads_to_incident_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all uploaded records to the typed incident table and return it with ``other_fields`` as a string."""
    df = write_incident_table(
        spark,
        table_location(data_dir, "landing_files"),
        new_scratch_path(spark, "tables"),
    )
    pairs = F.transform(
        "other_fields", lambda field: F.concat_ws("=", field["header"], field["value"])
    )
    return df.withColumn("other_fields", empty_to_null(F.array_join(pairs, "|")))


def classic_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the five reports with their legacy names and date-only metrics."""
    warehouse = Warehouse.scratch(spark)
    output_dir = new_scratch_path(spark, "reports")
    manifest = run_report_batch(
        incidents(spark, data_dir), output_dir, AS_OF_YEAR, classic=True
    )
    tables = warehouse.tables(publish(manifest.to_message(), output_dir, warehouse))
    return union_reports(
        {
            name: df.withColumnRenamed(LEGACY_COLUMN_NAMES[COUNT_COLUMN], COUNT_COLUMN)
            for name, df in tables.items()
        }
    )


def published_report_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export's reports and diff them against reports recomputed from the current records."""
    warehouse = Warehouse.scratch(spark)
    output_dir = new_scratch_path(spark, "reports")
    snapshot = incidents(spark, data_dir).select(
        "incident_id", "updated_at", *REPORT_COLUMNS
    )
    publish(
        run_report_batch(snapshot, output_dir, AS_OF_YEAR).to_message(),
        output_dir,
        warehouse,
    )
    current = get_current_versions(snapshot, changes(spark, data_dir))
    return find_report_differences(
        warehouse, enrich(current), standard_reports(AS_OF_YEAR)
    )


def _run_and_read_back(
    spark: SparkSession, data_dir: str, per: Sequence[str]
) -> DataFrame:
    output_dir = new_scratch_path(spark, "reports")
    manifest = run_report_batch(incidents(spark, data_dir), output_dir, AS_OF_YEAR, per)
    return union_reports(read_reports(spark, output_dir, manifest), per)
