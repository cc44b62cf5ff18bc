"""Built-in queries over the export and change feed in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.changes import versions
from blotter.changes.incident_table import IncidentTable
from blotter.changes.refresh import ReportRefresher
from blotter.inputs import AS_OF_YEAR, changes, incidents
from blotter.reports.enrich import REPORT_COLUMNS
from blotter.reports.standard import standard_reports
from blotter.reports.tally import union_reports
from blotter.sinks.warehouse import Warehouse
from blotter.storage import materialize, new_scratch_path


def latest_incident_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest row per incident as a table and return its report columns."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        "latest_incidents", versions.get_latest_versions(incidents(spark, data_dir))
    )
    return warehouse.table("latest_incidents").select(
        "incident_id", *REPORT_COLUMNS, "updated_at", "row_count"
    )


def incident_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into a table, merge all changes and return its report columns."""
    table = IncidentTable(spark, new_scratch_path(spark, "incidents"))
    table.load_export(incidents(spark, data_dir))
    table.merge(changes(spark, data_dir))
    return table.read().select(
        "incident_id", *REPORT_COLUMNS, "updated_at", "change_id"
    )


def incident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the SCD Type 2 history of each incident's category and arrest value."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        "incident_history",
        versions.build_history(incidents(spark, data_dir), changes(spark, data_dir)),
    )
    return warehouse.table("incident_history")


def incremental_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five reports, refresh them from each month's changes, and return the final tables."""
    warehouse = Warehouse.scratch(spark)
    reports = standard_reports(AS_OF_YEAR)
    refresher = ReportRefresher(warehouse, new_scratch_path(spark, "refresh"), reports)
    refresher.start_from(incidents(spark, data_dir))
    refresher.take_in_by_month(changes(spark, data_dir))
    return union_reports(warehouse.tables(report.name for report in reports))


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly counts per category that differ after applying all changes."""
    return versions.compute_restatement(
        incidents(spark, data_dir), changes(spark, data_dir)
    )


def reclassification_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count category reclassifications, arrest flag changes and deletes."""
    history = materialize(
        versions.build_history(incidents(spark, data_dir), changes(spark, data_dir)),
        "history",
    )
    return versions.count_reclassifications(history)
