"""Predefined data quality queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.inputs import changes, incidents, landing_files
from blotter.quality import audits, curation, duplicates, labels, validation
from blotter.sinks.warehouse import Warehouse
from blotter.sources.csv_records import extract_incident_records
from blotter.sources.tables import read_table
from blotter.sources.uploads import deduplicate_uploads, scan_datasets
from blotter.storage import new_scratch_path


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each upload for missing columns, ragged records, unparseable dates and duplicate file content."""
    return audits.audit_uploads(deduplicate_uploads(landing_files(spark, data_dir)))


def upload_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each upload's records that the reports double-count, and identify the first overlapping upload."""
    scan = scan_datasets(deduplicate_uploads(landing_files(spark, data_dir)))
    return audits.audit_upload_overlaps(extract_incident_records(scan.blocks))


def validated_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the export into accepted and quarantined rows, and count both per year and outcome."""
    return validation.ingest(
        incidents(spark, data_dir), new_scratch_path(spark, "validated")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export's string columns: missing values, cardinality, max length and most frequent value."""
    return audits.profile_columns(incidents(spark, data_dir))


def offense_code_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each (offense code, category) pair against the offense code lookup table."""
    return audits.check_offense_codes(
        incidents(spark, data_dir), read_table(spark, data_dir, "offense_codes")
    )


def yearly_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the yearly report's row counts with distinct record and case counts."""
    return audits.audit_yearly_overcount(incidents(spark, data_dir))


def calendar_shift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows where the 1,095-day shift differs from three calendar years, and rows with a wrong source year."""
    return audits.audit_calendar_shift(incidents(spark, data_dir))


def location_label_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw location label to its normalized form."""
    return labels.clean_location_labels(incidents(spark, data_dir))


def location_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each normalized location label to its canonical spelling."""
    return labels.group_spelling_variants(incidents(spark, data_dir))


def duplicate_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incident ID to a group of records that describe the same event."""
    return duplicates.find_duplicate_groups(incidents(spark, data_dir))


def curated_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current version of each incident with its category, location type and beat corrected."""
    lookup_tables = read_table(spark, data_dir, "offense_codes"), read_table(
        spark, data_dir, "beats"
    )
    curated = curation.curate(
        incidents(spark, data_dir), changes(spark, data_dir), *lookup_tables
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.replace("curated_incidents", curated)
    return warehouse.table("curated_incidents")
