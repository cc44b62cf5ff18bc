"""Input readers shared by the built-in queries of every package.

A built-in query takes ``(spark, data_dir)`` and returns a DataFrame. It reads the tables in
``data_dir`` and writes any persisted data to the scratch directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blotter.reports.enrich import enrich
from blotter.sources.tables import read_table
from blotter.sources.uploads import uploads_from_objects

# The built-in queries pin the as-of year and export end date so that results do not depend on the current date.
AS_OF_YEAR = 2020
LAST_EXPORTED_DAY = date(2018, 12, 31)


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw incident export."""
    return read_table(spark, data_dir, "incidents")


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inserts, updates and deletes recorded after the export."""
    return read_table(spark, data_dir, "incident_changes")


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of when each exported record was entered."""
    return read_table(spark, data_dir, "incident_entries")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the objects in the upload bucket as upload records."""
    return uploads_from_objects(read_table(spark, data_dir, "landing_files"))


def read_shifted_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and enrich the export, shifting dates forward 1,095 days to the reporting calendar."""
    return enrich(incidents(spark, data_dir))


def read_unshifted_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and enrich the export, keeping the original dates."""
    return enrich(incidents(spark, data_dir), shift_days=0)
