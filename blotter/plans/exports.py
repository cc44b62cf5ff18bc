"""Jobs that export incident data as a CSV report, enriched Parquet, or a warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import empty_to_null
from blotter.operators.counting import count_by
from blotter.reports.enrich import enrich
from blotter.sinks.files import write_csv, write_parquet
from blotter.sinks.warehouse import Warehouse
from blotter.sources.tables import read_parquet


def export_label_counts(incidents: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with one CSV file of counts by year, category and location, and read it back.

    CSV cannot distinguish empty strings from nulls, so empty strings are converted to null before counting.
    """
    labels = [
        empty_to_null(label).alias(label)
        for label in ("primary_type", "location_description")
    ]
    return write_csv(count_by(enrich(incidents), "year", *labels), output_dir)


def write_enriched(incidents: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with the enriched incidents and return them, so later reports can skip parsing.

    There is no shuffle or partitioning: each input task writes its own file.
    """
    return write_parquet(enrich(incidents), output_dir)


def summarize_months(enriched: DataFrame) -> DataFrame:
    """Compute control totals per year and month, to reconcile a stored copy with its source."""
    return enriched.groupBy("year", "month").agg(
        F.count("*").alias("row_count"),
        F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at"),
        F.coalesce(F.sum(F.length("description")), F.lit(0)).alias("description_chars"),
    )


def summarize_categories(df: DataFrame) -> DataFrame:
    """Compute control totals per category, along with the table's column names, to validate a load."""
    return df.groupBy("primary_type").agg(
        F.count("*").alias("row_count"),
        F.min("incident_id").alias("min_id"),
        F.max("incident_id").alias("max_id"),
        F.coalesce(F.sum(F.length("description")), F.lit(0)).alias("description_chars"),
        F.lit(",".join(df.columns)).alias("column_names"),
    )


def load_table(warehouse: Warehouse, table_name: str, path: str) -> int:
    """Create or replace a table from the Parquet files at ``path``, using their schema."""
    return warehouse.replace(table_name, read_parquet(warehouse.spark, path))
