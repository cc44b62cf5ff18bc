"""Validate the raw export and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import empty_to_null
from blotter.operators.columns import require_columns
from blotter.operators.counting import count_by
from blotter.reports.enrich import REPORT_COLUMNS, enrich
from blotter.session import run_concurrently
from blotter.sinks.files import write_parquet
from blotter.storage import join_path

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def split_valid(incidents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid rows with a parsed, unshifted timestamp and arrest flag, and raw invalid rows with a ``reason``."""
    require_columns(incidents, REPORT_COLUMNS)
    reason = (
        F.when(empty_to_null("date_text").isNull(), "missing_date")
        .when(F.col("occurred_at").isNull(), "bad_date")
        .when(empty_to_null("primary_type").isNull(), "missing_category")
        .when(empty_to_null("location_description").isNull(), "missing_location")
        .when(F.col("arrest").isNull(), "bad_arrest")
    )
    validated = enrich(incidents, shift_days=0).withColumn("reason", reason)
    raw_to_typed = {"date_text": "occurred_at", "arrest_text": "arrest"}
    accepted = validated.filter(F.col("reason").isNull()).select(
        *(raw_to_typed.get(name, name) for name in incidents.columns)
    )
    return accepted, validated.filter(F.col("reason").isNotNull()).select(
        *incidents.columns, "reason"
    )


def ingest(incidents: DataFrame, output_dir: str) -> DataFrame:
    """Validate incidents and overwrite the ``accepted`` and ``quarantine`` directories under ``output_dir``.

    Returns the number of rows written per ``source_year`` and ``outcome``.
    """
    outputs = zip(
        split_valid(incidents),
        (join_path(output_dir, ACCEPTED), join_path(output_dir, QUARANTINE)),
    )
    accepted, quarantined = run_concurrently(
        incidents.sparkSession, lambda output: write_parquet(*output), outputs
    )
    outcomes = accepted.select("source_year", F.lit(ACCEPTED).alias("outcome"))
    return count_by(
        outcomes.union(quarantined.select("source_year", "reason")),
        *outcomes.columns,
        name="row_count",
    )
