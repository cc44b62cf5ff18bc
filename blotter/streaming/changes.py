"""Streaming jobs for change events, which may arrive out of order or more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.changes.incident_table import IncidentTable
from blotter.changes.versions import get_latest_changes
from blotter.operators.counting import COUNT_COLUMN
from blotter.reports.enrich import enrich
from blotter.storage import join_path
from blotter.streaming.job import StreamJob


class CurrentRecordsJob(StreamJob):
    """Maintains the table of current incident records.

    Spark's state store holds the latest change per ID, so only the IDs in each micro-batch are written.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.records = IncidentTable(spark, join_path(location, "records"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_latest_changes(stream.drop("published_at"))

    def take_in(self, batch_df: DataFrame, version: int) -> None:
        self.records.versions.patch(batch_df, version)

    def result(self) -> DataFrame:
        return self.records.read()


class CorrectedCountsJob(StreamJob):
    """Maintains counts per year and category, retracting a record's contribution when it is updated or deleted."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.records = IncidentTable(spark, join_path(location, "records"))
        self.counts = self.table("counts", ["year", "primary_type"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        value_columns = ["date_text", "primary_type", "arrest_text"]
        return stream.select(
            "incident_id", "updated_at", "change_id", "deleted", *value_columns
        )

    def take_in(self, batch_df: DataFrame, version: int) -> None:
        weight = F.col("weight")
        counts = enrich(
            self.records.merge(batch_df, version, for_counting=True)
        ).select(
            *self.counts.key,
            weight.alias(COUNT_COLUMN),
            F.when(F.col("arrest"), weight).otherwise(0).alias("arrest_count"),
        )
        if version:
            counts = counts.unionByName(self.counts.read(version - 1))
        totals = counts.groupBy(*self.counts.key).agg(
            *(F.sum(name).alias(name) for name in (COUNT_COLUMN, "arrest_count"))
        )
        self.counts.overwrite(totals.filter(F.col(COUNT_COLUMN) > 0), version)

    def result(self) -> DataFrame:
        return self.counts.read()
