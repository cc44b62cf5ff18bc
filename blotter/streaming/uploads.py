"""Streaming ingestion of zipped and plain CSV uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import parse_flag
from blotter.sources import uploads
from blotter.sources.csv_records import extract_incident_records
from blotter.streaming.job import StreamJob


class UploadIngestJob(StreamJob):
    """Ingests each dataset's records exactly once from a stream of uploads.

    A plain CSV takes precedence over its archive: it replaces any records extracted from the archive,
    and an archive that arrives after it is ignored.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.datasets = self.table("datasets", ["dataset"])
        self.records = self.table("records", ["dataset"])

    def take_in(self, batch_df: DataFrame, version: int) -> None:
        is_plain = F.col("outcome") == "plain"
        new_uploads = uploads.deduplicate_uploads(
            batch_df,
            self.datasets.read(version - 1).filter(is_plain) if version else None,
        )
        scan = uploads.scan_datasets(new_uploads)
        inspected_df = self.datasets.patch(scan.inspected, version)

        # Emit tombstones so that even an empty plain CSV replaces the records from its archive.
        tombstones = inspected_df.filter(is_plain).select("dataset")
        records = extract_incident_records(scan.blocks).unionByName(
            tombstones, allowMissingColumns=True
        )
        self.records.patch(records, version, removed=F.col("source").isNull())

    def unusable_archives(self) -> DataFrame:
        """Return datasets whose only upload is an unusable archive, with the failure reason."""
        return uploads.unusable_archives(self.datasets.read())

    def result(self) -> DataFrame:
        """Return the source, record count and arrest count for each stored dataset."""
        counts = F.count("*").alias("record_count"), F.count_if(
            parse_flag("arrest_text")
        ).alias("arrest_count")
        return self.records.read().groupBy("dataset", "source").agg(*counts)
