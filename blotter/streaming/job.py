"""Base class and state store settings for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blotter.session import temporary_settings
from blotter.sinks.keyed_table import KeyedTable
from blotter.storage import join_path, ensure_state_settings, short_lived_copies

# State never expires, so use RocksDB to keep it on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Consumes a stream and maintains tables under ``location``, alongside the query checkpoint.

    Records can arrive years late, so jobs use no watermark and never drop late data.
    Micro-batch N reads version N - 1 of each table and writes version N. A batch replayed after a
    restart rewrites the same version, which gives exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str, **settings: object) -> None:
        """Initialize the job. The stored tables depend on ``settings``, so these must match across restarts."""
        ensure_state_settings(spark, location, {"job": type(self).__name__, **settings})
        self.spark = spark
        self.location = location

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query.

        With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped. Otherwise it processes
        all available data and terminates.
        """
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with temporary_settings(self.spark, STATE_SETTINGS):
            return writer.foreachBatch(self._run_batch).start(
                checkpointLocation=join_path(self.location, "checkpoint")
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the current result."""
        self.start(stream).awaitTermination()
        return self.result()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, where Spark manages any state."""
        return stream

    @abstractmethod
    def take_in(self, batch_df: DataFrame, version: int) -> None:
        """Write one micro-batch of the prepared stream as the given version of the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's result from its stored tables."""

    def table(
        self, name: str, key: Sequence[str], lookup_columns: int = 1
    ) -> KeyedTable:
        """Return the keyed table ``name`` under the job's location."""
        return KeyedTable(
            self.spark,
            join_path(self.location, name),
            key,
            lookup_columns=lookup_columns,
        )

    def _run_batch(self, batch_df: DataFrame, version: int) -> None:
        with short_lived_copies(self.spark):
            self.take_in(batch_df, version)
