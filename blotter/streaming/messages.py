"""Streaming jobs for control messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.calendar import period_number, shift_by
from blotter.monitoring.folders import plan_loads
from blotter.operators.joins import detect_hot_keys, join_null_safe
from blotter.sources.messages import (
    COMPLETION_TOPIC,
    START_TOPIC,
    unreadable,
    with_manifest,
)
from blotter.sources.tables import read_parquet
from blotter.storage import materialize
from blotter.streaming.job import StreamJob


class PublishStateJob(StreamJob):
    """Tracks the latest run to publish and the load count for each deployment's warehouse tables.

    Each message is evaluated once, on arrival, so its bucket listing must already exist at ``listings_location``.
    """

    def __init__(
        self, spark: SparkSession, location: str, listings_location: str
    ) -> None:
        super().__init__(spark, location)
        self.listings_location = listings_location
        self.state = self.table("state", ["deployment_id", "table_name"])
        self.messages = self.table("messages", ["message_id"])
        self.unreadable = self.table("unreadable", ["message_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("topic") == COMPLETION_TOPIC)

    def take_in(self, batch_df: DataFrame, version: int) -> None:
        decoded_df = self.messages.patch(
            with_manifest(self.messages.unseen(batch_df, version), names_only=True),
            version,
        )
        self.unreadable.patch(unreadable(decoded_df), version)

        # Message IDs increase over time, so pushing their range down to the scan skips most listings.
        min_id, max_id = decoded_df.agg(
            F.min("message_id"), F.max("message_id")
        ).first()
        listings = read_parquet(self.spark, self.listings_location)
        loads = plan_loads(
            decoded_df, listings.filter(F.col("message_id").between(min_id, max_id))
        ).select(
            "deployment_id",
            F.explode("table_names").alias("table_name"),
            "message_id",
            "published_at",
            F.lit(1).alias("load_count"),
        )
        latest_published_at = F.max("published_at").alias("published_at")
        latest_id = F.max_by(
            "message_id", F.struct("published_at", "message_id")
        ).alias("message_id")
        self.state.accumulate(
            loads,
            version,
            [latest_id, latest_published_at, F.sum("load_count").alias("load_count")],
        )

    def result(self) -> DataFrame:
        return self.state.read()


class RunTimeoutAlertsJob(StreamJob):
    """Alerts on run starts with no completion within ``timeout``; a late-arriving match clears the alert.

    Time is bucketed into periods of length ``timeout``. A start is matched if the last completion in its period
    is at or after the start, or the first completion in the next period is at or before its deadline. Only two
    completion timestamps are stored per deployment and period, which avoids join fan-out.
    Each micro-batch reads and writes only the affected periods and their neighbours.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        timeout: timedelta = timedelta(hours=1),
    ) -> None:
        super().__init__(spark, location, patience_seconds=timeout.total_seconds())
        self.patience = timeout
        self.periods = self.table(
            "periods", ["deployment_id", "period"], lookup_columns=2
        )
        self.unanswered = self.table("unanswered", self.periods.key, lookup_columns=2)
        self.clock = self.table("clock", ["published_at"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.drop("data").withColumn(
            "period", period_number("published_at", self.patience.total_seconds())
        )

    def take_in(self, batch_df: DataFrame, version: int) -> None:
        key = self.periods.key
        batch_df = materialize(batch_df, "messages")
        timestamps = batch_df.select("published_at")
        timestamps = (
            timestamps.union(self.clock.read(version - 1)) if version else timestamps
        )
        self.clock.overwrite(
            timestamps.agg(F.max("published_at").alias("published_at")), version
        )

        completions = batch_df.filter(F.col("topic") == COMPLETION_TOPIC)
        completions = completions.withColumns(
            dict.fromkeys(["first_answer", "last_answer"], F.col("published_at"))
        )
        bounds = [
            F.min("first_answer").alias("first_answer"),
            F.max("last_answer").alias("last_answer"),
        ]
        updated_periods = self.periods.accumulate(completions, version, bounds)

        starts = batch_df.filter(F.col("topic") == START_TOPIC).select(
            "message_id",
            "deployment_id",
            F.col("published_at").alias("started_at"),
            shift_by("published_at", self.patience).alias("deadline"),
            "period",
        )
        pending_starts = starts.limit(0)
        if version:
            affected_keys = _expand_to_adjacent_period(updated_periods, -1).union(
                starts.select(*key)
            )
            pending_starts = materialize(
                self.unanswered.lookup(affected_keys, version - 1), "waiting"
            )
        starts = materialize(starts.unionByName(pending_starts).distinct(), "starts")
        unmatched_starts = self._still_unanswered(
            starts, self.periods.lookup(_expand_to_adjacent_period(starts, 1), version)
        )
        # A tombstone (null message_id) clears a period whose starts have all been matched.
        updates = unmatched_starts.unionByName(
            pending_starts.select(*key).distinct(), allowMissingColumns=True
        )
        self.unanswered.patch(updates, version, removed=F.col("message_id").isNull())

    def result(self) -> DataFrame:
        """Return active alerts: unmatched starts whose deadline precedes the latest message timestamp."""
        latest_published_at = self.clock.read().agg(F.max("published_at")).scalar()
        return (
            self.unanswered.read()
            .filter(F.col("deadline") < latest_published_at)
            .drop("period")
        )

    def _still_unanswered(self, starts: DataFrame, periods: DataFrame) -> DataFrame:
        key = self.periods.key
        same_period = periods.select(*key, "last_answer")
        next_period = periods.withColumn("period", F.col("period") - 1).select(
            *key, "first_answer"
        )
        is_matched = (F.col("last_answer") >= F.col("started_at")) | (
            F.col("first_answer") <= F.col("deadline")
        )
        hot_keys = detect_hot_keys(starts, key)
        joined_df = join_null_safe(
            join_null_safe(starts, same_period, key, "left", hot_keys),
            next_period,
            key,
            "left",
            hot_keys,
        )
        return joined_df.filter(~is_matched.eqNullSafe(True)).select(*starts.columns)


def _expand_to_adjacent_period(df: DataFrame, offset: int) -> DataFrame:
    """Return each row's (deployment_id, period) key, plus the same key shifted by ``offset`` periods."""
    return df.select(
        "deployment_id",
        F.explode(F.array("period", F.col("period") + offset)).alias("period"),
    )
