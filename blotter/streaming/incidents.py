"""Streaming jobs for raw incident records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import (
    SECONDS_PER_HOUR,
    period_number,
    seconds_between,
    start_of_day,
)
from blotter.operators.counting import COUNT_COLUMN, count_by
from blotter.reports.enrich import filter_dated, enrich
from blotter.reports.standard import Report
from blotter.reports.tally import (
    finalize_reports,
    union_reports,
    aggregate_report_counts,
    get_count_keys,
)
from blotter.sinks.warehouse import Warehouse
from blotter.storage import materialize
from blotter.streaming.job import StreamJob

# Length of a span (time bucket) in session gaps. A session is stored once for each span it overlaps.
GAPS_PER_SPAN = 32


class LiveReportsJob(StreamJob):
    """Maintains one running aggregate for all ``reports`` and overwrites their tables after every micro-batch."""

    output_mode = "update"

    def __init__(
        self, warehouse: Warehouse, location: str, reports: Sequence[Report]
    ) -> None:
        super().__init__(
            warehouse.spark,
            location,
            **{report.name: report.scope for report in reports},
        )
        self.warehouse = warehouse
        self.reports = reports
        self.counts = self.table("tally", get_count_keys(reports))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return aggregate_report_counts(enrich(stream), self.reports)

    def take_in(self, batch_df: DataFrame, version: int) -> None:
        self.counts.patch(batch_df, version)
        self.warehouse.replace_all(
            finalize_reports(self.counts.read(version), self.reports)
        )

    def result(self) -> DataFrame:
        return union_reports(
            self.warehouse.tables(report.name for report in self.reports)
        )


class SlidingDistrictCountsJob(StreamJob):
    """Counts distinct events per district in sliding windows of ``days`` days, starting at each midnight.

    New events are pre-aggregated by day, so only the daily counts are expanded into overlapping windows.
    """

    def __init__(self, spark: SparkSession, location: str, days: int = 7) -> None:
        super().__init__(spark, location, days=days)
        self.days = days
        self.events = self.table(
            "events", ["incident_id", "district_id", "occurred_at"]
        )
        self.windows = self.table(
            "windows", ["district_id", "window_start", "window_end"], lookup_columns=2
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_dated(enrich(stream, shift_days=0)).select(*self.events.key)

    def take_in(self, batch_df: DataFrame, version: int) -> None:
        new_events = self.events.patch(self.events.unseen(batch_df, version), version)
        daily_counts = count_by(
            new_events, "district_id", start_of_day("occurred_at").alias("day")
        )
        windowed_df = daily_counts.select(
            "district_id", F.window("day", f"{self.days} days", "1 day"), COUNT_COLUMN
        )
        bounds = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        self.windows.accumulate(
            windowed_df.withColumns(bounds),
            version,
            [F.sum(COUNT_COLUMN).alias(COUNT_COLUMN)],
        )

    def result(self) -> DataFrame:
        return self.windows.read()


class BlockBurstsJob(StreamJob):
    """Detects sessions of at least ``min_rows`` incidents on a block, each within ``gap_hours`` of the previous one.

    Spark's session windows require a watermark and sort all of a block's rows in one task. Instead, each
    batch is pre-aggregated into one partial session per block and ``gap_hours`` period, since rows in the same
    period always share a session. These are merged only with stored sessions that are close in time, and
    only changed sessions are written.
    """

    def __init__(
        self, spark: SparkSession, location: str, gap_hours: int = 24, min_rows: int = 3
    ) -> None:
        super().__init__(spark, location, gap_hours=gap_hours)
        self.gap_seconds = gap_hours * SECONDS_PER_HOUR
        self.min_rows = min_rows
        self.stretches = self.table(
            "stretches", ["block", "span", "first_at"], lookup_columns=2
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return enrich(stream, shift_days=0).select("block", "occurred_at").dropna()

    def take_in(self, batch_df: DataFrame, version: int) -> None:
        bounds = F.min("occurred_at").alias("first_at"), F.max("occurred_at").alias(
            "last_at"
        )
        by_period = batch_df.groupBy(
            "block", period_number("occurred_at", self.gap_seconds).alias("period")
        )
        sessions = by_period.agg(
            *bounds, F.count("*").alias(COUNT_COLUMN), F.lit(True).alias("is_new")
        ).drop("period")
        if version:
            sessions = materialize(sessions, "new-stretches")
            lookup_keys = sessions.select("block", self._spans(self.gap_seconds))
            stored_sessions = (
                self.stretches.lookup(lookup_keys, version - 1).drop("span").distinct()
            )
            sessions = sessions.unionByName(
                stored_sessions.withColumn("is_new", F.lit(False))
            )
        self.stretches.patch(
            self._merge(sessions).select("*", self._spans()),
            version,
            removed=F.col(COUNT_COLUMN).isNull(),
        )

    def result(self) -> DataFrame:
        is_first_span = F.col("span") == self._span("first_at", 0)
        return (
            self.stretches.read()
            .filter(is_first_span & (F.col(COUNT_COLUMN) >= self.min_rows))
            .drop("span")
        )

    def _span(self, timestamp_col: str, offset_seconds: int) -> Column:
        return F.floor(
            (F.unix_seconds(timestamp_col) + offset_seconds)
            / (GAPS_PER_SPAN * self.gap_seconds)
        )

    def _spans(self, margin: int = 0) -> Column:
        return F.explode(
            F.sequence(self._span("first_at", -margin), self._span("last_at", margin))
        ).alias("span")

    def _merge(self, sessions: DataFrame) -> DataFrame:
        """Return merged sessions that contain new data, plus null-count tombstones for superseded stored sessions."""
        block_window = Window.partitionBy("block").orderBy("first_at", "is_new")
        previous_end = F.max("last_at").over(
            block_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = F.coalesce(
            seconds_between(previous_end, "first_at") > self.gap_seconds, F.lit(True)
        )
        numbered_df = sessions.withColumn("opens", is_session_start).withColumn(
            "stretch", F.count_if("opens").over(block_window)
        )

        session_window = Window.partitionBy("block", "stretch")
        merged_df = numbered_df.withColumns(
            {
                "last_at": F.max("last_at").over(session_window),
                COUNT_COLUMN: F.when(
                    F.col("opens"), F.sum(COUNT_COLUMN).over(session_window)
                ),
                "changed": F.bool_or("is_new").over(session_window),
            }
        )
        return merged_df.filter("changed AND (opens OR NOT is_new)").select(
            "block", "first_at", "last_at", COUNT_COLUMN
        )
