"""Incremental refresh of the published reports from batches of changes."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import storage
from blotter.changes.incident_table import IncidentTable
from blotter.functions.calendar import extract_month, extract_year
from blotter.reports.enrich import REPORT_COLUMNS, enrich
from blotter.reports.standard import Report
from blotter.reports.tally import (
    merge_report_counts,
    finalize_reports,
    aggregate_report_counts,
    get_count_keys,
)
from blotter.sinks.keyed_table import KeySubset, KeyedTable
from blotter.sinks.warehouse import Warehouse


class ReportRefresher:
    """Publishes and incrementally refreshes ``reports``, storing records and aggregate counts under ``location``.

    Each batch is merged into the records, and only the removed and added rows are aggregated. The counts
    are committed last and determine the next version number, so a batch interrupted at any point is
    replayed against the same prior state. Each location is tied to a single set of reports.
    """

    def __init__(
        self, warehouse: Warehouse, location: str, reports: Sequence[Report]
    ) -> None:
        storage.ensure_state_settings(
            warehouse.spark, location, {report.name: report.scope for report in reports}
        )
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.location = location
        self.reports = reports
        self.records = IncidentTable(self.spark, storage.join_path(location, "records"))
        self.counts = KeyedTable(
            self.spark, storage.join_path(location, "tally"), get_count_keys(reports)
        )

    def start_from(self, incidents: DataFrame) -> None:
        """Load the initial export, unless a previous run already did, and publish the reports."""
        if self.counts.latest_version() is None:
            self.records.load_export(
                incidents.select("incident_id", "updated_at", *REPORT_COLUMNS),
                version=0,
            )
            self.counts.overwrite(
                aggregate_report_counts(enrich(self.records.read()), self.reports),
                version=0,
            )
        self._publish(self.counts.read())

    def take_in(self, changes: DataFrame, excerpt: KeySubset | None = None) -> None:
        """Apply one batch of changes idempotently and replace the report tables."""
        latest = self._latest_version()
        with storage.short_lived_copies(self.spark):
            delta = enrich(
                self.records.merge(
                    changes, latest + 1, for_counting=True, excerpt=excerpt
                )
            )
            counts = merge_report_counts(
                self.counts.read(latest),
                aggregate_report_counts(delta, self.reports, weight=F.col("weight")),
            )
            self._publish(self.counts.overwrite(counts, latest + 1))

    def take_in_by_month(self, changes: DataFrame) -> None:
        """Apply changes in calendar-month batches by ``published_at``, skipping months with no new rows.

        When several months are pending, the stored records for all their ids are prefetched in a single scan.
        """
        published_at = F.col("published_at")
        table = self.records.versions
        changes = changes.withColumn(
            "_month", 12 * extract_year(published_at) + extract_month(published_at) - 1
        )
        pending_months = self._missing_receipts(changes)
        if not pending_months:
            return
        latest, key_subset = self._latest_version(), None
        in_range = (published_at >= _month_start(min(pending_months))) & (
            published_at < _month_start(max(pending_months) + 1)
        )
        backlog = changes.filter(
            in_range & F.col("_month").isin(*pending_months)
        ).select("_month", *table.columns())
        with storage.short_lived_copies(self.spark), ExitStack() as stack:
            if len(pending_months) > 1:
                # Materialize the backlog so concurrent appends cannot add ids missing from the prefetched subset.
                backlog = storage.materialize(backlog, "backlog")
                key_subset = stack.enter_context(table.excerpt(backlog, latest))
            for month, marker_path in pending_months.items():
                self.take_in(backlog.filter(F.col("_month") == month), key_subset)
                storage.write_text(self.spark, marker_path, "")

    def _missing_receipts(self, changes: DataFrame) -> dict[int, str]:
        """Return the completion marker path for each ``_month`` that is new or has new rows, oldest first."""
        marker_paths = {}
        for month, row_count in sorted(changes.groupBy("_month").count().collect()):
            start = _month_start(month)
            marker_name = f"{start.year:04d}-{start.month:02d}-with-{row_count}-rows"
            marker_paths[month] = storage.join_path(
                self.location, "months", marker_name
            )
        return {
            month: path
            for month, path in marker_paths.items()
            if not storage.exists(self.spark, path)
        }

    def _latest_version(self) -> int:
        latest = self.counts.latest_version()
        if latest is None:
            raise RuntimeError(f"no export has been taken in at {self.location}")
        return latest

    def _publish(self, counts: DataFrame) -> None:
        self.warehouse.replace_all(finalize_reports(counts, self.reports))


def _month_start(month_index: int) -> datetime:
    return datetime(month_index // 12, month_index % 12 + 1, 1, tzinfo=UTC)
