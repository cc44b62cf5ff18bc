"""The persisted incident table, updated by incremental merges instead of full reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.changes.versions import (
    add_change_columns,
    filter_newer_changes,
    get_latest_changes,
)
from blotter.operators.joins import join_broadcast_or_salted
from blotter.sinks.keyed_table import KeySubset, KeyedTable
from blotter.storage import materialize


class IncidentTable:
    """Incident rows keyed by id, each with its source ``change_id`` (null for rows loaded from the export).

    A merge reads only the parts of the table that contain its ids and writes only the changes. Deletes are
    kept as tombstones, so a late-arriving older change cannot restore a deleted record.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.versions = KeyedTable(spark, location, ["incident_id"])

    def exists(self) -> bool:
        """Return whether any version of the table has been written."""
        return self.versions.latest_version() is not None

    def load_export(self, incidents: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with the export, keeping duplicate rows."""
        self.versions.overwrite(
            add_change_columns(incidents),
            self._next_version() if version is None else version,
        )

    def merge(
        self,
        changes: DataFrame,
        version: int | None = None,
        for_counting: bool = False,
        excerpt: KeySubset | None = None,
    ) -> DataFrame:
        """Apply upserts and deletes, writing the next version or replacing the given ``version``.

        The merge is idempotent and tolerates out-of-order and duplicate changes, so it is safe to retry.
        Returns the row-level delta: removed rows with ``weight`` -1 and added rows with ``weight`` 1.
        Reading the delta repeats the lookup unless ``for_counting`` is set, which materializes the first lookup.
        Pass ``excerpt``, a subset of ``versions`` covering all changed ids, to avoid reading the snapshot.
        """
        version = self._next_version() if version is None else version
        if version == 0:
            added = self.versions.patch(
                get_latest_changes(changes.drop("published_at")), version
            )
            return _filter_active_records(added).withColumn("weight", F.lit(1))
        latest_changes = materialize(
            get_latest_changes(changes.select(*self.versions.columns())),
            "winning-changes",
        )
        existing = self.versions.lookup(latest_changes, version - 1, excerpt)
        if for_counting:
            existing = materialize(existing, "touched-rows")
        added = self.versions.patch(
            filter_newer_changes(latest_changes, existing), version
        )
        removed = join_broadcast_or_salted(
            existing, added.select(*self.versions.key), self.versions.key, "left_semi"
        )
        return _filter_active_records(
            added.withColumn("weight", F.lit(1)).unionByName(
                removed.withColumn("weight", F.lit(-1))
            )
        )

    def read(self) -> DataFrame:
        """Return the current records, excluding tombstones."""
        return _filter_active_records(self.versions.read())

    def _next_version(self) -> int:
        latest = self.versions.latest_version()
        return 0 if latest is None else latest + 1


def _filter_active_records(versions: DataFrame) -> DataFrame:
    return versions.filter(~F.col("deleted")).drop("deleted")
