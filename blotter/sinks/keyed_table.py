"""A merge-on-read Parquet table that supports upserts by key without rewriting unchanged rows."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from blotter.operators.joins import (
    detect_hot_keys,
    is_broadcastable,
    join_null_safe,
    join_broadcast_or_salted,
)
from blotter.storage import (
    join_path,
    get_folder_size,
    is_committed,
    list_names,
    literal_pattern,
    materialize,
    remove_temp_folder,
    new_scratch_path,
)

MAX_DELTAS = 16

# Keys are hashed into NUM_BUCKETS buckets. Each range of NEIGHBOURS integers shares one, to co-locate recent ids.
NUM_BUCKETS = 1 << 16
NEIGHBOURS = 256

_METADATA_COLUMNS = ("_version", "_removed", "_bucket")


class _VersionFolder(NamedTuple):
    """A folder with the changes of versions ``first`` through ``last``. It is a full snapshot if ``first`` is 0."""

    first: int
    last: int


class KeySubset(NamedTuple):
    """All rows in ``folder`` for a subset of keys, materialized at ``path``."""

    folder: _VersionFolder
    path: str


class KeyedTable:
    """A versioned table under ``location``: a full snapshot followed by deltas that contain the changed keys.

    Each key resolves to its rows in the latest folder that contains it. A version is committed once its folder
    has the ``_SUCCESS`` marker, so partial writes are never visible and rewriting the same version is safe.
    After ``max_patches`` deltas, the latest folders are compacted into one to keep reads cheap.

    Rows are looked up by the first ``lookup_columns`` key columns. Files are clustered by a hash bucket of those
    columns, so Parquet skips row groups that contain none of the requested buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        max_patches: int = MAX_DELTAS,
        lookup_columns: int = 1,
    ) -> None:
        self.spark = spark
        self.location = location
        self.key = list(key)
        self.max_patches = max_patches
        self._clustered_by = self.key[:lookup_columns]
        self._schema = None

    def latest_version(self) -> int | None:
        """Return the latest version number, or None if nothing has been committed."""
        folders = self._folders_of(None)
        return folders[0].last if folders else None

    def columns(self) -> list[str]:
        """Return the table's column names."""
        return (
            self._scan(self._stored_folders(None)[-1:]).drop(*_METADATA_COLUMNS).columns
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        return _drop_tombstones(self._newest_rows(self._stored_folders(version)))

    def lookup(
        self,
        keys_df: DataFrame,
        version: int | None = None,
        key_subset: KeySubset | None = None,
    ) -> DataFrame:
        """Return the rows that match ``keys_df`` on its key columns, which must include the lookup columns.

        ``keys_df`` should be materialized because it is read several times. Only its buckets are scanned, versions
        are resolved only for matching rows, and the table is not shuffled if the keys can be broadcast.
        A ``key_subset`` must cover all of the keys and is read in place of its source folder.
        """
        folders = self._stored_folders(version)
        join_keys = [name for name in self.key if name in keys_df.columns]
        if key_subset is not None and key_subset.folder == folders[-1]:
            folders = [*folders[:-1], key_subset]
        keys_df = keys_df.select(*join_keys)
        buckets, can_broadcast = keys_df.agg(
            F.collect_set(self._bucket_of(keys_df)), is_broadcastable(keys_df)
        ).first()
        bucket_filter = _in_buckets(buckets)
        lookup_keys_df = F.broadcast(keys_df) if can_broadcast else keys_df.distinct()
        hot_keys = (
            None
            if can_broadcast
            else detect_hot_keys(self._scan(folders).filter(bucket_filter), join_keys)
        )

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return join_null_safe(
                df.filter(bucket_filter),
                lookup_keys_df,
                join_keys,
                "left_semi",
                hot_keys,
            )

        return _drop_tombstones(
            self._newest_rows(
                folders,
                filter_by_keys,
                few_keys=can_broadcast and join_keys == self.key,
            )
        )

    @contextmanager
    def excerpt(
        self, keys_df: DataFrame, version: int | None = None
    ) -> Iterator[KeySubset]:
        """Temporarily materialize the snapshot rows for ``keys_df``, so that multiple lookups share one snapshot scan.

        The keys for all lookups are broadcast as one array of hashes per bucket, which uses far less memory
        than one row per key. Hash collisions may copy extra rows, but lookups never return them.
        """
        snapshot = self._stored_folders(version)[-1]
        key_hash = F.hash(*(F.col(name).cast("string") for name in self.key))
        keys_by_bucket = keys_df.groupBy(self._bucket_of(keys_df).alias("_bucket"))
        hashes_df = materialize(
            keys_by_bucket.agg(F.collect_set(key_hash).alias("_hashes")), "wanted-keys"
        )
        buckets, can_broadcast = hashes_df.agg(
            F.collect_set("_bucket"), is_broadcastable(hashes_df)
        ).first()
        df = self._scan([snapshot]).filter(_in_buckets(buckets))
        if can_broadcast:
            df = df.join(F.broadcast(hashes_df), "_bucket").filter(
                F.array_contains("_hashes", key_hash)
            )
        else:
            distinct_keys_df = keys_df.select(*self.key).distinct()
            df = join_null_safe(
                df,
                distinct_keys_df,
                self.key,
                "left_semi",
                detect_hot_keys(df, self.key),
            )
        path = new_scratch_path(self.spark, "excerpt")
        try:
            df.drop("_hashes").write.parquet(path)
            yield KeySubset(snapshot, path)
        finally:
            remove_temp_folder(self.spark, path)

    def unseen(self, df: DataFrame, version: int) -> DataFrame:
        """Return the distinct rows of ``df`` whose key is not in the table before ``version``.

        Unlike streaming ``dropDuplicates``, this deduplicates within each task before the shuffle.
        """
        if not self._folders_of(version - 1):
            return df.distinct()
        df = materialize(df.distinct(), "arrivals")
        return join_null_safe(
            df, self.lookup(df, version - 1).select(*self.key), self.key, "left_anti"
        )

    def overwrite(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as a full snapshot at ``version`` and return the written rows."""
        return self._write(df, _VersionFolder(0, version), F.lit(False))

    def patch(
        self, df: DataFrame, version: int, removed: Column | None = None
    ) -> DataFrame:
        """Upsert ``df`` at ``version``, replacing all rows for its keys, and return the written delta.

        Rows that match ``removed`` are tombstones: they delete their key's older rows and are excluded from reads.
        """
        if len(previous_folders := self._folders_of(version - 1)) > self.max_patches:
            self._merge_newest(previous_folders)
        return self._write(
            df,
            _VersionFolder(version, version),
            F.lit(False) if removed is None else removed,
        )

    def accumulate(
        self, df: DataFrame, version: int, aggregates: Sequence[Column]
    ) -> DataFrame:
        """Upsert the keys in ``df`` with ``aggregates`` computed over the incoming and stored rows.

        The aggregates must accept their own output as input, as sum, min and max do.
        """
        totals_df = df.groupBy(*self.key).agg(*aggregates)
        if self._folders_of(version - 1):
            totals_df = materialize(totals_df, "totals")
            totals_df = (
                self.lookup(totals_df, version - 1)
                .unionByName(totals_df)
                .groupBy(*self.key)
                .agg(*aggregates)
            )
        return self.patch(totals_df, version)

    def superseded_folders(self) -> list[str]:
        """List the folders not needed to read or replay the latest version, for a retention job."""
        latest = self.latest_version() or 0
        required_folders = {*self._folders_of(latest), *self._folders_of(latest - 1)}
        return [
            self._path(folder)
            for folder in self._all_folders()
            if folder.last < latest and folder not in required_folders
        ]

    def _merge_newest(self, folders: Sequence[_VersionFolder]) -> None:
        """Compact back to the oldest folder no larger than all newer ones combined, so large ones are rarely rewritten."""
        sizes = [get_folder_size(self.spark, self._path(folder)) for folder in folders]
        oldest_index = max(
            (
                index
                for index in range(1, len(sizes))
                if sizes[index] <= sum(sizes[:index])
            ),
            default=1,
        )
        compacted_folder = _VersionFolder(folders[oldest_index].first, folders[0].last)
        df = self._newest_rows(folders[: oldest_index + 1])
        # A tombstone must be retained as long as an older folder may contain its key.
        self._write(
            df if compacted_folder.first else df.filter(~F.col("_removed")),
            compacted_folder,
            F.col("_removed"),
        )

    def _newest_rows(
        self,
        folders: Sequence[_VersionFolder | KeySubset],
        filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
        few_keys: bool = False,
    ) -> DataFrame:
        """Return the rows that pass ``filter_rows`` and are not superseded by a later delta."""
        df = filter_rows(self._scan(folders))
        if len(folders) == 1:
            return df
        # Aggregate only the delta keys; the large base folder is just filtered against them.
        latest_versions_df = (
            filter_rows(self._scan(folders[:-1]))
            .groupBy(*self.key)
            .agg(F.max("_version").alias("_newest"))
        )
        if few_keys:
            joined_df = join_null_safe(
                df, F.broadcast(latest_versions_df), self.key, "left"
            )
        else:
            joined_df = join_broadcast_or_salted(
                df, latest_versions_df, self.key, "left"
            )
        return joined_df.filter(
            F.col("_version") == F.coalesce("_newest", "_version")
        ).drop("_newest")

    def _write(
        self, df: DataFrame, folder: _VersionFolder, removed: Column
    ) -> DataFrame:
        versioned_df = df.withColumns(
            dict(
                zip(
                    _METADATA_COLUMNS,
                    (F.lit(folder.last).cast("long"), removed, self._bucket_of(df)),
                )
            )
        )
        clustered_df = versioned_df.hint("rebalance", "_bucket").sortWithinPartitions(
            "_bucket", *self.key
        )
        clustered_df.write.mode("overwrite").parquet(self._path(folder))
        self._schema = versioned_df.schema
        return self._scan([folder]).drop(*_METADATA_COLUMNS)

    def _bucket_of(self, df: DataFrame) -> Column:
        *leading_cols, last_col = self._clustered_by
        range_key = (
            F.floor(F.col(last_col) / NEIGHBOURS)
            if isinstance(df.schema[last_col].dataType, IntegralType)
            else last_col
        )
        return F.pmod(
            F.hash(*(F.col(name).cast("string") for name in leading_cols), range_key),
            F.lit(NUM_BUCKETS),
        )

    def _scan(self, folders: Sequence[_VersionFolder | KeySubset]) -> DataFrame:
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        paths = (
            folder.path if isinstance(folder, KeySubset) else self._path(folder)
            for folder in folders
        )
        return reader.parquet(*map(literal_pattern, paths))

    def _path(self, folder: _VersionFolder) -> str:
        return join_path(self.location, f"{folder.first:09d}-{folder.last:09d}")

    def _all_folders(self) -> list[_VersionFolder]:
        """List all version folders, newest first, with each compacted folder before the ones it replaces."""
        matches = (
            re.fullmatch(r"(\d+)-(\d+)", name)
            for name in list_names(self.spark, self.location)
        )
        folders = (
            _VersionFolder(int(match[1]), int(match[2])) for match in matches if match
        )
        return sorted(folders, key=lambda folder: (-folder.last, folder.first))

    def _stored_folders(self, version: int | None) -> list[_VersionFolder]:
        folders = self._folders_of(version)
        if not folders:
            raise FileNotFoundError(f"no table is stored at {self.location}")
        return folders

    def _folders_of(self, version: int | None) -> list[_VersionFolder]:
        """List the committed folders that make up ``version``, newest first, back to the last snapshot."""
        folders = []
        for folder in self._all_folders():
            if (version is None or folder.last <= version) and is_committed(
                self.spark, self._path(folder)
            ):
                folders.append(folder)
                version = folder.first - 1
        return folders


def _in_buckets(buckets: Sequence[int]) -> Column:
    bucket_list = ", ".join(map(str, buckets)) or "NULL"
    return (
        F.expr(f"_bucket IN ({bucket_list})")
        if 2 * len(buckets) < NUM_BUCKETS
        else F.lit(True)
    )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("_removed")).drop(*_METADATA_COLUMNS)
