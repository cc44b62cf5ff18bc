"""The catalog database that reports are published to."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.session import run_concurrently
from blotter.sources.files import read_committed
from blotter.storage import join_path, list_names, remove_temp_folder, new_scratch_path

log = logging.getLogger(__name__)


def validate_identifier(name: str | None) -> str:
    """Validate and return a table or database name, rejecting any that could escape its folder or database."""
    if name is None or not re.fullmatch(r"[A-Za-z0-9]\w*", name, re.ASCII):
        raise ValueError(
            f"{name!r} is not a usable name: use letters, digits and inner underscores"
        )
    return name


class Warehouse:
    """A database in the session catalog, created at ``location`` if it does not exist."""

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.database = validate_identifier(database)
        create_sql = f"CREATE DATABASE IF NOT EXISTS `{database}`"
        if location is None:
            spark.sql(create_sql)
        else:
            spark.sql(f"{create_sql} LOCATION :location", {"location": location})
        self._location = unquote(spark.catalog.getDatabase(database).locationUri)
        self._own_loads: dict[str, list[str]] = defaultdict(list)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty database in the scratch folder."""
        return cls(
            spark, f"blotter_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
        )

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.table(self._full_name(name))

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read several tables, keyed by name."""
        return {name: self.table(name) for name in names}

    def replace(self, name: str, df: DataFrame) -> int:
        """Create the table or replace its data and schema, all or nothing. Log and return the new row count.

        Each load is written to a new folder, and the table is pointed at it only after the write completes.
        Readers therefore see the last successful load while a load is running or after one fails.
        """
        load_path = join_path(
            self._loads_of(name),
            f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}",
        )
        try:
            df.write.parquet(load_path)
            written_df = read_committed(self.spark, load_path, schema=df.schema)
            row_count = written_df.count()
        except Exception:
            log.error(
                "loading %s.%s failed, so it keeps what it held", self.database, name
            )
            remove_temp_folder(self.spark, load_path)
            raise
        self._point(name, load_path, written_df.schema)
        log.info("%s.%s now holds %d rows", self.database, name, row_count)

        # Retain the previous load for in-flight readers.
        self._own_loads[name].append(load_path)
        if len(self._own_loads[name]) > 2:
            remove_temp_folder(self.spark, self._own_loads[name].pop(0))
        return row_count

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Replace several tables concurrently and return the row count of each."""
        row_counts = run_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )
        return dict(zip(tables, row_counts))

    def superseded_folders(self, name: str) -> list[str]:
        """List the load folders older than the table's current load, for a retention job."""
        loads_root = self._loads_of(name)
        current_load = self._current_load(name) or ""
        return [
            join_path(loads_root, load)
            for load in list_names(self.spark, loads_root)
            if load < current_load
        ]

    def _point(self, name: str, load_path: str, schema: StructType) -> None:
        """Repoint the table: one catalog update if the schema is unchanged, otherwise two renames, rolled back on failure."""
        table = self._full_name(name)
        catalog = self.spark.catalog
        if not catalog.tableExists(table):
            catalog.createTable(table, load_path, "parquet", schema)
        elif self._current_load(name) and self.table(name).schema == schema:
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION :folder", {"folder": load_path}
            )
        else:
            staging_table, backup_table = (
                self._full_name(f"{name}_{uuid.uuid4().hex}") for _ in range(2)
            )
            catalog.createTable(staging_table, load_path, "parquet", schema)
            try:
                self.spark.sql(f"ALTER TABLE {table} RENAME TO {backup_table}")
                self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")
            finally:
                if not catalog.tableExists(table):
                    self.spark.sql(f"ALTER TABLE {backup_table} RENAME TO {table}")
                for temp_table in (staging_table, backup_table):
                    self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")
        catalog.refreshTable(table)

    def _current_load(self, name: str) -> str | None:
        """Return the folder name of the table's current load, or None if the table was not created by this class."""
        metadata_json = self.spark.sql(
            f"DESCRIBE EXTENDED {self._full_name(name)} AS JSON"
        ).first()[0]
        loads_root, _, load = (
            json.loads(metadata_json).get("location", "").rpartition("/")
        )
        return load if loads_root.endswith(f"/{name}.loads") else None

    def _loads_of(self, name: str) -> str:
        return join_path(self._location, f"{validate_identifier(name)}.loads")

    def _full_name(self, name: str) -> str:
        return f"`{self.database}`.`{validate_identifier(name)}`"
