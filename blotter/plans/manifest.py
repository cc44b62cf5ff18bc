"""The run manifest, which records a run's final status and the tables it wrote."""

from __future__ import annotations

import base64
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blotter import storage
from blotter.session import create_local_dataframe
from blotter.sources.messages import SUCCESS, with_manifest

MANIFEST_FILE = "_manifest.json"

# Manifest status while a newer run is overwriting the previous run's output.
RUNNING = "RUNNING"


@dataclass(frozen=True)
class TableEntry:
    """A report's name (also its directory name), column names and Spark types."""

    name: str
    column_names: Sequence[str] = ()
    column_types: Sequence[str] = ()

    @classmethod
    def of(cls, name: str, df: DataFrame) -> TableEntry:
        """Create an entry from a report's schema without triggering a Spark job."""
        return cls(name, *zip(*df.dtypes))


@dataclass(frozen=True)
class Manifest:
    """A run's status and tables. A failed run lists the tables up to and including the one that failed."""

    status: str
    tables: Sequence[TableEntry] = ()

    @property
    def succeeded(self) -> bool:
        """Whether the run succeeded, meaning the listed directories are safe to read."""
        return self.status == SUCCESS

    @property
    def table_names(self) -> list[str]:
        """The deduplicated table names, in manifest order."""
        return list(dict.fromkeys(table.name for table in self.tables))

    def to_json(self) -> str:
        """Serialize the manifest to JSON."""
        tables = [
            {
                "table_name": table.name,
                "columns": {"names": table.column_names, "types": table.column_types},
            }
            for table in self.tables
        ]
        return json.dumps({"status": self.status, "tables": tables})

    def to_message(self) -> str:
        """Encode the manifest as the base64 payload of a completion message."""
        return _encode_base64(self.to_json())

    def write(self, spark: SparkSession, output_dir: str) -> None:
        """Write the manifest to ``output_dir``, overwriting any existing one."""
        storage.write_text(
            spark, storage.join_path(output_dir, MANIFEST_FILE), self.to_json()
        )

    @classmethod
    def from_message(cls, spark: SparkSession, payload: str) -> Manifest:
        """Decode a completion message, raising ``ValueError`` if it contains no readable manifest."""
        message = with_manifest(
            create_local_dataframe(spark, [(payload,)], "data string")
        ).first()
        if message.status is None:
            raise ValueError("the message holds no readable manifest")
        tables = []
        for entry in message.tables:
            name, columns = entry or (None, None)
            tables.append(
                TableEntry(name, *(tuple(values or ()) for values in columns or ()))
            )
        return cls(message.status, tuple(tables))


def read_completion_message(spark: SparkSession, output_dir: str) -> str:
    """Read the manifest in ``output_dir`` and encode it as a completion message."""
    return _encode_base64(
        storage.read_text(spark, storage.join_path(output_dir, MANIFEST_FILE))
    )


def read_run_status(spark: SparkSession, output_dir: str) -> str | None:
    """Return the status of the latest run in ``output_dir``, or None if there is no manifest."""
    path = storage.join_path(output_dir, MANIFEST_FILE)
    return (
        json.loads(storage.read_text(spark, path))["status"]
        if storage.exists(spark, path)
        else None
    )


def invalidate_manifest(spark: SparkSession, output_dir: str) -> None:
    """Reset any existing manifest to RUNNING, so that output about to be overwritten is not treated as valid."""
    if storage.exists(spark, storage.join_path(output_dir, MANIFEST_FILE)):
        Manifest(RUNNING).write(spark, output_dir)


def _encode_base64(text: str) -> str:
    return base64.b64encode(text.encode()).decode()
