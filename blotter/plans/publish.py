"""Job that loads a successful run's reports into the warehouse."""

from __future__ import annotations

import logging

from blotter.plans.manifest import Manifest, read_run_status
from blotter.session import run_concurrently
from blotter.sinks.warehouse import Warehouse, validate_identifier
from blotter.sources.files import UncommittedFolderError, read_committed
from blotter.sources.messages import SUCCESS
from blotter.storage import join_path

log = logging.getLogger(__name__)


def publish(message: str, output_dir: str, warehouse: Warehouse) -> dict[str, int]:
    """Replace each table listed in the base64 ``message`` with its data in ``output_dir``; return the row counts.

    Nothing is loaded unless the status is exactly SUCCESS. All directories are validated and opened before
    any table is modified, so an uncommitted directory leaves the warehouse unchanged. The same applies to a
    stale message whose output was partially overwritten by a newer, unsuccessful run. Unlisted tables are
    not modified, and loading a message is idempotent.
    """
    spark = warehouse.spark
    manifest = Manifest.from_message(spark, message)
    if not manifest.succeeded:
        log.warning(
            "the run has status %r, so the warehouse keeps its tables", manifest.status
        )
        return {}
    if (latest_status := read_run_status(spark, output_dir)) not in (None, SUCCESS):
        raise UncommittedFolderError(
            f"{output_dir} has since been written by a run with status {latest_status}"
        )
    paths = [
        join_path(output_dir, validate_identifier(name))
        for name in manifest.table_names
    ]
    reports = run_concurrently(spark, lambda path: read_committed(spark, path), paths)
    return warehouse.replace_all(dict(zip(manifest.table_names, reports)))
