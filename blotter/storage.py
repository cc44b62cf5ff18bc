"""Hadoop file system helpers for paths, small control files and the shared scratch directory."""

from __future__ import annotations

import functools
import json
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"

_temp_folders: ContextVar[list[str]] = ContextVar("short_lived")


def join_path(folder: str, *names: str) -> str:
    """Append the path segments ``names`` to ``folder``, which may be a path or a URI."""
    return "/".join((folder.rstrip("/"), *names))


def literal_pattern(location: str) -> str:
    """Escape glob metacharacters in ``location``, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI that resolves identically on every cluster node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 control file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small UTF-8 control file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def ensure_state_settings(
    spark: SparkSession, folder: str, settings: Mapping[str, object]
) -> None:
    """Record a state directory's settings on first use, and raise ``ValueError`` on a later mismatch.

    Stored counts are only valid for the job and parameters that produced them, so resuming with
    different settings would silently give incorrect results.
    """
    settings_path = join_path(folder, "_settings.json")
    settings_json = json.dumps(settings, sort_keys=True)
    stored_json = (
        read_text(spark, settings_path) if exists(spark, settings_path) else ""
    )
    if not stored_json:
        write_text(spark, settings_path, settings_json)
    elif stored_json != settings_json:
        raise ValueError(
            f"{folder} was built with other settings, so use a new folder: {stored_json}"
        )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused location in the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    root = (
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that every executor can reach"
            )
        root = _get_local_scratch_dir().name
    return join_path(root, f"{label}-{uuid.uuid4().hex}")


def materialize(
    df: DataFrame, label: str, lasting: bool = False, **write_options: object
) -> DataFrame:
    """Write ``df`` to the scratch directory as Parquet and read it back.

    This truncates lineage, survives executor loss, and gives the planner accurate size statistics, so the
    result is only broadcast if it really is small. Set ``lasting`` to exempt it from ``short_lived_copies`` cleanup.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, label)
    df.write.options(**write_options).parquet(folder)
    if not lasting:
        _temp_folders.get([]).append(folder)
    return spark.read.schema(df.schema).parquet(literal_pattern(folder))


@contextmanager
def short_lived_copies(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data materialized in this context, so long-running jobs do not accumulate scratch files."""
    token = _temp_folders.set(created_folders := [])
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in created_folders:
            remove_temp_folder(spark, folder)


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete ``folder``, which must be a uniquely named directory created by the current run."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


@functools.cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode, which is removed when the process exits."""
    return tempfile.TemporaryDirectory(prefix="blotter-", ignore_cleanup_errors=True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
