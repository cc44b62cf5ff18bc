"""Audit output folders from bucket listings and determine which manifest tables can be loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.calendar import seconds_between
from blotter.operators.columns import with_columns_once
from blotter.operators.counting import sum_where
from blotter.sources.messages import SUCCESS, has_manifest
from blotter.storage import SUCCESS_MARKER


def audit_folders(listings_df: DataFrame) -> DataFrame:
    """Summarize the commit state, data files and leftover temporary bytes of each top-level folder per listing."""
    objects_df = _split_object_names(
        listings_df, F.substring_index("object_name", "/", 1)
    )
    leftover_bytes = sum_where(
        F.col("inside").startswith("_temporary/"), "size_bytes"
    ).alias("leftover_bytes")
    folders_df = objects_df.groupBy("message_id", "folder").agg(
        *_folder_aggregates(), leftover_bytes
    )
    state = (
        F.when(~F.col("marked"), "uncommitted")
        .when(F.col("file_count") == 0, "empty")
        .otherwise("committed")
    )
    return folders_df.select(
        "message_id",
        "folder",
        state.alias("state"),
        "file_count",
        "data_bytes",
        "leftover_bytes",
    )


def find_stale_folders(runs_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Find folders that appeared committed when a run ended, but whose success marker predates the run's start.

    ``runs_df`` is the output of ``run_durations``. An interrupted run leaves stale folders alongside
    fresh ones, so consumers that read the bucket without the manifest mix output from two runs.
    """
    markers_df = listings_df.filter(
        F.col("object_name").rlike(rf"\A[^/]*/{SUCCESS_MARKER}\z")
    ).select(
        F.col("message_id").alias("completion_id"),
        F.substring_index("object_name", "/", 1).alias("folder"),
        F.col("written_at").alias("marked_at"),
    )
    stale_df = (
        markers_df.distinct()
        .join(runs_df, "completion_id")
        .filter(F.col("marked_at") < F.col("started_at"))
    )
    age = seconds_between("marked_at", "started_at").alias("age_seconds")
    return stale_df.select(
        "completion_id", "deployment_id", "folder", "started_at", "marked_at", age
    )


def plan_loads(completions_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Classify each decoded completion message as ``unreadable``, ``skip``, ``blocked`` or ``load``.

    A successful run is loaded only if every table in its manifest has a success marker and a data file. For all
    other runs, ``table_names`` is empty and ``table_count``, ``file_count`` and ``total_bytes`` are 0.
    """
    message_columns = ["message_id", "deployment_id", "published_at"]
    succeeded = F.col("status") == SUCCESS
    table_names = F.when(succeeded, F.array_distinct("tables.table_name"))
    tables_df = completions_df.select(
        *message_columns,
        "status",
        F.posexplode_outer(table_names).alias("place", "folder"),
    )
    folders_df = (
        _split_by_parent_folder(listings_df)
        .groupBy("message_id", "folder")
        .agg(*_folder_aggregates())
    )
    loadable_df = folders_df.filter(F.col("marked") & (F.col("file_count") > 0))
    checked_df = (
        tables_df.join(loadable_df, ["message_id", "folder"], "left")
        .groupBy(*message_columns, "status")
        .agg(
            (F.count("place") > F.count("marked")).alias("blocked"),
            F.collect_list("folder").alias("table_names"),
            F.sum("file_count").alias("file_count"),
            F.sum("data_bytes").alias("total_bytes"),
        )
    )
    reject_reason = (
        F.when(~has_manifest(), "unreadable")
        .when(~succeeded, "skip")
        .when(F.col("blocked"), "blocked")
    )

    def default_if_rejected(name: str, default: Column) -> Column:
        return F.coalesce(F.when(reject_reason.isNull(), F.col(name)), default).alias(
            name
        )

    plan_df = checked_df.select(
        *message_columns,
        F.coalesce(reject_reason, F.lit("load")).alias("decision"),
        default_if_rejected("table_names", F.array()),
        default_if_rejected("file_count", F.lit(0)),
        default_if_rejected("total_bytes", F.lit(0)),
    )
    return plan_df.withColumn("table_count", F.size("table_names"))


def list_files_to_load(plan_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """List the data files for each message and table in a load plan."""
    tables_df = plan_df.select("message_id", F.explode("table_names").alias("folder"))
    files_df = (
        _split_by_parent_folder(listings_df)
        .filter(_is_data_file())
        .join(tables_df, ["message_id", "folder"], "left_semi")
    )
    return files_df.select(
        "message_id", F.col("folder").alias("table_name"), "object_name", "size_bytes"
    )


def _split_by_parent_folder(listings_df: DataFrame) -> DataFrame:
    basename = F.substring_index("object_name", "/", -1)
    return _split_object_names(
        listings_df,
        F.left("object_name", F.length("object_name") - F.length(basename) - 1),
    )


def _split_object_names(listings_df: DataFrame, folder: Column) -> DataFrame:
    """Deduplicate non-root objects and split each name into ``folder`` and a relative path (``inside``)."""
    objects_df = listings_df.filter(F.col("object_name").contains("/")).select(
        "message_id", "object_name", "size_bytes"
    )
    with_folder_df = with_columns_once(objects_df.distinct(), folder=folder)
    return with_columns_once(
        with_folder_df, inside=F.substr("object_name", F.length("folder") + 2)
    )


def _is_data_file() -> Column:
    path = F.col("inside")
    return path.endswith(".parquet") & ~(
        path.contains("/") | path.startswith("_") | path.startswith(".")
    )


def _folder_aggregates() -> list[Column]:
    return [
        F.bool_or(F.col("inside") == SUCCESS_MARKER).alias("marked"),
        F.count_if(_is_data_file()).alias("file_count"),
        sum_where(_is_data_file(), "size_bytes").alias("data_bytes"),
    ]
