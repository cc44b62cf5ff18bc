"""Readers for CSV files that share a schema and for Parquet output folders."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.session import create_local_dataframe
from blotter.storage import (
    SUCCESS_MARKER,
    join_path,
    is_committed,
    literal_pattern,
    qualify_path,
)

# RFC 4180 CSV with a header row. Spark's defaults escape with a backslash and trim whitespace on write.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class UncommittedFolderError(RuntimeError):
    """Raised when an output folder is missing or its write never completed."""


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_sep: str | None = None,
) -> DataFrame:
    """Read CSV files that share one header; without a ``schema``, an extra pass infers the types.

    Quoted fields may contain line breaks, so each file is read by one task. Pass ``line_sep`` to preserve those
    line breaks exactly. For very large or zipped files, or files with different schemas, see ``sources.uploads``.
    """
    reader = spark.read.options(**CSV_DIALECT)
    return reader.csv(
        literal_pattern(path),
        schema=schema,
        inferSchema=schema is None,
        multiLine=True,
        lineSep=line_sep,
    )


def read_committed(
    spark: SparkSession, *paths: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read all data files in the given Parquet folders, raising if any folder lacks its ``_SUCCESS`` marker."""
    for path in paths:
        if not is_committed(spark, path):
            raise UncommittedFolderError(f"{path} has no {SUCCESS_MARKER} marker")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*map(literal_pattern, paths))


def summarize_incident_folders(
    spark: SparkSession, root: str, folder_names: Sequence[str]
) -> DataFrame:
    """Summarize the commit state and incidents of each named folder directly under ``root``.

    Returns one row per name, with a ``state`` of ``committed`` or ``refused``. Committed folders are read in
    one job and also get their row count and their minimum and maximum ``incident_id``.
    """
    states = {
        name: "committed" if is_committed(spark, join_path(root, name)) else "refused"
        for name in folder_names
    }
    committed_paths = [
        literal_pattern(join_path(root, name))
        for name, state in states.items()
        if state == "committed"
    ]
    ids_df = create_local_dataframe(spark, [], "incident_id bigint, file string")
    if committed_paths:
        incidents_df = spark.read.schema("incident_id bigint").parquet(
            *committed_paths, recursiveFileLookup=True
        )
        ids_df = incidents_df.withColumn("file", F.col("_metadata.file_path"))
    # The folder name is the URI path segment after the root. Escape "+" because url_decode treats it as a space.
    root_depth = urlsplit(qualify_path(spark, root)).path.rstrip("/").count("/")
    folder_name = F.url_decode(
        F.regexp_replace(
            F.split(F.parse_url("file", F.lit("PATH")), "/")[root_depth + 1],
            "[+]",
            "%2B",
        )
    )
    file_stats_df = ids_df.groupBy("file").agg(
        F.count("*").alias("rows"),
        F.min("incident_id").alias("min_id"),
        F.max("incident_id").alias("max_id"),
    )
    folder_stats_df = file_stats_df.groupBy(folder_name.alias("folder")).agg(
        F.sum("rows").alias("rows"),
        F.min("min_id").alias("min_id"),
        F.max("max_id").alias("max_id"),
    )
    states_df = create_local_dataframe(
        spark, [*states.items()], "folder string, state string"
    )
    row_count = F.when(
        F.col("state") == "committed", F.coalesce("rows", F.lit(0))
    ).alias("row_count")
    return states_df.join(folder_stats_df, "folder", "left").select(
        "folder", "state", row_count, "min_id", "max_id"
    )
