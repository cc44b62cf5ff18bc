"""Readers for the input tables. Each is stored at ``<data_dir>/<name>.parquet`` as a file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.storage import join_path, exists, literal_pattern

INCIDENT_COLUMNS = (
    "incident_id bigint, case_number string, date_text string, block string, offense_code string, "
    "primary_type string, description string, location_description string, arrest_text string, "
    "domestic boolean, beat_id bigint, district_id bigint, x int, y int, source_year int, updated_at timestamp"
)

# Required file schemas for the tables that support streaming reads.
STREAM_SCHEMAS = {
    "incidents": INCIDENT_COLUMNS,
    "incident_changes": f"change_id bigint, published_at timestamp, deleted boolean, {INCIDENT_COLUMNS}",
    "landing_files": "path string, uploaded_at timestamp, content binary",
    "run_messages": "message_id bigint, deployment_id bigint, topic string, published_at timestamp, data string",
}

# Process a backlog in micro-batches of about this size to limit reprocessing after a restart.
MICRO_BATCH_BYTES = 64 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table using the schema stored in its files."""
    return read_parquet(spark, table_location(data_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, treating ``path`` as a literal rather than a glob."""
    return spark.read.parquet(literal_pattern(path))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    micro_batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Read a table as a file stream, processing the oldest files first."""
    if not exists(spark, table_location(data_dir, name)):
        raise FileNotFoundError(
            f"there is no table at {table_location(data_dir, name)}"
        )
    # The file source rejects a direct path to a single file but accepts a glob that matches it.
    pattern = join_path(literal_pattern(data_dir), f"{{{name}.parquet}}")
    reader = spark.readStream.schema(STREAM_SCHEMAS[name]).option(
        "maxBytesPerTrigger", micro_batch_bytes
    )
    return reader.parquet(pattern)


def table_location(data_dir: str, name: str) -> str:
    """Return the path of a table."""
    return join_path(data_dir, f"{name}.parquet")
