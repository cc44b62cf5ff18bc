"""Decoding of the control messages that trigger a run and signal its completion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.columns import with_columns_once

# Topic names and completion message statuses.
START_TOPIC = "extract_transform"
COMPLETION_TOPIC = "load"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

_TABLE_NAME_SCHEMA = "table_name string"
_TABLE_ENTRY_SCHEMA = (
    f"{_TABLE_NAME_SCHEMA}, columns struct<names: array<string>, types: array<string>>"
)


def with_manifest(messages_df: DataFrame, names_only: bool = False) -> DataFrame:
    """Decode ``data`` into ``status`` and ``tables``. For an invalid manifest, both are null and ``data`` is kept.

    A manifest is a base64-encoded UTF-8 JSON object with a string status and a list of tables. Strings may be
    single- or double-quoted. Entries are parsed individually, so a malformed entry only yields nulls.
    ``names_only`` skips their column metadata, which accounts for most of the parsing cost.
    """
    decoded_df = with_columns_once(
        messages_df, _bytes=F.try_to_binary("data", F.lit("base64"))
    )
    has_valid_length = (
        F.octet_length("data") == F.ceil(F.octet_length("_bytes") / 3) * 4
    )
    json_text = F.when(
        has_valid_length, F.try_validate_utf8(F.col("_bytes").cast("string"))
    )

    # from_json stops after the first value. Wrap the payload in an array so that trailing text is a parse error.
    wrapped_df = with_columns_once(
        decoded_df, _listed=F.concat(F.lit("["), json_text, F.lit(', {"status": 0}]'))
    )
    parsed_df = with_columns_once(
        wrapped_df,
        _parsed=F.from_json(
            "_listed", "array<struct<status: string, tables: array<string>>>"
        ),
    )
    manifest = F.get("_parsed", 0)
    is_valid = (
        (F.size("_parsed") == 2)
        & manifest["tables"].isNotNull()
        & _is_json_string(manifest["status"])
    )
    tables = F.transform(
        manifest["tables"],
        lambda entry: F.from_json(
            entry, _TABLE_NAME_SCHEMA if names_only else _TABLE_ENTRY_SCHEMA
        ),
    )
    return (
        with_columns_once(parsed_df, status=F.when(is_valid, manifest["status"]))
        .withColumns(
            {
                "tables": F.when(has_manifest(), tables),
                "data": F.when(~has_manifest(), F.col("data")),
            }
        )
        .drop("_bytes", "_listed", "_parsed")
    )


def decode_completions(messages_df: DataFrame, names_only: bool = False) -> DataFrame:
    """Deduplicate redelivered completion messages and decode their manifests."""
    completions_df = messages_df.filter(F.col("topic") == COMPLETION_TOPIC)
    return with_manifest(
        completions_df.select(
            "message_id", "deployment_id", "published_at", "data"
        ).distinct(),
        names_only,
    )


def has_manifest() -> Column:
    """Return whether a decoded message contains a valid manifest."""
    return F.col("status").isNotNull()


def unreadable(decoded_df: DataFrame) -> DataFrame:
    """Return the messages without a valid manifest, along with their raw data, for quarantine."""
    return decoded_df.filter(~has_manifest()).drop("status", "tables")


def explode_manifest_columns(decoded_df: DataFrame) -> DataFrame:
    """Return one row per manifest, table and column. Names and types are zipped by position and padded with null."""
    message_cols = ["message_id", "deployment_id", "status"]
    tables_df = decoded_df.select(
        *message_cols, F.posexplode("tables").alias("table_index", "entry")
    )
    name_type_pairs = F.arrays_zip(
        *(
            F.coalesce(f"entry.columns.{field}", F.array()).alias(field)
            for field in ("names", "types")
        )
    )
    return tables_df.select(
        "*", F.posexplode(name_type_pairs).alias("column_index", "column")
    ).select(
        *message_cols,
        (F.col("table_index") + 1).alias("table_position"),
        "entry.table_name",
        (F.col("column_index") + 1).alias("column_position"),
        F.col("column.names").alias("column_name"),
        F.col("column.types").alias("column_type"),
    )


def _is_json_string(status: Column) -> Column:
    """Check that the status is a JSON string. from_json stringifies any value, so unknown ones are checked for quotes."""
    return status.isin(SUCCESS, FAILED) | F.get_json_object(
        "_listed", "$[*].status"
    ).startswith('["')
