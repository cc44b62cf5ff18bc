"""Record extraction and type inference for the blocks returned by ``sources.uploads.scan_datasets``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import (
    DECIMAL_NUMBER,
    empty_to_null,
    parse_flag,
    parse_whole_number,
)

# Maps the CSV headers required by the reports to column names.
REPORT_HEADERS = {
    "Date": "date_text",
    "Primary Type": "primary_type",
    "Location Description": "location_description",
    "Arrest": "arrest_text",
}
INCIDENT_HEADERS = {"ID": "incident_id", **REPORT_HEADERS}

# Bit flags for a value's narrowest type, in the order the types are tried.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "boolean": 8, "string": 16}


def extract_incident_records(blocks_df: DataFrame) -> DataFrame:
    """Extract raw incident rows, ready for ``enrich``, with their ``dataset`` and ``source``.

    Empty fields become null. The blocks must contain the ``INCIDENT_HEADERS`` columns, as they do by default.
    """
    columns = (
        F.col("columns")[index].alias(name)
        for index, name in enumerate(INCIDENT_HEADERS.values())
    )
    records_df = blocks_df.select("dataset", "source", F.inline(F.arrays_zip(*columns)))
    string_cols = {name: empty_to_null(name) for name in REPORT_HEADERS.values()}
    return records_df.withColumns(
        {"incident_id": parse_whole_number(F.col("incident_id")), **string_cols}
    )


def infer_column_types(blocks_df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file and count its non-empty values.

    The blocks must contain all of their columns.
    """
    column_chunks_df = blocks_df.select(
        "dataset",
        F.posexplode(F.arrays_zip("header", "columns")).alias("place", "piece"),
    )
    non_empty_values = F.filter("piece.columns", lambda value: value != "")
    chunk_mask = F.aggregate(
        F.array_distinct(non_empty_values),
        F.lit(0),
        lambda acc, value: acc.bitwiseOR(_type_bit(value)),
    )
    column_mask = F.bit_or("bits")
    inferred_type = (
        F.when(column_mask == _TYPE_BITS["int"], "int")
        .when(column_mask.between(1, _TYPE_BITS["double"] - 1), "bigint")
        .when(column_mask.between(1, _TYPE_BITS["boolean"] - 1), "double")
        .when(column_mask == _TYPE_BITS["boolean"], "boolean")
        .otherwise("string")
    )
    return (
        column_chunks_df.select(
            F.col("dataset").alias("path"),
            (F.col("place") + 1).alias("column_position"),
            F.col("piece.header").alias("column_name"),
            chunk_mask.alias("bits"),
            F.size(non_empty_values).alias("filled"),
        )
        .groupBy("path", "column_position", "column_name")
        .agg(
            inferred_type.alias("inferred_type"), F.sum("filled").alias("filled_count")
        )
    )


def _type_bit(value: Column) -> Column:
    fits_int = parse_whole_number(value).between(-(2**31), 2**31 - 1)
    numeric_bit = (
        F.when(fits_int, _TYPE_BITS["int"])
        .when(~fits_int, _TYPE_BITS["bigint"])
        .otherwise(_TYPE_BITS["double"])
    )
    return (
        F.when(value.rlike(DECIMAL_NUMBER), numeric_bit)
        .when(parse_flag(value).isNotNull(), _TYPE_BITS["boolean"])
        .otherwise(_TYPE_BITS["string"])
    )
