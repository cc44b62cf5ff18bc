"""Ingestion of zipped or plain CSV uploads into the full, typed incident table used by downstream jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from blotter.functions.calendar import parse_timestamp
from blotter.functions.text import empty_to_null, parse_flag, parse_whole_number
from blotter.operators.columns import with_columns_once
from blotter.sinks.files import write_parquet
from blotter.sources import uploads
from blotter.sources.tables import INCIDENT_COLUMNS, table_location
from blotter.storage import join_path

# Default mapping from the export's CSV headers to column names.
EXPORT_HEADERS = {
    "ID": "incident_id",
    "Case Number": "case_number",
    "Date": "date_text",
    "Block": "block",
    "Offense Code": "offense_code",
    "Primary Type": "primary_type",
    "Description": "description",
    "Location Description": "location_description",
    "Arrest": "arrest_text",
    "Domestic": "domestic",
    "Beat": "beat_id",
    "District": "district_id",
    "X": "x",
    "Y": "y",
    "Year": "source_year",
    "Updated At": "updated_at",
}

_PARSERS = {
    "string": empty_to_null,
    "boolean": parse_flag,
    "timestamp": parse_timestamp,
}


def write_incident_table(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    header_map: Mapping[str, str] = EXPORT_HEADERS,
) -> DataFrame:
    """Overwrite the ``incidents`` table in ``output_dir`` with all uploaded records, and read it back.

    ``header_map`` maps CSV headers to columns; if several headers in a file map to one column, the first is used.
    Missing, empty and unparseable values become null. Each row also includes its ``dataset`` and an
    ``other_fields`` array with the non-empty values of all remaining headers; see ``other_field``. The list of
    unusable archives is written alongside the table.
    """
    schema = StructType.fromDDL(INCIDENT_COLUMNS)
    if unknown_cols := set(header_map.values()) - set(schema.names):
        raise ValueError(
            f"the incident table has no such columns: {', '.join(sorted(unknown_cols))}"
        )
    scan = uploads.scan_datasets(
        uploads.deduplicate_uploads(uploads.read_uploads(spark, input_path)),
        headers=None,
    )
    scan.list_unusable_archives(join_path(output_dir, uploads.UNUSABLE_ARCHIVES_FOLDER))
    records = _blocks_to_records(scan.blocks, header_map, schema.names).select(
        "dataset", *map(_parse_field, schema), "other_fields"
    )
    return write_parquet(records, table_location(output_dir, "incidents"))


def other_field(header: str) -> Column:
    """Look up the value of an unmapped ``header`` in ``other_fields``."""
    return F.get(F.filter("other_fields", lambda field: field["header"] == header), 0)[
        "value"
    ]


def _blocks_to_records(
    blocks: DataFrame, header_map: Mapping[str, str], column_names: list[str]
) -> DataFrame:
    """Explode columnar blocks into rows, resolving headers once per block rather than once per row."""
    lookup = F.create_map(
        *(F.lit(name) for pair in header_map.items() for name in pair)
    ).cast("map<string, string>")
    blocks = with_columns_once(
        blocks, targets=F.transform("header", lambda header: lookup[header])
    )

    def index_of(name: Column | str) -> Column:
        return F.array_position("targets", name).cast("int") - 1

    def index_if_unmapped(target: Column, index: Column) -> Column:
        return F.when(~index_of(target).eqNullSafe(index), index)

    def build_other_fields(_: Column, row_index: Column) -> Column:
        def build_field(index: Column) -> Column:
            return F.struct(
                F.get("header", index).alias("header"),
                F.get("columns", index)[row_index].alias("value"),
            )

        return F.filter(
            F.transform("spare", build_field), lambda field: field["value"] != ""
        )

    blocks = with_columns_once(
        blocks, spare=F.array_compact(F.transform("targets", index_if_unmapped))
    )
    mapped = (
        F.coalesce(F.get("columns", index_of(name)), F.array()).alias(name)
        for name in column_names
    )
    unmapped = F.transform(F.get("columns", 0), build_other_fields).alias(
        "other_fields"
    )
    return blocks.select("dataset", F.inline(F.arrays_zip(*mapped, unmapped)))


def _parse_field(field: StructField) -> Column:
    parse = _PARSERS.get(field.dataType.simpleString(), parse_whole_number)
    return parse(F.col(field.name)).try_cast(field.dataType).alias(field.name)
