"""Ingestion of zipped and plain CSV uploads.

Uploads have the columns ``path``, ``stored_bytes`` and either ``content`` or their root ``folder``.
The dataset ``NAME.csv`` resolves to the upload with that name if one exists, otherwise to the member
with exactly that name in the archive ``NAME.csv.zip``.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.operators.joins import broadcast_if_small
from blotter.session import create_local_dataframe
from blotter.sinks.files import write_parquet
from blotter.sources import upload_bytes
from blotter.sources.csv_columns import parse_block
from blotter.sources.csv_records import INCIDENT_HEADERS
from blotter.sources.tables import read_parquet
from blotter.storage import exists, literal_pattern, materialize, qualify_path

log = logging.getLogger(__name__)

# Maps one upload to zero or more result rows inside a task.
RowProcessor = Callable[[dict], Iterable[dict]]

# Datasets are parsed in blocks of BLOCK_BYTES. Uploads above LARGE_UPLOAD_BYTES are spread across tasks.
BLOCK_BYTES = 4 << 20
LARGE_UPLOAD_BYTES = 8 << 20

# Each task reads about TASK_BYTES of stored data. Opening a file counts as reading OPEN_COST_BYTES.
TASK_BYTES = 128 << 20
OPEN_COST_BYTES = 256 << 10

UNUSABLE_ARCHIVES_FOLDER = "unusable_archives"

# Parquet defaults assume small rows. These settings stop the writer from buffering hundreds of CSV blocks.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
}

_BLOCK_KEY = ("dataset", "block_number")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_INSPECTION_SCHEMA = "dataset string, outcome string, size_bytes bigint, sha256 string"
_RAW_BLOCK_SCHEMA = (
    f"{_INSPECTION_SCHEMA}, source string, stored_bytes bigint, block_number bigint, "
    "header binary, packed binary, text_bytes bigint, unclosed_quote boolean"
)
_FILE_ENTRY_SCHEMA = "path string, stored_bytes bigint, folder string"
_BLOCK_SCHEMA = (
    "dataset string, source string, block_number bigint, "
    "header array<string>, ragged_count bigint, columns array<array<string>>"
)
_RANGE_SCHEMA = (
    f"dataset string, source string, {_FILE_ENTRY_SCHEMA}, block_number bigint, "
    "open_from_outside boolean, open_from_inside boolean"
)


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read uploads from a table of objects if ``path`` ends in ``.parquet``, otherwise from a directory."""
    if path.rstrip("/").endswith(".parquet"):
        return uploads_from_objects(read_parquet(spark, path))
    return list_uploads(spark, path)


def uploads_from_objects(objects: DataFrame) -> DataFrame:
    """Convert a table or stream of objects with ``path`` and ``content`` columns to the upload schema."""
    return objects.select(
        "path", F.octet_length("content").cast("long").alias("stored_bytes"), "content"
    )


def list_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """List the uploads under a directory recursively. Contents are not read, so files can be any size.

    Spark's built-in listing skips empty files and names starting with ``_`` or ``.``, so the listing runs in
    tasks instead: one lists the root directory, then its subdirectories are listed in parallel.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(f"there is no upload folder at {folder}")
    root = create_local_dataframe(
        spark, [("", None, qualify_path(spark, folder))], _FILE_ENTRY_SCHEMA
    )
    is_file = F.col("stored_bytes").isNotNull()
    top_level = materialize(
        _flat_map_rows(
            root,
            partial(upload_bytes.list_entries, recursive=False),
            _FILE_ENTRY_SCHEMA,
        ),
        "upload-folder",
    )
    subdirs = top_level.where(~is_file).repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    nested = _flat_map_rows(
        subdirs, partial(upload_bytes.list_entries, recursive=True), _FILE_ENTRY_SCHEMA
    )
    files = materialize(
        top_level.union(nested).where(
            is_file & F.col("path").rlike(r"\.csv(\.zip)?\z")
        ),
        "upload-files",
    )
    return files.repartition(max(1, _estimate_task_count(files)), "path")


def stream_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files arriving under a directory as a stream of uploads.

    Relies on Spark's file listing, which skips empty files and names starting with ``_`` or ``.``.
    """
    uri = qualify_path(spark, folder)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files = reader.options(
        recursiveFileLookup=True, pathGlobFilter="*.{csv,csv.zip}"
    ).load(literal_pattern(folder))
    # Spark lists URIs without percent-encoding and omits the slashes of an empty authority.
    normalized_uri = unquote(uri).replace(":///", ":/", 1).rstrip("/")
    relative_path = F.substr("path", F.lit(len(normalized_uri) + 2))
    return files.select(
        relative_path.alias("path"),
        F.col("length").alias("stored_bytes"),
        F.lit(uri).alias("folder"),
    )


def deduplicate_uploads(
    uploads: DataFrame, seen_plain_datasets: DataFrame | None = None
) -> DataFrame:
    """Keep one upload per dataset, adding its ``dataset`` name and ``source`` (``plain`` or ``archive``).

    ``seen_plain_datasets`` lists datasets already received as plain files, whose archives are excluded.
    """
    datasets = identify_datasets(uploads)
    names = datasets.select("dataset")
    if seen_plain_datasets is not None:
        names = names.union(seen_plain_datasets.select("dataset"))
    # Find the few datasets uploaded in both formats from their paths alone, to avoid shuffling file content.
    duplicate_names = names.groupBy("dataset").count().where(F.col("count") > 1)
    superseded_archives = duplicate_names.select(
        F.concat("dataset", F.lit(".zip")).alias("path")
    )
    return datasets.join(broadcast_if_small(superseded_archives), "path", "left_anti")


def identify_datasets(uploads: DataFrame) -> DataFrame:
    """Filter to plain and zipped CSV uploads, deriving ``dataset`` and ``source`` from the path."""
    path = F.col("path")
    source = F.when(path.endswith(".csv"), "plain").when(
        path.endswith(".csv.zip"), "archive"
    )
    datasets = uploads.withColumns(
        {"dataset": F.regexp_replace(path, r"\.zip\z", ""), "source": source}
    )
    return datasets.where(F.col("source").isNotNull())


def require_dataset(uploads: DataFrame, name: str) -> DataFrame:
    """Return the named dataset, raising ``FileNotFoundError`` if it is missing or unusable."""
    dataset = deduplicate_uploads(
        uploads.where(F.col("path").isin(name, f"{name}.zip"))
    )
    inspection = inspect_datasets(dataset.where(F.col("dataset") == name)).first()
    if inspection is None or inspection.sha256 is None:
        raise FileNotFoundError(
            f"dataset {name} cannot be read: {inspection.outcome if inspection else 'absent'}"
        )
    return dataset


def inspect_datasets(datasets: DataFrame) -> DataFrame:
    """Return each dataset's ``outcome`` (plain, extracted, no_member or damaged), ``size_bytes`` and ``sha256``."""
    return _flat_map_rows(datasets, upload_bytes.inspect, _INSPECTION_SCHEMA)


def unusable_archives(inspected: DataFrame) -> DataFrame:
    """Return the ``dataset`` and ``reason`` for each archive that failed inspection."""
    return inspected.where(F.col("sha256").isNull()).select(
        "dataset", F.col("outcome").alias("reason")
    )


def extract_archives(datasets: DataFrame, target: str) -> DataFrame:
    """Extract each archive's CSV to ``target`` under its dataset name and return the ``inspect_datasets`` report.

    The target is usually the upload directory itself. Existing files are not rewritten, so reruns and
    task retries are idempotent.
    """
    extract_fn = partial(
        upload_bytes.extract, target=qualify_path(datasets.sparkSession, target)
    )
    return materialize(
        _flat_map_rows(datasets, extract_fn, _INSPECTION_SCHEMA), "extraction"
    )


@dataclass(frozen=True)
class ScanResult:
    """Parsed ``blocks`` of usable datasets, ``inspect_datasets`` results for all, and the ``unusable`` archives.

    Each block holds its file's ``header`` names and, in ``columns``, one array of values per requested header.
    ``ragged_count`` is the number of its records with too few or too many fields.
    """

    blocks: DataFrame
    inspected: DataFrame
    unusable: DataFrame

    def list_unusable_archives(self, output_dir: str) -> DataFrame:
        """Overwrite ``output_dir`` with the list of unusable archives."""
        log.info("listing unusable archives in %s", output_dir)
        return write_parquet(self.unusable, output_dir)


def scan_datasets(
    datasets: DataFrame,
    headers: Sequence[str] | None = (*INCIDENT_HEADERS,),
    block_bytes: int = BLOCK_BYTES,
    large_upload_bytes: int = LARGE_UPLOAD_BYTES,
) -> ScanResult:
    """Read datasets as record-aligned blocks, selecting the columns in ``headers`` (all columns if None).

    Each upload is opened and decompressed once. That task only splits it into blocks and stages them, compressed,
    in the scratch directory, followed by the outcome. A large upload's blocks are then parsed in parallel. Large
    plain files in a directory are read by byte range without staging. Neither size parameter affects the results.

    An unclosed quote turns the rest of its file into a single field. This logs a warning, and if the field exceeds
    ``MAX_RECORD_BYTES``, the job fails with an error naming the dataset.
    """
    is_large = F.col("stored_bytes") > large_upload_bytes
    use_range_reads = (
        is_large & (F.col("source") == "plain")
        if "folder" in datasets.columns
        else F.lit(False)
    )
    split_into_blocks = partial(upload_bytes.cut_into_blocks, block_bytes=block_bytes)

    def split_and_compress(upload: dict) -> Iterator[dict]:
        for row in split_into_blocks(upload):
            text = row.get("text", b"")
            yield row | {
                "packed": pa.compress(text, "zstd", asbytes=True),
                "text_bytes": len(text),
            }

    def decompress_block(block: dict) -> list[dict]:
        return [
            block
            | {
                "text": pa.decompress(
                    block["packed"], block["text_bytes"], "zstd", asbytes=True
                )
            }
        ]

    staged = materialize(
        _flat_map_rows(
            datasets.where(~use_range_reads), split_and_compress, _RAW_BLOCK_SCHEMA
        ),
        "upload-blocks",
        **_LARGE_ROW_PARQUET_OPTIONS,
    )
    _warn_of_unclosed_quotes(staged.where("unclosed_quote"))
    inspected = staged.where(F.col("outcome").isNotNull()).select(
        *StructType.fromDDL(_INSPECTION_SCHEMA).names
    )
    unusable = unusable_archives(inspected)
    raw_blocks = staged.where(F.col("outcome").isNull()).join(
        broadcast_if_small(unusable), "dataset", "left_anti"
    )
    rebalanced = raw_blocks.where(~is_large).union(
        raw_blocks.where(is_large).hint("rebalance", *_BLOCK_KEY)
    )
    blocks = _flat_map_rows(
        rebalanced, _make_block_parser(decompress_block, headers), _BLOCK_SCHEMA
    )

    large_files = datasets.where(use_range_reads)
    if "folder" in datasets.columns and (
        num_tasks := _estimate_task_count(large_files)
    ):
        parse_range = _make_block_parser(
            partial(upload_bytes.read_range_as_block, block_bytes=block_bytes), headers
        )
        blocks = blocks.union(
            _flat_map_rows(
                _compute_byte_ranges(large_files, block_bytes, num_tasks),
                parse_range,
                _BLOCK_SCHEMA,
            )
        )
        inspected = inspected.union(inspect_datasets(large_files))
    return ScanResult(blocks, inspected, unusable)


def _estimate_task_count(files: DataFrame) -> int:
    """Estimate the number of read tasks, rounded up to a multiple of the default parallelism (0 if no files)."""
    total_bytes = (
        files.agg(F.sum(F.col("stored_bytes") + OPEN_COST_BYTES)).first()[0] or 0
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return parallelism * math.ceil(total_bytes / TASK_BYTES / parallelism)


def _make_block_parser(
    read_blocks: RowProcessor, headers: Sequence[str] | None
) -> RowProcessor:
    """Build a processor that reads and parses blocks in one step, which is cheaper than passing text to Spark."""
    return lambda row: (
        block | parsed
        for block in read_blocks(row)
        for parsed in parse_block(block, headers)
    )


def _warn_of_unclosed_quotes(datasets: DataFrame) -> None:
    count, example = datasets.agg(F.count("*"), F.min("dataset")).first()
    if count:
        log.warning(
            "%d datasets, such as %s, end in a quote that is not closed; it may hide records",
            count,
            example,
        )


def _compute_byte_ranges(
    files: DataFrame, block_bytes: int, num_partitions: int
) -> DataFrame:
    """Compute the byte ranges of plain files and their initial quote states, with no task reading a whole file.

    A newline ends a record only outside quotes, and the quote state depends on all preceding bytes. A first
    pass determines whether each range preserves the state, flips it, or resets it to a fixed value. A range's
    initial state is the value at the last reset, flipped once for each flipping range since then.
    """
    last_block_number = F.floor(F.col("stored_bytes") / block_bytes)
    ranges = files.withColumn(
        "block_number", F.explode(F.sequence(F.lit(0), last_block_number))
    )
    probe_fn = partial(upload_bytes.probe_range, block_bytes=block_bytes)
    probed = _flat_map_rows(
        ranges.repartition(num_partitions, *_BLOCK_KEY), probe_fn, _RANGE_SCHEMA
    )

    open_from_outside = F.col("open_from_outside")
    open_from_inside = F.col("open_from_inside")
    preceding_window = (
        Window.partitionBy("dataset")
        .orderBy("block_number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reset_state = F.when(
        open_from_outside == open_from_inside,
        open_from_outside.cast("long") + F.col("flips"),
    )
    quote_state = F.coalesce(
        F.last(reset_state, ignorenulls=True).over(preceding_window), F.lit(0)
    ) + F.col("flips")
    range_states = probed.withColumn(
        "flips",
        F.count_if(open_from_outside & ~open_from_inside).over(preceding_window),
    )
    range_states = materialize(
        range_states.withColumn("begins_in_quotes", quote_state % 2 == 1),
        "upload-ranges",
    )
    ends_in_quotes = F.when(F.col("begins_in_quotes"), open_from_inside).otherwise(
        open_from_outside
    )
    _warn_of_unclosed_quotes(
        range_states.where(
            (F.col("block_number") == last_block_number) & ends_in_quotes
        )
    )
    return range_states.repartition(num_partitions, *_BLOCK_KEY)


def _flat_map_rows(
    df: DataFrame, process_row: RowProcessor, schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return df.mapInArrow(
        partial(upload_bytes.for_each_row, process_row, to_arrow_schema(schema)), schema
    )
