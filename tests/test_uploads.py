"""Test reading, auditing and extracting zipped and plain CSV uploads."""

import csv
import hashlib
import io
import random
import re
import zipfile
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter import cli
from blotter.inputs import incidents, landing_files
from blotter.plans.queries import (
    archive_to_warehouse_run,
    report_batch,
    uploads_to_incident_table,
)
from blotter.plans.upload_table import EXPORT_HEADERS, other_field, write_incident_table
from blotter.quality.audits import audit_uploads
from blotter.quality.queries import landing_file_audit, upload_overlap_audit
from blotter.session import temporary_settings
from blotter.sources import upload_bytes, uploads
from blotter.sources.csv_columns import parse_block
from blotter.sources.csv_records import REPORT_HEADERS, extract_incident_records
from blotter.sources.queries import archive_extract, csv_scan, zip_csv_scan
from blotter.sources.tables import table_location
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import CSV_HEADER, make_zip_archive, make_upload


def load_uploads_from_rows(spark, rows):
    return uploads.uploads_from_objects(made_up.create_df(spark, "landing_files", rows))


def load_uploads_from_folder(spark, folder, rows):
    for row in rows:
        path = folder / row["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["content"])
    return uploads.read_uploads(spark, str(folder))


def read_folder_contents(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_scan_returns_all_records(spark, data_dir):
    columns = [
        "dataset",
        "incident_id",
        "date_text",
        "primary_type",
        "location_description",
    ]
    records = brute_force.parse_upload_records(
        made_up.read_rows(data_dir, "landing_files")
    )
    expected = [
        (*(row[column] for column in columns), brute_force.flag(row["arrest_text"]))
        for row in records
    ]
    assert_same_rows(zip_csv_scan(spark, data_dir), expected)


def test_extraction_reports_every_dataset(spark, data_dir):
    expected = [
        (
            name,
            outcome,
            *(
                (None, None)
                if content is None
                else (len(content), hashlib.sha256(content).hexdigest())
            ),
        )
        for name, (outcome, content) in brute_force.datasets(
            made_up.read_rows(data_dir, "landing_files")
        ).items()
    ]
    assert_same_rows(archive_extract(spark, data_dir), expected)


def test_types_are_inferred_per_file_and_column(spark, data_dir):
    type_checks = {
        "int": lambda value: brute_force.whole_number(value, 32) is not None,
        "bigint": lambda value: brute_force.whole_number(value) is not None,
        "double": lambda value: re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value, re.ASCII
        ),
        "boolean": lambda value: brute_force.flag(value) is not None,
    }
    expected = []
    for row in made_up.read_rows(data_dir, "landing_files"):
        header, records = brute_force.parse_csv(
            row["content"] if row["path"].endswith(".csv") else b""
        )
        for index, column in enumerate(header):
            values = [
                record[index]
                for record in records
                if len(record) > index and record[index]
            ]
            inferred_type = next(
                (
                    dtype
                    for dtype, check in type_checks.items()
                    if values and all(map(check, values))
                ),
                "string",
            )
            expected.append(
                (row["path"], index + 1, column, inferred_type, len(values))
            )
    assert_same_rows(csv_scan(spark, data_dir), expected)


def test_audit_detects_missing_columns_ragged_records_and_duplicate_files(
    spark, data_dir
):
    datasets = brute_force.datasets(made_up.read_rows(data_dir, "landing_files"))
    valid_datasets = {
        name: content for name, (_, content) in datasets.items() if content is not None
    }
    expected = []
    for name, content in valid_datasets.items():
        header, records = brute_force.parse_csv(content)
        canonical_name = min(
            other for other in valid_datasets if valid_datasets[other] == content
        )
        expected.append(
            (
                name,
                ",".join(column for column in REPORT_HEADERS if column not in header),
                len(records),
                sum(len(record) != len(header) for record in records),
                sum(
                    brute_force.strict_time(dict(zip(header, record)).get("Date"))
                    is None
                    for record in records
                ),
                None if canonical_name == name else canonical_name,
            )
        )
    assert_same_rows(landing_file_audit(spark, data_dir), expected)


def test_overlap_audit_accounts_for_every_record(spark, data_dir):
    records = brute_force.parse_upload_records(
        made_up.read_rows(data_dir, "landing_files")
    )
    ids_by_dataset = {}
    first_dataset_by_id = {}
    for row in sorted(records, key=lambda row: row["dataset"]):
        ids_by_dataset.setdefault(row["dataset"], []).append(row["incident_id"])
        first_dataset_by_id.setdefault(row["incident_id"], row["dataset"])
    expected = []
    for name, ids in ids_by_dataset.items():
        first_datasets = [
            first_dataset_by_id[incident_id] for incident_id in set(ids) - {None}
        ]
        overlapping_datasets = [
            dataset for dataset in first_datasets if dataset != name
        ]
        counts = (
            ids.count(None),
            len(ids) - ids.count(None) - len(first_datasets),
            len(overlapping_datasets),
            first_datasets.count(name),
        )
        expected.append(
            (name, len(ids), *counts, min(overlapping_datasets, default=None))
        )
    assert_same_rows(upload_overlap_audit(spark, data_dir), expected)


def test_unusable_archives_are_listed_with_reason(spark, tmp_path):
    datasets_df = uploads.deduplicate_uploads(
        load_uploads_from_rows(spark, made_up.generate_edge_case_uploads())
    )
    expected = [
        ("cut.csv", "damaged"),
        ("flipped.csv", "damaged"),
        ("misnamed.csv", "no_member"),
    ]
    assert_same_rows(
        uploads.scan_datasets(datasets_df).list_unusable_archives(str(tmp_path)),
        expected,
    )


@pytest.mark.parametrize(
    ("name", "reason"),
    [
        ("nowhere.csv", "absent"),
        ("zipped.csv.zip", "absent"),
        ("cut.csv", "damaged"),
        ("misnamed.csv", "no_member"),
    ],
)
def test_require_dataset_raises_for_missing_or_unusable_dataset(spark, name, reason):
    with pytest.raises(FileNotFoundError, match=f"{name}.*{reason}"):
        uploads.require_dataset(
            load_uploads_from_rows(spark, made_up.generate_edge_case_uploads()), name
        )


def test_require_dataset_prefers_plain_file(spark):
    dataset_df = uploads.require_dataset(
        load_uploads_from_rows(spark, made_up.generate_edge_case_uploads()), "both.csv"
    )
    records_df = extract_incident_records(uploads.scan_datasets(dataset_df).blocks)
    assert_same_rows(records_df.select("source", "incident_id"), [("plain", 3)])


def test_in_place_extraction_writes_only_missing_files(spark, tmp_path):
    bucket = tmp_path / "a bucket [1]"
    rows = made_up.generate_edge_case_uploads()
    uploads_df = load_uploads_from_folder(spark, bucket, rows)
    existing_files = read_folder_contents(bucket)
    extracted_files = {
        name: content
        for name, (outcome, content) in brute_force.datasets(rows).items()
        if outcome == "extracted"
    }

    uploads.extract_archives(uploads.deduplicate_uploads(uploads_df), str(bucket))
    assert read_folder_contents(bucket) == existing_files | extracted_files

    mtimes = {path: path.stat().st_mtime_ns for path in bucket.rglob("*.csv")}
    for listing_df in (uploads_df, uploads.read_uploads(spark, str(bucket))):
        uploads.extract_archives(uploads.deduplicate_uploads(listing_df), str(bucket))
    assert {path: path.stat().st_mtime_ns for path in bucket.rglob("*.csv")} == mtimes


def test_extraction_prevents_path_traversal(spark, tmp_path):
    # Synthetic member names that attempt path traversal out of the target directory.
    names = ["../outside.csv", f"{tmp_path}/absolute.csv"]
    rows = [
        make_upload(f"{name}.zip", make_zip_archive({name: CSV_HEADER}))
        for name in names
    ]
    uploads.extract_archives(
        uploads.deduplicate_uploads(load_uploads_from_rows(spark, rows)),
        str(tmp_path / "target"),
    )
    assert [name.split("/")[0] for name in read_folder_contents(tmp_path)] == [
        "target",
        "target",
    ]


@pytest.mark.parametrize("as_files", [False, True])
def test_large_uploads_are_split_without_losing_or_corrupting_records(
    spark, tmp_path, as_files
):
    rng = random.Random(3)
    locations = [
        "STREET",
        '5" PIPE',
        '"A, B"',
        '"""Q"""',
        '"\n"',
        '"' + 'many\n"",""\n' * 20 + '"',
        "",
    ]
    content = (
        CSV_HEADER
        + "".join(
            f"{i},,THEFT,{rng.choice(locations)},true\n" for i in range(400)
        ).encode()
    )
    # Deliberately corrupt the last record, which only the checksum at the end of the read can detect.
    corrupt_archive = make_zip_archive(
        {"late.csv": content}, zipfile.ZIP_STORED
    ).replace(b"399,,THEFT", b"399,,THIEF")
    rows = [
        make_upload("a.csv", content),
        make_upload("b.csv.zip", make_zip_archive({"b.csv": content})),
        make_upload("late.csv.zip", corrupt_archive),
    ]
    rows += made_up.generate_edge_case_uploads()

    uploads_df = (
        load_uploads_from_folder(spark, tmp_path, rows)
        if as_files
        else load_uploads_from_rows(spark, rows)
    )
    blocks_df = uploads.scan_datasets(
        uploads.deduplicate_uploads(uploads_df), block_bytes=64, large_upload_bytes=100
    ).blocks
    assert_same_rows(
        extract_incident_records(blocks_df),
        [tuple(row.values()) for row in brute_force.parse_upload_records(rows)],
    )
    partitions_df = (
        blocks_df.filter("dataset IN ('a.csv', 'b.csv')")
        .selectExpr("dataset", "spark_partition_id()")
        .distinct()
    )
    # Scale down the minimum partition size to match the block size.
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64b"}
    ):
        partitions_per_dataset = Counter(
            dataset for dataset, _ in collect_rows(partitions_df)
        )
    assert partitions_per_dataset["a.csv"] > 1 and partitions_per_dataset["b.csv"] > 1


def test_folder_and_table_sources_produce_same_datasets(spark, tmp_path):
    names = ["_x.csv", ".y.csv", "_part/.deeper/z.csv", "folder.csv/inner.csv"]
    rows = [
        *made_up.generate_edge_case_uploads(),
        make_upload("nothing.csv", b""),
        *(make_upload(name, CSV_HEADER + b"1\n") for name in names),
    ]
    table_scan, folder_scan = (
        uploads.scan_datasets(uploads.deduplicate_uploads(uploads_df))
        for uploads_df in (
            load_uploads_from_rows(spark, rows),
            load_uploads_from_folder(spark, tmp_path, rows),
        )
    )
    assert_same_rows(folder_scan.inspected, collect_rows(table_scan.inspected))
    assert ("empty.csv", "plain", 0) in collect_rows(
        folder_scan.inspected.drop("sha256")
    )
    assert {
        row[0] for row in collect_rows(extract_incident_records(folder_scan.blocks))
    } >= set(names)


def test_archive_is_read_and_decompressed_once(spark, monkeypatch):
    content = make_zip_archive(
        {"a.csv": CSV_HEADER + b"1,,THEFT,STREET,true\n" * 1_000}
    )
    opened_members = []
    original_open = zipfile.ZipFile.open
    with monkeypatch.context() as patch:
        patch.setattr(
            zipfile.ZipFile,
            "open",
            lambda self, name: opened_members.append(name) or original_open(self, name),
        )
        *blocks, summary = upload_bytes.cut_into_blocks(
            {"dataset": "a.csv", "source": "archive", "content": content}, 64
        )
    assert (opened_members, summary["outcome"]) == (["a.csv"], "extracted") and len(
        blocks
    ) > 100

    datasets_df = uploads.identify_datasets(
        load_uploads_from_rows(spark, [make_upload("a.csv.zip", content)])
    )
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    audit_df = audit_uploads(datasets_df.mapInArrow(count_reads, datasets_df.schema))
    assert (collect_rows(audit_df.select("record_count")), read_count.value) == (
        [(1_000,)],
        1,
    )


@pytest.mark.parametrize("large_upload_bytes", [0, 1 << 30])
def test_unclosed_quote_is_reported(spark, tmp_path, caplog, large_upload_bytes):
    # Deliberately malformed CSV: the opening quote is never closed.
    def count_records(name, num_lines):
        rows = [
            make_upload(
                f"{name}.csv",
                CSV_HEADER + b'1,"oops\n' + (b"2" * 999 + b"\n") * num_lines,
            )
        ]
        datasets_df = uploads.deduplicate_uploads(
            load_uploads_from_folder(spark, tmp_path / name, rows)
        )
        return extract_incident_records(
            uploads.scan_datasets(
                datasets_df, large_upload_bytes=large_upload_bytes
            ).blocks
        ).count()

    assert count_records("short", 5) == 1 and "short.csv, end in a quote" in caplog.text
    with pytest.raises(Exception, match="long.csv has a record without an end"):
        count_records("long", 25_000)


def test_special_characters_do_not_drop_records_at_any_block_size(spark, tmp_path):
    # Synthetic data with NULs in quoted fields and a BOM (U+FEFF) starting every record, and hence every block.
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    locations = [
        "p" * (40 + i % 17) + ("\0\1\2" if i % 100 == 0 else "") + ","
        for i in range(50_000)
    ]
    lines = (f'{bom}THEFT,"{location}",{i}\n' for i, location in enumerate(locations))
    content = ("Primary Type,Location Description,ID\n" + "".join(lines)).encode()
    data_dir = made_up.write_tables(
        tmp_path, landing_files=[make_upload("a.csv", content)]
    )

    columns = "incident_id", "primary_type", "location_description"
    expected = [(i, f"{bom}THEFT", location) for i, location in enumerate(locations)]
    assert_same_rows(zip_csv_scan(spark, data_dir).select(*columns), expected)
    assert (
        collect_rows(csv_scan(spark, data_dir).select("filled_count"))
        == [(50_000,)] * 3
    )
    assert collect_rows(
        landing_file_audit(spark, data_dir).select("record_count", "ragged_count")
    ) == [(50_000, 0)]
    small_block_scan = uploads.scan_datasets(
        uploads.identify_datasets(landing_files(spark, data_dir)), block_bytes=9_000
    )
    assert_same_rows(
        extract_incident_records(small_block_scan.blocks).select(*columns), expected
    )


def test_uploads_are_converted_to_typed_incident_table(spark, data_dir):
    parsers = {"Domestic": brute_force.flag, "Updated At": brute_force.strict_time}
    parsers |= dict.fromkeys(["ID", "Beat", "District"], brute_force.whole_number)
    parsers |= dict.fromkeys(
        ["X", "Y", "Year"], lambda value: brute_force.whole_number(value, 32)
    )
    expected = []
    for name, (_, content) in brute_force.datasets(
        made_up.read_rows(data_dir, "landing_files")
    ).items():
        header, records = brute_force.parse_csv(content or b"")
        for record in records:
            mapped_fields, unmapped_fields = {}, []
            for column, value in zip(header, record):
                if column in EXPORT_HEADERS and column not in mapped_fields:
                    mapped_fields[column] = (
                        parsers.get(column, str)(value) if value else None
                    )
                elif value:
                    unmapped_fields.append(f"{column}={value}")
            expected.append(
                (
                    name,
                    *map(mapped_fields.get, EXPORT_HEADERS),
                    "|".join(unmapped_fields) or None,
                )
            )
    assert_same_rows(uploads_to_incident_table(spark, data_dir), expected)


def test_custom_headers_are_mapped_and_unmapped_fields_are_readable_by_name(
    spark, tmp_path
):
    content = b"Ward,Case No,ID,ID,X,Case Number,Offense Code\n7,A1,+5,6,2147483648,B2,0810\n,,x\n"
    load_uploads_from_folder(spark, tmp_path / "in", [make_upload("a.csv", content)])
    command = [
        "ingest",
        f"--uploads={tmp_path}/in",
        f"--output={tmp_path}/out",
        "--header=Case No=case_number",
    ]
    assert cli.main(command) == 0
    incidents_df = incidents(spark, str(tmp_path / "out"))
    actual_df = incidents_df.select(
        "incident_id",
        "case_number",
        "x",
        "offense_code",
        *map(other_field, ["Ward", "ID", "X"]),
    )
    assert_same_rows(actual_df, [(5, "A1", None, "0810", "7", "6", None), (None,) * 7])


def test_reports_from_stored_table_match_end_to_end_pipeline(
    spark, sample_dir, tmp_path
):
    write_incident_table(
        spark, table_location(sample_dir, "landing_files"), str(tmp_path)
    )
    assert_same_rows(
        report_batch(spark, str(tmp_path)),
        collect_rows(archive_to_warehouse_run(spark, sample_dir)),
    )


@settings(deadline=None, database=None)
@given(st.text('a,"\n', max_size=60), st.integers(1, 20))
def test_blocks_split_on_record_boundaries_regardless_of_quoting(text, block_bytes):
    def parse_records(content):
        return [
            record
            for record in csv.reader(io.StringIO(content.decode(), newline=""))
            if record
        ]

    *blocks, _ = upload_bytes.cut_into_blocks(
        {"source": "plain", "content": text.encode()}, block_bytes
    )
    chunks = [blocks[0]["header"], *(block["text"] for block in blocks)]
    assert [
        record for chunk in chunks for record in parse_records(chunk)
    ] == parse_records(text.encode())


FRAGMENTS = [
    *',"\n é\\\0\1\2\3\N{ZERO WIDTH NO-BREAK SPACE}',
    "\r\n",
    "a field of some length " * 9,
]


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_parse_block_matches_stdlib_csv_reader(text):
    records = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    expected = [((*record, None)[1], None, record[0]) for record in records]
    batches = list(
        parse_block({"header": b"a,b\n", "text": text.encode()}, ["b", "absent", "a"])
    )
    assert Counter(
        fields for batch in batches for fields in zip(*batch["columns"][0].as_py())
    ) == Counter(expected)
    assert sum(batch["ragged_count"] for batch in batches) == sum(
        len(record) != 2 for record in records
    )


def test_parse_block_handles_nul_and_invalid_utf8_bytes_in_large_block():
    # Synthetic data with a NUL and an invalid UTF-8 byte at varying offsets from the delimiter.
    values = [b"n" * (40 + i % 17) + b"\0\xff" + b"n" * (i % 7) for i in range(50_000)]
    content = b"".join(b'%s,"%s"\n' % (value, value) for value in values)
    batch, _ = parse_block({"header": b"a,b\n", "text": content}, None)
    assert (
        batch["columns"][0].as_py()
        == [[value.decode(errors="replace") for value in values]] * 2
    )


@pytest.mark.parametrize("as_file", [False, True])
def test_archive_corruption_is_detected_without_failing_job(tmp_path, as_file):
    csv_bytes = CSV_HEADER * 20
    archive = make_zip_archive({"a.csv": csv_bytes})
    # Simulate corruption with every possible truncation and single-bit flip of the archive.
    corrupt_archives = [archive[:length] for length in range(len(archive))]
    corrupt_archives += [
        archive[:offset] + bytes([archive[offset] ^ 1 << bit]) + archive[offset + 1 :]
        for offset in range(len(archive))
        for bit in range(8)
    ]
    for content in corrupt_archives:
        (tmp_path / "a.csv.zip").write_bytes(content)
        source_fields = (
            {"folder": tmp_path.as_uri(), "path": "a.csv.zip"}
            if as_file
            else {"content": content}
        )
        (result,) = upload_bytes.inspect(
            {"dataset": "a.csv", "source": "archive", **source_fields}
        )
        assert result.get("sha256") in (None, hashlib.sha256(csv_bytes).hexdigest())
