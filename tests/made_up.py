"""Test data builders. All records, messages and corrupt archives are synthetic."""

from __future__ import annotations

import base64
import io
import json
import random
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_TIME = pa.timestamp("us", "UTC")
_INCIDENT_COLUMN_TYPES = {
    "incident_id": _LONG,
    **dict.fromkeys(
        [
            "case_number",
            "date_text",
            "block",
            "offense_code",
            "primary_type",
            "description",
        ],
        _TEXT,
    ),
    **dict.fromkeys(["location_description", "arrest_text"], _TEXT),
    "domestic": pa.bool_(),
    **dict.fromkeys(["beat_id", "district_id"], _LONG),
    **dict.fromkeys(["x", "y", "source_year"], _INT),
    "updated_at": _TIME,
}
_RING_TYPE = pa.list_(pa.struct({"x": _INT, "y": _INT}))
TABLE_SCHEMAS = {
    "incidents": _INCIDENT_COLUMN_TYPES,
    "incident_changes": {
        "change_id": _LONG,
        "published_at": _TIME,
        "deleted": pa.bool_(),
        **_INCIDENT_COLUMN_TYPES,
    },
    "incident_entries": {"incident_id": _LONG, "entered_at": _TIME},
    "landing_files": {"path": _TEXT, "uploaded_at": _TIME, "content": pa.binary()},
    "run_messages": {
        "message_id": _LONG,
        "deployment_id": _LONG,
        "topic": _TEXT,
        "published_at": _TIME,
        "data": _TEXT,
    },
    "bucket_listings": {
        "message_id": _LONG,
        "object_name": _TEXT,
        "size_bytes": _LONG,
        "written_at": _TIME,
    },
    "beats": {
        "beat_id": _LONG,
        "district_id": _LONG,
        "residents": _INT,
        "boundary": _RING_TYPE,
    },
    "offense_codes": {
        "offense_code": _TEXT,
        "primary_type": _TEXT,
        "description": _TEXT,
        "severity": _INT,
    },
}

BASE_TIMESTAMP = datetime(2019, 1, 1, tzinfo=UTC)
CSV_HEADER = b"ID,Date,Primary Type,Location Description,Arrest\n"

UNPARSEABLE_DATES = [
    None,
    "",
    "NOT KNOWN",
    "2015-03-01T04:30:00",
    "3/1/2015 4:30:00 AM",
    "03/01/2015 04:30:00 AM ",
    "03/01/2015 04:30:00 AM\n",
    " 3/01/2015 04:30:00 AM",
    "02/29/2015 04:30:00 AM",
    "13/01/2015 04:30:00 AM",
    "03/00/2015 04:30:00 AM",
    "03/01/2015 00:30:00 AM",
    "03/01/2015 13:30:00 PM",
    "03/01/2015 04:60:00 AM",
    "03/01/2015 04:30:60 AM",
    "03/01/2015 04:30:0  AM",
    "03/01/2015 04:30:00 XM",
    "03-01-2015 04:30:00 AM",
    "03/01/+015 04:30:00 AM",
    "03/01/0000 04:30:00 AM",
    "03/01/２０１５ 04:30:00 AM",
]
EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    "street",
    " STREET\t",
    "SCHOOL, PUBLIC",
    "SCHOOL,\u00a0PUBLIC",
    'THE "RING"',
    '"',
    "#1 DOCK",
    "C:\\SCAN\\",
    '\\"',
    "TWO\nLINES",
    "TWO\r\nLINES",
    "LONE\rRETURN",
    "CAFÉ",
    "cafe\u0301",
    "ＣＡＦＥ",
    "straße",
    "PARK 😀",
    "PARK \uffee",
]


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with the named table's full schema, filling missing fields with nulls."""
    return pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[table_name]))


def create_df(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame with the named table's full schema, filling missing fields with nulls."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are written with no rows."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table into a list of dictionaries."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def make_incident(
    incident_id: int, occurred_at: datetime | None = None, **overrides
) -> dict:
    """Build an incident row, formatting ``occurred_at`` as its ``date_text``."""
    return {
        "incident_id": incident_id,
        "date_text": occurred_at and f"{occurred_at:%m/%d/%Y %I:%M:%S %p}",
        **overrides,
    }


def make_upload(path: str, content: bytes) -> dict:
    """Build a ``landing_files`` row for an uploaded file."""
    return {"path": path, "uploaded_at": BASE_TIMESTAMP, "content": content}


def make_zip_archive(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive in memory and return its bytes."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as writer:
        for name, content in members.items():
            writer.writestr(name, content)
    return buffer.getvalue()


def encoded(text: str | bytes) -> str:
    """Base64-encode a payload for a message's ``data`` field."""
    return base64.b64encode(text.encode() if isinstance(text, str) else text).decode()


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate test tables from low-cardinality value pools so that ties and boundary values are common."""
    rng = random.Random(1)
    messages = _generate_edge_case_messages(rng)
    return {
        "incidents": _add_duplicates(
            rng, [_generate_edge_case_incident(rng) for _ in range(1_500)]
        ),
        "incident_changes": _add_duplicates(
            rng, [_generate_edge_case_change(rng, i) for i in range(500)]
        ),
        "landing_files": generate_edge_case_uploads(),
        "run_messages": _add_duplicates(rng, messages),
        "bucket_listings": _add_duplicates(
            rng, _generate_edge_case_listings(rng, messages)
        ),
        "beats": _generate_edge_case_beats(),
        "offense_codes": [
            {
                "offense_code": "0200",
                "primary_type": "THEFT",
                "description": "",
                "severity": 3,
            },
            {
                "offense_code": "021K",
                "primary_type": "ROBBERY",
                "description": "",
                "severity": None,
            },
        ],
    }


def generate_edge_case_uploads() -> list[dict]:
    """Generate one upload per edge case, including deliberately corrupted archives."""
    standard_csv = (
        CSV_HEADER
        + b"1,01/01/2015 11:00:00 PM,THEFT,STREET,true\n2,bad,BATTERY,ALLEY,FALSE\n"
    )
    edge_case_csv = (
        b'\xef\xbb\xbf\r\n"Arrest",Extra,"Location Description",ID,"two\nlines",Date\r\n'
        b'TRUE,1.5,"a ""b"", c",+007,x,03/01/2015 04:59:59 am\r\n'
        b"\r\n"
        b'" true",1e3,"one\r\n\r\n""two"",\nthree",9223372036854775808,,\r\n'
        b'false,-.5,C:\\SCAN\\,-9223372036854775808,"",02/30/2015 01:00:00 AM,surplus\r\n'
        b'true,2,5" PIPE, 12\r\n'
        b'""\r\n'
        b" \r\n"
        b'Y,3.,"CAF\xc3\x89",1.0'
    )
    mixed_types_csv = b"a,b,c,d,e,f,,a\n1,2147483648,1,true,1,,x,-2147483648\n-01,1,99999999999999999999,FALSE,true,,,+5\n"
    bad_crc_zip = make_zip_archive(
        {"flipped.csv": standard_csv}, zipfile.ZIP_STORED
    ).replace(b"ALLEY", b"ALLAY")
    return [
        make_upload("plain.csv", standard_csv),
        make_upload("copy (2).csv", standard_csv),
        make_upload("tricky.csv", edge_case_csv),
        make_upload("types.csv", mixed_types_csv),
        make_upload("empty.csv", b""),
        make_upload("empty.csv.zip", make_zip_archive({"empty.csv": standard_csv})),
        make_upload("header only.csv", CSV_HEADER.strip()),
        make_upload(
            "both.csv", CSV_HEADER + b"3,06/15/2016 02:00:00 AM,THEFT,PIER,true\n"
        ),
        make_upload("both.csv.zip", make_zip_archive({"both.csv": standard_csv})),
        make_upload("rescued.csv", standard_csv + standard_csv),
        make_upload("rescued.csv.zip", b"not an archive"),
        make_upload(
            "zipped.csv.zip",
            make_zip_archive(
                {
                    "about.txt": b"x",
                    "drafts/zipped.csv": standard_csv,
                    "zipped.csv": edge_case_csv,
                }
            ),
        ),
        make_upload(
            "inner/stored.csv.zip",
            make_zip_archive(
                {"inner/stored.csv": standard_csv * 3}, zipfile.ZIP_STORED
            ),
        ),
        make_upload("hollow.csv.zip", make_zip_archive({"hollow.csv": b""})),
        make_upload(
            "misnamed.csv.zip", make_zip_archive({"MISNAMED.csv": standard_csv})
        ),
        make_upload("cut.csv.zip", make_zip_archive({"cut.csv": standard_csv})[:-30]),
        make_upload("flipped.csv.zip", bad_crc_zip),
        make_upload("notes.csv.txt", standard_csv),
        make_upload("SHOUTED.CSV", standard_csv),
    ]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_edge_case_incident(rng: random.Random) -> dict:
    start_dates = [
        datetime(2011, 12, 1),
        datetime(2015, 2, 1),
        datetime(2016, 2, 1),
        datetime(2016, 12, 1),
    ]
    day_offset = rng.choice([40, *rng.choices(range(75), k=7)])
    occurred_at = rng.choice(
        start_dates * 5 + [datetime(1969, 12, 1), datetime(2017, 12, 1)]
    ) + timedelta(
        day_offset,
        hours=rng.choice([0, 2, 5, 12, 16, 22]),
        seconds=rng.choice([0, 0, 0, -1, 1]),
    )
    is_hot_key = rng.random() < 1 / 3
    row = make_incident(
        7 if rng.random() < 0.1 else rng.randrange(-5, 1_200),
        occurred_at,
        case_number=rng.choice(
            [None, "", f"K{rng.randrange(900)}", f"K{rng.randrange(900)}"]
        ),
        block=(
            "HOT"
            if is_hot_key
            else rng.choice(
                [None, "", "hot", *(f"B{rng.randrange(40)}" for _ in range(5))]
            )
        ),
        offense_code=rng.choice([None, "", "0200", "200", "021K", "021k"]),
        primary_type=rng.choice(
            [
                None,
                "",
                "theft",
                f"TYPE {rng.randrange(20)}",
                *["THEFT", "BURGLARY", "ROBBERY"] * 2,
            ]
        ),
        description=rng.choice([None, "", "😀" * 3, 'long "note"\n' * 500]),
        location_description=rng.choice(
            [*EDGE_CASE_LABELS, *["STREET"] * 9, *[f"SITE {rng.randrange(90)}"] * 4]
        ),
        arrest_text=rng.choice(
            [
                None,
                "",
                "true",
                "TRUE",
                "tRuE",
                "false",
                "False",
                "Y",
                "1",
                " true",
                "falſe",
            ]
        ),
        domestic=rng.choice([None, True, False]),
        beat_id=rng.choice([None, 1, 2, 3, 99]),
        district_id=rng.choice([None, 1, 1, 1, 10, -2]),
        x=rng.choice([None, 0, 0, 500, *range(-1_600, 3_000, 160), 801, -1]),
        y=rng.choice([None, 0, 0, 499, *range(-1_600, 3_000, 160), 1]),
        source_year=rng.choice([None, occurred_at.year, occurred_at.year, 2015]),
        updated_at=rng.choice(
            [
                None,
                occurred_at,
                *(
                    BASE_TIMESTAMP + timedelta(minutes=20 * rng.randrange(-9, 9))
                    for _ in range(5)
                ),
            ]
        ),
    )
    row["date_text"] = rng.choice(
        [
            rng.choice(UNPARSEABLE_DATES),
            row["date_text"].lower(),
            *[row["date_text"]] * 8,
        ]
    )
    return row


def _generate_edge_case_change(rng: random.Random, index: int) -> dict:
    row = _generate_edge_case_incident(rng) | {
        "incident_id": rng.choice([7, rng.randrange(100), rng.randrange(1_150, 1_300)])
    }
    published_at = BASE_TIMESTAMP + timedelta(
        days=rng.choice([0, 31]), microseconds=rng.choice([-1, 0, index])
    )
    return {
        "change_id": index - 100,
        "published_at": published_at,
        "deleted": rng.random() < 0.25,
        **row,
    }


def _generate_edge_case_messages(rng: random.Random) -> list[dict]:
    valid_manifest = "{'status': 'SUCCESS', 'tables': []}"
    invalid_manifests = [
        "health check",
        valid_manifest[:-1],
        valid_manifest + " and more",
        f"{valid_manifest}, {valid_manifest}",
        f"[{valid_manifest}]",
        "{'status': 'SUCCESS'}",
        "{'status': 'SUCCESS', 'tables': {}}",
        "{'status': 1, 'tables': []}",
        "{'status': {'a': 'b'}, 'tables': []}",
        '{"status": null, "tables": []}',
        b"\xff\xfe" + valid_manifest.encode(),
    ]
    malformed_payloads = [
        None,
        "",
        "%%% lost %%%",
        encoded(valid_manifest).rstrip("="),
        *map(encoded, invalid_manifests),
    ]

    def generate_table_entry() -> dict:
        column_names = rng.choices(
            ["year", "it's", 'say "x"', "é\\"], k=rng.randrange(4)
        )
        columns = {
            "names": column_names,
            "types": rng.choices(["int", "bigint"], k=rng.randrange(4)),
        }
        name_field = {"table_name": rng.choice(["t", "t", "t_old", "u", "u/v"])}
        return rng.choice(
            [
                name_field,
                {"columns": columns},
                *[name_field | {"columns": columns}] * 18,
            ]
        )

    def generate_payload() -> str | None:
        manifest = {
            "status": rng.choice(["SUCCESS"] * 9 + ["FAILED", "success", "", "1"]),
            "tables": [generate_table_entry() for _ in range(rng.randrange(4))],
        }
        return (
            rng.choice(malformed_payloads)
            if rng.random() < 0.25
            else encoded(rng.choice([repr, json.dumps])(manifest))
        )

    return [
        {
            "message_id": message_id,
            "deployment_id": rng.choice([1, 1, 2, rng.randrange(3, 30)]),
            "topic": rng.choice(["load"] * 5 + ["extract_transform"] * 4 + ["LOAD"]),
            "published_at": BASE_TIMESTAMP
            + timedelta(
                minutes=30 * rng.randrange(200), microseconds=rng.choice([0, 0, 1])
            ),
            "data": generate_payload(),
        }
        for message_id in range(900)
    ]


def _generate_edge_case_listings(
    rng: random.Random, messages: list[dict]
) -> list[dict]:
    relative_paths = [
        "_SUCCESS",
        "a.parquet",
        "b.parquet",
        "",
        ".parquet",
        "_c.parquet",
        "d.crc",
        "_temporary/0/e.parquet",
    ]
    prefixes = ["t", "t_old", "u", "u/v", ""]
    object_names = [
        "t",
        "loose.parquet",
        *(f"{prefix}/{path}" for prefix in prefixes for path in relative_paths),
    ]
    return [
        {
            "message_id": message["message_id"],
            "object_name": object_name,
            "size_bytes": rng.randrange(9),
            "written_at": BASE_TIMESTAMP,
        }
        for message in messages
        if message["topic"] == "load" and rng.random() < 0.9
        for object_name in object_names
        if rng.random() < 0.75
    ]


def _generate_edge_case_beats() -> list[dict]:
    rings = {
        1: [(-800, -800), (800, -800), (800, 800), (-800, 800)],
        2: [
            (800, -800),
            (2_400, -800),
            (1_600, 0),
            (2_400, 800),
            (800, 800),
            (800, -800),
        ],
        3: [(0, 0), (1_600, 2_400), (0, 2_400), (1_600, 0)],
        4: None,
        5: [(-1_600, -1_600), (3_000, 3_000)],
        6: [(-1_600, -1_600), (3_000, None), (3_000, 3_000), (-1_600, 3_000)],
        7: [(-1_600, 2_560), (0, 2_560), (2_880, 2_560)],
    }
    return [
        {
            "beat_id": beat_id,
            "district_id": 1,
            "residents": [None, 3_000, 0, -5][beat_id % 4],
            "boundary": ring and [{"x": x, "y": y} for x, y in ring],
        }
        for beat_id, ring in rings.items()
    ]
