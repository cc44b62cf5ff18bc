"""Slow but easily verified pure-Python reference implementations of logic that SQL cannot express."""

from __future__ import annotations

import ast
import base64
import contextlib
import csv
import io
import json
import re
import zipfile
import zlib
from collections.abc import Hashable, Iterable
from datetime import datetime

from tests.made_up import read_rows


def strict_time(text: str | None) -> datetime | None:
    with contextlib.suppress(ValueError):
        if re.fullmatch(
            r"\d\d/\d\d/\d{4} \d\d:\d\d:[0-5]\d [AP]M",
            text or "",
            re.ASCII | re.IGNORECASE,
        ):
            return datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
    return None


def flag(text: str | None) -> bool | None:
    return {"true": True, "false": False}.get((text or "").lower())


def whole_number(text: str | None, bits: int = 64) -> int | None:
    is_integer = re.fullmatch(r"[+-]?[0-9]+", text or "")
    return (
        int(text)
        if is_integer and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
        else None
    )


def read_timestamped_incidents(data_dir: str) -> list[dict]:
    """Read the exported incidents and add a ``time`` field parsed from ``date_text``."""
    return [
        row | {"time": strict_time(row["date_text"])}
        for row in read_rows(data_dir, "incidents")
    ]


def is_placed(row: dict) -> bool:
    return None not in (row["x"], row["y"]) and (row["x"], row["y"]) != (0, 0)


def find_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        larger, smaller = sorted((groups[src], groups[dst]), key=len, reverse=True)
        if larger is not smaller:
            larger |= smaller
            groups.update(dict.fromkeys(smaller, larger))
    min_nodes = {
        id(group): min(group)
        for group in {id(group): group for group in groups.values()}.values()
    }
    return {node: min_nodes[id(group)] for node, group in groups.items()}


def datasets(uploads: list[dict]) -> dict[str, tuple[str, bytes | None]]:
    """Map each dataset name to its extraction outcome and CSV bytes."""
    results = {
        row["path"]: ("plain", row["content"])
        for row in uploads
        if row["path"].endswith(".csv")
    }
    for row in uploads:
        name = row["path"].removesuffix(".zip")
        if row["path"].endswith(".csv.zip") and name not in results:
            try:
                results[name] = "extracted", zipfile.ZipFile(
                    io.BytesIO(row["content"])
                ).read(name)
            except KeyError:
                results[name] = "no_member", None
            except (zipfile.BadZipFile, zlib.error):
                results[name] = "damaged", None
    return results


def parse_csv(content: bytes) -> tuple[list[str], list[list[str]]]:
    """Parse CSV bytes into a header and records."""
    records = [
        record
        for record in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if record
    ]
    return (records[0], records[1:]) if records else ([], [])


def parse_upload_records(uploads: list[dict]) -> list[dict]:
    """Parse incident rows from all readable datasets."""
    rows = []
    for name, (outcome, content) in datasets(uploads).items():
        header, records = parse_csv(content or b"")
        for record in records:
            fields = {column: value for column, value in zip(header, record) if value}
            rows.append(
                {
                    "dataset": name,
                    "source": "plain" if outcome == "plain" else "archive",
                    "incident_id": whole_number(fields.get("ID")),
                    "date_text": fields.get("Date"),
                    "primary_type": fields.get("Primary Type"),
                    "location_description": fields.get("Location Description"),
                    "arrest_text": fields.get("Arrest"),
                }
            )
    return rows


def decode_manifest(payload: str | None) -> dict | None:
    for parse in (json.loads, ast.literal_eval):
        with contextlib.suppress(ValueError, SyntaxError):
            match parse(base64.b64decode(payload or "", validate=True).decode()):
                case {"status": str(), "tables": list()} as manifest:
                    return manifest
    return None


def read_completions(data_dir: str) -> list[dict]:
    """Return deduplicated completion messages in publish order, with their decoded ``status`` and ``tables``."""
    messages = {
        row["message_id"]: row
        for row in read_rows(data_dir, "run_messages")
        if row["topic"] == "load"
    }
    decoded = [
        row | (decode_manifest(row["data"]) or {"status": None, "tables": []})
        for row in messages.values()
    ]
    return sorted(decoded, key=lambda row: (row["published_at"], row["message_id"]))


def build_load_plan(data_dir: str) -> list[dict]:
    """Return completion messages with their ``decision`` and ``files`` (file sizes by name for each table to load)."""
    listings = {}
    for row in read_rows(data_dir, "bucket_listings"):
        listings.setdefault(row["message_id"], {})[row["object_name"]] = row[
            "size_bytes"
        ]

    def get_data_files(objects: dict[str, int], table: str | None) -> dict[str, int]:
        if table is None or f"{table}/_SUCCESS" not in objects:
            return {}
        pattern = re.escape(table) + r"/[^/_.][^/]*\.parquet"
        return {
            name: size for name, size in objects.items() if re.fullmatch(pattern, name)
        }

    plan = []
    for message in read_completions(data_dir):
        table_names = {entry.get("table_name") for entry in message["tables"]}
        files = {
            name: get_data_files(listings.get(message["message_id"], {}), name)
            for name in table_names
        }
        if message["status"] == "SUCCESS":
            decision = "load" if all(files.values()) else "blocked"
        else:
            decision = "unreadable" if message["status"] is None else "skip"
        plan.append(
            message
            | {"decision": decision, "files": files if decision == "load" else {}}
        )
    return plan
