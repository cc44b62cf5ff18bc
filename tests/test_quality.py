"""Tests for validation, label normalization and duplicate grouping."""

import itertools
import random
import unicodedata
from collections import Counter
from datetime import datetime

import pytest

from blotter.inputs import incidents
from blotter.quality import audits, labels, queries, validation
from blotter.reports.enrich import REPORT_COLUMNS
from tests import brute_force, made_up
from tests.comparing import assert_same_rows
from tests.made_up import make_incident
from tests.measuring import work_done


def clean(label):
    return " ".join(unicodedata.normalize("NFKC", label or "").upper().split()) or None


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    mismatch_pos = next(
        (i for i, pair in enumerate(zip(shorter, longer)) if pair[0] != pair[1]),
        len(shorter),
    )
    return (
        first != second
        and longer[mismatch_pos + 1 :]
        == shorter[mismatch_pos + (len(shorter) == len(longer)) :]
    )


def resolve_canonical_spellings(counts):
    def find_parent(label):
        candidates = [
            other
            for other in counts
            if counts[other] >= 2 * counts[label] and is_one_edit_apart(label, other)
        ]
        return min(candidates, key=lambda other: (-counts[other], other), default=None)

    parents = {label: find_parent(label) for label in counts}
    for label, count in counts.items():
        canonical, hops = label, 0
        while parents[canonical]:
            canonical, hops = parents[canonical], hops + 1
        yield label, count, canonical, hops


def create_incidents_with_labels(spark, counts):
    return made_up.create_df(
        spark,
        "incidents",
        [make_incident(1, location_description=label) for label in counts.elements()],
    )


def test_labels_are_normalized_and_counted(spark, data_dir):
    raw_labels = [
        row["location_description"] for row in made_up.read_rows(data_dir, "incidents")
    ]
    normalized_counts = Counter(map(clean, raw_labels))
    expected = [
        (label, clean(label), count, normalized_counts[clean(label)])
        for label, count in Counter(raw_labels).items()
    ]
    assert_same_rows(queries.location_label_cleanup(spark, data_dir), expected)


def test_misspellings_resolve_to_canonical_spelling(spark, data_dir):
    rows = made_up.read_rows(data_dir, "incidents")
    counts = Counter(filter(None, (clean(row["location_description"]) for row in rows)))
    assert_same_rows(
        queries.location_spelling_groups(spark, data_dir),
        resolve_canonical_spellings(counts),
    )


def test_spelling_groups_handle_many_similar_labels(spark):
    rng = random.Random(5)
    words = (
        "".join(letters)
        for length in range(1, 6)
        for letters in itertools.product("AÉ😀", repeat=length)
    )
    counts = Counter(
        {word: 2 ** rng.randrange(6) for word in words if rng.random() < 0.4}
    )
    assert_same_rows(
        labels.group_spelling_variants(create_incidents_with_labels(spark, counts)),
        resolve_canonical_spellings(counts),
    )


def test_spelling_groups_resolve_long_chains_and_do_not_truncate_labels(spark):
    long_prefix = "PASTED NOTE " * 2_000
    counts = Counter(
        {"X" * length: 2**length for length in range(1, 12)}
        | {long_prefix + "END": 2, long_prefix + "EMD": 1}
    )
    assert_same_rows(
        labels.group_spelling_variants(create_incidents_with_labels(spark, counts)),
        resolve_canonical_spellings(counts),
    )


def test_duplicates_are_grouped_transitively(spark, data_dir):
    rows = brute_force.read_timestamped_incidents(data_dir)
    first_id_by_key = {}
    edges = []
    for row in rows:
        for key in (
            (row["case_number"],),
            (row["block"], row["primary_type"], row["time"]),
        ):
            if all(key):
                edges.append(
                    (
                        row["incident_id"],
                        first_id_by_key.setdefault(key, row["incident_id"]),
                    )
                )
    groups = brute_force.find_components((row["incident_id"] for row in rows), edges)
    sizes = Counter(groups.values())
    expected = [
        (incident_id, group, sizes[group]) for incident_id, group in groups.items()
    ]
    assert_same_rows(queries.duplicate_incident_groups(spark, data_dir), expected)


def get_current_records(data_dir):
    def get_tiebreak_key(row):
        non_report_keys = [
            (row[name] is not None, row[name])
            for name in row
            if name not in REPORT_COLUMNS
        ]
        return [
            (row[name] is None, row[name]) for name in REPORT_COLUMNS
        ] + non_report_keys

    export_rows = sorted(
        made_up.read_rows(data_dir, "incidents"), key=get_tiebreak_key, reverse=True
    )
    change_rows = sorted(
        made_up.read_rows(data_dir, "incident_changes"),
        key=lambda row: row["change_id"],
    )
    versions = sorted(
        export_rows + change_rows,
        key=lambda row: (row["updated_at"] is not None, row["updated_at"]),
    )
    return [
        row
        for row in {row["incident_id"]: row for row in versions}.values()
        if not row.get("deleted")
    ]


def test_ingest_casts_valid_rows_quarantines_invalid_rows_and_overwrites_outputs(
    spark, tmp_path
):
    timestamp = datetime(2015, 3, 8, 2, 30)
    valid_row = make_incident(
        1,
        timestamp,
        primary_type="THEFT",
        location_description="PARK",
        arrest_text="TRUE",
    )
    invalid_row = valid_row | {"incident_id": 2, "arrest_text": " Y"}
    for rows in ([valid_row, invalid_row] * 3, [valid_row, invalid_row]):
        validation.ingest(made_up.create_df(spark, "incidents", rows), str(tmp_path))

    accepted_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("accepted", "quarantine")
    )
    assert_same_rows(
        accepted_df.select("incident_id", "occurred_at", "arrest"),
        [(1, timestamp, True)],
    )
    assert_same_rows(
        quarantine_df.select("date_text", "arrest_text", "reason"),
        [(invalid_row["date_text"], " Y", "bad_arrest")],
    )


def test_ingest_rejects_export_with_missing_report_column(spark, tmp_path):
    with pytest.raises(ValueError, match="arrest_text"):
        validation.ingest(
            made_up.create_df(spark, "incidents", [make_incident(1)]).drop(
                "arrest_text"
            ),
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


def test_overcount_audit_shuffles_less_than_full_row_distinct(spark, sample_dir):
    incidents_df = incidents(spark, sample_dir)
    with work_done(spark) as distinct_metrics:
        incidents_df.distinct().count()
    with work_done(spark) as audit_metrics:
        audits.audit_yearly_overcount(incidents_df).collect()
    assert 0 < audit_metrics["bytes_shuffled"] < distinct_metrics["bytes_shuffled"] / 3
    assert audit_metrics["rows_read"] <= 2 * distinct_metrics["rows_read"]


@pytest.mark.parametrize(
    "share_a_slot", [False, True], ids=["own slots", "one shared slot"]
)
def test_overcount_audit_handles_nulls_duplicates_and_versions(
    spark, monkeypatch, share_a_slot
):
    # Synthetic records. The first two differ only in which column is null.
    date_2010 = "06/01/2010 01:00:00 AM"
    date_2011 = "06/01/2011 01:00:00 AM"
    records = [
        (1, "A", date_2010, "x", None),
        (1, "A", date_2010, None, "x"),
        *[(1, "a", date_2010, None, "x")] * 3,
        (1, "A", date_2011, None, None),
        (2, "A", date_2010, None, None),
        (3, "", date_2011, None, None),
        (3, None, date_2011, None, None),
        *[(None, None, None, None, None)] * 2,
        (None, "B", "NOT KNOWN", None, None),
    ]
    columns = ("incident_id", "case_number", "date_text", "block", "description")
    incidents_df = made_up.create_df(
        spark, "incidents", [dict(zip(columns, record)) for record in records]
    )
    if share_a_slot:
        monkeypatch.setattr(audits, "SLOT_BITS", 0)
    assert_same_rows(
        audits.audit_yearly_overcount(incidents_df),
        [(2013, 6, 4, 2, 2), (2014, 3, 3, 2, 1), (None, 3, 2, 0, 1)],
    )
    assert_same_rows(
        audits.audit_yearly_overcount(incidents_df.filter("incident_id = 2")),
        [(2013, 1, 1, 1, 1)],
    )
