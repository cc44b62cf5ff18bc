"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.llm.personal_data import (
    KINDS,
    find_personal_data,
    redact_personal_data,
    spans_in,
)
from blotter.llm.queries import personal_data_spans
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    create_documents_df,
    create_documents_df_with_ids,
    read_rows,
    add_conflicting_columns,
)


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def find_expected_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_query_matches_reference_regexes(spark, sample_dir):
    expected = []
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        spans = find_expected_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert all(any(row[column] for row in expected) for column in range(1, 5))
    assert_same_rows(personal_data_spans(spark, sample_dir), expected)


FRAGMENTS = [
    *"a@._-+ ()\n01é🙂＠",
    "b.c",
    "255",
    "256",
    "1.2.",
    "4111 1111 ",
    "1111 1111",
    " dot ",
    "[at]",
    " six ",
]
FRAGMENTS += ["&#64;", "&#1;", "%2e", "double "]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_detects_unobfuscated_spans_in_any_context(texts):
    for text, spans in zip(texts, spans_in(pa.array(texts))):
        assert [span[:3] for span in spans if not span[3]] == find_expected_spans(text)
        assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "kim [at] example (dot) org"),
        ("email", "kim dot lee at mail dot example dot com"),
        ("email", "kim AT example DOT com"),
        ("email", "kim @ example.com"),
        ("email", "ｋｉｍ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        (
            "email",
            "kim@\N{CYRILLIC SMALL LETTER IE}xample.c\N{GREEK SMALL LETTER OMICRON}m",
        ),
        ("email", "kim\N{ZERO WIDTH SPACE}@\N{SOFT HYPHEN}example{dot}com"),
        ("email", "&#107;im&#x40;example&period;co&#109;"),
        ("email", "kim&#8203;&#65312;example.com"),
        ("email", "kim%40example%2Ecom"),
        ("ip", "one nine two dot zero dot two dot four-two"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "١٩٢.٠.٢.١"),
        ("card", "four one one one 1111 ll11 𝟏𝟏𝟏 one"),
        ("phone", "plus four nine, drei null 555 O1OO"),
        ("phone", "%2B49&nbsp;30&nbsp;5550100"),
        ("phone", "plus Double four two zero triple-five zero one double zero"),
        ("phone", "+33 un deux trois quatre cinq six sept"),
    ],
)
def test_obfuscated_spans_map_to_source_offsets(kind, disguise):
    prefix = "🙂 \N{ZERO WIDTH SPACE}seven dot things; "
    spans = spans_in(pa.array([f"{prefix}{disguise}\N{ZERO WIDTH SPACE}; two more"]))
    assert spans == [[(kind, len(prefix), len(prefix + disguise), True)]]


def test_no_false_positives_in_ordinary_prose():
    texts = [
        "Find us at example.com.",
        "Meet me at the dot of one.",
        "Six plus 2 is eight.",
        "Привет, как дела?",
    ]
    texts += [
        "A double 6 and a triple one.",
        "R&D&nbsp;rose 5%40 &#0; &#55296; &#9999999; &#1;",
    ]
    assert not any(spans_in(pa.array(texts)))


def test_scans_long_repetitive_input_in_linear_time():
    texts = [
        unit * 300_000 + suffix
        for unit in ("a", "1", "a@", "1.", "+1", " ", "one ")
        for suffix in ("x @", ".1.1.1")
    ]
    start = time.process_time()
    spans_in(pa.array(texts))
    assert time.process_time() - start < 60


def test_preserves_edge_case_rows(spark):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_TEXTS, "é " * 600_000 + "a@b.c"]),
        "spans",
        "kind",
    )
    expected_span = {
        "kind": "email",
        "start": 1_200_000,
        "end": 1_200_005,
        "disguised": False,
    }
    assert collect_column_by_doc_id(find_personal_data(docs_df), "spans") == [[]] * len(
        EDGE_CASE_TEXTS
    ) + [[expected_span]]
    assert collect_rows(find_personal_data(docs_df.limit(0))) == []


def test_invalid_utf8_byte_counts_as_one_character(spark):
    docs_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"\xff a@b.c").cast("string").alias("text")
    )
    assert (
        collect_column_by_doc_id(find_personal_data(docs_df), "spans")[0][0]["start"]
        == 2
    )


def test_redaction_replaces_only_pii(spark):
    rows = [(1, "é kim(at)example.com, 192.0.2.1@b.c!")] * 2 + [
        (None, None),
        (2, "plain"),
    ]
    redacted_df = redact_personal_data(
        create_documents_df_with_ids(spark, rows).withColumn("size", F.lit(-1)),
        length="size",
    )
    assert_same_rows(
        redacted_df,
        [(1, "é [EMAIL], [EMAIL]!", 19)] * 2 + [(None, None, -1), (2, "plain", -1)],
    )
