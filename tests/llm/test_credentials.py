"""Tests for secret detection and redaction. All keys and passwords here are fake."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.automaton import LANE_BYTES, compile_patterns
from blotter.llm.credentials import (
    RULES,
    Rule,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from blotter.llm.queries import secret_spans
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    create_documents_df,
    create_documents_df_with_ids,
    read_rows,
    add_conflicting_columns,
)

SCANNER = SecretScanner(RULES)

REFERENCE_RULES = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}

SAMPLE_CREDENTIALS = {
    "assign": "Api_Key': 'made-up",
    "access": "AKIA" + "X" * 16,
    "hex": "0a" * 12,
    "github": "ghp_" + "x" * 36,
    "gitlab": "glpat-" + "x" * 20,
    "slack": "xoxb-" + "x" * 20,
    "google": "AIza" + "x" * 35,
    "stripe": "sk_live_" + "x" * 24,
    "jwt": "eyJxxxxxxxxx.eyJxxxxxxxxx.xxxxxxxxx",
    "bearer": "Bearer " + "x" * 20,
    "url_password": "://kim:madeup@",
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nxxxx\nxxxx\n-----END RSA PRIVATE KEY-----",
}


def find_expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_query_matches_reference_regexes(spark, sample_dir):
    expected = []
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        spans = find_expected_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(secret_spans(spark, sample_dir), expected)


FRAGMENTS = [*"=: '\"é🙂\nſ", "token", "TOKEN=", "passw", "ord", "d", "apikey:"]
FRAGMENTS += ["AKIA", "ABCDEFGH", "0123abcd", " " * (LANE_BYTES - 1)]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_scanner_matches_reference_regexes(texts):
    spans_per_text = SCANNER.spans_in(pa.array(texts))
    assert [[span[:3] for span in spans] for spans in spans_per_text] == [
        find_expected_spans(text) for text in texts
    ]


def test_match_below_min_length_is_not_rescanned():
    assert SCANNER.spans_in(
        pa.array(["token=token: abcdefg", "token=", "abcdefg"])
    ) == [[], [], []]


@pytest.mark.parametrize("kind", [rule.kind for rule in RULES])
def test_each_rule_detects_its_sample_credential(kind):
    (spans,) = SCANNER.spans_in(
        pa.array([f"é🙂 {SAMPLE_CREDENTIALS[kind]}, and so on"])
    )
    assert [span[:3] for span in spans] == [
        (kind, 3, 3 + len(SAMPLE_CREDENTIALS[kind]))
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    ("title", "headers"),
    [
        ("RSA PRIVATE KEY", ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00"]),
        ("PGP PRIVATE KEY BLOCK", ["Version: 1.0 (made up)"]),
        ("PGP PRIVATE KEY BLOCK", []),
    ],
)
def test_detects_entire_private_key_including_headers(title, headers, line_end):
    key = line_end.join(
        [f"-----BEGIN {title}-----", *headers, "", "x" * 64, f"-----END {title}-----"]
    )
    assert SCANNER.spans_in(pa.array([f"{key} and so on"])) == [
        [("private_key", 0, len(key), 0)]
    ]


REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", ".", "(?i:A)", r"\x63"]),
    lambda inner: st.one_of(
        st.tuples(inner, inner).map("".join),
        st.tuples(inner, inner).map(lambda pair: "({}|{})".format(*pair)),
        st.tuples(
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{2,}", "{1,3}", "{,2}", "{0}"]),
        ).map(lambda pair: "(?:{}){}".format(*pair)),
    ),
    max_leaves=5,
)


@settings(max_examples=300, deadline=None)
@given(REGEX_STRATEGY, st.text("abc", max_size=7))
def test_forward_and_backward_automata_match_regex(pattern, text):
    expected_ends = [
        end for end in range(len(text) + 1) if re.fullmatch(pattern, text[:end])
    ]
    assert (
        list(compile_patterns([pattern]).ends(memoryview(text.encode()), 0))
        == expected_ends
    )
    backward_ends = compile_patterns([pattern], backwards=True).ends(
        memoryview(text.encode()[::-1]), 0
    )
    assert (len(text) in backward_ends) == (len(text) in expected_ends)


def test_automata_are_minimal():
    # Four states track the matched prefix of "abb", plus one dead state.
    assert len(compile_patterns(["(a|b)*abb|(b|a)*a(bb)"]).accepts) == 5


def test_lane_states_match_sequential_scan():
    automaton = compile_patterns(["x(aa)*y"], anywhere=True)
    data = np.frombuffer(b"x" + b"a" * (3 * LANE_BYTES + 2) + b"yaxay", np.uint8)
    state = automaton.start
    assert automaton.states(data).tolist() == [
        state := automaton.steps[state + byte] for byte in data.tolist()
    ]


@pytest.mark.parametrize("value", ["^a", r"\bkey", "a+?", "(?=a)a", r"(a)\1", "a*"])
def test_rejects_rules_with_unsupported_patterns(value):
    with pytest.raises(ValueError):
        SecretScanner([Rule("odd", value)])


def test_find_secrets_preserves_edge_case_rows(spark):
    docs = add_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_TEXTS, "é" * 600_000 + "f" * 600_000]),
        "spans",
        "kind",
    )
    expected_span = {
        "kind": "hex",
        "start": 600_000,
        "end": 1_200_000,
        "value_start": 600_000,
    }
    assert collect_column_by_doc_id(find_secrets(docs), "spans") == [[]] * len(
        EDGE_CASE_TEXTS
    ) + [[expected_span]]
    assert collect_rows(find_secrets(docs.limit(0))) == []


def test_redaction_preserves_key_name_and_removes_all_secrets(spark):
    rows = [(1, f'é token = "{"0a" * 20}" end')] * 2 + [(None, None), (2, "plain")]
    assert_same_rows(
        redact_secrets(create_documents_df_with_ids(spark, rows)),
        [(1, 'é token = "[ASSIGN]" end')] * 2 + rows[2:],
    )
    assert not any(
        collect_column_by_doc_id(
            find_secrets(
                redact_secrets(create_documents_df(spark, SAMPLE_CREDENTIALS.values()))
            ),
            "spans",
        )
    )
