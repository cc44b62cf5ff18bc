"""Check URL filtering against a replay of the rule history for each capture. All URLs are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from urllib.parse import urlsplit

import pytest

from blotter.llm.url_lists import ACTIONS, apply_url_rules, build_validity_intervals
from blotter.session import create_local_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import add_conflicting_columns

ENTRIES_SCHEMA = (
    "pattern string, action string, listed_at timestamp, expires_at timestamp"
)
CAPTURES_SCHEMA = "url string, fetched_at timestamp"


def minutes_to_timestamp(minutes):
    return (
        None
        if minutes is None
        else datetime(2024, 3, 10, tzinfo=UTC) + timedelta(minutes=minutes)
    )


def resolve_expected_rule(url, fetched_at, entries):
    """Return the pattern and action of the most specific matching rule active at ``fetched_at``."""
    parts = urlsplit(url)
    latest_actions = {}
    for pattern, action, listed_at, expires_at in sorted(
        entries,
        key=lambda entry: (
            entry[2],
            ACTIONS.index(entry[1]),
            entry[3] or minutes_to_timestamp(10**6),
        ),
    ):
        host, _, path = pattern.partition("/")
        matches_url = f".{parts.hostname}".endswith(
            f".{host}"
        ) and f"{parts.path}/".startswith(f"/{path}/" if path else "/")
        if matches_url and listed_at <= fetched_at:
            latest_actions[len(host), len(path), pattern] = (
                "remove" if expires_at and expires_at <= fetched_at else action
            )
    active_rules = [
        (key[2], action)
        for key, action in sorted(latest_actions.items())
        if action != "remove"
    ]
    return active_rules[-1] if active_rules else (None, None)


@pytest.mark.parametrize(
    ("period_seconds", "either_scale"),
    [(60, "small"), (3_600, "as_if_huge"), (10**9, "as_if_huge")],
    indirect=["either_scale"],
)
def test_matches_rule_replay_across_periods_with_skewed_hosts(
    spark, period_seconds, either_scale
):
    rng = random.Random(period_seconds)
    hosts = ["a.example", "m.a.example", "x.m.a.example", "ba.example", "b.example"]
    paths = ["", "/p", "/p/q", "/pq"]
    patterns = [host + path for host in hosts for path in paths]
    entries = [
        (
            rng.choice(patterns),
            rng.choice(ACTIONS),
            minutes_to_timestamp(start),
            minutes_to_timestamp(rng.choice([None, start, start + 90])),
        )
        for start in rng.choices(range(0, 900, 30), k=120)
    ]
    captures = [
        (
            f"https://{rng.choice(patterns)}",
            minutes_to_timestamp(rng.randrange(-30, 1200, 10)),
        )
        for _ in range(600)
    ]
    captures += [captures[0]] * 300
    expected_rules = [resolve_expected_rule(*capture, entries) for capture in captures]
    expected = [
        (*capture, rule, action, action != "block")
        for capture, (rule, action) in zip(captures, expected_rules)
    ]
    result_df = apply_url_rules(
        create_local_dataframe(spark, captures, CAPTURES_SCHEMA),
        create_local_dataframe(spark, entries * 2, ENTRIES_SCHEMA),
        period_seconds=period_seconds,
    )
    assert {action for _, action in expected_rules} == {None, "allow", "block"}
    assert_same_rows(result_df.drop("valid_from", "valid_to"), expected)


def test_builds_half_open_validity_intervals(spark):
    entries = [
        ("*.A.example.", "block", minutes_to_timestamp(0), None),
        ("http://a.example/", "allow", minutes_to_timestamp(0), None),
        ("a.example", "remove", minutes_to_timestamp(10), None),
        ("a.example", "allow", minutes_to_timestamp(500), minutes_to_timestamp(600)),
        ("a.example", "block", minutes_to_timestamp(550), None),
        ("b.example/P/", "block", minutes_to_timestamp(5), minutes_to_timestamp(6)),
        (None, "block", minutes_to_timestamp(1), None),
        ("", "block", minutes_to_timestamp(1), None),
        ("a.example", None, minutes_to_timestamp(1), None),
        ("a.example", "ponder", minutes_to_timestamp(2), None),
        ("a.example", "allow", None, None),
    ]
    expected = [
        ("a.example", "block", minutes_to_timestamp(0), minutes_to_timestamp(10)),
        ("a.example", "allow", minutes_to_timestamp(500), minutes_to_timestamp(550)),
        ("a.example", "block", minutes_to_timestamp(550), None),
        ("b.example/P", "block", minutes_to_timestamp(5), minutes_to_timestamp(6)),
    ]
    assert_same_rows(
        build_validity_intervals(
            create_local_dataframe(spark, entries, ENTRIES_SCHEMA)
        ),
        expected,
    )


def test_preserves_edge_case_captures(spark):
    blocked_urls = [
        " HTTP://kim:pw@WWW.A.Example.:8080/x?y#z",
        "a.example",
        "//a.example?q",
        "a.example" + "/p" * 200_000,
    ]
    blocked_urls += ["http://[2001:db8::1]:80/"]
    allowed_urls = [
        None,
        "",
        "not a url",
        "http://a.example@b.example/",
        "http://b.example/a.example",
    ]
    allowed_urls += ["http://a.example.org"]
    captures = [
        *((url, minutes_to_timestamp(1)) for url in blocked_urls + allowed_urls),
        ("a.example", None),
        ("a.example", minutes_to_timestamp(-1)),
    ]
    blocklist = [
        (host, "block", minutes_to_timestamp(0), None)
        for host in ("a.example", "[2001:db8::1]")
    ]
    entries_df = create_local_dataframe(spark, blocklist, ENTRIES_SCHEMA).drop(
        "expires_at"
    )
    captures_df = add_conflicting_columns(
        create_local_dataframe(spark, captures, CAPTURES_SCHEMA),
        "kept",
        "rule",
        "entry",
        "period",
        "capture",
    )
    expected = [
        (*capture, i >= len(blocked_urls), "clash")
        for i, capture in enumerate(captures)
    ]
    result_df = apply_url_rules(
        captures_df, add_conflicting_columns(entries_df, "rule", "address")
    )
    assert_same_rows(result_df.select("url", "fetched_at", "kept", "entry"), expected)


def test_empty_rules_allow_all_and_empty_captures_return_no_rows(spark):
    captures_df = create_local_dataframe(
        spark, [("a.example", minutes_to_timestamp(1))], CAPTURES_SCHEMA
    )
    entries_df = create_local_dataframe(
        spark, [("a.example", "block", minutes_to_timestamp(0), None)], ENTRIES_SCHEMA
    )
    assert collect_rows(
        apply_url_rules(captures_df, entries_df.limit(0)).select("kept")
    ) == [(True,)]
    assert collect_rows(apply_url_rules(captures_df.limit(0), entries_df)) == []
