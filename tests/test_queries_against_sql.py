"""Tests that every built-in query expressible in SQL matches its DuckDB reference statement."""

import re
from importlib import resources
from pathlib import Path

import pytest

from blotter.catalog import QUERIES
from blotter.statements import load_statement
from tests.comparing import collect_rows, run_sql

QUERY_PACKAGES = {
    name: query.__module__.split(".")[1] for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if resources.files("blotter")
    .joinpath(QUERY_PACKAGES[name], f"sql/{name}.sql")
    .is_file()
]
ORDERED_QUERIES = [
    "monthly_incident_counts",
    "yearly_incident_counts",
    "top_arrest_categories",
    "sort_ascending",
    "top_k_limit",
]


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_row_order_matches_sql(spark, awkward_dir, name):
    assert collect_rows(QUERIES[name](spark, awkward_dir)) == collect_rows(
        run_sql(awkward_dir, load_statement("reports", name))
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    text_column_count = 8
    assert len(collect_rows(QUERIES[name](spark, empty_dir))) == (
        text_column_count if name == "column_profile" else 0
    )


def test_query_docs_match_catalog():
    markdown = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "queries.md")
        .read_text(encoding="utf-8")
    )
    documented_queries = dict(
        re.findall(r"^\| `(\w+)` \| (.*) \|$", markdown, re.MULTILINE)
    )
    assert documented_queries == {
        name: query.__doc__ for name, query in QUERIES.items()
    }
