"""Load the DuckDB reference SQL that tests use to verify query results independently."""

from __future__ import annotations

import re
from importlib import resources


def load_statement(package: str, name: str) -> str:
    """Load the statement in ``<package>/sql/<name>.sql`` and expand its references."""
    return expand_references(
        resources.files("blotter")
        .joinpath(package, "sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def expand_references(sql: str) -> str:
    """Replace each ``${package.name}`` with the referenced statement as a parenthesized subquery."""
    return re.sub(
        r"\$\{(\w+)\.(\w+)\}",
        lambda match: f"(\n{load_statement(*match.groups())})",
        sql,
    )
