"""Helpers for validating and adding columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing all required columns that are missing, if any."""
    missing_columns = [name for name in names if name not in rows.columns]
    if missing_columns:
        raise ValueError(f"required columns are absent: {', '.join(missing_columns)}")


def with_columns_once(rows: DataFrame, **values: Column) -> DataFrame:
    """Add or replace expensive columns, evaluating each once per row regardless of how often it is referenced.

    Spark inlines a projected expression into every predicate that references it, so a year range filter would
    parse each date four times. Generator output is never inlined, and predicates on other
    columns are still pushed down to the scan.
    """
    for name, value in values.items():
        rows = rows.withColumn(name, F.explode(F.array(value)))
    return rows
