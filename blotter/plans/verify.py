"""Reconciliation of published reports against the source incidents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.counting import COUNT_COLUMN
from blotter.reports.standard import Report
from blotter.reports.tally import (
    finalize_reports,
    union_reports,
    aggregate_report_counts,
)
from blotter.sinks.warehouse import Warehouse
from blotter.storage import materialize


def find_report_differences(
    warehouse: Warehouse, enriched: DataFrame, reports: Sequence[Report]
) -> DataFrame:
    """Recompute ``reports`` and return the rows that differ from the published tables; empty if up to date.

    ``difference`` is ``missing`` for a row absent from the published table, ``surplus`` for a row found
    only in the published table, and ``changed`` for a count or rank mismatch.
    """
    sides = {
        "published": warehouse.tables(report.name for report in reports),
        "recounted": finalize_reports(
            materialize(aggregate_report_counts(enriched, reports), "tally"), reports
        ),
    }
    published, recomputed = (
        union_reports(tables).select(
            "table_name", "label", F.struct(COUNT_COLUMN, "rank").alias(side)
        )
        for side, tables in sides.items()
    )
    combined = published.unionByName(recomputed, allowMissingColumns=True)
    paired = combined.groupBy("table_name", "label").agg(
        *(F.max(side).alias(side) for side in sides)
    )
    old, new = map(F.col, sides)
    return paired.filter(~old.eqNullSafe(new)).select(
        "table_name",
        "label",
        F.when(old.isNull(), "missing")
        .when(new.isNull(), "surplus")
        .otherwise("changed")
        .alias("difference"),
        *(F.col(side)[COUNT_COLUMN].alias(f"{side}_count") for side in sides),
        *(F.col(side)["rank"].alias(f"{side}_rank") for side in sides),
    )
