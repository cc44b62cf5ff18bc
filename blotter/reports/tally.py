"""Single-pass count aggregation for multiple reports.

A counts DataFrame has one row per report and label: ``report``, one column per label type (null unless that
report uses it) and ``incident_count``. Counts can be merged and then finalized into reports.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.counting import COUNT_COLUMN
from blotter.reports.standard import Report


def get_count_keys(reports: Sequence[Report]) -> list[str]:
    """Return the key columns of the counts DataFrame for ``reports``."""
    return ["report", *dict.fromkeys(report.label for report in reports)]


def aggregate_report_counts(
    enriched_df: DataFrame,
    reports: Sequence[Report],
    group_cols: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Aggregate counts for all ``reports`` over a batch or stream. A ``weight`` of -1 retracts a row."""
    key_cols = get_count_keys(reports)
    stack_exprs = []
    for report_index, report in enumerate(reports):
        stack_exprs.append(F.when(report.condition, report_index))
        stack_exprs += [
            F.col(label) if label == report.label else F.lit(None)
            for label in key_cols[1:]
        ]
    report_names = F.lit([report.name for report in reports])
    return (
        enriched_df.select(
            *group_cols,
            F.lit(1 if weight is None else weight).alias("_weight"),
            _stack(stack_exprs, key_cols),
        )
        .filter(F.col("report").isNotNull())
        .groupBy(*group_cols, *key_cols)
        .agg(F.sum("_weight").alias(COUNT_COLUMN))
        .withColumn("report", report_names[F.col("report")])
    )


def merge_report_counts(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Sum two counts DataFrames by key, dropping labels whose net count is 0."""
    key_cols = [column for column in left_df.columns if column != COUNT_COLUMN]
    return (
        left_df.unionByName(right_df)
        .groupBy(*key_cols)
        .agg(F.sum(COUNT_COLUMN).alias(COUNT_COLUMN))
        .filter(F.col(COUNT_COLUMN) != 0)
    )


def finalize_report(
    counts_df: DataFrame, report: Report, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one report from aggregated counts that include it."""
    return report.finish(
        counts_df.filter(F.col("report") == report.name).select(
            *group_cols, report.label, COUNT_COLUMN
        ),
        group_cols,
    )


def finalize_reports(
    counts_df: DataFrame, reports: Sequence[Report]
) -> dict[str, DataFrame]:
    """Build all ``reports`` from aggregated counts that include them, keyed by report name."""
    return {report.name: finalize_report(counts_df, report) for report in reports}


def union_reports(
    tables: Mapping[str, DataFrame], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Union finalized reports into one table of ``table_name``, ``label``, ``incident_count`` and ``rank``."""
    metric_types = {COUNT_COLUMN: "bigint", "rank": "int"}

    def normalize_schema(name: str, df: DataFrame) -> DataFrame:
        (label,) = set(df.columns) - {*group_cols, *metric_types}
        return df.select(
            *group_cols,
            F.lit(name).alias("table_name"),
            F.col(label).cast("string").alias("label"),
            *(
                (
                    metric
                    if metric in df.columns
                    else F.lit(None).cast(data_type).alias(metric)
                )
                for metric, data_type in metric_types.items()
            ),
        )

    return functools.reduce(
        DataFrame.union, (normalize_schema(name, df) for name, df in tables.items())
    )


def _stack(exprs: Sequence[Column], column_names: Sequence[str]) -> Column:
    return F.stack(F.lit(len(exprs) // len(column_names)), *exprs).alias(*column_names)
