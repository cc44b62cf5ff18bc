"""Job that scans the incidents once, writes one Parquet directory per report, and then writes a manifest."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.columns import require_columns
from blotter.plans.manifest import Manifest, TableEntry, invalidate_manifest
from blotter.reports.classic import classic_reports
from blotter.reports.enrich import REPORT_COLUMNS, enrich
from blotter.reports.standard import Report, standard_reports
from blotter.reports.tally import finalize_report, aggregate_report_counts
from blotter.sinks.files import write_parquet
from blotter.sinks.warehouse import validate_identifier
from blotter.sources.files import read_committed
from blotter.sources.messages import FAILED, SUCCESS
from blotter.storage import join_path, materialize

log = logging.getLogger(__name__)

# Maps each report name to a function that builds its DataFrame, in write order.
ReportBuilders = Mapping[str, Callable[[], DataFrame]]


def run_report_batch(
    incidents: DataFrame,
    output_dir: str,
    as_of_year: int | None = None,
    per: Sequence[str] = (),
    classic: bool = False,
) -> Manifest:
    """Write the five standard reports for raw ``incidents`` to ``output_dir`` and return the manifest.

    If ``per`` is given, each report is computed per group and partitioned by those columns.
    ``classic`` selects the legacy names and date-only metrics described in ``reports.classic``.
    """
    require_columns(incidents, [*REPORT_COLUMNS, *per])
    reports = classic_reports(as_of_year) if classic else standard_reports(as_of_year)
    builders = make_single_pass_builders(
        enrich(incidents, date_only=classic), reports, per
    )
    return write_reports(incidents.sparkSession, builders, output_dir, per)


def make_single_pass_builders(
    enriched: DataFrame, reports: Sequence[Report], per: Sequence[str] = ()
) -> ReportBuilders:
    """Return builders that share one scan: the first one called materializes a small aggregate for all reports."""
    get_counts = functools.cache(
        lambda: materialize(aggregate_report_counts(enriched, reports, per), "tally")
    )

    def build(report: Report) -> DataFrame:
        return finalize_report(get_counts(), report, per)

    return {report.name: functools.partial(build, report) for report in reports}


def write_reports(
    spark: SparkSession,
    builders: ReportBuilders,
    output_dir: str,
    per: Sequence[str] = (),
) -> Manifest:
    """Overwrite each report's directory in order, stopping at the first failure, then write the manifest.

    A killed run leaves no SUCCESS manifest, not even one from a previous run. Rerunning requires no
    cleanup because every directory is fully overwritten.
    """
    if not output_dir:
        raise ValueError("an output location is required")
    invalidate_manifest(spark, output_dir)
    status, tables = SUCCESS, {}
    for name, build in builders.items():
        tables[name] = TableEntry(name)
        try:
            df = build()
            tables[name] = TableEntry.of(name, df)
            write_parquet(
                df, join_path(output_dir, validate_identifier(name)), partition_by=per
            )
        except Exception:
            log.exception("report %s failed, so the run stops", name)
            status = FAILED
            break
    manifest = Manifest(status, tuple(tables.values()))
    manifest.write(spark, output_dir)
    return manifest


def read_reports(
    spark: SparkSession, output_dir: str, manifest: Manifest
) -> dict[str, DataFrame]:
    """Read a successful run's reports using the schemas in its manifest, and return them keyed by name."""
    if not manifest.succeeded:
        raise RuntimeError(f"the run in {output_dir} has status {manifest.status}")

    def read_report(table: TableEntry) -> DataFrame:
        schema = ", ".join(
            f"`{name}` {dtype}"
            for name, dtype in zip(table.column_names, table.column_types)
        )
        return read_committed(spark, join_path(output_dir, table.name), schema=schema)

    return {table.name: read_report(table) for table in manifest.tables}
