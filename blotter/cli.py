"""Command-line interface. Run with ``python -m blotter COMMAND`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.catalog import QUERIES
from blotter.changes.export_diff import write_change_feed
from blotter.changes.incident_table import IncidentTable
from blotter.changes.refresh import ReportRefresher
from blotter.plans.archive_run import run_archives_to_warehouse
from blotter.plans.manifest import Manifest, read_completion_message
from blotter.plans.publish import publish
from blotter.plans.report_batch import run_report_batch
from blotter.plans.upload_table import EXPORT_HEADERS, write_incident_table
from blotter.plans.verify import find_report_differences
from blotter.reports.enrich import enrich
from blotter.reports.standard import standard_reports
from blotter.session import build_session
from blotter.sinks.files import write_parquet
from blotter.sinks.warehouse import Warehouse
from blotter.sources import uploads
from blotter.sources.tables import read_parquet
from blotter.storage import short_lived_copies
from blotter.streaming.wiring import STREAMS, StreamSettings

_OPTIONS = {
    "incidents": "Parquet location of the raw export",
    "older": "Parquet location of the export before it",
    "header": "one more header and the column it becomes, such as 'Case No=case_number'; may be repeated",
    "changes": "Parquet location of the changes",
    "uploads": "folder of zipped or plain CSV files, or a .parquet table of their paths and contents",
    "data-dir": "folder that holds the input tables",
    "output": "folder for the results",
    "state": "folder in which the job keeps what its next run needs",
    "database": "catalog database of the report tables",
    "as-of-year": "last year of the reports on recent years (default: the current year)",
    "per": "column whose values each get reports of their own, such as district_id",
    "dataset": "the one dataset to use, such as export.csv (default: all)",
    "message": "base64 completion message (default: the manifest in the output folder)",
    "classic": "use the classic table and column names, and dates without a time of day",
    "interval": "keep running, with a micro-batch this often, such as '1 minute' (default: stop when caught up)",
}
_OPTION_KWARGS = {
    "as-of-year": {"type": int},
    "classic": {"action": "store_true"},
    "header": {"action": "append", "type": lambda pair: pair.rsplit("=", 1)},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 1 if a report run failed or a check found differences."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"blotter {options.command}"
    )
    with short_lived_copies(spark):
        return options.run(spark, options) or 0


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the full pipeline, from uploads to warehouse tables."""
    manifest = run_archives_to_warehouse(
        spark,
        options.uploads,
        options.output,
        options.database,
        options.as_of_year,
        options.dataset,
        options.classic,
    )
    return _report_status(manifest)


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Unzip the datasets that have no uncompressed file."""
    datasets = uploads.deduplicate_uploads(uploads.read_uploads(spark, options.uploads))
    uploads.extract_archives(datasets, options.output).groupBy("outcome").count().show()


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest the uploads into the full, typed incident table."""
    write_incident_table(
        spark,
        options.uploads,
        options.output,
        EXPORT_HEADERS | dict(options.header or ()),
    )


def _diff(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the change feed between two full exports."""
    older = read_parquet(spark, options.older)
    newer = read_parquet(spark, options.incidents)
    write_change_feed(older, newer, options.output).groupBy("change").count().show()


def _report(spark: SparkSession, options: argparse.Namespace) -> int:
    """Write the five reports and their manifest."""
    incidents = read_parquet(spark, options.incidents)
    group_columns = [options.per] if options.per else []
    return _report_status(
        run_report_batch(
            incidents,
            options.output,
            options.as_of_year,
            group_columns,
            options.classic,
        )
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a successful run's output into the warehouse."""
    message = options.message or read_completion_message(spark, options.output)
    publish(message, options.output, Warehouse(spark, options.database))


def _verify(spark: SparkSession, options: argparse.Namespace) -> int:
    """Recompute the five reports and list differences from the published tables."""
    enriched = enrich(read_parquet(spark, options.incidents))
    reports = standard_reports(options.as_of_year)
    differences = find_report_differences(
        Warehouse(spark, options.database), enriched, reports
    )
    _write_or_show(differences, options.output)
    return 0 if differences.isEmpty() else 1


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge changes into the incident table, initializing it from the export if needed."""
    table = IncidentTable(spark, options.state)
    if options.incidents and not table.exists():
        table.load_export(read_parquet(spark, options.incidents))
    table.merge(read_parquet(spark, options.changes))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally refresh the published reports from new changes."""
    refresher = ReportRefresher(
        Warehouse(spark, options.database),
        options.state,
        standard_reports(options.as_of_year),
    )
    refresher.start_from(read_parquet(spark, options.incidents))
    refresher.take_in_by_month(read_parquet(spark, options.changes))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start a streaming job, or resume it from its state folder."""
    settings = StreamSettings(
        options.data_dir,
        options.state,
        options.database,
        options.as_of_year,
        options.uploads,
    )
    job, stream = STREAMS[options.name](spark, settings)
    job.start(stream, options.interval).awaitTermination()
    _write_or_show(job.result(), options.output)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query and show its first rows or write the full result."""
    _write_or_show(QUERIES[options.name](spark, options.data_dir), options.output)


def _report_status(manifest: Manifest) -> int:
    print(manifest.to_json())
    return 0 if manifest.succeeded else 1


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        write_parquet(result, output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="blotter", description="Reports on police incident records, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable,
        required: Sequence[str],
        optional: Sequence[str] = (),
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for option in (*required, *optional):
            kwargs = _OPTION_KWARGS.get(option, {})
            command.add_argument(
                f"--{option}",
                required=option in required,
                help=_OPTIONS[option],
                **kwargs,
            )
        command.set_defaults(run=handler)
        return command

    def add_name_argument(
        command: argparse.ArgumentParser, choices: Mapping[str, Callable]
    ) -> None:
        command.add_argument(
            "name", choices=choices, metavar="NAME", help="one of the names below"
        )
        command.epilog = "names:\n" + "\n".join(
            f"  {name:<32}{func.__doc__}" for name, func in choices.items()
        )

    add_command(
        "run",
        _run,
        ["uploads", "output", "database"],
        ["as-of-year", "dataset", "classic"],
    )
    add_command("extract", _extract, ["uploads", "output"])
    add_command("ingest", _ingest, ["uploads", "output"], ["header"])
    add_command("diff", _diff, ["older", "incidents", "output"])
    add_command(
        "report", _report, ["incidents", "output"], ["as-of-year", "per", "classic"]
    )
    add_command("publish", _publish, ["output", "database"], ["message"])
    add_command("verify", _verify, ["incidents", "database"], ["as-of-year", "output"])
    add_command("merge", _merge, ["state", "changes"], ["incidents"])
    add_command(
        "refresh", _refresh, ["incidents", "changes", "state", "database", "as-of-year"]
    )
    stream_options = ["interval", "output", "database", "as-of-year", "uploads"]
    add_name_argument(
        add_command("stream", _stream, ["data-dir", "state"], stream_options), STREAMS
    )
    add_name_argument(add_command("query", _query, ["data-dir"], ["output"]), QUERIES)
    return parser
