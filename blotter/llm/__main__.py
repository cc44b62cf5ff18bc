"""``python -m blotter.llm NAME --data-dir DIR`` runs a built-in corpus query."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from blotter.llm.queries import QUERIES
from blotter.session import build_session
from blotter.sinks.files import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and either show its first rows or write the full result to Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m blotter.llm",
        description="Prepare a text corpus for training language models.",
        epilog="names:\n"
        + "\n".join(f"  {name:<28}{query.__doc__}" for name, query in QUERIES.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the names below"
    )
    parser.add_argument(
        "--data-dir", required=True, help="folder that holds the input tables"
    )
    parser.add_argument(
        "--output", help="folder for the result (default: show its first rows)"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(f"blotter {args.name}")
    result_df = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        write_parquet(result_df, args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
