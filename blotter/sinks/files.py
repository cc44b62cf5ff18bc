"""Writers for output folders. Each write overwrites the folder and adds its ``_SUCCESS`` marker last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from blotter.sources.files import CSV_DIALECT, read_committed, read_csv

CSV_LINE_END = "\n"


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the written data.

    With ``partition_by``, each partition is a subfolder that can be read independently.
    """
    # Rebalance so that a small partition gets one file while a large one is still split across tasks.
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(*partition_by).parquet(path)
    return read_committed(df.sparkSession, path, schema=df.schema).select(*df.columns)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    """Overwrite ``path`` with ``df`` as CSV with a header and return the written data.

    Strings round-trip unchanged, except that empty strings become null. ``single_file`` suits reports: they
    are computed in parallel and only the write runs in one task. Disable it for larger outputs.
    """
    output_df = df.repartition(1) if single_file else df
    if len(df.columns) == 1:
        # A single-column null would be written as a blank line, which readers skip; empty strings are quoted.
        output_df = output_df.select(output_df[0].cast("string")).fillna("")
    output_df.write.mode("overwrite").options(**CSV_DIALECT).csv(
        path, lineSep=CSV_LINE_END
    )
    return read_csv(df.sparkSession, path, df.schema, CSV_LINE_END)
