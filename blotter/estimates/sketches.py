"""Distinct counts, quantiles and heavy hitters from fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import seconds_between
from blotter.functions.text import empty_to_null
from blotter.operators.counting import count_by
from blotter.reports.enrich import filter_dated
from blotter.session import temporary_settings
from blotter.sinks.files import write_parquet

# 2**14 registers give a standard error of 0.8% at 8 KB per sketch.
DISTINCT_SKETCH_BITS = 14

# Quantiles to report. The relative rank error is at most 1 / QUANTILE_ACCURACY.
LAG_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
QUANTILE_ACCURACY = 2_000

# Keep more sketches in memory: by default, Spark falls back to sort-based aggregation beyond 128 groups per task.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"
}


def store_case_sketches(enriched: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with HyperLogLog sketches of cases and blocks per district and year."""
    sketches = (
        filter_dated(enriched)
        .groupBy("district_id", "year")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(empty_to_null("case_number"), DISTINCT_SKETCH_BITS).alias(
                "cases"
            ),
            F.hll_sketch_agg(empty_to_null("block"), DISTINCT_SKETCH_BITS).alias(
                "blocks"
            ),
        )
    )
    with temporary_settings(enriched.sparkSession, _SKETCH_AGGREGATION_CONF):
        return write_parquet(sketches, path)


def estimate_year_range(
    sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Estimate distinct cases and blocks per district over a range of years without rescanning the incidents."""
    return (
        sketches.filter(F.col("year").between(first_year, last_year))
        .groupBy("district_id")
        .agg(*_sketch_estimate_columns())
    )


def estimate_years_and_totals(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cases and blocks per district and year, plus a district total with a null year."""
    return sketches.groupingSets(
        [["district_id", "year"], ["district_id"]], "district_id", "year"
    ).agg(*_sketch_estimate_columns())


def estimate_update_lag_quantiles(enriched: DataFrame) -> DataFrame:
    """Estimate quantiles of the lag from event time to last update per category, excluding negative lags."""
    lags = enriched.withColumn(
        "lag", seconds_between("occurred_at", "updated_at")
    ).filter(F.col("lag") >= 0)
    quantiles = F.percentile_approx("lag", [*LAG_QUANTILES.values()], QUANTILE_ACCURACY)
    summaries = lags.groupBy("primary_type").agg(
        F.count("*").alias("row_count"), quantiles.alias("quantiles")
    )
    quantile_columns = {
        name: F.col("quantiles")[index] for index, name in enumerate(LAG_QUANTILES)
    }
    return summaries.withColumns(quantile_columns).drop("quantiles")


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], one_in: int = 1_000
) -> DataFrame:
    """Return counts for key combinations that account for at least 1 / ``one_in`` of rows with non-null ``keys``.

    The first pass finds at most ``2 * one_in`` candidates with a frequent-items sketch, which has no false negatives.
    The second counts them exactly and collapses all other keys into one group, so rare combinations are never shuffled.
    """
    non_null_rows = df.dropna(subset=[*keys]).withColumn("_hash", F.xxhash64(*keys))
    (candidates,) = non_null_rows.freqItems(["_hash"], support=1 / (2 * one_in)).first()
    is_candidate = F.expr(f"_hash IN ({', '.join(map(str, candidates)) or 'NULL'})")
    counts = count_by(
        non_null_rows,
        *(F.when(is_candidate, F.col(key)).alias(key) for key in keys),
        name="count_estimate",
    )
    counts = counts.withColumn(
        "total_rows", F.sum("count_estimate").over(Window.partitionBy())
    )
    return counts.dropna().filter(
        F.col("count_estimate") * one_in >= F.col("total_rows")
    )


def _sketch_estimate_columns() -> list[Column]:
    return [
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("cases")).alias("case_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("blocks")).alias("block_estimate"),
    ]
