"""Built-in approximate queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.estimates import sampling, sketches
from blotter.inputs import incidents, read_shifted_incidents, read_unshifted_incidents
from blotter.storage import new_scratch_path


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cases and blocks per district, by year and overall, from stored sketches."""
    case_sketches = sketches.store_case_sketches(
        read_shifted_incidents(spark, data_dir),
        new_scratch_path(spark, "case-sketches"),
    )
    return sketches.estimate_years_and_totals(case_sketches)


def approx_update_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag from event time to last update for each category."""
    return sketches.estimate_update_lag_quantiles(
        read_unshifted_incidents(spark, data_dir)
    )


def approx_heavy_block_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (block, category) pairs that each account for at least 0.1% of incidents."""
    return sketches.find_heavy_hitters(
        incidents(spark, data_dir), ["block", "primary_type"]
    )


def stratified_incident_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 1% sample stratified by year and category."""
    strata = ["year", "primary_type"]
    df = read_shifted_incidents(spark, data_dir).select(
        "incident_id", *strata, "location_description", "arrest_text"
    )
    return sampling.stratified_sample(df, strata)
