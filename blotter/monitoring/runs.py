"""Run outcomes, durations and schema drift per deployment, derived from messages in publication order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.calendar import seconds_between
from blotter.operators.columns import with_columns_once
from blotter.operators.timeline import SKEWED_KEY_ROWS, Timeline, detect_skewed_keys
from blotter.sources.messages import (
    COMPLETION_TOPIC,
    START_TOPIC,
    SUCCESS,
    decode_completions,
    has_manifest,
)

_ORDER_COLUMNS = ("published_at", "message_id")


def summarize_run_outcomes(
    messages_df: DataFrame, busy_rows: int = SKEWED_KEY_ROWS
) -> DataFrame:
    """Return each deployment's completion counts by outcome, longest unsuccessful streak and last success time."""
    timeline = Timeline(
        ["deployment_id"],
        _ORDER_COLUMNS,
        detect_skewed_keys(messages_df, ["deployment_id"], busy_rows),
    )
    succeeded = F.col("succeeded")
    completions_df = decode_completions(messages_df).select(
        "deployment_id",
        *_ORDER_COLUMNS,
        F.col("status").eqNullSafe(SUCCESS).alias("succeeded"),
        has_manifest().alias("read"),
    )
    # Gaps and islands: consecutive failed or unreadable messages share the same count of preceding successes.
    streaks_df = (
        timeline.total_before(completions_df, succeeded.cast("long"), "streak")
        .groupBy("deployment_id", "streak")
        .agg(
            F.count_if(succeeded).alias("successes"),
            F.count_if(F.col("read") & ~succeeded).alias("failures"),
            F.count_if(~F.col("read")).alias("unreadable"),
            F.max(F.when(succeeded, F.col("published_at"))).alias("success_at"),
        )
    )
    return streaks_df.groupBy("deployment_id").agg(
        F.sum("successes").alias("success_count"),
        F.sum("failures").alias("failed_count"),
        F.sum("unreadable").alias("unreadable_count"),
        F.max(F.col("failures") + F.col("unreadable")).alias("longest_bad_streak"),
        F.max("success_at").alias("last_success_at"),
    )


def run_durations(
    messages_df: DataFrame, busy_rows: int = SKEWED_KEY_ROWS
) -> DataFrame:
    """Classify each run start by its next event: completed (with duration), superseded by another start, or open."""
    timeline = Timeline(
        ["deployment_id"],
        _ORDER_COLUMNS,
        detect_skewed_keys(messages_df, ["deployment_id"], busy_rows),
    )
    events_df = messages_df.filter(
        F.col("topic").isin(START_TOPIC, COMPLETION_TOPIC)
    ).select(
        "deployment_id",
        *_ORDER_COLUMNS,
        (F.col("topic") == START_TOPIC).alias("is_start"),
    )
    paired_df = timeline.following(
        timeline.arrange(events_df).distinct(),
        F.struct(*_ORDER_COLUMNS, "is_start"),
        "next",
    )
    completed = ~F.col("next.is_start")
    return paired_df.filter("is_start").select(
        "message_id",
        "deployment_id",
        F.col("published_at").alias("started_at"),
        F.when(completed, "completed")
        .when(~completed, "superseded")
        .otherwise("open")
        .alias("outcome"),
        F.when(completed, F.col("next.message_id")).alias("completion_id"),
        F.when(completed, seconds_between("published_at", "next.published_at")).alias(
            "duration_seconds"
        ),
    )


def detect_schema_drift(
    messages_df: DataFrame, busy_rows: int = SKEWED_KEY_ROWS
) -> DataFrame:
    """Return the columns each successful run added, removed or retyped since the table's previous successful run."""
    key_columns = ["deployment_id", "table_name"]
    timeline = Timeline(
        key_columns,
        _ORDER_COLUMNS,
        detect_skewed_keys(messages_df, ["deployment_id"], busy_rows),
    )
    successes_df = decode_completions(messages_df).filter(F.col("status") == SUCCESS)
    schemas_df = successes_df.select(
        "deployment_id",
        *_ORDER_COLUMNS,
        F.inline(_deduplicate_by_field(F.col("tables"), "table_name")),
    )
    with_previous_df = timeline.previous(
        schemas_df, F.struct("message_id", "columns"), "previous"
    )

    # Schemas rarely change between runs, so filter to the changed ones before exploding their columns.
    changed_df = with_previous_df.filter(
        F.col("previous").isNotNull()
        & ~F.col("columns").eqNullSafe(F.col("previous.columns"))
    )
    changed_df = with_columns_once(
        changed_df,
        old=_types_by_name(F.col("previous.columns")),
        new=_types_by_name(F.col("columns")),
    )
    name = F.col("column_name")
    old_types = F.col("old")
    new_types = F.col("new")
    change = (
        F.when(~F.map_contains_key(old_types, name), "added")
        .when(~F.map_contains_key(new_types, name), "removed")
        .when(~old_types[name].eqNullSafe(new_types[name]), "retyped")
    )
    columns_df = changed_df.withColumn(
        "column_name",
        F.explode(F.array_union(F.map_keys(old_types), F.map_keys(new_types))),
    )
    return columns_df.select(
        "message_id",
        *key_columns,
        name,
        change.alias("change"),
        old_types[name].alias("old_type"),
        new_types[name].alias("new_type"),
        F.col("previous.message_id").alias("previous_message_id"),
    ).dropna(subset="change")


def _deduplicate_by_field(entries: Column, field: str) -> Column:
    """Deduplicate an array of structs, keeping the first entry for each non-null value of ``field``."""
    return F.filter(
        entries,
        lambda entry, index: F.array_position(entries[field], entry[field])
        == index + 1,
    )


def _types_by_name(columns: Column) -> Column:
    names = F.array_distinct(F.array_compact(columns["names"]))
    types = F.transform(
        names,
        lambda name: F.get(
            columns["types"], (F.array_position(columns["names"], name) - 1).cast("int")
        ),
    )
    return F.coalesce(F.map_from_arrays(names, types), F.create_map())
