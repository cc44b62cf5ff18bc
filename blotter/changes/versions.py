"""Deduplicate incident versions and build their change history.

The latest version is selected with an aggregation or a top-1 window limit. Spark applies both map-side before
the shuffle, so a skewed id never has all of its versions shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import SECONDS_PER_DAY, seconds_between
from blotter.functions.text import parse_flag
from blotter.operators.joins import detect_hot_keys, join_null_safe
from blotter.operators.timeline import SKEWED_KEY_ROWS, Timeline, detect_skewed_keys
from blotter.reports.enrich import REPORT_COLUMNS, enrich
from blotter.storage import materialize


def get_latest_versions(incidents: DataFrame) -> DataFrame:
    """Return the most recently updated export row per id, with the id's ``row_count`` before deduplication.

    Ties are broken by the report columns (ascending, nulls last), then by the remaining columns (ascending).
    """
    other_columns = [
        column
        for column in incidents.columns
        if column not in ("incident_id", *REPORT_COLUMNS)
    ]
    sort_key = F.struct(
        *_descending_sort_keys(F.unix_micros("updated_at")),
        *_nulls_last_sort_keys(*REPORT_COLUMNS),
        *other_columns,
    )
    latest = incidents.groupBy("incident_id").agg(
        F.min(sort_key).alias("row"), F.count("*").alias("row_count")
    )
    return latest.select("incident_id", "row.*", "row_count").select(
        *incidents.columns, "row_count"
    )


def add_change_columns(incidents: DataFrame) -> DataFrame:
    """Add the change feed columns ``change_id`` (null) and ``deleted`` (false) to export rows."""
    return incidents.withColumns(
        {"change_id": F.lit(None).cast("long"), "deleted": F.lit(False)}
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per id from a batch or streaming DataFrame."""
    value_columns = [column for column in changes.columns if column != "incident_id"]
    latest = changes.groupBy("incident_id").agg(
        F.max_by(F.struct(*value_columns), _version_sort_key()).alias("row")
    )
    return latest.select("incident_id", "row.*")


def filter_newer_changes(latest_changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Keep the ``latest_changes`` that are newer than all stored ``versions`` of the same id.

    Export rows have no ``change_id``, so a change wins a timestamp tie against them. Replayed changes are dropped.
    """
    latest_stored = versions.groupBy("incident_id").agg(
        F.max(_version_sort_key()).alias("stored")
    )
    is_newer = F.col("stored").isNull() | (_version_sort_key() > F.col("stored"))
    return (
        latest_changes.join(latest_stored, "incident_id", "left")
        .filter(is_newer)
        .select(*versions.columns)
    )


def get_current_versions(incidents: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per active id after applying all changes. Export ties are broken as in ``get_latest_versions``."""
    export = add_change_columns(incidents)
    other_columns = [
        column
        for column in incidents.columns
        if column not in ("incident_id", *REPORT_COLUMNS)
    ]
    sort_keys = [
        *map(F.desc_nulls_last, ("updated_at", "change_id")),
        *map(F.asc_nulls_last, REPORT_COLUMNS),
        *other_columns,
    ]
    row_number = F.row_number().over(
        Window.partitionBy("incident_id").orderBy(*sort_keys)
    )
    versions = export.union(changes.select(*export.columns)).withColumn(
        "place", row_number
    )
    return versions.filter((F.col("place") == 1) & ~F.col("deleted")).select(
        *incidents.columns
    )


def compute_restatement(incidents: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the years and categories whose incident or arrest count differs after applying the changes."""
    export = add_change_columns(
        incidents.select(
            "incident_id", "updated_at", "date_text", "primary_type", "arrest_text"
        )
    )
    latest_changes = materialize(
        get_latest_changes(changes.select(*export.columns)), "winning-changes"
    )
    is_hot_key = detect_hot_keys(export, ["incident_id"])
    matched_rows = join_null_safe(
        export,
        latest_changes.select("incident_id"),
        ["incident_id"],
        "left_semi",
        is_hot_key,
    )
    newer_changes = materialize(
        filter_newer_changes(latest_changes, matched_rows), "effective-changes"
    )
    replaced_ids = newer_changes.select("incident_id", F.lit(True).alias("replaced"))
    old_rows = join_null_safe(
        export, replaced_ids, ["incident_id"], "left", is_hot_key
    ).select(
        *export.columns,
        F.lit(True).alias("before"),
        F.col("replaced").isNull().alias("after"),
    )
    new_rows = newer_changes.filter(~F.col("deleted")).withColumns(
        {"before": F.lit(False), "after": F.lit(True)}
    )
    counts = (
        enrich(old_rows.unionByName(new_rows))
        .groupBy("year", "primary_type")
        .agg(
            F.count_if("before").alias("count_before"),
            F.count_if("after").alias("count_after"),
            F.count_if(F.col("before") & F.col("arrest")).alias("arrests_before"),
            F.count_if(F.col("after") & F.col("arrest")).alias("arrests_after"),
        )
    )
    return counts.filter(
        "count_before != count_after OR arrests_before != arrests_after"
    )


def build_history(
    incidents: DataFrame, changes: DataFrame, busy_rows: int = SKEWED_KEY_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history of each id's category and arrest value. A delete leaves a gap in validity."""
    tracked_columns = ("primary_type", "arrest_text")
    columns = ["incident_id", "updated_at", "change_id", "deleted", *tracked_columns]
    versions = (
        add_change_columns(incidents)
        .select(*columns)
        .union(changes.select(*columns))
        .dropna(subset="updated_at")
    )
    timeline = Timeline(
        ["incident_id"],
        ["updated_at"],
        detect_skewed_keys(versions, ["incident_id"], busy_rows),
    )

    sort_keys = [
        F.desc_nulls_last("change_id"),
        *map(F.asc_nulls_last, tracked_columns),
    ]
    row_number = F.row_number().over(
        Window.partitionBy("incident_id", "updated_at").orderBy(*sort_keys)
    )
    deduplicated = (
        timeline.arrange(versions)
        .withColumn("place", row_number)
        .filter(F.col("place") == 1)
    )
    is_active = ~F.col("deleted")
    state = F.struct(
        is_active.alias("kept"),
        *(F.when(is_active, F.col(name)).alias(name) for name in tracked_columns),
    )
    states = deduplicated.select("incident_id", "updated_at", state.alias("state"))

    transitions = timeline.previous(states, F.col("state"), "earlier").filter(
        ~F.col("state").eqNullSafe(F.col("earlier"))
    )
    periods = timeline.following(transitions, F.col("updated_at"), "valid_to").filter(
        "state.kept"
    )
    return periods.select(
        "incident_id",
        F.col("updated_at").alias("valid_from"),
        "valid_to",
        *(f"state.{name}" for name in tracked_columns),
    )


def count_reclassifications(history: DataFrame) -> DataFrame:
    """Count category transitions in the materialized output of ``build_history``.

    Returns one row per source category and outcome: the same category with a different arrest value,
    a different category, or a delete. ``mean_days`` is the mean duration of the periods that ended.
    """
    was_arrest, is_arrest = (
        parse_flag(column).eqNullSafe(True)
        for column in ("arrest_text", "next_arrest_text")
    )
    next_periods = history.select(
        "incident_id",
        F.col("valid_from").alias("valid_to"),
        F.col("primary_type").alias("to_type"),
        F.col("arrest_text").alias("next_arrest_text"),
        F.lit(False).alias("withdrawn"),
    )
    return (
        history.dropna(subset="valid_to")
        .join(next_periods, ["incident_id", "valid_to"], "left")
        .fillna(True, "withdrawn")
        .groupBy(F.col("primary_type").alias("from_type"), "to_type", "withdrawn")
        .agg(
            F.count("*").alias("change_count"),
            F.count_if(is_arrest & ~was_arrest).alias("arrests_added"),
            F.count_if(was_arrest & ~is_arrest).alias("arrests_removed"),
            (F.avg(seconds_between("valid_from", "valid_to")) / SECONDS_PER_DAY).alias(
                "mean_days"
            ),
        )
    )


def _version_sort_key() -> Column:
    """Return a key that orders versions by ``updated_at``, then ``change_id``. Nulls sort as oldest in both."""
    return F.struct("updated_at", "change_id")


def _descending_sort_keys(value: Column) -> list[Column]:
    return [value.isNull().alias("_absent"), F.bitwise_not(value).alias("_descending")]


def _nulls_last_sort_keys(*columns: str) -> list[Column]:
    return [
        key
        for name in columns
        for key in (F.col(name).isNull().alias(f"_no_{name}"), F.col(name))
    ]
