"""Record linkage for duplicate incidents that describe the same event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.components import connected_components, build_group_edges
from blotter.operators.counting import count_by
from blotter.operators.joins import detect_hot_keys, join_null_safe
from blotter.reports.enrich import filter_dated, enrich


def find_duplicate_groups(incidents: DataFrame) -> DataFrame:
    """Return each incident ID with its duplicate group's ID (the smallest member ID) and size.

    Two IDs are linked if their rows match on case number, or on block, category and timestamp. Groups
    are the connected components of these links. Null and empty values never match.
    """
    with_case_number = incidents.filter(F.col("case_number") != "")
    with_event_key = filter_dated(enrich(incidents, shift_days=0)).filter(
        (F.col("block") != "") & (F.col("primary_type") != "")
    )
    edges = build_group_edges(with_case_number, "incident_id", ["case_number"]).union(
        build_group_edges(
            with_event_key, "incident_id", ["occurred_at", "block", "primary_type"]
        )
    )
    components = connected_components(edges).toDF("incident_id", "group_id")
    group_sizes = count_by(components, "group_id", name="group_size")
    with_group_size = join_null_safe(
        components,
        group_sizes,
        ["group_id"],
        hot=detect_hot_keys(components, ["group_id"]),
    )
    ids = incidents.select("incident_id").distinct()
    return ids.join(with_group_size, "incident_id", "left").select(
        "incident_id",
        F.coalesce("group_id", "incident_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
