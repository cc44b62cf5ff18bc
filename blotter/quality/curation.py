"""Build the curated incident table by applying the corrections identified by the audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.changes.versions import get_current_versions
from blotter.operators.joins import join_broadcast_or_salted
from blotter.quality.labels import build_canonical_label_map
from blotter.reports.enrich import enrich
from blotter.spatial.beats import assign_beats
from blotter.storage import materialize


def curate(
    incidents: DataFrame, changes: DataFrame, offense_codes: DataFrame, beats: DataFrame
) -> DataFrame:
    """Return the corrected current version of each incident, with its unshifted timestamp and arrest flag.

    Where available, the category comes from the offense code lookup and the beat from the coordinates.
    Location labels are mapped to their canonical spelling. ``repairs`` lists the columns that changed.
    All export columns are preserved, so every report can also run on the result.
    """
    current_versions = materialize(
        get_current_versions(incidents, changes), "current-versions"
    )
    code_lookup = offense_codes.select(
        "offense_code", F.col("primary_type").alias("listed_type")
    )
    label_lookup = materialize(build_canonical_label_map(current_versions), "spellings")
    joined = join_broadcast_or_salted(
        assign_beats(current_versions, beats), code_lookup, ["offense_code"], "left"
    )
    joined = join_broadcast_or_salted(
        joined, label_lookup, ["location_description"], "left"
    )

    repaired_columns = {
        "primary_type": F.coalesce("listed_type", "primary_type"),
        "location_description": F.col("proper_label"),
        "beat_id": F.coalesce("located_beat_id", "beat_id"),
    }
    repairs = F.concat_ws(
        ",",
        *(
            F.when(~value.eqNullSafe(F.col(name)), name)
            for name, value in repaired_columns.items()
        ),
    )
    curated = enrich(
        joined.withColumn("repairs", repairs).withColumns(repaired_columns),
        shift_days=0,
    )
    return curated.select(*incidents.columns, "occurred_at", "arrest", "repairs")
