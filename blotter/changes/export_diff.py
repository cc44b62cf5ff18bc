"""Derive a change feed by diffing two consecutive full exports, for sources without CDC."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import detect_hot_keys, join_broadcast_or_salted
from blotter.session import get_shuffle_partitions
from blotter.sinks.files import write_parquet
from blotter.storage import materialize

# Target number of values per task when comparing changed rows. A task holds all of its values in memory.
VALUES_PER_TASK = 500_000

_ID = "incident_id"


def write_change_feed(older: DataFrame, newer: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output`` with the change feed from ``older`` to ``newer`` and return a change summary.

    The feed contains all ``newer`` rows for added and changed ids, plus one tombstone (``deleted``) per removed id.
    The summary has one row per affected id: the ``change`` type, the ``old_rows`` and ``new_rows`` counts and, for
    changed ids, the ``changed_columns`` whose distinct values differ. Row order is ignored; duplicate counts are not.

    Rows are compared by 128-bit fingerprint, so the full rows of unchanged ids are never shuffled.
    """
    if dict(older.dtypes) != dict(newer.dtypes):
        raise ValueError("the two exports must have the same columns and types")
    columns = newer.columns
    combined = older.withColumn("_side", F.lit(-1)).unionByName(
        newer.withColumn("_side", F.lit(1))
    )
    count_deltas = combined.groupBy(_ID, *_null_safe_fingerprint(columns)).agg(
        F.sum("_side").alias("balance")
    )
    changed_ids = materialize(
        count_deltas.filter(F.col("balance") != 0).select(_ID).distinct(), "changed-ids"
    )
    changed_rows = materialize(
        join_broadcast_or_salted(combined, changed_ids, [_ID], "left_semi"),
        "changed-rows",
    )

    is_new = F.col("_side") > 0
    tombstones = (
        changed_rows.groupBy(_ID)
        .agg(F.bool_and(~is_new).alias("deleted"))
        .filter("deleted")
    )
    upserts = changed_rows.filter(is_new).select(
        F.lit(False).alias("deleted"), *columns
    )
    write_parquet(upserts.unionByName(tombstones, allowMissingColumns=True), output)

    change_type = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    changed_columns = F.when(change_type == "changed", F.col("names")).alias(
        "changed_columns"
    )
    return _get_changed_columns(changed_rows, columns).select(
        _ID, change_type.alias("change"), "old_rows", "new_rows", changed_columns
    )


def _get_changed_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each id's old and new row counts and the ``names`` of columns with a value found in only one export."""
    value_hashes = F.posexplode(
        F.array(*(F.struct(*_null_safe_fingerprint([name])) for name in columns))
    ).alias("place", "value")
    partitioned = _repartition_by_id(df, math.ceil(VALUES_PER_TASK / len(columns)))
    by_value = partitioned.select(
        _ID, (F.col("_side") > 0).alias("is_new"), value_hashes
    ).groupBy(_ID, "place", "value")
    counts = by_value.agg(
        F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
    )

    # The id column is constant within an id, so its value counts are the maximum and equal the id's row counts.
    is_id_column = F.col("place") == [name.lower() for name in columns].index(_ID)
    is_unmatched = F.least("old", "new") == 0
    changed_indices = F.sort_array(F.collect_set(F.when(is_unmatched, F.col("place"))))
    changed_names = F.array_join(
        F.transform(changed_indices, lambda index: F.get(F.lit([*columns]), index)), ","
    )
    by_id = counts.filter(is_id_column | is_unmatched).groupBy(_ID)
    return by_id.agg(
        changed_names.alias("names"),
        F.max("old").alias("old_rows"),
        F.max("new").alias("new_rows"),
    )


def _repartition_by_id(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Repartition a materialized ``df`` to at most roughly ``rows_per_task`` rows per task, regardless of file size.

    Rows with the same id are colocated, so their values need no further shuffle. Hot ids that exceed the
    limit are salted by row position in the files, which is deterministic across task retries.
    """
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), math.ceil(df.count() / rows_per_task)
    )
    is_hot_key = detect_hot_keys(df, [_ID], more_than=rows_per_task)
    salt = (
        []
        if is_hot_key is None
        else [F.when(is_hot_key, F.monotonically_increasing_id())]
    )
    return df.repartition(num_partitions, _ID, *salt)


def _null_safe_fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes of ``columns``, including null indicators because Spark's hash skips nulls."""
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    return [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"hash_{seed}") for seed in range(2)
    ]
