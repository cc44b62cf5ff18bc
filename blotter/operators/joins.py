"""Null-safe joins with hot key salting and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 << 20

# Row count above which a key is considered hot.
HOT_KEY_ROWS = 100_000

# Hot key hashes are truncated to this many bits, which bounds the list size without false negatives.
KEY_HASH_BITS = 24

# Expected number of sampled rows for a key at the hot key threshold.
SAMPLED_ROWS_PER_KEY = 1_000


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Left rows matching ``hot`` are salted with their partition id, and the matching right rows are
    replicated for every salt, so ``how`` must not keep unmatched right rows. Downstream steps cannot
    rely on this join's output partitioning, so adaptive execution is also free to split any other key.
    """
    if hot is not None:
        num_salts = get_shuffle_partitions(left.sparkSession)
        left = left.withColumn(
            "_salt", F.when(hot, F.spark_partition_id() % num_salts).otherwise(0)
        )
        right = right.withColumn(
            "_salt",
            F.explode(F.sequence(F.lit(0), F.when(hot, num_salts - 1).otherwise(0))),
        )
        return join_null_safe(left, right, [*keys, "_salt"], how).drop("_salt")
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_broadcast_or_salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``join_null_safe``, broadcasting ``right`` if it fits and otherwise salting the hot keys of ``left``."""
    hinted = broadcast_if_small(right)
    return join_null_safe(
        left,
        hinted,
        keys,
        how,
        detect_hot_keys(left, keys) if hinted is right else None,
    )


def detect_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    count_col: str | None = None,
    more_than: int | None = None,
) -> Column | None:
    """Return a predicate matching every hot key, or None if there are none. It affects performance, not results.

    Row counts are estimated from a sample unless ``count_col`` provides them. Adaptive execution detects skew from
    compressed sizes, so on its own it misses a key whose rows are all duplicates.
    """
    more_than = HOT_KEY_ROWS if more_than is None else more_than
    if count_col is None:
        weight = max(1, more_than // SAMPLED_ROWS_PER_KEY)
        df = (
            df.select(*keys)
            .sample(1 / weight, seed=0)
            .withColumn("_rows", F.lit(weight))
        )
        count_col = "_rows"
    totals = df.groupBy(F.xxhash64(*keys).alias("key_hash")).agg(
        F.sum(count_col).alias("total")
    )
    mask = (1 << KEY_HASH_BITS) - 1
    (hashes,) = (
        totals.filter(F.col("total") > more_than)
        .agg(F.collect_set(F.col("key_hash").bitwiseAND(mask)))
        .first()
    )
    # A SQL string sends a long IN list to Spark in one call instead of one call per value.
    columns = ", ".join(f"`{key}`" for key in keys)
    values = ", ".join(map(str, hashes))
    return F.expr(f"(xxhash64({columns}) & {mask}) IN ({values})") if hashes else None


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Measure ``df`` and add a broadcast hint if it fits in ``max_bytes``; otherwise return it unchanged.

    Adaptive execution also detects a small join side, but only after the large side has been shuffled.
    """
    return F.broadcast(df) if df.agg(is_broadcastable(df, max_bytes)).first()[0] else df


def is_broadcastable(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> Column:
    """Return an aggregate that is true if ``df`` is small enough to broadcast and broadcasts are enabled."""
    enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0)) <= (
        max_bytes if enabled else -1
    )
