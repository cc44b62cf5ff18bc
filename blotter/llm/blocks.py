"""Partition rows into groups of bounded size, regardless of key skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import find_run_offsets
from blotter.operators.joins import join_broadcast_or_salted
from blotter.storage import materialize


def map_groups(
    df: DataFrame,
    key_col: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the numeric ``key_col``. Group size must be bounded.

    Unlike ``applyInArrow``, this processes thousands of small groups per call.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, _rebatch_by_group(batches, key_col))

    return (
        df.repartition(key_col)
        .sortWithinPartitions(key_col)
        .mapInArrow(map_partition, schema)
    )


def assign_tiles(
    df: DataFrame, key_col: str, id_col: str, weight: Column, block_weight: int
) -> DataFrame:
    """Replace ``key_col`` with a ``tile`` that co-locates a key's probe rows (``seeks`` true) and build rows (false).

    Each side of a key is hashed into blocks of roughly ``block_weight``. A tile pairs one block from each side, so a
    hot key is spread across many tasks while each probe row is still paired with each build row of its key once.
    """
    is_probe = F.col("seeks")

    def count_blocks(side: Column) -> Column:
        return F.ceil(F.sum(F.when(side, weight).otherwise(0)) / block_weight)

    counts_df = df.groupBy(key_col).agg(
        count_blocks(is_probe).alias("seeking_blocks"),
        count_blocks(~is_probe).alias("sought_blocks"),
    )
    hot_keys_df = materialize(
        counts_df.filter(F.greatest("seeking_blocks", "sought_blocks") > 1),
        "crowded-keys",
    )
    probe_blocks = F.coalesce("seeking_blocks", F.lit(1))
    build_blocks = F.coalesce("sought_blocks", F.lit(1))
    own_blocks = F.when(is_probe, probe_blocks).otherwise(build_blocks)
    other_blocks = F.when(is_probe, build_blocks).otherwise(probe_blocks)

    replicated_df = join_broadcast_or_salted(df, hot_keys_df, [key_col], "left").filter(
        other_blocks > 0
    )
    replicated_df = replicated_df.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), other_blocks - 1))
    )
    own_idx = F.pmod(F.xxhash64(key_col, id_col), own_blocks)
    other_idx = F.col("other_block")
    tile = F.when(is_probe, F.xxhash64(key_col, own_idx, other_idx)).otherwise(
        F.xxhash64(key_col, other_idx, own_idx)
    )
    return replicated_df.select(
        tile.alias("tile"), *(name for name in df.columns if name != key_col)
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    last_group = None
    for batch in batches:
        if last_group is not None:
            batch = pa.concat_batches([last_group, batch])
        last_group_start = find_run_offsets(batch[key_col].to_numpy())[-2]
        if last_group_start:
            yield batch[:last_group_start]
        last_group = batch[last_group_start:]
    if last_group is not None:
        yield last_group
