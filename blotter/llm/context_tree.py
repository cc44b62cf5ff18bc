"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), computed from counts in Spark.

Each byte is modeled as eight binary decisions. Each decision, identified by the preceding bits, has a context tree:
the root has an empty context, and each level conditions on one more preceding byte. Krichevsky-Trofimov estimates
depend only on a node's counts of 0 and 1, not on their order, so tasks can aggregate the counts in any order.

An *n-gram* is an integer with the current byte in its low bits and the preceding bytes above it. A *node* is an
n-gram with a decision in place of the current byte. Nodes have at most 256 children, so no join here has a hot key.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import concat_texts
from blotter.storage import materialize

MAX_DEPTH = 6


def extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased n-gram for each byte and end-of-text marker, and the n-gram count per text."""
    data, starts = concat_texts(pc.ascii_lower(texts), gap=8)
    # The eight-byte window at position p ends with the byte at p + 7.
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=(1,))
    is_coded = np.ones(len(data), bool)
    is_coded[starts[:, None] - np.arange(1, 8)] = False
    return (
        pa.array(windows.astype(np.int64)[is_coded[7:]] & _mask(depth)),
        np.diff(starts) - 7,
    )


def compute_ngram_log_probabilities(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Map n-gram ``(key, uses, learnt)`` rows to ``(key, uses, value)``, with the last byte's log10 probability.

    Probabilities come from the weighted trees fitted on the ``learnt`` counts, which may be zero for an n-gram.
    """
    decisions = ngram_counts.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(7)))
    )
    byte = F.col("key").bitwiseAND(0xFF)
    decision = F.call_function("shiftright", byte + 0x100, F.col("place") + 1)
    decisions = decisions.withColumns(
        {"node": F.col("key") - byte + decision, "bit": F.getbit("key", "place")}
    )

    ones = F.col("learnt") * F.col("bit")
    leaves = decisions.groupBy("node").agg(
        F.sum(F.col("learnt") - ones).alias("zeros"), F.sum(ones).alias("ones")
    )
    leaf_probs = _compute_leaf_probabilities(_compute_node_weights(leaves, depth))
    bit_prob = F.when(F.col("bit") == 1, F.col("one")).otherwise(F.col("zero"))
    return (
        decisions.join(leaf_probs, "node")
        .groupBy("key", "uses")
        .agg(F.sum(F.log10(bit_prob)).alias("value"))
    )


def _compute_node_weights(leaves: DataFrame, depth: int) -> list[DataFrame]:
    """Return the nodes of each level, roots first, with the posterior ``weight`` of each node's own estimate."""
    zeros, ones, own_log_prob, split_log_prob = map(
        F.col, ("zeros", "ones", "own", "split")
    )
    kt_log_prob = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )
    weighted_log_prob = (
        F.greatest(own_log_prob, split_log_prob)
        + F.log1p(F.exp(-F.abs(own_log_prob - split_log_prob)))
        - math.log(2)
    )

    levels = [
        materialize(leaves, "contexts").withColumns(
            {"weighted": kt_log_prob, "weight": F.lit(1.0)}
        )
    ]
    for level in reversed(range(depth)):
        agg_exprs = (
            F.sum(zeros).alias("zeros"),
            F.sum(ones).alias("ones"),
            F.sum("weighted").alias("split"),
        )
        nodes = (
            levels[-1]
            .groupBy(_ancestor(level).alias("node"))
            .agg(*agg_exprs)
            .withColumn("own", kt_log_prob)
        )
        nodes = nodes.withColumns(
            {
                "weighted": weighted_log_prob,
                "weight": 1 / (1 + F.exp(split_log_prob - own_log_prob)),
            }
        )
        levels.append(materialize(nodes.drop("own", "split"), "contexts"))
    return levels[::-1]


def _compute_leaf_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Compute each leaf's ``zero`` and ``one`` probabilities as a weighted mixture of the estimates on its path."""
    scale = F.col("unspent") * F.col("weight") / (F.col("zeros") + F.col("ones") + 1)
    mixture_cols = (
        F.col("node"),
        (F.col("zero") + scale * (F.col("zeros") + 0.5)).alias("zero"),
        (F.col("one") + scale * (F.col("ones") + 0.5)).alias("one"),
        (F.col("unspent") * (1 - F.col("weight"))).alias("unspent"),
    )
    node_probs = (
        levels[0]
        .withColumns({"zero": F.lit(0.0), "one": F.lit(0.0), "unspent": F.lit(1.0)})
        .select(*mixture_cols)
    )
    for level, nodes in enumerate(levels[1:]):
        parents = node_probs.withColumnRenamed("node", "parent")
        node_probs = (
            nodes.withColumn("parent", _ancestor(level))
            .join(parents, "parent")
            .select(*mixture_cols)
        )
    return node_probs


def _ancestor(level: int) -> Column:
    return F.col("node").bitwiseAND(_mask(level))


def _mask(level: int) -> int:
    return (1 << 8 * (level + 1)) - 1


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, evaluated at ``x + 8`` for accuracy to nine decimal places."""
    z = x + 8
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    rising_factorial = reduce(mul, (x + step for step in range(8)))
    return (
        (z - 0.5) * F.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )
