"""Cluster location types by hourly profile and impute missing location types."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import empty_to_null
from blotter.operators.counting import COUNT_COLUMN, count_by, sum_where
from blotter.operators.joins import detect_hot_keys, join_null_safe
from blotter.reports.enrich import filter_dated
from blotter.session import run_concurrently
from blotter.storage import materialize

LABEL = "location_description"

# k-means converges to a local optimum, so keep the best of several seeds. Retry if all produce an empty cluster.
CLUSTER_STARTS = 3
MAX_CLUSTER_STARTS = 30

# Columns used to impute a missing label. Confidence is smoothed with a pseudocount of DOUBT_ROWS
# non-matching rows, so a block with few incidents falls back to the category's prediction.
CONTEXT_COLUMNS = ("block", "primary_type")
DOUBT_ROWS = 4


def cluster_by_hours(enriched: DataFrame, k: int = 4, min_rows: int = 50) -> DataFrame:
    """Group labels with at least ``min_rows`` dated rows into ``k`` clusters by their hour-of-day distribution.

    ``k`` is capped at the number of distinct profiles. ``distance`` is the squared distance
    from a label's profile to its cluster centroid.
    """
    hourly_df = count_by(
        filter_dated(enriched).filter(F.col(LABEL).isNotNull()),
        LABEL,
        "hour",
        name="rows",
    )
    shares = F.array(
        *(
            sum_where(F.col("hour") == hour, "rows") / F.sum("rows")
            for hour in range(24)
        )
    )
    profiles_df = hourly_df.groupBy(LABEL).agg(
        F.sum("rows").alias(COUNT_COLUMN), shares.alias("profile")
    )
    profiles_df = materialize(
        profiles_df.filter(F.col(COUNT_COLUMN) >= min_rows), "hour-profiles"
    )

    k = profiles_df.select("profile").distinct().limit(k).count()
    if k < 2:
        return profiles_df.select(
            LABEL, COUNT_COLUMN, F.lit(1).alias("cluster"), F.lit(0.0).alias("distance")
        )
    features_df = profiles_df.withColumn("features", array_to_vector(F.col("profile")))
    model = _fit_best_kmeans(features_df, k)
    centroid = F.lit([center.tolist() for center in model.clusterCenters()])[
        F.col("prediction")
    ]
    squared_diffs = F.zip_with(
        "profile", centroid, lambda share, centroid_share: (share - centroid_share) ** 2
    )
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return model.transform(features_df).select(
        LABEL,
        COUNT_COLUMN,
        (F.col("prediction") + 1).alias("cluster"),
        distance.alias("distance"),
    )


def impute_locations(enriched: DataFrame, first_scored_year: int) -> DataFrame:
    """Return a ``predicted_location`` for unlabeled rows and for all rows from ``first_scored_year`` onward.

    The prediction is the most frequent training label for the row's block or category, whichever has higher
    confidence. Rows that match neither fall back to the most frequent label overall.
    """
    label = empty_to_null(LABEL)
    training_df = enriched.filter(
        (F.col("year") < first_scored_year) & label.isNotNull()
    )
    grouping_sets = [[context, LABEL] for context in CONTEXT_COLUMNS]
    counts_df = training_df.groupingSets(grouping_sets, *CONTEXT_COLUMNS, LABEL).agg(
        F.count("*").alias("rows")
    )
    counts_df = materialize(counts_df, "label-counts")

    scored_df = enriched.filter((F.col("year") >= first_scored_year) | label.isNull())
    for context in CONTEXT_COLUMNS:
        confidence = F.max("rows") / (F.sum("rows") + DOUBT_ROWS)
        candidate = F.struct(
            confidence.alias("confidence"), _most_frequent_label().alias("label")
        ).alias(f"by_{context}")
        candidates_df = counts_df.dropna(subset=context).groupBy(context).agg(candidate)
        scored_df = join_null_safe(
            scored_df,
            candidates_df,
            [context],
            "left",
            detect_hot_keys(counts_df, [context], "rows"),
        )
    global_mode = (
        counts_df.groupBy(LABEL)
        .agg(F.sum("rows").alias("rows"))
        .agg(_most_frequent_label())
        .scalar()
    )
    prediction = F.coalesce(
        F.greatest(*(f"by_{context}" for context in CONTEXT_COLUMNS))["label"],
        global_mode,
    )
    return scored_df.select(
        "incident_id", "date_text", LABEL, prediction.alias("predicted_location")
    )


def _fit_best_kmeans(features_df: DataFrame, k: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, tol=1e-9, maxIter=500).fit(features_df)

    for first_seed in range(0, MAX_CLUSTER_STARTS, CLUSTER_STARTS):
        models = run_concurrently(
            features_df.sparkSession,
            fit,
            range(first_seed, first_seed + CLUSTER_STARTS),
        )
        valid_models = [model for model in models if all(model.summary.clusterSizes)]
        if valid_models:
            return min(valid_models, key=lambda model: model.summary.trainingCost)
    raise RuntimeError(
        f"k-means left a cluster empty in all of {MAX_CLUSTER_STARTS} starts"
    )


def _most_frequent_label() -> Column:
    return F.min_by(LABEL, F.struct(-F.col("rows"), LABEL))
