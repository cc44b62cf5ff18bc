"""Logistic regression model for the probability that an incident results in an arrest."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.calendar import in_hour_window
from blotter.models import convergence
from blotter.operators.counting import COUNT_COLUMN, count_by
from blotter.operators.joins import detect_hot_keys, join_null_safe
from blotter.storage import materialize

FEATURE_COLUMNS = (
    "primary_type",
    "offense_code",
    "location_description",
    "district_id",
    "domestic",
    "night",
)

# Feature hashing keeps the model size fixed regardless of cardinality, and handles null and unseen categories.
NUM_HASHED_FEATURES = 1 << 15

# Prior variance of a feature's effect on the log odds. Shrinks the coefficients of rare categories toward zero.
EFFECT_VARIANCE = 0.25

# Training stops once the relative improvement per iteration falls below this value.
TOLERANCE = 1e-4


def fit_arrest_model(enriched_df: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on the rows with a known outcome, or return None if there are none.

    Rows with identical features and label are first aggregated into one weighted row, so each optimizer
    iteration scans far fewer rows than the full export.
    """
    labeled_df = _with_night_flag(enriched_df).filter(F.col("arrest").isNotNull())
    train_df = materialize(
        count_by(
            labeled_df, *FEATURE_COLUMNS, F.col("arrest").cast("double").alias("label")
        ),
        "examples",
    )
    row_count = train_df.agg(F.sum(COUNT_COLUMN)).first()[0]
    if not row_count:
        return None
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=[*FEATURE_COLUMNS],
        categoricalCols=["district_id"],
        outputCol="features",
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol=COUNT_COLUMN,
        regParam=1 / (EFFECT_VARIANCE * row_count),
        standardization=False,
        maxIter=convergence.MAX_STEPS,
        tol=TOLERANCE,
    )
    model = regression.fit(hasher.transform(train_df))
    if model.summary.totalIterations >= convergence.MAX_STEPS:
        raise convergence.NotConvergedError(
            f"the arrest model did not converge in {convergence.MAX_STEPS} steps"
        )
    return PipelineModel([hasher, model])


def predict_arrests(enriched_df: DataFrame, first_scored_year: int) -> DataFrame:
    """Train on the years before ``first_scored_year`` and predict ``arrest_probability`` from that year onward.

    The model scores each distinct feature combination once, and the predictions are joined back to the rows.
    """
    passthrough_cols = ("incident_id", "occurred_at", "arrest")
    model = fit_arrest_model(enriched_df.filter(F.col("year") < first_scored_year))
    scoring_df = _with_night_flag(enriched_df).filter(
        F.col("year") >= first_scored_year
    )
    if model is None:
        return scoring_df.select(
            *passthrough_cols, F.lit(0.5).alias("arrest_probability")
        )

    scoring_df = materialize(
        scoring_df.select(*passthrough_cols, *FEATURE_COLUMNS), "scored-rows"
    )
    probability = vector_to_array(F.col("probability"))[1].alias("arrest_probability")
    predictions_df = materialize(
        model.transform(scoring_df.select(*FEATURE_COLUMNS).distinct()).select(
            *FEATURE_COLUMNS, probability
        ),
        "chances",
    )
    return join_null_safe(
        scoring_df,
        predictions_df,
        FEATURE_COLUMNS,
        "left",
        detect_hot_keys(scoring_df, FEATURE_COLUMNS),
    ).drop(*FEATURE_COLUMNS)


def _with_night_flag(enriched_df: DataFrame) -> DataFrame:
    return enriched_df.withColumn("night", in_hour_window(F.col("hour")))
