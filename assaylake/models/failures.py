"""Transaction failure prediction using logistic regression on a few coarse features.

All features are categorical, so the facts are first aggregated to a count per combination. The regression then
iterates over those weighted examples, and the facts themselves are read only once.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    hour,
    least,
    lit,
    log10,
    try_divide,
    when,
)

from assaylake.operators.joins import lookup_join, union_by_name
from assaylake.session import materialize
from assaylake.sources.lake import Lake
from assaylake.sources.literal import create_local_dataframe

MODEL_PATH = "models/transaction_failure/model"
METRICS_DATASET = "models/transaction_failure/quality"

FEATURE_COLUMNS = ("transaction_type", "currency", "time_of_day", "size_in_currency")

# Variance of the prior on each coefficient (L2 regularization), which prevents overfitting to rare categories.
_PRIOR_VARIANCE = 0.5
_NUM_HASHED_FEATURES = 2**14
_SCORE_DECIMALS = 6


def build_labeled_features(facts_df: DataFrame) -> DataFrame:
    """Return completed and failed facts with a ``failed`` label and features that do not leak the status."""
    amount_bucket = floor(2 * log10(least(col("amount"), lit(1e12)) + 1))
    return facts_df.where(col("status").isin("COMPLETED", "FAILED")).select(
        "transaction_id",
        "transaction_date",
        (col("status") == "FAILED").alias("failed"),
        "transaction_type",
        "currency",
        floor(hour("updated_at") / 6).cast("string").alias("time_of_day"),
        concat_ws(":", "currency", amount_bucket).alias("size_in_currency"),
    )


def fit(counts_df: DataFrame) -> PipelineModel:
    """Fit the model on the combinations of features and label, each weighted by its ``count``."""
    # One pseudo-observation per class keeps the fit well defined when the training data lacks either class.
    prior_df = create_local_dataframe(
        counts_df.sparkSession, [(True, 1), (False, 1)], "failed boolean, count bigint"
    )
    examples_df = union_by_name([counts_df, prior_df]).withColumn(
        "label", col("failed").cast("double")
    )
    total_weight = examples_df.agg(F.sum("count")).first()[0]
    hasher = FeatureHasher(
        inputCols=list(FEATURE_COLUMNS),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    reg_param = 1 / (_PRIOR_VARIANCE * total_weight)
    regression = LogisticRegression(
        weightCol="count", regParam=reg_param, standardization=False, maxIter=40
    )
    # Sort the examples so that the floating-point sums, and therefore the coefficients, are deterministic.
    return PipelineModel(
        [
            hasher,
            regression.fit(
                hasher.transform(
                    examples_df.orderBy(*FEATURE_COLUMNS, "failed", "count")
                )
            ),
        ]
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    probability = F.round(vector_to_array("probability")[1], _SCORE_DECIMALS)
    return model.transform(df).select(
        *df.columns, probability.alias("failure_probability")
    )


def _failure_count() -> Column:
    return F.sum(when(col("failed"), col("count")).otherwise(0))


def _with_baseline(holdout_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the training failure rate of each row's transaction type, or the overall rate for unseen types."""
    failure_rate = _failure_count() / F.sum("count")
    rates_by_type_df = train_df.groupBy("transaction_type").agg(
        failure_rate.alias("baseline")
    )
    baseline = coalesce("baseline", train_df.agg(failure_rate).scalar())
    return lookup_join(holdout_df, rates_by_type_df, ["transaction_type"]).withColumn(
        "baseline", F.round(baseline, _SCORE_DECIMALS)
    )


def quality(
    model: PipelineModel, train_df: DataFrame, holdout_df: DataFrame
) -> DataFrame:
    """Compute the ROC AUC of the model and of the baseline on the holdout counts."""
    scored_df = _with_baseline(score(model, holdout_df), train_df).withColumnRenamed(
        "failure_probability", "model"
    )
    unpivoted_df = scored_df.unpivot(
        ["failed", "count"], ["model", "baseline"], "scorer", "score"
    )
    score_counts_df = unpivoted_df.groupBy("scorer", "score").agg(
        _failure_count().cast("double").alias("failures"),
        (F.sum("count") - _failure_count()).alias("completions"),
    )
    # Scores are rounded to six decimals, which bounds the size of each window partition.
    negatives_below = (
        F.sum("completions").over(Window.partitionBy("scorer").orderBy("score"))
        - col("completions") / 2
    )
    return (
        score_counts_df.withColumn("right_pairs", col("failures") * negatives_below)
        .groupBy("scorer")
        .agg(
            try_divide(
                F.sum("right_pairs"), F.sum("failures") * F.sum("completions")
            ).alias("area_under_roc")
        )
    )


def train_and_score(lake: Lake, facts_df: DataFrame, train_before: date) -> DataFrame:
    """Train on facts before ``train_before``, save the model and metrics, and score the rest with the saved model."""
    labeled_df = materialize(build_labeled_features(facts_df))
    is_training = col("transaction_date") < train_before
    counts_df = materialize(
        labeled_df.groupBy(
            is_training.alias("training"), *FEATURE_COLUMNS, "failed"
        ).count()
    )
    fit(counts_df.where("training")).write().overwrite().save(lake.path(MODEL_PATH))
    model = PipelineModel.load(lake.path(MODEL_PATH))
    lake.replace(
        METRICS_DATASET,
        quality(model, counts_df.where("training"), counts_df.where("NOT training")),
    )
    return score(model, labeled_df.where(~is_training)).drop(*FEATURE_COLUMNS)
