"""Model queries over a directory of input tables. Each model is trained on history and applied to later data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assaylake.entities import PRODUCT
from assaylake.models.anomalies import compute_anomaly_scores
from assaylake.models.failures import train_and_score
from assaylake.models.forecast import forecast_counts
from assaylake.models.recommendations import build_interactions, recommend
from assaylake.models.segments import segment_customers
from assaylake.plans.layers import Layers
from assaylake.sources.lake import Lake

TRAIN_BEFORE = date(2025, 7, 1)
FORECAST_START = date(2025, 11, 1)


def transaction_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability of settled transactions from July 2025 on, training on earlier ones."""
    return train_and_score(
        Lake.scratch(spark), Layers(spark, data_dir).facts(), TRAIN_BEFORE
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active customer's transaction type shares and their assignment to one of four segments."""
    return segment_customers(Lake.scratch(spark), Layers(spark, data_dir).facts())


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual counts per transaction type for the 28 days from 1 November 2025."""
    return forecast_counts(Layers(spark, data_dir).facts(), FORECAST_START)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five active products per customer, excluding those they used before July 2025."""
    layers = Layers(spark, data_dir)
    history = layers.facts().where(col("transaction_date") < TRAIN_BEFORE)
    return recommend(build_interactions(history, layers.gold(PRODUCT)))


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all valid transactions by their deviation from the account's typical behaviour."""
    return compute_anomaly_scores(Layers(spark, data_dir).facts())
