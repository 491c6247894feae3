"""Forecast daily transaction counts to help detect unusually small or large deliveries.

The forecast is the transaction type's recent level multiplied by a day-of-week factor and a start-of-month
factor. The seasonal factors are pooled across all types, which keeps them stable for rare types, and are
estimated from the full history with exponentially decaying weights.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    dayofmonth,
    explode,
    least,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from assaylake.entities import TRANSACTION_TYPES
from assaylake.session import materialize

HALF_LIFE_DAYS = 364
LEVEL_DAYS = 28
MONTH_START_DAYS = 3


def _build_daily_counts(facts: DataFrame, start: date, days: int) -> DataFrame:
    """Return zero-filled counts per type and day from the first fact on, so the date range bounds later windows."""
    grouped = facts.groupBy(
        "transaction_type", col("transaction_date").alias("forecast_date")
    )
    is_known_type = col("transaction_type").isin(*TRANSACTION_TYPES)
    counts = materialize(
        grouped.agg(count("*").alias("actual_count")).where(is_known_type)
    )
    date_range = sequence(
        least(F.min("forecast_date"), lit(start)), lit(start + timedelta(days - 1))
    )
    calendar = counts.agg(date_range.alias("days")).select(
        explode("days").alias("forecast_date")
    )
    date_spine = calendar.withColumn(
        "transaction_type", explode(lit(list(TRANSACTION_TYPES)))
    )
    return date_spine.join(
        counts, ["transaction_type", "forecast_date"], "left"
    ).fillna(0)


def _seasonal_factor(value: Column, season: Column) -> Column:
    """Return the ratio of each season's weighted mean to the overall weighted mean, or 1 if it is undefined."""

    def weighted_mean(window: WindowSpec) -> Column:
        weight = when(value.isNotNull(), col("weight"))
        return try_divide(
            F.sum(value * weight).over(window), F.sum(weight).over(window)
        )

    return coalesce(
        try_divide(
            weighted_mean(Window.partitionBy(season)),
            weighted_mean(Window.partitionBy()),
        ),
        lit(1.0),
    )


def forecast_counts(facts: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Return actual and forecast counts per type for ``days`` days from ``start``, fitted on earlier dates only."""
    day = col("forecast_date")
    training_count = col("known")
    seasonal = (
        _build_daily_counts(facts, start, days)
        .withColumn("known", when(day < start, col("actual_count")))
        .withColumn("weight", F.pow(0.5, datediff(lit(start), day) / HALF_LIFE_DAYS))
        .withColumn("weekly", _seasonal_factor(training_count, weekday(day)))
        .withColumn(
            "monthly",
            _seasonal_factor(
                try_divide(training_count, "weekly"),
                dayofmonth(day) <= MONTH_START_DAYS,
            ),
        )
        .withColumn("season", col("weekly") * col("monthly"))
    )
    is_recent = day.between(start - timedelta(LEVEL_DAYS), start - timedelta(1))
    type_window = Window.partitionBy("transaction_type")
    recent_count = F.sum(when(is_recent, training_count)).over(type_window)
    recent_factor_sum = F.sum(when(is_recent, col("season"))).over(type_window)
    level = coalesce(try_divide(recent_count, recent_factor_sum), lit(0.0))
    forecast = seasonal.withColumn("forecast_count", level * col("season")).where(
        day >= start
    )
    return forecast.select(
        "transaction_type", "forecast_date", "actual_count", "forecast_count"
    )
