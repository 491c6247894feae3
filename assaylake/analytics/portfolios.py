"""Portfolio time series reports. They read all valid valuations, since rows with the same key form the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    last_day,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    trim,
    when,
)

from assaylake.entities import PORTFOLIO
from assaylake.functions.dates import month_of, months_apart
from assaylake.functions.money import money, money_sum, ratio
from assaylake.operators.gold import clean_rows
from assaylake.operators.versions import get_latest_versions
from assaylake.session import materialize


def _daily_valuations(valid_rows: DataFrame) -> DataFrame:
    """Deduplicate to the latest cleaned row per portfolio and day, which bounds the size of per-portfolio windows."""
    latest = get_latest_versions(
        valid_rows, PORTFOLIO, by=[trim("portfolio_id"), "valuation_date"]
    )
    return clean_rows(latest, PORTFOLIO).withColumn("value", money("total_value"))


def growth_and_drawdown(valid_rows: DataFrame) -> DataFrame:
    """Compute growth and maximum drawdown for each portfolio with at least two positive valuations."""
    portfolio_keys = ["portfolio_id", "currency"]
    running_peak = F.max("value").over(
        Window.partitionBy(*portfolio_keys).orderBy("valuation_date")
    )
    positive_valuations = _daily_valuations(valid_rows.where(money("total_value") > 0))
    drawdowns = positive_valuations.withColumn(
        "fall", ratio(running_peak - col("value"), running_peak)
    )
    first_value = min_by("value", "valuation_date")
    last_value = max_by("value", "valuation_date")
    metrics = drawdowns.groupBy(*portfolio_keys).agg(
        count("*").alias("valuations"),
        F.min("valuation_date").alias("first_date"),
        F.max("valuation_date").alias("last_date"),
        first_value.alias("first_value"),
        last_value.alias("last_value"),
        ratio(last_value, first_value).alias("growth_factor"),
        F.max("fall").alias("max_drawdown"),
    )
    return metrics.where("valuations > 1")


def assets_by_month(valid_rows: DataFrame) -> DataFrame:
    """Compute month-end assets per portfolio type and currency, forward-filling each portfolio's latest valuation.

    A valuation is added in its own month and subtracted in the month of the next one. The totals are running
    sums of these deltas, which avoids a cross join of portfolios and months.
    """
    group_keys = ["portfolio_type", "currency"]
    sign = col("step")
    rows_with_value = valid_rows.where(money("total_value").isNotNull())
    valuations = _daily_valuations(rows_with_value).withColumn(
        "since", month_of("valuation_date")
    )
    next_month = lead("since").over(
        Window.partitionBy("portfolio_id").orderBy("valuation_date")
    )
    deltas = materialize(
        valuations.withColumn("until", next_month)
        .where("until IS NULL OR until > since")
        .selectExpr(
            *group_keys, "value", "stack(2, since, 1, until, -1) AS (month, step)"
        )
        .where(isnotnull("month"))
        .groupBy(*group_keys, "month")
        .agg(
            F.sum(sign).alias("portfolios"),
            money_sum(sign * col("value")).alias("total_value"),
            count_if(sign > 0).alias("newly_valued"),
        )
    )
    month_window = Window.partitionBy(*group_keys).orderBy("month")
    last_month = deltas.agg(F.max("month")).scalar()
    running_totals = deltas.withColumns(
        {
            "portfolios": F.sum("portfolios").over(month_window),
            "total_value": F.sum("total_value").over(month_window),
            "through": coalesce(
                add_months(lead("month").over(month_window), -1), last_month
            ),
        }
    )
    month_offsets = sequence(lit(0), months_apart("month", "through"))
    forward_filled = running_totals.where("portfolios > 0").withColumn(
        "age", explode(month_offsets)
    )
    carried_count = col("portfolios") - when(
        col("age") == 0, col("newly_valued")
    ).otherwise(0)
    month_end = last_day(add_months("month", "age")).alias("month_end")
    return forward_filled.select(
        month_end,
        *group_keys,
        "portfolios",
        "total_value",
        carried_count.alias("carried_forward"),
    )
