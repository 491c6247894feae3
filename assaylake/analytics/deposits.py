"""Monthly interest accrual on deposit holdings, based on daily balances."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    datediff,
    dayofmonth,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    last_day,
    lead,
    least,
    lit,
    max_by,
    min_by,
    when,
)

from assaylake.functions.dates import month_of
from assaylake.functions.money import money_sum, or_zero
from assaylake.operators.gold import filter_completed, filter_valid_amounts
from assaylake.operators.joins import lookup_join
from assaylake.session import materialize

DAYS_PER_YEAR = 365

_HOLDING_KEY = ["account_id", "product_id", "currency"]


def _daily_movements(facts: DataFrame, products: DataFrame) -> DataFrame:
    transaction_type = col("transaction_type")
    amount = col("amount")
    movements = filter_valid_amounts(filter_completed(facts)).where(
        transaction_type.isin("DEPOSIT", "WITHDRAWAL") & isnotnull("currency")
    )
    finite_rate = when(F.abs("interest_rate") < math.inf, col("interest_rate")).alias(
        "interest_rate"
    )
    deposit_products = products.where("product_type = 'DEPOSIT'").select(
        "product_id", finite_rate
    )
    daily_groups = lookup_join(
        movements, deposit_products, ["product_id"], "inner"
    ).groupBy(*_HOLDING_KEY, col("transaction_date").alias("day"))
    net_amount = money_sum(
        when(transaction_type == "DEPOSIT", amount).otherwise(-amount)
    )
    return daily_groups.agg(
        net_amount.alias("net"), F.max("interest_rate").alias("interest_rate")
    )


def _balance_days(balance_col: str, days: Column) -> Column:
    return col(balance_col).cast("decimal(32,2)") * days.cast("decimal(2,0)")


def _monthly_balances(daily_movements: DataFrame) -> DataFrame:
    """Compute monthly ``closing_balance``, ``total`` and ``earning`` balance-days, and the ``next`` active month."""
    # Each window partition has at most one row per day.
    holding_window = Window.partitionBy(*_HOLDING_KEY).orderBy("day")
    balances = daily_movements.withColumn(
        "balance", or_zero(F.sum("net").over(holding_window))
    )
    balance_intervals = balances.withColumns(
        {
            "opening": or_zero(lag("balance").over(holding_window)),
            "until": lead("day").over(holding_window),
        }
    )
    balance_days = _balance_days(
        "balance", datediff(least("until", date_add(last_day("day"), 1)), "day")
    )
    monthly_totals = balance_intervals.groupBy(
        *_HOLDING_KEY, month_of("day").alias("moved")
    ).agg(
        F.max("interest_rate").alias("interest_rate"),
        min_by("opening", "day").alias("opening"),
        max_by("balance", "day").alias("closing_balance"),
        F.min("day").alias("first_day"),
        month_of(max_by("until", "day")).alias("next"),
        F.sum(balance_days).alias("total"),
        F.sum(greatest(balance_days, lit(0))).alias("earning"),
    )
    opening_balance_days = _balance_days("opening", dayofmonth("first_day") - 1)
    return monthly_totals.withColumns(
        {
            "total": col("total") + opening_balance_days,
            "earning": col("earning") + greatest(opening_balance_days, lit(0)),
        }
    )


def monthly_interest(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each holding's monthly closing balance, average daily balance and simple interest.

    Rows run from the holding's first month to the latest active month of any holding. Only days with a positive
    balance earn interest, which is null without a finite rate. Each balance is weighted by the days it is held.
    Inactive months only carry a balance forward, so they are generated last and never sorted or shuffled.
    """
    daily_movements = materialize(_daily_movements(facts, products))
    report_date = daily_movements.agg(F.max("day")).scalar()
    month_ranges = _monthly_balances(daily_movements).withColumn(
        "last", coalesce(add_months("next", -1), report_date)
    )
    all_months = month_ranges.withColumn(
        "month", explode(expr("sequence(moved, last, INTERVAL 1 MONTH)"))
    )

    days_in_month = dayofmonth(last_day("month"))
    is_inactive = col("month") > col("moved")
    carried_balance_days = _balance_days("closing_balance", days_in_month)
    total_balance_days = (
        when(is_inactive, carried_balance_days).otherwise(col("total")).cast("double")
    )
    earning_balance_days = (
        when(is_inactive, greatest(carried_balance_days, lit(0)))
        .otherwise(col("earning"))
        .cast("double")
    )
    return all_months.select(
        *_HOLDING_KEY,
        "month",
        "closing_balance",
        (total_balance_days / days_in_month).alias("average_balance"),
        (earning_balance_days * col("interest_rate") / (100 * DAYS_PER_YEAR)).alias(
            "interest"
        ),
    )
