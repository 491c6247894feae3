"""Customer reports: holdings and activity summaries, cohort retention and active customer counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from assaylake.functions.dates import month_of, months_apart
from assaylake.functions.money import money, money_sum
from assaylake.operators.gold import filter_completed
from assaylake.operators.joins import union_by_name

# 2**15 buckets give a standard error of about 0.6%.
SKETCH_BITS = 15


def summarize_customers(
    customers: DataFrame, accounts: DataFrame, portfolios: DataFrame, facts: DataFrame
) -> DataFrame:
    """Count and sum each customer's accounts, portfolios and completed transactions per currency.

    The three sources are unioned and then aggregated, because joining them would fan out a customer's rows.
    """
    group_keys = ["customer_id", "currency"]
    combined = union_by_name(
        [
            accounts.select(
                *group_keys, lit(1).alias("account"), money("balance").alias("balance")
            ),
            portfolios.select(
                *group_keys,
                lit(1).alias("portfolio"),
                money("total_value").alias("value"),
            ),
            filter_completed(facts).select(
                *group_keys, "transaction_date", money("amount").alias("amount")
            ),
        ]
    )
    totals = combined.groupBy(*group_keys).agg(
        count("account").alias("accounts"),
        money_sum("balance").alias("balance"),
        count("portfolio").alias("portfolios"),
        money_sum("value").alias("portfolio_value"),
        count("transaction_date").alias("transactions"),
        money_sum("amount").alias("amount"),
        F.max("transaction_date").alias("last_transaction_date"),
    )
    summary = customers.select("customer_id", "customer_name").join(
        totals, "customer_id", "left"
    )
    metric_cols = [name for name in totals.columns if name not in group_keys]
    return summary.fillna(0, ["accounts", "portfolios", "transactions"]).select(
        *group_keys, "customer_name", *metric_cols
    )


def monthly_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts, defined by the month of their first completed transaction."""
    months = collect_set(month_of("transaction_date")).alias("months")
    active_months = filter_completed(facts).groupBy("customer_id").agg(months)
    counts_by_month = map_from_entries(collect_list(struct("month", "count")))
    cohort_activity = active_months.select(
        array_min("months").alias("cohort_month"), explode("months").alias("month")
    )
    cohorts = (
        cohort_activity.groupBy("cohort_month", "month")
        .count()
        .groupBy("cohort_month")
        .agg(counts_by_month.alias("active"), F.max("month").alias("last"))
    )
    # The sets, maps and this unpartitioned window stay small: at most one entry per calendar month.
    cohort_spans = cohorts.withColumn(
        "span", months_apart("cohort_month", F.max("last").over(Window.partitionBy()))
    )
    cohort_size = try_element_at("active", "cohort_month")
    active_count = coalesce(
        try_element_at("active", add_months("cohort_month", "months_since")), lit(0)
    )
    return cohort_spans.withColumn(
        "months_since", explode(sequence(lit(0), "span"))
    ).select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        active_count.alias("active_customers"),
        (active_count / cohort_size).alias("retention"),
    )


def estimate_active_customers(facts: DataFrame, days: int = 30) -> DataFrame:
    """Estimate daily and rolling distinct customer counts for each day with completed transactions.

    One HyperLogLog sketch is built per day, and the rolling count merges the sketches of the trailing ``days``.
    """
    daily_sketches = (
        filter_completed(facts)
        .groupBy("transaction_date")
        .agg(
            count("*").alias("facts"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
    )
    exploded_sketches = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(days - 1)))
    )
    is_same_day = col("age") == 0
    estimates = exploded_sketches.groupBy(
        date_add("transaction_date", "age").alias("transaction_date")
    ).agg(
        F.max(when(is_same_day, col("facts"))).alias("transactions"),
        F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
            "daily_customers"
        ),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("rolling_customers"),
    )
    return estimates.where(isnotnull("transactions"))
