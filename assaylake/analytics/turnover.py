"""Transaction counts and amounts. There is no currency conversion, so all aggregates are per currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    lag,
    lit,
    percentile_approx,
    row_number,
    when,
    year,
)

from assaylake.functions.dates import month_of
from assaylake.functions.money import money, money_sum, ratio
from assaylake.operators.gold import filter_completed, filter_valid_amounts
from assaylake.operators.joins import lookup_join
from assaylake.session import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000


def totals_cube(facts: DataFrame) -> DataFrame:
    """Aggregate transaction count, distinct customers and amount per currency over a cube of type and status."""
    grains = ["type_status", "type", "status", "all"]
    dimensions = ["currency", "transaction_type", "status"]
    grouping_sets = [
        dimensions,
        ["currency", "transaction_type"],
        ["currency", "status"],
        ["currency"],
    ]
    # Pre-aggregate per customer so that far fewer rows are replicated for each grouping set.
    per_customer = facts.groupBy(*dimensions, "customer_id").agg(
        count("*").alias("facts"), money_sum(money("amount")).alias("money")
    )
    totals = per_customer.groupingSets(grouping_sets, *dimensions).agg(
        get(lit(grains), grouping_id().cast("int")).alias("grain"),
        F.sum("facts").alias("transactions"),
        count_distinct("customer_id").alias("customers"),
        money_sum("money").alias("amount"),
    )
    return totals.select(
        "currency",
        "grain",
        "transaction_type",
        "status",
        "transactions",
        "customers",
        "amount",
    )


def product_trend(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return completed monthly product turnover with the prior month, year-to-date total and share of product type."""
    monthly_totals = (
        filter_valid_amounts(filter_completed(facts))
        .groupBy("product_id", "currency", month_of("transaction_date").alias("month"))
        .agg(count("*").alias("transactions"), money_sum("amount").alias("amount"))
    )
    with_product_type = lookup_join(
        monthly_totals, products.select("product_id", "product_type"), ["product_id"]
    )
    type_keys = ["product_type", "currency", "month"]
    type_totals = with_product_type.groupBy(*type_keys).agg(
        money_sum("amount").alias("type_total")
    )

    month_window = Window.partitionBy("product_id", "currency").orderBy("month")
    ytd_window = Window.partitionBy("product_id", "currency", year("month")).orderBy(
        "month"
    )
    is_consecutive_month = lag("month").over(month_window) == add_months("month", -1)
    return lookup_join(with_product_type, type_totals, type_keys).select(
        *("product_id", "currency", "month", "product_type", "transactions", "amount"),
        when(is_consecutive_month, lag("amount").over(month_window)).alias(
            "previous_amount"
        ),
        F.sum("amount").over(ytd_window).alias("year_to_date"),
        ratio(col("amount"), col("type_total")).alias("type_share"),
    )


def top_customers(facts: DataFrame, customers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers by completed turnover per state, currency and year, with their turnover share."""
    yearly_totals = (
        filter_valid_amounts(filter_completed(facts))
        .groupBy("customer_id", "currency", year("transaction_date").alias("year"))
        .agg(money_sum("amount").alias("amount"))
    )
    customer_lookup = customers.select("customer_id", "customer_name", "state")
    customer_totals = materialize(
        lookup_join(yearly_totals, customer_lookup, ["customer_id"], "inner")
    )
    group_keys = ["state", "currency", "year"]
    # Spark applies the rank limit in each task before the shuffle, so the group total needs a separate aggregation.
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("amount"), "customer_id")
    )
    top_ranked = customer_totals.withColumn("place", rank).where(col("place") <= top_n)
    group_totals = customer_totals.groupBy(*group_keys).agg(
        money_sum("amount").alias("total")
    )
    share = ratio(col("amount"), col("total")).alias("share")
    return lookup_join(top_ranked, group_totals, group_keys).select(
        *group_keys, "place", "customer_id", "customer_name", "amount", share
    )


def amount_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of completed amounts, with a relative rank error of at most 1/10,000."""
    finite_facts = filter_completed(facts).where(F.abs("amount") < float("inf"))
    aggregated = finite_facts.groupBy("transaction_type", "currency").agg(
        count("*").alias("transactions"),
        percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_cols = {
        name: get("quantiles", index) for index, name in enumerate(QUANTILES)
    }
    return aggregated.withColumns(quantile_cols).drop("quantiles")
