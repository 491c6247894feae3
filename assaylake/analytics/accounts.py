"""Account reports: statements, outlier transactions, dormancy and shared accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    isnotnull,
    isnull,
    when,
)

from assaylake.entities import CREDIT_TYPES, TRANSACTION_TYPES
from assaylake.functions.dates import preceding_days
from assaylake.functions.money import MONEY_TOTAL, money_sum, ratio
from assaylake.operators.components import assign_connected_components
from assaylake.operators.gold import filter_completed, filter_valid_amounts
from assaylake.operators.joins import lookup_join
from assaylake.operators.ordered import OrderedGroups, row_number, sum_over
from assaylake.session import materialize


def account_statements(facts: DataFrame) -> DataFrame:
    """Return numbered completed transactions per account and currency, with a running net total starting at zero."""
    transaction_type = col("transaction_type")
    amount = col("amount")
    account_keys = ["account_id", "currency"]
    order_cols = ["transaction_date", "updated_at", "transaction_id", "signed_amount"]
    movements = (
        filter_valid_amounts(filter_completed(facts))
        .where(transaction_type.isin(*TRANSACTION_TYPES))
        .withColumn(
            "signed_amount",
            when(transaction_type.isin(*CREDIT_TYPES), amount).otherwise(-amount),
        )
        .select(*account_keys, *order_cols)
    )
    lines = OrderedGroups.of(movements, account_keys, order_cols).with_columns(
        line_no=row_number(),
        running_net=sum_over(col("signed_amount").cast(MONEY_TOTAL)),
    )
    return lines.rows.select(
        *account_keys,
        "line_no",
        "transaction_id",
        "transaction_date",
        "signed_amount",
        "running_net",
    )


def find_outlier_transactions(
    facts: DataFrame, days: int = 90, factor: int = 10, min_history_count: int = 5
) -> DataFrame:
    """Return completed transactions above ``factor`` times their account's mean over the preceding ``days``.

    The window runs over daily totals, so even the busiest account has at most one row per currency and day.
    """
    daily_keys = ["account_id", "currency", "transaction_date"]
    valid_facts = filter_valid_amounts(filter_completed(facts)).where(
        isnotnull("currency")
    )
    transactions = materialize(
        valid_facts.select("transaction_id", *daily_keys, "amount")
    )
    daily_totals = transactions.groupBy(*daily_keys).agg(
        count("*").alias("facts"),
        money_sum("amount").alias("total"),
        F.max("amount").alias("largest"),
    )
    lookback_window = preceding_days(
        ["account_id", "currency"], "transaction_date", days
    )
    rolling_totals = daily_totals.withColumns(
        {
            "history_count": F.sum("facts").over(lookback_window),
            "history_total": F.sum("total").over(lookback_window),
        }
    )

    def exceeds_threshold(amount_col: str) -> Column:
        return col(amount_col) * col("history_count") > col("history_total") * factor

    outlier_days = rolling_totals.where(
        (col("history_count") >= min_history_count) & exceeds_threshold("largest")
    )
    mean = ratio(col("history_total"), col("history_count")).alias("history_mean")
    candidates = lookup_join(transactions, outlier_days, daily_keys, "inner")
    return candidates.where(exceeds_threshold("amount")).select(
        *transactions.columns, "history_count", mean
    )


def find_dormant_accounts(
    accounts: DataFrame, facts: DataFrame, days: int = 180
) -> DataFrame:
    """Return active accounts with no completed transaction in the ``days`` up to the latest date in ``facts``."""
    transaction_date = col("transaction_date")
    activity = materialize(
        facts.groupBy("account_id").agg(
            F.max(when(col("status") == "COMPLETED", transaction_date)).alias(
                "last_activity"
            ),
            F.max(transaction_date).alias("last_seen"),
        )
    )
    report_date = activity.agg(F.max("last_seen")).scalar()
    active_accounts = accounts.where(
        (col("account_status") == "ACTIVE") & report_date.isNotNull()
    )
    with_idle_days = active_accounts.join(activity, "account_id", "left").withColumn(
        "idle_days", datediff(report_date, coalesce("last_activity", "opening_date"))
    )
    dormant_accounts = with_idle_days.where(
        isnull("idle_days") | (col("idle_days") >= days)
    )
    return dormant_accounts.select(
        "account_id", "customer_id", "currency", "balance", "last_activity", "idle_days"
    )


def group_customers_by_shared_accounts(facts: DataFrame) -> DataFrame:
    """Return each customer's connected component in the customer-account graph, with the component's size."""
    edges = materialize(
        filter_completed(facts)
        .groupBy("customer_id", "account_id")
        .agg(count("*").alias("facts"))
    )
    components = assign_connected_components(
        edges, "customer_id", "account_id", "group_id"
    )
    component_sizes = components.groupBy("group_id").agg(
        count_distinct("customer_id").alias("group_customers"),
        count_distinct("account_id").alias("group_accounts"),
        F.sum("facts").alias("group_transactions"),
    )
    return lookup_join(
        components.select("customer_id", "group_id").distinct(),
        component_sizes,
        ["group_id"],
    )
