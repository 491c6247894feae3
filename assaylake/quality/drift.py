"""Month-over-month drift in the distribution of transaction amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count_if, explode, expr, lit

from assaylake.functions.dates import month_of
from assaylake.operators.gold import filter_valid_amounts
from assaylake.operators.ordered import UNBOUNDED_FRAME, OrderedGroups, sum_over


def compute_monthly_drift(facts: DataFrame) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov distance between consecutive months, per type and currency.

    Each fact row is used in two comparisons: in the current sample for its own month, and in the previous sample
    for the next. Both empirical CDFs are then running sums over the comparison's distinct amounts.
    """
    group_keys = ["transaction_type", "currency", "month"]
    valid_facts = filter_valid_amounts(facts).dropna(
        subset=["transaction_type", "currency"]
    )
    exploded = valid_facts.withColumn("age", explode(lit([0, 1])))
    amount_counts = (
        exploded.withColumn("month", add_months(month_of("transaction_date"), "age"))
        .groupBy(*group_keys, "amount")
        .agg(
            count_if(col("age") == 0).alias("current"),
            count_if(col("age") == 1).alias("previous"),
        )
    )
    cumulative = OrderedGroups.of(amount_counts, group_keys, ["amount"]).with_columns(
        current_so_far=sum_over(col("current")),
        previous_so_far=sum_over(col("previous")),
        transactions=sum_over(col("current"), UNBOUNDED_FRAME),
        previous_transactions=sum_over(col("previous"), UNBOUNDED_FRAME),
    )
    cdf_diff = expr(
        "abs(current_so_far / transactions - previous_so_far / previous_transactions)"
    )
    comparable = cumulative.rows.where("transactions > 0 AND previous_transactions > 0")
    return comparable.groupBy(*group_keys, "transactions", "previous_transactions").agg(
        F.max(cdf_diff).alias("distance")
    )
