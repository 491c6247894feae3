"""Settlement outcomes and durations of pending transactions, derived from their version history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, trim, unix_seconds, when

from assaylake.functions.dates import month_of
from assaylake.operators.joins import lookup_join
from assaylake.operators.ordered import UNBOUNDED_FRAME, OrderedGroups, sum_over


def settlements(valid_rows: DataFrame) -> DataFrame:
    """Return the ``started`` time, ``outcome`` and duration in ``seconds`` of each transaction that was ever pending.

    A transaction settles at its first completed or failed version at or after ``started``. Ties resolve to completed.
    """
    timestamped_rows = valid_rows.where(isnotnull("updated_at"))
    versions = timestamped_rows.select(
        trim("transaction_id").alias("id"), "status", "updated_at"
    )
    start_times = (
        versions.where("status = 'PENDING'")
        .groupBy("id")
        .agg(F.min("updated_at").alias("started"))
    )

    def earliest_timestamp(status: str) -> Column:
        return F.min(when(col("status") == status, col("updated_at")))

    completed_at = earliest_timestamp("COMPLETED")
    failed_at = earliest_timestamp("FAILED")
    settled_at = least(completed_at, failed_at)
    outcome = (
        when(settled_at.isNull(), "open")
        .when(settled_at == completed_at, "completed")
        .otherwise("failed")
    )
    versions_since_start = lookup_join(versions, start_times, ["id"], "inner").where(
        "updated_at >= started"
    )
    return versions_since_start.groupBy("id", "started").agg(
        outcome.alias("outcome"),
        (unix_seconds(settled_at) - unix_seconds("started")).alias("seconds"),
    )


def monthly_settlement(valid_rows: DataFrame) -> DataFrame:
    """Compute outcome counts and the exact median and maximum settlement time, grouped by first pending month.

    The median is derived from a cumulative count over distinct durations, so no task holds a whole month's rows.
    """
    duration_counts = (
        settlements(valid_rows)
        .groupBy(month_of("started").alias("month"), "seconds", "outcome")
        .count()
    )
    transaction_count = col("count")
    settled_count = when(isnotnull("seconds"), transaction_count)
    ranked = OrderedGroups.of(
        duration_counts, ["month"], ["seconds", "outcome"]
    ).with_columns(
        rank=sum_over(settled_count), settled=sum_over(settled_count, UNBOUNDED_FRAME)
    )
    median_low = F.min(when(col("rank") * 2 >= col("settled"), col("seconds")))
    median_high = F.min(when(col("rank") * 2 > col("settled"), col("seconds")))
    return ranked.rows.groupBy("month").agg(
        F.sum(transaction_count).alias("pending_count"),
        *(
            F.sum(
                when(col("outcome") == outcome, transaction_count).otherwise(0)
            ).alias(f"{outcome}_count")
            for outcome in ("completed", "failed", "open")
        ),
        ((median_low + median_high) / 2).alias("median_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
