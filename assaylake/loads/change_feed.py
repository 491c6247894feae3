"""Derive a change data feed of inserts, updates and closures from full account records delivered by senders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, trim, when

from assaylake.entities import ACCOUNT
from assaylake.functions.text import matching_labels
from assaylake.operators.gold import clean_column
from assaylake.operators.ordered import OrderedGroups, lag, row_number
from assaylake.operators.versions import version_order
from assaylake.sources.lake import Lake

CHANGE_FEED_DATASET = "changes/account"
TRACKED_COLUMNS = (
    "customer_id",
    "account_type",
    "account_status",
    "opening_date",
    "balance",
    "currency",
)


def account_changes(valid_rows: DataFrame) -> DataFrame:
    """Return a numbered change row for each account's first version and each version that differs from the previous."""
    order = version_order(ACCOUNT)
    versions = OrderedGroups.of(
        valid_rows.select(trim("account_id").alias("id"), *order).distinct(),
        ["id"],
        order,
    )
    tracked = {name: clean_column(ACCOUNT, name) for name in TRACKED_COLUMNS}
    state = struct(*(value.alias(name) for name, value in tracked.items()))
    before = col("before")
    changes = versions.with_columns(before=lag(state)).where(~state.eqNullSafe(before))

    is_closure = (tracked["account_status"] == "CLOSED") & ~before[
        "account_status"
    ].eqNullSafe("CLOSED")
    change_flags = {
        name: before.isNotNull() & ~value.eqNullSafe(before[name])
        for name, value in tracked.items()
    }
    return changes.with_columns(change_no=row_number()).rows.select(
        col("id").alias("account_id"),
        col("change_no").cast("int"),
        when(before.isNull(), "insert")
        .when(is_closure, "close")
        .otherwise("update")
        .alias("operation"),
        matching_labels(change_flags).alias("changed_columns"),
        "updated_at",
        before["balance"].alias("old_balance"),
        col("balance").alias("new_balance"),
    )


def publish_account_changes(lake: Lake, valid_rows: DataFrame) -> DataFrame:
    return lake.replace(CHANGE_FEED_DATASET, account_changes(valid_rows))
