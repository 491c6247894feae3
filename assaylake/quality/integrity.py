"""Integrity and reconciliation checks across tables and layers, which per-entity validation cannot cover."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    to_date,
    trim,
    when,
)

from assaylake.entities import (
    ACCOUNT,
    CUSTOMER,
    PORTFOLIO,
    PRODUCT,
    TRANSACTION,
    Entity,
)
from assaylake.functions.dates import month_of
from assaylake.functions.money import money, money_sum, or_zero
from assaylake.functions.text import matching_labels, trimmed_upper
from assaylake.operators.joins import lookup_join, union_by_name
from assaylake.operators.validation import (
    breaks_any_rule,
    is_incomplete,
    select_silver_rows,
    cast_to_schema,
)

# The parents each child entity references. Each foreign key column has the same name as the parent's key.
PARENTS = {
    ACCOUNT: (CUSTOMER,),
    TRANSACTION: (CUSTOMER, ACCOUNT, PRODUCT),
    PORTFOLIO: (CUSTOMER, ACCOUNT),
}

AMOUNT_TOLERANCE = Decimal("0.01")


def _referenced_ids(raw: DataFrame, child: Entity) -> DataFrame:
    foreign_keys = [
        trim(parent.key[0]).alias(parent.key[0]) for parent in PARENTS[child]
    ]
    ids = select_silver_rows(cast_to_schema(raw, child), child).unpivot(
        [], foreign_keys, "column_name", "missing_id"
    )
    return ids.withColumn("entity", lit(child.name))


def _parent_ids(raw: DataFrame, parent: Entity) -> DataFrame:
    """Return each parent key in bronze, trimmed, and whether it has a row that qualifies for silver."""
    (key,) = parent.key
    is_complete = ~is_incomplete(parent)
    in_silver = (count_if(is_complete) == 1) & bool_or(
        is_complete & ~breaks_any_rule(parent)
    )
    keys = cast_to_schema(raw, parent).groupBy(key).agg(in_silver.alias("in_silver"))
    return keys.select(
        lit(key).alias("column_name"), trim(key).alias("missing_id"), "in_silver"
    )


def find_missing_parents(bronze: Mapping[Entity, DataFrame]) -> DataFrame:
    """Find orphaned foreign keys in silver, labeling each missing parent as 'quarantined' or 'unknown'."""
    join_keys = ["column_name", "missing_id"]
    referenced_ids = union_by_name(
        _referenced_ids(bronze[child], child) for child in PARENTS
    )
    parent_ids = union_by_name(
        _parent_ids(bronze[parent], parent) for parent in (CUSTOMER, ACCOUNT, PRODUCT)
    )
    children = referenced_ids.groupBy("entity", *join_keys).agg(
        count("*").alias("child_rows")
    )
    parents = parent_ids.groupBy(*join_keys).agg(
        bool_or("in_silver").alias("in_silver")
    )
    cause = when(isnull("in_silver"), "unknown").otherwise("quarantined").alias("cause")
    orphans = children.join(parents, join_keys, "left").where("in_silver IS NOT TRUE")
    return orphans.select("entity", *join_keys, "child_rows", cause)


def find_inconsistent_facts(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find fact rows inconsistent with their account or their own quantity and price. Nulls are not flagged."""
    account = struct(
        "customer_id", "currency", "opening_date", "account_status", "updated_at"
    ).alias("account")
    txn_date = col("transaction_date")
    issues = {
        "not_owner": col("customer_id") != col("account.customer_id"),
        "currency": col("currency") != col("account.currency"),
        "before_opening": txn_date < col("account.opening_date"),
        "after_closing": (col("account.account_status") == "CLOSED")
        & (txn_date > to_date("account.updated_at")),
        "amount": F.abs(money("amount") - col("quantity") * money("price"))
        > lit(AMOUNT_TOLERANCE),
    }
    joined = lookup_join(facts, accounts.select("account_id", account), ["account_id"])
    flagged = joined.where(greatest(*issues.values()))
    return flagged.select(
        "transaction_id",
        "account_id",
        txn_date,
        matching_labels(issues).alias("issues"),
    )


def reconcile(bronze: DataFrame, quarantine: DataFrame, gold: DataFrame) -> DataFrame:
    """Total each layer's typed transactions by month and currency, and check that bronze = quarantine + gold."""
    layers = {"bronze": bronze, "quarantine": quarantine, "gold": gold}
    rows = union_by_name(
        layer.select(
            lit(name).alias("layer"),
            "transaction_date",
            "currency",
            money("amount").alias("amount"),
        )
        for name, layer in layers.items()
    )
    in_layer = {name: col("layer") == name for name in layers}
    totals = rows.groupBy(
        month_of("transaction_date").alias("month"),
        trimmed_upper("currency").alias("currency"),
    ).agg(
        *(count_if(in_layer[name]).alias(f"{name}_rows") for name in layers),
        *(
            or_zero(money_sum(when(in_layer[name], col("amount")))).alias(
                f"{name}_amount"
            )
            for name in layers
        ),
        count_if(in_layer["bronze"] & isnull("amount")).alias("unvalued_rows"),
    )
    is_balanced = "bronze_rows = quarantine_rows + gold_rows AND bronze_amount = quarantine_amount + gold_amount"
    return totals.withColumn("balanced", expr(is_balanced))
