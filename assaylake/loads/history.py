"""Maintain the customer slowly changing dimension (SCD Type 2) and join facts to it at a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, to_date, trim

from assaylake.entities import CUSTOMER
from assaylake.operators.gold import clean_rows
from assaylake.operators.joins import as_of_join, lookup_join
from assaylake.operators.ordered import OrderedGroups, lead, lag, row_number
from assaylake.operators.versions import get_latest_versions
from assaylake.session import materialize
from assaylake.sources.batches import BatchLog
from assaylake.sources.lake import Lake

HISTORY_DATASET = "gold/dim_customer_history"
TRACKED_COLUMNS = ("customer_name", "email", "phone", "city", "state", "country")


def dated_versions(valid_rows: DataFrame) -> DataFrame:
    """Return the latest version per customer and ``updated_at``, excluding rows with a null ``updated_at``."""
    dated = valid_rows.where(isnotnull("updated_at"))
    return get_latest_versions(
        dated, CUSTOMER, by=[trim("customer_id"), "updated_at"]
    ).drop("versions")


def validity_periods(valid_rows: DataFrame) -> DataFrame:
    """Return one validity period per change to a customer's tracked columns, with no gaps or overlaps."""
    versions = clean_rows(dated_versions(valid_rows), CUSTOMER).select(
        trim("customer_id").alias("customer_id"),
        col("updated_at").alias("valid_from"),
        struct(*TRACKED_COLUMNS).alias("details"),
    )
    periods = (
        OrderedGroups.of(versions, ["customer_id"], ["valid_from"])
        .with_columns(before=lag(col("details")))
        .where(~col("details").eqNullSafe(col("before")))
        .with_columns(version=row_number(), valid_to=lead(col("valid_from")))
    )
    version = col("version").cast("int")
    is_current = isnull("valid_to").alias("is_current")
    return periods.rows.select(
        "customer_id", version, "details.*", "valid_from", "valid_to", is_current
    )


def merge_into_history(lake: Lake, batch_id: int, valid_rows: DataFrame) -> DataFrame:
    """Merge a batch of valid customer rows into the history table and return it. Replaying a batch is a no-op.

    Periods are only recomputed for customers in the batch. A late-arriving row can turn an earlier duplicate into a
    change, so the recomputation uses all of their versions, which are stored under ``state``.
    """
    version_log = BatchLog(
        lake, "state/customer_versions", f"{CUSTOMER.schema}, landed_at timestamp"
    )
    incoming = version_log.commit(batch_id, dated_versions(valid_rows))
    num_batches = len(version_log.batches())
    if lake.exists(_checkpoint_marker(num_batches)):
        return lake.read(HISTORY_DATASET)
    if (
        lake.exists(_checkpoint_marker(num_batches - 1))
        and batch_id == version_log.batches()[-1]
    ):
        customers = incoming.select(trim("customer_id").alias("id")).distinct()
        affected = lookup_join(
            version_log.read().withColumn("id", trim("customer_id")),
            customers,
            ["id"],
            "left_semi",
        )
        unaffected = lookup_join(
            lake.read(HISTORY_DATASET),
            customers.toDF("customer_id"),
            ["customer_id"],
            "left_anti",
        )
        history = materialize(unaffected.unionByName(validity_periods(affected)))
    else:
        history = validity_periods(version_log.read())
    written = lake.replace(HISTORY_DATASET, history)
    lake.mark(_checkpoint_marker(num_batches))
    return written


def _checkpoint_marker(num_batches: int) -> str:
    """Return the marker path for ``num_batches`` merged batches. A missing expected marker triggers a full rebuild."""
    return f"{HISTORY_DATASET}/_MERGED_{num_batches}"


def facts_with_customer(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Enrich each fact with its customer's version, city and state as of the end of the transaction date."""
    period = struct("version", "city", "state", "is_current")
    by_day = history.groupBy(
        "customer_id", to_date("valid_from").alias("transaction_date")
    )
    rows = materialize(
        facts.select("transaction_id", "customer_id", "transaction_date", "amount")
    )
    joined = as_of_join(
        rows,
        by_day.agg(F.max(period).alias("period")),
        "customer_id",
        "transaction_date",
        "period",
    )
    return joined.select(
        *rows.columns,
        col("period.version").alias("customer_version"),
        "period.city",
        "period.state",
        (~col("period.is_current")).alias("changed_since"),
    )
