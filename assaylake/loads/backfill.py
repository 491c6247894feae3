"""Partition the transaction fact table by month, so late-arriving rows only rewrite the affected partitions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from assaylake.entities import TRANSACTION
from assaylake.functions.dates import is_in_dates, month_of
from assaylake.operators.gold import clean_rows
from assaylake.operators.joins import lookup_join, union_by_name
from assaylake.operators.validation import (
    find_duplicate_keys,
    select_silver_rows,
    cast_to_schema,
)
from assaylake.session import materialize
from assaylake.sources.lake import Lake
from assaylake.sources.literal import create_local_dataframe

MONTHLY_FACT = "gold/fact_transaction_by_month"

# Trimmed ids can collide, so the fact table also stores the original id, which is unique.
_SILVER_ID = "silver_id"
_SCHEMA = f"{TRANSACTION.schema}, {_SILVER_ID} string, month date"
_REPORT_SCHEMA = "month date, rows_before bigint, rows_after bigint, rows_added bigint, rows_withdrawn bigint, rewritten boolean"


def _monthly_facts(bronze: DataFrame) -> DataFrame:
    silver = select_silver_rows(cast_to_schema(bronze, TRANSACTION), TRANSACTION)
    keyed = silver.withColumns(
        {_SILVER_ID: col("transaction_id"), "month": month_of("transaction_date")}
    )
    return clean_rows(keyed, TRANSACTION)


def publish_by_month(lake: Lake, bronze: DataFrame) -> None:
    """Rebuild the monthly fact table from the given bronze rows."""
    lake.replace(
        MONTHLY_FACT,
        _monthly_facts(bronze).hint("rebalance", "month"),
        partition_by=["month"],
    )


def backfill(lake: Lake, bronze: DataFrame, landed_since: datetime) -> DataFrame:
    """Backfill the monthly fact table from ``bronze``, assuming rows before ``landed_since`` are already loaded.

    Only the keys of late-arriving rows are revalidated. Returns one row per month with its before, after, added and
    withdrawn row counts, and whether the partition was rewritten. Rerunning a backfill rewrites nothing.
    """
    existing = lake.read(MONTHLY_FACT, _SCHEMA)
    changes = materialize(
        _changes(existing, bronze, bronze.where(col("landed_at") >= landed_since))
    )
    # Safe to collect: there is only one row per calendar month.
    month_totals = _month_totals(existing, changes).collect()

    changed_months = [row for row in month_totals if row.rewritten]
    if changed_months:
        affected = existing.where(
            is_in_dates("month", (row.month for row in changed_months))
        )
        retained = affected.join(changes.where("NOT added"), _SILVER_ID, "left_anti")
        merged = union_by_name([retained, changes.where("added")]).select(
            existing.columns
        )
        lake.replace_months(
            MONTHLY_FACT,
            merged,
            emptied=[row.month for row in changed_months if not row.rows_after],
        )
    return create_local_dataframe(lake.spark, month_totals, _REPORT_SCHEMA)


def _changes(existing: DataFrame, bronze: DataFrame, late_rows: DataFrame) -> DataFrame:
    """Return the late-arriving facts to insert (``added``), and the id and month of each existing fact to delete.

    Earlier rows are only cast and counted if they share an id with a late row. The late ids are materialized so
    Spark can tell when they are small enough to broadcast and avoid a shuffle.
    """
    late_ids = materialize(
        late_rows.select(col("transaction_id").alias(_SILVER_ID)).distinct()
    )
    matching_rows = lookup_join(
        bronze, late_ids.toDF("transaction_id"), TRANSACTION.key, "left_semi"
    )
    duplicate_ids = (
        find_duplicate_keys(cast_to_schema(matching_rows, TRANSACTION), TRANSACTION)
        .select("transaction_id")
        .toDF(_SILVER_ID)
    )
    loaded_ids = existing.select(_SILVER_ID, "month").join(
        late_ids, _SILVER_ID, "left_semi"
    )
    inserts = (
        _monthly_facts(late_rows)
        .join(duplicate_ids, _SILVER_ID, "left_anti")
        .join(loaded_ids, _SILVER_ID, "left_anti")
    )
    deletes = loaded_ids.join(duplicate_ids, _SILVER_ID, "left_semi")
    return union_by_name(
        [
            inserts.withColumn("added", lit(True)),
            deletes.withColumn("added", lit(False)),
        ]
    )


def _month_totals(existing: DataFrame, changes: DataFrame) -> DataFrame:
    num_before, num_inserts, num_deletes = (
        count_if(col("added").eqNullSafe(flag)) for flag in (None, True, False)
    )
    return (
        union_by_name([existing.select("month"), changes.select("month", "added")])
        .groupBy("month")
        .agg(
            num_before.alias("rows_before"),
            (num_before + num_inserts - num_deletes).alias("rows_after"),
            num_inserts.alias("rows_added"),
            num_deletes.alias("rows_withdrawn"),
            (num_inserts + num_deletes > 0).alias("rewritten"),
        )
    )
