"""Queries that run the incremental loads on a directory of input tables, each in a new scratch lake.

Multi-batch loads replay the bronze table's history in landing order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim

from assaylake.entities import ACCOUNT, CUSTOMER, ENTITIES, TRANSACTION, Entity
from assaylake.loads import backfill, erasure, history
from assaylake.loads.change_feed import publish_account_changes
from assaylake.loads.compaction import compact
from assaylake.loads.delivery import merge_delivery
from assaylake.loads.evolution import load_with_extra_columns, read_extra_columns
from assaylake.loads.incremental import IncrementalSilver
from assaylake.loads.recall import recall_deliveries
from assaylake.loads.replay import replay_quarantine
from assaylake.loads.upsert import CurrentTable
from assaylake.loads.warehouse import Warehouse
from assaylake.loads.watermark import load_by_watermark
from assaylake.operators.admission import bronze_files, check_headers, expected_columns
from assaylake.operators.bronze_csv import explode_lines, header_positions
from assaylake.operators.gold import clean_rows
from assaylake.operators.validation import select_silver_rows_with_prescan
from assaylake.operators.versions import get_latest_versions
from assaylake.plans.gold import build_gold_table, publish_table, silver_to_gold
from assaylake.plans.layers import Layers
from assaylake.plans.silver import bronze_to_silver
from assaylake.quality.deliveries import compute_daily_error_rates
from assaylake.session import run_in_parallel
from assaylake.sources.lake import Lake, Run
from assaylake.sources.tables import InputTables, bronze_table

NEW_YEAR = datetime(2025, 1, 1, tzinfo=timezone.utc)
MID_YEAR = datetime(2025, 7, 1, tzinfo=timezone.utc)
LAST_MONTH = datetime(2025, 12, 1, tzinfo=timezone.utc)


def _split_by_landing_time(rows: DataFrame, *cutoffs: datetime) -> Iterator[DataFrame]:
    """Yield consecutive batches by landing time: one ending just before each cutoff, then the remainder."""
    for cutoff in cutoffs:
        yield rows.where(col("landed_at") < cutoff)
        rows = rows.where(col("landed_at") >= cutoff)
    yield rows


def incremental_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transactions in three bookmarked runs and return one row per key that a run added or retracted."""
    bronze_df = InputTables(spark, data_dir).bronze(TRANSACTION)
    silver_table = IncrementalSilver(Lake.scratch(spark))
    for cutoff in (NEW_YEAR, MID_YEAR, None):
        silver_table.load(bronze_df, cutoff)
    return silver_table.changes().select(
        "run", "transaction_id", "action", "transaction_date", "amount"
    )


def watermark_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark and the loaded, late and unstamped row counts of each daily transaction load."""
    return load_by_watermark(
        Lake.scratch(spark),
        TRANSACTION,
        InputTables(spark, data_dir).bronze(TRANSACTION),
    )


def transaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert transactions in three batches and return the latest version and version count of each id."""
    current_table = CurrentTable(Lake.scratch(spark), TRANSACTION)
    bronze_df = InputTables(spark, data_dir).bronze(TRANSACTION)
    for batch_id, batch_df in enumerate(
        _split_by_landing_time(bronze_df, NEW_YEAR, MID_YEAR), start=1
    ):
        current_table.merge(batch_id, batch_df)
    return current_table.read()


def account_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed account files into silver and return each account with the action taken."""
    lake = Layers(spark, data_dir).lake_with_silver([ACCOUNT])
    return merge_delivery(
        lake,
        Run.start("account_delivery_merge"),
        ACCOUNT,
        InputTables(spark, data_dir).uploads(),
    )


def account_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account insert, update and closure, with the columns that changed."""
    return publish_account_changes(
        Lake.scratch(spark), Layers(spark, data_dir).sound(ACCOUNT)
    )


def customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer history after two deliveries, with one validity period per attribute change."""
    lake = Lake.scratch(spark)
    first_batch_df, second_batch_df = _split_by_landing_time(
        Layers(spark, data_dir).sound(CUSTOMER), MID_YEAR
    )
    history.merge_into_history(lake, 1, first_batch_df)
    return history.merge_into_history(lake, 2, second_batch_df)


def point_in_time_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to the customer attributes that were valid on its date."""
    layers = Layers(spark, data_dir)
    return history.facts_with_customer(
        layers.facts(), history.validity_periods(layers.sound(CUSTOMER))
    )


def partitioned_fact_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table by month, backfill rows landed since December 2025 and return one row per month."""
    lake = Lake.scratch(spark)
    bronze_df = InputTables(spark, data_dir).bronze(TRANSACTION)
    backfill.publish_by_month(lake, bronze_df.where(col("landed_at") < LAST_MONTH))
    return backfill.backfill(lake, bronze_df, landed_since=LAST_MONTH)


def small_file_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the bronze files and report input files and bytes and output rows and files per entity and month."""
    files_df = check_headers(
        bronze_files(InputTables(spark, data_dir).uploads())
    ).where("passes")
    file_columns = [
        "entity",
        "file_name",
        "file_size",
        "landed_at",
        header_positions(expected_columns()),
    ]
    return compact(Lake.scratch(spark), explode_lines(files_df, file_columns))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate transactions, repair the quarantined rows and return those released to silver."""
    lake = Lake.scratch(spark)
    bronze_to_silver(
        lake,
        Run.start("quarantine_replay"),
        InputTables(spark, data_dir).bronze,
        [TRANSACTION],
    )
    return replay_quarantine(lake)


def schema_evolution_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all bronze files, including those with extra columns, and return each silver row with its extra values."""
    lake = Lake.scratch(spark)
    files_df = bronze_files(InputTables(spark, data_dir).uploads())
    load_with_extra_columns(
        lake,
        Run.start("schema_evolution_load"),
        explode_lines(files_df, ["entity", "file_name", "header"]),
    )
    return read_extra_columns(lake)


def _lake_with_bronze(
    tables: InputTables, run: Run, entities: Sequence[Entity]
) -> Lake:
    """Create a scratch lake with the given entities' bronze tables and validate them into silver."""
    lake = Lake.scratch(tables.spark)
    writes = (
        partial(lake.replace, f"{bronze_table(entity)}.parquet", tables.bronze(entity))
        for entity in entities
    )
    bronze_to_silver(
        lake,
        run,
        dict(zip(entities, run_in_parallel(lake.spark, writes))).get,
        entities,
    )
    return lake


def delivery_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lake, recall every delivery with a quality alert and return the silver keys removed or restored."""
    layers = Layers(spark, data_dir)
    run = Run.start("delivery_recall")
    lake = _lake_with_bronze(layers, run, ENTITIES)
    silver_to_gold(lake, run)
    # Safe to collect: at most one row per entity and calendar day.
    alerts = (
        compute_daily_error_rates(layers.all_bronze())
        .where("alert")
        .select("entity", "landing_date")
        .collect()
    )
    return recall_deliveries(lake, Run.start("delivery_recall"), alerts)


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customers, erase those whose accounts are all closed and return the customer rows of every layer."""
    layers = Layers(spark, data_dir)
    lake = _lake_with_bronze(layers, Run.start("customer_erasure"), [CUSTOMER])
    publish_table(lake, CUSTOMER)
    accounts_df = clean_rows(
        get_latest_versions(layers.sound(ACCOUNT), ACCOUNT, by=[trim("account_id")]),
        ACCOUNT,
    )
    erasure.erase_customers(lake, erasure.find_churned_customers(accounts_df))
    return erasure.read_stored_pii(lake).drop("dataset")


def surrogate_key_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema in three runs and return each dimension member with its surrogate key and fact count."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse(Lake.scratch(spark))

    def build_gold_before(cutoff: datetime | None, entity: Entity) -> DataFrame:
        landed_df = layers.typed(entity).where(
            col("landed_at") < cutoff if cutoff else lit(True)
        )
        return build_gold_table(
            select_silver_rows_with_prescan(landed_df, entity), entity
        )

    for run_number, cutoff in enumerate((NEW_YEAR, MID_YEAR, None), start=1):
        warehouse.load(run_number, partial(build_gold_before, cutoff))
    return warehouse.members()
