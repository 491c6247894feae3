"""Jobs that run against a persistent data lake. Each public function is a ``python -m assaylake`` command.

Each command takes the lake and the run, followed by its own options, and returns a DataFrame to display, if any.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import DataStreamWriter

from assaylake.entities import ACCOUNT, CUSTOMER, ENTITIES, TRANSACTION, Entity
from assaylake.loads import backfill as monthly_fact
from assaylake.loads import compaction
from assaylake.loads.change_feed import publish_account_changes
from assaylake.loads.delivery import merge_delivery
from assaylake.loads.erasure import erase_customers
from assaylake.loads.evolution import load_with_extra_columns
from assaylake.loads.history import merge_into_history
from assaylake.loads.incremental import IncrementalSilver
from assaylake.loads.recall import recall_deliveries
from assaylake.loads.replay import replay_quarantine
from assaylake.loads.upsert import CurrentTable
from assaylake.loads.warehouse import Warehouse
from assaylake.loads.watermark import load_by_watermark
from assaylake.plans.admission import landing_to_bronze, list_new_files
from assaylake.plans.bronze import BronzeSnapshot, write_bronze_tables
from assaylake.plans.catalog import describe_tables, register_gold
from assaylake.plans.gold import build_gold_table, publish_star_schema, silver_to_gold
from assaylake.plans.layers import Layers
from assaylake.plans.refresh import get_lake_status, landing_to_gold, read_refreshes
from assaylake.plans.silver import bronze_to_silver, read_silver
from assaylake.quality.deliveries import (
    DAILY_FEEDS,
    publish_batch_manifest,
    raise_alerts,
)
from assaylake.quality.raw_values import quarantine_unparseable_rows
from assaylake.sources.lake import Lake, Run
from assaylake.sources.landing import list_landing_files, read_landing_stream
from assaylake.sources.literal import create_local_dataframe
from assaylake.sources.tables import InputStreams, InputTables
from assaylake.streaming.activity import AccountSessions, HourlyTotals, VelocityAlerts
from assaylake.streaming.arrivals import (
    ArrivalRefresh,
    NotifiedAdmission,
    NotifiedRefresh,
)
from assaylake.streaming.notification_match import NotificationMatch
from assaylake.streaming.runner import run_streams
from assaylake.streaming.validation import QualityMonitor, StreamingUpsert

# Streaming jobs by name. Each factory builds the job's writers from its input streams.
STREAMS: dict[str, Callable[[Lake, InputStreams], list[DataStreamWriter]]] = {
    "quality_monitor": lambda lake, inputs: QualityMonitor(lake).writers(
        inputs.bronze(TRANSACTION)
    ),
    "hourly_totals": lambda lake, inputs: HourlyTotals(lake).writers(
        inputs.bronze(TRANSACTION)
    ),
    "account_sessions": lambda lake, inputs: AccountSessions(lake).writers(
        inputs.bronze(TRANSACTION)
    ),
    "velocity_alerts": lambda lake, inputs: VelocityAlerts(lake).writers(
        inputs.bronze(TRANSACTION)
    ),
    "account_upsert": lambda lake, inputs: StreamingUpsert(lake, ACCOUNT).writers(
        inputs.bronze(ACCOUNT)
    ),
    "notification_match": lambda lake, inputs: NotificationMatch(lake).writers(
        inputs.uploads(), inputs.messages()
    ),
    "notified_admission": lambda lake, inputs: NotifiedAdmission(
        lake, InputTables(lake.spark, inputs.folder).uploads
    ).writers(inputs.messages()),
}


def admit(lake: Lake, run: Run, only_new: bool = False) -> DataFrame:
    """Validate the files in landing/ and copy each to bronze/ or rejected/; show the rejected files."""
    results_df = landing_to_bronze(
        lake, run, list_new_files(lake, run) if only_new else None
    )
    return results_df.where("NOT valid").select("run_id", "object_key", "errors")


def silver(
    lake: Lake,
    run: Run,
    entities: Sequence[Entity] = ENTITIES,
    tables: str | None = None,
) -> DataFrame:
    """Validate bronze files, or input tables if given, and write to silver/ and quarantine/; show the audit."""
    return bronze_to_silver(
        lake, run, InputTables(lake.spark, tables).bronze if tables else None, entities
    )


def gold(lake: Lake, run: Run, star_schema: bool = False) -> DataFrame:
    """Publish the customer dimension and transaction fact tables from silver/; show their row counts."""
    if not star_schema:
        return silver_to_gold(lake, run)
    publish_star_schema(lake)
    return (
        describe_tables(lake.spark, register_gold(lake))
        .select("table_name", "row_count")
        .distinct()
    )


def refresh(
    lake: Lake, run: Run, only_new: bool = False, strict: bool = False
) -> DataFrame:
    """Run admit, silver and gold in order; show the status of each stage."""
    landing_to_gold(lake, run, list_new_files(lake, run) if only_new else None, strict)
    return (
        read_refreshes(lake)
        .where(col("run_id") == run.id)
        .select("run_id", "stage", "status", "rows_written")
    )


def watch(lake: Lake, run: Run, every: str | None = None) -> None:
    """Refresh the lake whenever new files arrive in landing/, resuming from the last checkpoint."""
    run_streams(ArrivalRefresh(lake).writers(read_landing_stream(lake)), every)


def follow(
    lake: Lake,
    run: Run,
    tables: str,
    every: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Ingest the landing/ files referenced by storage notifications and keep silver and all gold tables up to date."""
    job = NotifiedRefresh(lake, database)
    run_streams(job.writers(InputStreams(lake.spark, tables).messages()), every)
    return job.status()


def status(lake: Lake, run: Run) -> DataFrame:
    """Show each entity's bronze files, latest audit counts and gold rows."""
    return get_lake_status(lake)


def catalog(lake: Lake, run: Run, database: str) -> DataFrame:
    """Register every dataset under gold/ as a persistent view in a Spark catalog database; show the views."""
    return create_local_dataframe(
        lake.spark,
        [(name,) for name in register_gold(lake, database)],
        "view_name string",
    )


def sql(lake: Lake, run: Run, statement: str) -> DataFrame:
    """Run a SQL statement with every dataset under gold/ available as a table."""
    register_gold(lake)
    return lake.spark.sql(statement)


def replay(lake: Lake, run: Run) -> DataFrame:
    """Repair quarantined transactions and move those that now pass validation to silver/; show the recovered rows."""
    return replay_quarantine(lake)


def evolve(lake: Lake, run: Run) -> DataFrame:
    """Validate and load bronze files into silver/ with schema evolution, keeping undeclared columns; show the audit."""
    with BronzeSnapshot.scan(lake) as snapshot:
        return load_with_extra_columns(lake, run, snapshot.lines(extra_columns=True))


def recall(
    lake: Lake, run: Run, days: Sequence[date], entity: Entity = TRANSACTION
) -> DataFrame:
    """Move rows with the given landing dates from the bronze table to archive/; show the keys changed in silver."""
    return recall_deliveries(lake, run, [(entity.name, day) for day in days])


def erase(lake: Lake, run: Run, customers: Sequence[str]) -> DataFrame:
    """Erase the given customers' names and contact details from every layer; show changed row counts by location."""
    return erase_customers(
        lake, create_local_dataframe(lake.spark, zip(customers), "customer_id string")
    )


def warehouse(lake: Lake, run: Run, batch: int) -> DataFrame:
    """Load silver/ into warehouse/ with stable surrogate keys; show member and placeholder counts per dimension."""
    loader = Warehouse(lake)
    loader.load(
        batch, lambda entity: build_gold_table(read_silver(lake, entity), entity)
    )
    return loader.members().groupBy("dimension", "placeholder").count()


def compact(lake: Lake, run: Run) -> DataFrame:
    """Compact the bronze files into a few large Parquet files under compacted/; show counts per month."""
    with BronzeSnapshot.scan(lake) as snapshot:
        return compaction.compact(lake, snapshot.lines())


def tabulate(lake: Lake, run: Run) -> None:
    """Write the rows of the bronze files as input tables so the lake root can be passed to --tables."""
    write_bronze_tables(lake)


def load(lake: Lake, run: Run, tables: str) -> DataFrame:
    """Incrementally load transactions that landed after the bookmark into silver/; show change counts per load."""
    loader = IncrementalSilver(lake)
    loader.load(InputTables(lake.spark, tables).bronze(TRANSACTION))
    return (
        loader.changes().groupBy("run", "action").count().orderBy(desc("run"), "action")
    )


def watermark(
    lake: Lake, run: Run, tables: str, entity: Entity = TRANSACTION
) -> DataFrame:
    """Load new rows using a high-water mark, holding back late-arriving rows; show the daily loads."""
    return load_by_watermark(
        lake, entity, InputTables(lake.spark, tables).bronze(entity)
    )


def merge(lake: Lake, run: Run, tables: str | None = None) -> DataFrame:
    """Merge account files from landing/, or from input tables if given, into silver/; show counts per action."""
    uploads_df = (
        InputTables(lake.spark, tables).uploads()
        if tables
        else list_landing_files(lake)
    )
    return merge_delivery(lake, run, ACCOUNT, uploads_df).groupBy("action").count()


def upsert(
    lake: Lake, run: Run, tables: str, batch: int, entity: Entity = TRANSACTION
) -> DataFrame:
    """Upsert a numbered batch into current/<entity>, keeping the latest version of each key; show the table."""
    current_table = CurrentTable(lake, entity)
    current_table.merge(batch, InputTables(lake.spark, tables).bronze(entity))
    return current_table.read()


def history(lake: Lake, run: Run, tables: str, batch: int) -> DataFrame:
    """Merge a numbered batch into the customer history table under gold/; show the table."""
    return merge_into_history(lake, batch, Layers(lake.spark, tables).sound(CUSTOMER))


def changes(lake: Lake, run: Run, tables: str) -> DataFrame:
    """Publish a change feed of account inserts, updates and closures to changes/account; show the changes."""
    return publish_account_changes(lake, Layers(lake.spark, tables).sound(ACCOUNT))


def backfill(
    lake: Lake, run: Run, tables: str, since: datetime | None = None
) -> DataFrame | None:
    """Publish the fact table by month, or rewrite only the months affected by rows landed since a given time."""
    bronze_df = InputTables(lake.spark, tables).bronze(TRANSACTION)
    return (
        monthly_fact.backfill(lake, bronze_df, since)
        if since
        else monthly_fact.publish_by_month(lake, bronze_df)
    )


def stream(
    lake: Lake,
    run: Run,
    tables: str,
    jobs: Sequence[str],
    every: str | None = None,
    batch_files: int | None = None,
) -> None:
    """Stream new files from the input tables into the live tables, resuming each job from its checkpoint."""
    inputs = InputStreams(lake.spark, tables, batch_files)
    run_streams(
        [writer for name in jobs for writer in STREAMS[name](lake, inputs)], every
    )


def monitor(lake: Lake, run: Run, tables: str) -> DataFrame:
    """Write the batch manifest, rows with unparseable values and any new data quality alerts; show the alerts."""
    layers = Layers(lake.spark, tables)
    publish_batch_manifest(lake, layers.all_bronze(DAILY_FEEDS))
    quarantine_unparseable_rows(lake, run, layers.all_bronze())
    return (
        raise_alerts(lake, layers.all_bronze())
        .where("alert")
        .orderBy(desc("landing_date"))
    )
