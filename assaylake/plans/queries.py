"""The lake's main jobs as queries over a folder of input tables.

Queries that write use a new scratch lake and return the data read back from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, sort_array

from assaylake.entities import (
    ACCOUNT,
    CUSTOMER,
    ENTITIES,
    PORTFOLIO,
    PRODUCT,
    TRANSACTION,
    Entity,
)
from assaylake.operators import notifications
from assaylake.operators.admission import (
    bronze_files,
    get_admitted_files,
    check_headers,
    validate_uploads,
)
from assaylake.operators.bronze_csv import parse_csv_rows
from assaylake.operators.joins import union_by_name
from assaylake.operators.validation import REASON_COLUMN
from assaylake.plans import admission, catalog, gold, refresh, silver
from assaylake.plans.layers import Layers
from assaylake.plans.quarantine import read_quarantine
from assaylake.plans.trade_feeds import TRADE_FEEDS
from assaylake.sources.lake import Lake, Run
from assaylake.sources.tables import InputTables


def landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run admission and return one row per upload with its destination and whether it is the retained copy."""
    uploads = InputTables(spark, data_dir).uploads()
    results = admission.landing_to_bronze(
        Lake.scratch(spark), Run.start("landing_to_bronze"), uploads
    )
    return results.select(
        "upload_id", "object_key", "entity", "valid", "destination", "kept"
    )


def file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's validation errors, size, record count and column names, for its sender."""
    results = validate_uploads(InputTables(spark, data_dir).uploads())
    columns = sort_array(array_distinct("header")).alias("columns")
    return results.select(
        "upload_id", "entity", "valid", "errors", "file_size", "record_count", columns
    )


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log of daily admission runs: status, files accepted and rejected, bytes and records."""
    return admission.record_daily_runs(
        Lake.scratch(spark), validate_uploads(InputTables(spark, data_dir).uploads())
    )


def schema_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each bronze file's header would fail the silver job and whether its column order has drifted."""
    checked = check_headers(get_admitted_files(InputTables(spark, data_dir).uploads()))
    return checked.select(
        "entity", "file_name", "unexpected_columns", "passes", "reordered"
    )


def bronze_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows, with file names, of all bronze transaction files that pass the schema check."""
    files = check_headers(
        bronze_files(InputTables(spark, data_dir).uploads(), [TRANSACTION])
    )
    return parse_csv_rows(
        files.where("passes"), TRANSACTION.columns, keep=["file_name"]
    )


def arrival_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket and decoded object key of every file referenced by a storage notification."""
    return notifications.extract_run_requests(InputTables(spark, data_dir).messages())


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all five entities in one run and return one row of audit counts per entity."""
    tables = InputTables(spark, data_dir)
    return silver.bronze_to_silver(
        Lake.scratch(spark), Run.start("bronze_to_silver"), tables.bronze
    )


def _validate(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    lake = Lake.scratch(spark)
    silver.bronze_to_silver(
        lake,
        Run.start(f"validate_{entity.name}"),
        InputTables(spark, data_dir).bronze,
        [entity],
    )
    return union_by_name(
        [silver.read_silver(lake, entity), read_quarantine(lake, entity)]
    ).select(*entity.columns, REASON_COLUMN)


def validate_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate customers and return the silver and quarantined rows, with any rejection reason."""
    return _validate(spark, data_dir, CUSTOMER)


def validate_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate accounts and return the silver and quarantined rows, with any rejection reason."""
    return _validate(spark, data_dir, ACCOUNT)


def validate_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate products and return the silver and quarantined rows, with any rejection reason."""
    return _validate(spark, data_dir, PRODUCT)


def validate_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate transactions and return the silver and quarantined rows, with any rejection reason."""
    return _validate(spark, data_dir, TRANSACTION)


def validate_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate portfolio valuations and return the silver and quarantined rows, with any rejection reason."""
    return _validate(spark, data_dir, PORTFOLIO)


def validate_declared_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job on two extra feeds, defined only by their declarations, and return the audit counts."""
    tables = InputTables(spark, data_dir)
    run = Run.start("validate_declared_entity")
    audit = silver.bronze_to_silver(
        Lake.scratch(spark), run, lambda feed: tables.read(feed.name), TRADE_FEEDS
    )
    return audit.drop("audit_timestamp")


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension and the transaction fact table, and return one summary row for each."""
    lake = Layers(spark, data_dir).lake_with_silver(gold.CORE_ENTITIES)
    return gold.silver_to_gold(lake, Run.start("silver_to_gold"))


def _publish(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return gold.publish_table(
        Layers(spark, data_dir).lake_with_silver([entity]), entity
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension, with trimmed names and lower-case emails."""
    return _publish(spark, data_dir, CUSTOMER)


def dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the account dimension, with trimmed ids and upper-case codes."""
    return _publish(spark, data_dir, ACCOUNT)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product dimension, with trimmed ids and names and upper-case codes."""
    return _publish(spark, data_dir, PRODUCT)


def dim_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the portfolio dimension, with trimmed ids and names and upper-case codes."""
    return _publish(spark, data_dir, PORTFOLIO)


def fact_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the transaction fact table, with trimmed ids and upper-case codes."""
    return _publish(spark, data_dir, TRANSACTION)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the date dimension, which covers every transaction date."""
    return gold.publish_calendar(Lake.scratch(spark), Layers(spark, data_dir).facts())


def daily_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the count and value of portfolios per valuation date and currency."""
    return gold.publish_portfolio_summary(
        Lake.scratch(spark), Layers(spark, data_dir).gold(PORTFOLIO)
    )


def _register_star_schema(
    spark: SparkSession, data_dir: str, entities: Sequence[Entity]
) -> list[str]:
    lake = Lake.scratch(spark)
    gold.publish_star_schema(lake, Layers(spark, data_dir).silver, entities)
    return catalog.register_gold(lake)


def gold_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and register all gold tables, and return one row per column as listed in the SQL catalog."""
    return catalog.describe_tables(
        spark, _register_star_schema(spark, data_dir, ENTITIES)
    )


def star_schema_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query gold in SQL for transaction count and amount by year, state, account type, product type and currency."""
    _register_star_schema(spark, data_dir, [CUSTOMER, ACCOUNT, PRODUCT, TRANSACTION])
    return catalog.query_star_totals(spark)


def landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline once on the landed files and return the published transaction fact table."""
    lake = Lake.scratch(spark)
    refresh.landing_to_gold(
        lake, Run.start("landing_to_gold"), InputTables(spark, data_dir).uploads()
    )
    return gold.read_gold(lake, TRANSACTION)


def refresh_stop_and_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage results of a strict refresh and its rerun after quarantining files with unexpected columns."""
    lake = Lake.scratch(spark)
    admission.landing_to_bronze(
        lake,
        Run.start("refresh_stop_and_rerun"),
        InputTables(spark, data_dir).uploads(),
    )
    return refresh.refresh_with_quarantine_retry(lake, "refresh_stop_and_rerun")
