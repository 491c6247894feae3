"""Register the gold datasets as views so they can be queried by name in Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from assaylake.operators.joins import union_by_name
from assaylake.plans.gold import GOLD
from assaylake.sources.lake import Lake

# Use left joins because entities are validated independently: a fact may reference a quarantined customer or account.
# Facts are pre-aggregated before joining the two large dimensions, so high-volume accounts do not skew those joins.
STAR_QUERY = """
WITH totals AS (
    SELECT d.year, f.customer_id, f.account_id, p.product_type, f.currency,
           count(*) AS transactions,
           sum(CAST(try_cast(f.amount AS DECIMAL(18, 2)) AS DECIMAL(38, 2))) AS amount
    FROM fact_transaction f
    LEFT JOIN dim_date d ON d.calendar_date = f.transaction_date
    LEFT JOIN dim_product p ON p.product_id = f.product_id
    GROUP BY ALL
)
SELECT t.year, c.state, a.account_type, t.product_type, t.currency,
       sum(t.transactions) AS transactions, sum(t.amount) AS amount
FROM totals t
LEFT JOIN dim_account a ON a.account_id = t.account_id
LEFT JOIN dim_customer c ON c.customer_id = t.customer_id
GROUP BY ALL
"""


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))


def register_gold(lake: Lake, database: str | None = None) -> list[str]:
    """Register each dataset under ``gold`` as a view named after its folder, and return the names.

    Views are temporary by default, or persisted in the session's catalog if ``database`` is given. Each view
    reads its folder directly, so it reflects every refresh. Register again to pick up new datasets and columns.
    """
    view_type, prefix = (
        ("VIEW", f"{_quote_identifier(database)}.")
        if database
        else ("TEMPORARY VIEW", "")
    )
    if database:
        lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    names = [name for name in lake.folders(GOLD) if lake.is_written(f"{GOLD}/{name}")]
    for name in names:
        quoted_path = _quote_identifier(lake.path(f"{GOLD}/{name}"))
        lake.spark.sql(
            f"CREATE OR REPLACE {view_type} {prefix}{_quote_identifier(name)} AS SELECT * FROM parquet.{quoted_path}"
        )
    return names


def describe_tables(spark: SparkSession, table_names: Sequence[str]) -> DataFrame:
    """Return one row per column of the given tables, with its ordinal position, data type, row count and null count."""
    return union_by_name(
        _describe_table(spark.table(_quote_identifier(name)), name)
        for name in table_names
    )


def _describe_table(df: DataFrame, table_name: str) -> DataFrame:
    column_stats = [
        struct(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(isnull(_quote_identifier(column))).alias("null_count"),
        )
        for ordinal, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def query_star_totals(spark: SparkSession) -> DataFrame:
    """Query the gold views for transaction count and amount by year, state, account type, product type and currency."""
    return spark.sql(STAR_QUERY)
