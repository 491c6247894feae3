"""Erase customer PII (names and contact details) from a lake, preserving rows and all counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    every,
    greatest,
    lit,
    trim,
    when,
)

from assaylake.entities import CUSTOMER
from assaylake.functions.text import is_blank
from assaylake.loads.history import HISTORY_DATASET
from assaylake.loads.recall import archive_dataset
from assaylake.operators.joins import lookup_join, union_by_name
from assaylake.operators.validation import REASONS
from assaylake.plans.gold import gold_dataset
from assaylake.plans.silver import silver_dataset
from assaylake.session import run_in_parallel, materialize
from assaylake.sources.lake import Lake
from assaylake.sources.rewrites import finish_rewrites, rewrite
from assaylake.sources.tables import bronze_table

ERASURE_LOG = "audit/erasures"
PII_COLUMNS = ("customer_name", "email", "phone")
ERASED = "erased"

# Hadoop glob patterns for the customer datasets in each layer.
_LAYERS = {
    "bronze": f"{bronze_table(CUSTOMER)}.parquet",
    "archive": archive_dataset(CUSTOMER),
    "quarantine": f"quarantine/{{{','.join(REASONS)},datatype}}/customer/run_id=*",
    "silver": silver_dataset(CUSTOMER),
    "gold": gold_dataset(CUSTOMER),
}
# Source files and committed batches are immutable, so erasure would be incomplete if any of these paths exist.
_NON_ERASABLE_GLOBS = (
    "{landing,bronze,rejected,current,loads,warehouse}/customer",
    "{compacted/*,quarantine/schema,quarantine/schema/files}/customer",
    HISTORY_DATASET,
)


def find_churned_customers(accounts: DataFrame) -> DataFrame:
    """Return the ``customer_id`` of each customer whose current accounts are all closed."""
    all_closed = every(col("account_status").eqNullSafe("CLOSED")).alias("departed")
    return (
        accounts.groupBy("customer_id")
        .agg(all_closed)
        .where("departed")
        .select("customer_id")
    )


def read_stored_pii(lake: Lake) -> DataFrame:
    """Read the id and PII columns of every stored customer row, with its ``layer`` and ``dataset``."""
    schema = ", ".join(f"{name} string" for name in ("customer_id", *PII_COLUMNS))
    dfs = [
        lake.read(dataset, schema).select(
            lit(layer).alias("layer"), lit(dataset).alias("dataset"), "*"
        )
        for layer, pattern in _LAYERS.items()
        for dataset in lake.glob(pattern)
    ]
    if not dfs:
        raise FileNotFoundError(f"{lake.root} holds no customer rows.")
    return union_by_name(dfs)


def erase_customers(lake: Lake, customers: DataFrame) -> DataFrame:
    """Erase non-blank PII values in every stored row whose trimmed id matches a ``customer_id`` in ``customers``.

    Returns changed row counts per customer and dataset, and appends them to ``audit/erasures``. Only affected
    datasets are rewritten. An interrupted erasure is completed by the next one. To avoid a partial erasure, raises
    ``ValueError`` if the lake also contains customer source files or loaded batches.
    """
    if non_erasable := [
        folder for pattern in _NON_ERASABLE_GLOBS for folder in lake.glob(pattern)
    ]:
        raise ValueError(
            f"Nothing was erased, because these folders would keep the details: {', '.join(non_erasable)}"
        )
    finish_rewrites(lake)
    ids = materialize(
        customers.select("customer_id", lit(True))
        .dropna()
        .distinct()
        .toDF("_id", "_erase")
    )

    def flag_for_erasure(df: DataFrame) -> DataFrame:
        return lookup_join(df.withColumn("_id", trim("customer_id")), ids, ["_id"])

    def needs_erasure(name: str) -> Column:
        return col("_erase") & ~is_blank(name) & (col(name) != ERASED)

    def erase_pii(dataset: str) -> None:
        redacted = {
            name: when(needs_erasure(name), ERASED).otherwise(col(name))
            for name in PII_COLUMNS
        }
        rewrite(
            lake,
            dataset,
            flag_for_erasure(lake.read(dataset))
            .withColumns(redacted)
            .drop("_id", "_erase"),
        )

    affected = flag_for_erasure(read_stored_pii(lake)).where(
        greatest(*map(needs_erasure, PII_COLUMNS))
    )
    per_customer = affected.groupBy(col("_id").alias("customer_id"), "layer", "dataset")
    counts = materialize(per_customer.agg(count("*").alias("changed_rows")))
    lake.append_new(ERASURE_LOG, counts, key=counts.columns)
    run_in_parallel(
        lake.spark,
        (
            partial(erase_pii, dataset)
            for dataset in counts.agg(collect_set("dataset")).first()[0]
        ),
    )
    return counts
