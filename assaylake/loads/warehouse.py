"""Star schema with stable integer surrogate keys and placeholders for late-arriving dimension members."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    grouping,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)

from assaylake.entities import ACCOUNT, CUSTOMER, PRODUCT, TRANSACTION, Entity
from assaylake.operators.joins import lookup_join, union_by_name
from assaylake.operators.ordered import OrderedGroups, row_number
from assaylake.session import run_in_parallel, materialize
from assaylake.sources.batches import BatchLog
from assaylake.sources.lake import Lake

DIMENSIONS = (CUSTOMER, ACCOUNT, PRODUCT)
KEYED_FACT = "warehouse/transaction"


class KeyedDimension:
    """The ``warehouse/<entity>`` table, with a stable surrogate key for every id ever seen in its source or in a fact.

    A member missing from the latest run's dimension source is a ``placeholder`` with null attributes.
    """

    def __init__(self, lake: Lake, entity: Entity) -> None:
        self.entity = entity
        (self.id,), self.key = entity.key, f"{entity.name}_key"
        schema = f"{self.key} bigint, {entity.schema}, first_run int, described_run int, placeholder boolean"
        self.runs = BatchLog(lake, f"warehouse/{entity.name}", schema)

    def load(
        self, run_number: int, source_df: DataFrame, facts_df: DataFrame
    ) -> DataFrame:
        """Publish this run's dimension snapshot, unless it is already committed, and return it."""
        if self.runs.has(run_number):
            return self.runs.read(before=run_number + 1)
        existing_df = self.runs.read(before=run_number).select(
            self.id, self.key, "first_run", "described_run"
        )
        known_ids_df = existing_df.join(
            facts_df.select(self.id).distinct(), self.id, "full"
        )
        members_df = materialize(
            known_ids_df.join(
                source_df.withColumn("placeholder", lit(False)), self.id, "full"
            )
        )

        max_key = existing_df.agg(F.max(self.key)).first()[0] or 0
        new_df = (
            OrderedGroups.of(members_df.where(isnull(self.key)), [], [self.id])
            .with_columns(number=row_number())
            .rows
        )
        keyed_df = new_df.withColumns(
            {self.key: col("number") + max_key, "first_run": lit(run_number)}
        )
        snapshot_df = union_by_name(
            [members_df.where(isnotnull(self.key)), keyed_df]
        ).fillna({"placeholder": True})
        described_run = coalesce("described_run", when(~col("placeholder"), run_number))
        return self.runs.commit(
            run_number,
            snapshot_df.withColumn("described_run", described_run),
            snapshot=True,
        )


class Warehouse:
    """The dimension tables and the fact table that references each of them by surrogate key."""

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.dimensions = [KeyedDimension(lake, entity) for entity in DIMENSIONS]

    def load(
        self, run_number: int, get_gold_table: Callable[[Entity], DataFrame]
    ) -> None:
        """Load the gold tables as a numbered run. A retry completes an interrupted run and never changes a key.

        The facts are read twice rather than materialized, and a single shuffle adds both the customer and account keys.
        """
        last_run = max(
            max(dimension.runs.batches(), default=run_number)
            for dimension in self.dimensions
        )
        if run_number < last_run:
            if any(dimension.runs.has(run_number) for dimension in self.dimensions):
                return
            raise ValueError(
                f"The warehouse has run {last_run}, so a new run needs a number above that."
            )
        if self.lake.exists(f"{KEYED_FACT}/_LOADED_{run_number}"):
            return
        facts_df, (customer_dim, account_dim, product_dim) = (
            get_gold_table(TRANSACTION),
            self.dimensions,
        )
        pair_columns = [customer_dim.id, account_dim.id]
        grouped_facts = facts_df.groupingSets(
            [pair_columns, [product_dim.id]], *pair_columns, product_dim.id
        )
        referenced_ids_df = materialize(
            grouped_facts.agg((grouping(product_dim.id) == 1).alias("is_pair"))
        )
        pairs_df = referenced_ids_df.where("is_pair").select(pair_columns)

        def load_dimension_keys(dimension: KeyedDimension) -> DataFrame:
            ids_df = (
                referenced_ids_df.where("NOT is_pair")
                if dimension is product_dim
                else pairs_df
            )
            return dimension.load(
                run_number, get_gold_table(dimension.entity), ids_df
            ).select(dimension.id, dimension.key)

        customers_df, accounts_df, products_df = run_in_parallel(
            self.lake.spark,
            (partial(load_dimension_keys, dim) for dim in self.dimensions),
        )
        keyed_pairs_df = lookup_join(
            lookup_join(pairs_df, customers_df, [customer_dim.id]),
            accounts_df,
            [account_dim.id],
        )
        # Use a shuffle hash join to avoid sorting and spilling the facts.
        keyed_facts_df = lookup_join(
            lookup_join(facts_df, keyed_pairs_df.hint("shuffle_hash"), pair_columns),
            products_df,
            [product_dim.id],
        )
        missing_key_error = raise_error(
            f"Run {run_number} was begun with other facts; load these under a new number."
        )
        checked_keys = {
            dimension.key: coalesce(dimension.key, missing_key_error)
            for dimension in self.dimensions
        }
        self.lake.replace(KEYED_FACT, keyed_facts_df.withColumns(checked_keys))
        self.lake.mark(f"{KEYED_FACT}/_LOADED_{run_number}")

    def members(self) -> DataFrame:
        """Return the members of all dimensions, each with the number of stored ``facts`` that reference its key."""
        facts_df = self.lake.read(KEYED_FACT)

        def summarize_members(dimension: KeyedDimension) -> DataFrame:
            member_counts_df = dimension.runs.read().join(
                facts_df.groupBy(dimension.key).count(), dimension.key, "left"
            )
            return member_counts_df.select(
                lit(dimension.entity.name).alias("dimension"),
                col(dimension.id).alias("natural_id"),
                col(dimension.key).alias("surrogate_key"),
                *("first_run", "described_run", "placeholder"),
                coalesce("count", lit(0)).alias("facts"),
            )

        return union_by_name(map(summarize_members, self.dimensions))
