"""Silver to gold: publish the star schema from the silver tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, count_distinct, lit, when

from assaylake.entities import CUSTOMER, ENTITIES, PORTFOLIO, TRANSACTION, Entity
from assaylake.operators import gold
from assaylake.operators.joins import union_by_name
from assaylake.plans.silver import read_silver
from assaylake.session import run_in_parallel
from assaylake.sources.lake import Lake, Run

GOLD = "gold"
DATE_DIMENSION = f"{GOLD}/dim_date"
PORTFOLIO_SUMMARY = f"{GOLD}/daily_portfolio_summary"

# The tables that every refresh publishes, in order.
CORE_ENTITIES = (CUSTOMER, TRANSACTION)

log = logging.getLogger(__name__)


def table_name(entity: Entity) -> str:
    return f"{'fact' if entity == TRANSACTION else 'dim'}_{entity.name}"


def gold_dataset(entity: Entity) -> str:
    return f"{GOLD}/{table_name(entity)}"


def build_gold_table(silver: DataFrame, entity: Entity) -> DataFrame:
    """Build a gold table. The fact table keeps every silver row; dimensions are deduplicated by cleaned id."""
    return (
        gold.clean_rows(silver, entity)
        if entity == TRANSACTION
        else gold.build_dimension(silver, entity)
    )


def read_gold(lake: Lake, entity: Entity) -> DataFrame:
    return lake.read(gold_dataset(entity), entity.schema)


def publish_table(
    lake: Lake, entity: Entity, silver: DataFrame | None = None
) -> DataFrame:
    """Overwrite an entity's gold table from ``silver`` (by default, its silver table) and return the written table."""
    silver = read_silver(lake, entity) if silver is None else silver
    return lake.replace(gold_dataset(entity), build_gold_table(silver, entity))


def publish_calendar(lake: Lake, facts: DataFrame) -> DataFrame:
    return lake.replace(DATE_DIMENSION, gold.build_date_dimension(facts))


def publish_portfolio_summary(lake: Lake, portfolios: DataFrame) -> DataFrame:
    return lake.replace(PORTFOLIO_SUMMARY, gold.build_portfolio_summary(portfolios))


def silver_to_gold(lake: Lake, run: Run) -> DataFrame:
    """Publish the customer dimension, then the transaction fact table, and return summary statistics for both.

    ``distinct_keys`` is less than ``row_count`` when trimming produces duplicate ids. The other star schema tables
    are also refreshed if they already exist.
    """
    stats_dfs = []
    for entity in CORE_ENTITIES:
        cleaning_metrics = Observation()
        silver = read_silver(lake, entity).observe(
            cleaning_metrics, count(when(gold.needs_cleaning(entity), 1))
        )
        gold_df = publish_table(lake, entity, silver)
        (changed_rows,) = cleaning_metrics.get.values()
        log.info("%s %s: published %s", run.job_name, run.id, gold_dataset(entity))
        stats_dfs.append(
            gold_df.select(
                lit(table_name(entity)).alias("table_name"),
                count("*").alias("row_count"),
                count_distinct(*entity.key).alias("distinct_keys"),
                lit(changed_rows).cast("bigint").alias("changed_rows"),
            )
        )
    publish_non_core_tables(lake)
    return union_by_name(stats_dfs)


def publish_non_core_tables(lake: Lake, create: bool = False) -> None:
    """Refresh the existing non-core star schema tables. With ``create``, also create the missing ones."""

    def should_publish(dataset: str) -> bool:
        return create or lake.exists(dataset)

    non_core_entities = [
        entity
        for entity in ENTITIES
        if entity not in CORE_ENTITIES and should_publish(gold_dataset(entity))
    ]
    actions = [partial(publish_table, lake, entity) for entity in non_core_entities]
    if should_publish(DATE_DIMENSION):
        actions.append(lambda: publish_calendar(lake, read_gold(lake, TRANSACTION)))
    if should_publish(PORTFOLIO_SUMMARY):
        actions.append(
            lambda: publish_portfolio_summary(
                lake, build_gold_table(read_silver(lake, PORTFOLIO), PORTFOLIO)
            )
        )
    run_in_parallel(lake.spark, actions)


def publish_star_schema(
    lake: Lake,
    silver: Callable[[Entity], DataFrame] | None = None,
    entities: Sequence[Entity] = ENTITIES,
) -> None:
    """Publish each entity's gold table and any derived tables from ``silver`` (by default, the silver tables)."""
    silver = silver or partial(read_silver, lake)
    derived_publishers = {
        TRANSACTION: publish_calendar,
        PORTFOLIO: publish_portfolio_summary,
    }

    def publish_entity(entity: Entity) -> None:
        gold_df = publish_table(lake, entity, silver(entity))
        if entity in derived_publishers:
            derived_publishers[entity](lake, gold_df)

    run_in_parallel(
        lake.spark, (partial(publish_entity, entity) for entity in entities)
    )
