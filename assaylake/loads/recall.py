"""Rollback of bad deliveries from a published lake. A delivery is all rows landed for one entity on one day."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    struct,
    to_date,
    when,
)

from assaylake.entities import ENTITIES, Entity
from assaylake.functions.dates import is_in_dates
from assaylake.operators.joins import sparse_lookup_join, union_by_name
from assaylake.operators.validation import (
    LINEAGE_COLUMNS,
    breaks_any_rule,
    filter_complete_rows,
    cast_to_schema,
)
from assaylake.plans.bronze import RECALL_LOG
from assaylake.plans.gold import silver_to_gold
from assaylake.plans.silver import bronze_to_silver
from assaylake.session import run_in_parallel, materialize
from assaylake.sources.lake import Lake, Run
from assaylake.sources.literal import create_local_dataframe
from assaylake.sources.rewrites import finish_rewrites, rewrite
from assaylake.sources.tables import InputTables, bronze_table

_CHANGE_SCHEMA = "entity string, record_key string, action string, source_file string, landing_date date"


def archive_dataset(entity: Entity) -> str:
    return f"archive/{entity.name}"


def recall_deliveries(
    lake: Lake, run: Run, deliveries: Iterable[tuple[str, date | str]]
) -> DataFrame:
    """Move the rows for the given (entity, landing date) pairs from bronze to ``archive``, and republish.

    Returns each key dropped from silver as ``removed``, and each key added because its only duplicates were recalled
    as ``restored``. The deliveries are logged in ``audit/recalls``, and later runs skip their bronze files. A recall
    is idempotent: rerunning a completed or interrupted one neither loses nor duplicates rows.
    """
    entities_by_name = {entity.name: entity for entity in ENTITIES}
    days_by_entity = {}
    for name, day in deliveries:
        days_by_entity.setdefault(entities_by_name[name], []).append(day)
    finish_rewrites(lake)
    if not days_by_entity:
        return create_local_dataframe(lake.spark, [], _CHANGE_SCHEMA)

    recalled_dfs = run_in_parallel(
        lake.spark,
        (
            partial(_move_to_archive, lake, *entity_days)
            for entity_days in days_by_entity.items()
        ),
    )
    counts_df = union_by_name(
        df.groupBy(
            lit(entity.name).alias("entity"), to_date("landed_at").alias("landing_date")
        ).count()
        for entity, df in zip(days_by_entity, recalled_dfs)
    )
    lake.append_new(
        RECALL_LOG,
        counts_df.withColumnRenamed("count", "row_count"),
        key=["entity", "landing_date"],
    )

    tables = InputTables(lake.spark, lake.root)
    bronze_to_silver(
        lake,
        run,
        tables.bronze,
        [entity for entity in ENTITIES if entity in days_by_entity],
    )
    silver_to_gold(lake, run)
    diff_tasks = (
        partial(_changed_keys, entity, df, tables.bronze(entity))
        for entity, df in zip(days_by_entity, recalled_dfs)
    )
    return union_by_name(run_in_parallel(lake.spark, diff_tasks))


def _move_to_archive(lake: Lake, entity: Entity, days: list[date | str]) -> DataFrame:
    """Archive the rows landed on ``days`` before deleting them from bronze. Return all archived rows for those days."""

    def filter_by_landing_date(df: DataFrame, include: bool = True) -> DataFrame:
        dated_df = df.withColumn("landing_date", to_date("landed_at"))
        return dated_df.where(is_in_dates("landing_date", days) == include).drop(
            "landing_date"
        )

    bronze_path = f"{bronze_table(entity)}.parquet"
    bronze_df = lake.read(bronze_path)
    lake.append_new(
        archive_dataset(entity), filter_by_landing_date(bronze_df), key=LINEAGE_COLUMNS
    )
    rewrite(lake, bronze_path, filter_by_landing_date(bronze_df, include=False))
    return filter_by_landing_date(lake.read(archive_dataset(entity), bronze_df.schema))


def _changed_keys(
    entity: Entity, recalled: DataFrame, remaining: DataFrame
) -> DataFrame:
    """Return the keys that the recall removes from or restores to silver.

    Only keys of recalled rows can change. A key is in silver if it has exactly one complete row and that row is valid.
    """
    recalled_complete_df = filter_complete_rows(
        cast_to_schema(recalled, entity), entity
    )
    matching_df = sparse_lookup_join(
        remaining,
        materialize(recalled_complete_df.select(*entity.key).distinct()),
        entity.key,
        "left_semi",
    )
    retained_df = filter_complete_rows(cast_to_schema(matching_df, entity), entity)
    combined_df = union_by_name(
        [
            recalled_complete_df.withColumn("stays", lit(False)),
            retained_df.withColumn("stays", lit(True)),
        ]
    )
    # "stays" is the first field, so max() prefers a retained row over recalled ones.
    row_struct = struct(
        "stays", breaks_any_rule(entity).alias("broken"), *LINEAGE_COLUMNS
    )
    key_stats_df = combined_df.groupBy(concat(*entity.key).alias("record_key")).agg(
        count("*").alias("before"),
        count_if("stays").alias("after"),
        F.max(row_struct).alias("row"),
    )
    return key_stats_df.where("(before = 1 OR after = 1) AND NOT row.broken").select(
        lit(entity.name).alias("entity"),
        "record_key",
        when(col("row.stays"), "restored").otherwise("removed").alias("action"),
        "row.source_file",
        to_date("row.landed_at").alias("landing_date"),
    )
