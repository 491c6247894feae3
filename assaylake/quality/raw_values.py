"""Profile and quarantine raw data before casting turns unparseable values into nulls."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    length,
    lit,
    struct,
    when,
)

from assaylake.entities import Entity
from assaylake.functions.casts import is_unreadable
from assaylake.functions.text import is_blank
from assaylake.operators.bronze_csv import find_ragged_lines
from assaylake.operators.frequent import estimate_frequent_values
from assaylake.operators.joins import union_by_name
from assaylake.quality.rejections import record_key
from assaylake.session import run_in_parallel, materialize
from assaylake.sources.lake import Lake, Run
from assaylake.sources.literal import create_local_dataframe


def find_unparseable_rows(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return raw rows with values that fail to cast, listing them in ``bad_columns`` and ``bad_values``."""
    cast_fields = [field for field in entity.fields if field.type != "string"]
    cast_failed = {
        field.name: is_unreadable(col(field.name), field.type) for field in cast_fields
    }
    values = {
        name: struct(lit(name).alias("name"), col(name).alias("text"))
        for name in cast_failed
    }
    cast_errors = array_compact(
        array(*(when(cast_failed[name], value) for name, value in values.items()))
    )
    invalid_df = raw_df.where(
        array_contains(array(*cast_failed.values()), True)
    ).withColumn("found", cast_errors)
    return invalid_df.select(
        *raw_df.columns,
        col("found.name").alias("bad_columns"),
        col("found.text").alias("bad_values"),
        arrays_overlap(
            "found.name", lit([field.name for field in entity.required])
        ).alias("hits_required"),
    )


def quarantine_unparseable_rows(
    lake: Lake, run: Run, bronze: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Append such rows, whole, to ``quarantine/datatype/<entity>``. Validation treats them as it otherwise would."""

    def quarantine_entity(entity: Entity) -> DataFrame:
        invalid_df = find_unparseable_rows(bronze[entity], entity)
        stored_df = lake.append_for_run(
            f"quarantine/datatype/{entity.name}", invalid_df, run
        )
        report_columns = ["source_file", "bad_columns", "bad_values", "hits_required"]
        return stored_df.select(
            lit(entity.name).alias("entity"), record_key(entity), *report_columns
        )

    return union_by_name(
        run_in_parallel(
            lake.spark, (partial(quarantine_entity, entity) for entity in bronze)
        )
    )


def quarantine_ragged_lines(lake: Lake, run: Run, files: DataFrame) -> DataFrame:
    """Append the lines with the wrong number of fields to ``quarantine/schema/<entity>``, and return them."""
    lines = materialize(find_ragged_lines(files))

    def quarantine_entity(entity: str) -> None:
        lake.append_for_run(
            f"quarantine/schema/{entity}", lines.where(col("entity") == entity), run
        )

    run_in_parallel(
        lake.spark,
        (
            partial(quarantine_entity, entity)
            for entity in lines.agg(collect_set("entity")).first()[0]
        ),
    )
    return lines


def profile_columns(bronze: Mapping[Entity, DataFrame]) -> DataFrame:
    """Compute blank, unparseable and distinct counts, max length and most frequent value per entity and column.

    All metrics are derived from a single count per distinct value, so each value is cast only once.
    """
    column_specs = [
        (entity.name, field.name, field.type)
        for entity in bronze
        for field in entity.fields
    ]
    column_ids = {
        (entity, name): index for index, (entity, name, _) in enumerate(column_specs)
    }
    # Unpivot with integer column ids to keep the grouping keys of the large aggregation small.
    unpivoted = union_by_name(
        raw_df.selectExpr(
            f"stack({len(entity.columns)}, "
            + ", ".join(
                f"{column_ids[entity.name, name]}, `{name}`" for name in entity.columns
            )
            + ") AS (number, value)"
        )
        for entity, raw_df in bronze.items()
    )
    schema = "number int, entity string, column_name string, type string"
    columns_df = create_local_dataframe(
        unpivoted.sparkSession,
        [(index, *spec) for index, spec in enumerate(column_specs)],
        schema,
    )
    value_counts = (
        unpivoted.groupBy("number", "value")
        .count()
        .join(broadcast(columns_df), "number")
    )
    # Add a zero-count row per column so that empty tables still appear in the profile.
    padded_counts = union_by_name(
        [value_counts, columns_df.withColumn("count", lit(0))]
    )

    value = col("value")
    count = col("count")
    non_blank = ~is_blank("value")
    types = sorted({type_name for _, _, type_name in column_specs})
    cast_failed = coalesce(
        *(when(col("type") == name, is_unreadable(value, name)) for name in types)
    )
    return padded_counts.groupBy("entity", "column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(non_blank, 0).otherwise(count)).alias("blank_count"),
        F.sum(when(cast_failed, count).otherwise(0)).alias("unreadable_count"),
        count_if(non_blank).alias("distinct_count"),
        F.max(when(non_blank, length(value))).alias("max_length"),
        F.min(when(non_blank, struct(-count, value)))["value"].alias("top_value"),
        F.max(when(non_blank, count).otherwise(0)).alias("top_count"),
    )


def find_heavy_hitters(
    raw_df: DataFrame, columns: Sequence[str], support: float
) -> DataFrame:
    """Return every value with a relative frequency of at least ``support``, and none below ``0.75 * support``.

    Each estimate undercounts by at most ``support / 4`` of the total row count.
    """
    total_rows, epsilon = raw_df.count(), support / 4
    estimates = estimate_frequent_values(raw_df, columns, epsilon).withColumnRenamed(
        "value", "id_value"
    )
    heavy_hitters = estimates.where(
        col("estimated_rows") >= (support - epsilon) * total_rows
    )
    return heavy_hitters.withColumn("total_rows", lit(total_rows).cast("bigint"))
