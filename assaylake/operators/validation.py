"""Cast rows to their entity's schema and validate them.

The checks run in a fixed order, each on the rows that passed the previous one, so a failed row has exactly one reason:

1. ``null``: a required value is null or blank after casting;
2. ``duplicate``: another remaining row has exactly the same key, in which case all of them fail;
3. ``business_rule``: a value violates its field's rule.

The remaining rows are *silver*. A row that passes the first and third checks is *valid*, even with a duplicate key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    when,
)

from assaylake.entities import Entity, Field
from assaylake.functions.casts import parse_as
from assaylake.functions.text import is_blank
from assaylake.operators.joins import lookup_join, sparse_lookup_join
from assaylake.session import materialize

REASON_COLUMN = "validation_reason"
NULL, DUPLICATE, BUSINESS_RULE = REASONS = ("null", "duplicate", "business_rule")

# Optional lineage columns, allowed on any entity.
LINEAGE_COLUMNS = ("source_file", "landed_at")


class SchemaError(ValueError):
    """Raised when an entity's input does not have exactly the declared columns."""


def check_columns(
    actual_columns: Sequence[str], entity: Entity, source: str = "the input"
) -> None:
    """Raise ``SchemaError`` on missing, unexpected or duplicate columns. Case matters; order does not."""
    mismatches = {
        "missing": [name for name in entity.columns if name not in actual_columns],
        "unexpected": [name for name in actual_columns if name not in entity.columns],
        "repeated": [name for name in entity.columns if actual_columns.count(name) > 1],
    }
    errors = [f"{kind} columns {names}" for kind, names in mismatches.items() if names]
    if errors:
        raise SchemaError(f"{entity.name}: {' and '.join(errors)} in {source}")


def raw_text_columns(entity: Entity) -> dict[str, Field]:
    """Map each column that preserves unparseable raw text to its source field."""
    return {f"{field.name}_text": field for field in entity.fields if field.keep_text}


def require_columns(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Check that the input has exactly the declared columns, ignoring lineage columns, and return it unchanged."""
    check_columns(
        [name for name in raw_df.columns if name not in LINEAGE_COLUMNS], entity
    )
    return raw_df


# Every step of building an expression is a JVM call, so expressions shared by all jobs are cached.
@cache
def _cast_field(field: Field, stored_type: str) -> Column:
    value = col(field.name)
    return (
        parse_as(value, field.type)
        if stored_type == "string"
        else value.try_cast(field.type)
    )


def cast_to_schema(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Check the columns and cast each to its declared type. Unparseable values become null."""
    stored_types = dict(require_columns(raw_df, entity).dtypes)

    def cast_column(field: Field) -> Column:
        return _cast_field(field, stored_types[field.name])

    columns = {
        field.name: cast_column(field)
        for field in entity.fields
        if stored_types[field.name] != field.type
    }
    for name, field in raw_text_columns(entity).items():
        columns[name] = when(
            cast_column(field).isNull(), col(field.name).cast("string")
        )
    return raw_df.withColumns(columns)


@cache
def is_missing(field: Field) -> Column:
    return is_blank(field.name) if field.type == "string" else isnull(field.name)


@cache
def breaks_rule(field: Field) -> Column:
    """Return whether a typed value violates its field's rule. The result is never null."""
    return equal_null(field.rule(col(field.name)), lit(False))


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


@cache
def is_incomplete(entity: Entity) -> Column:
    return _any(is_missing(field) for field in entity.required)


@cache
def breaks_any_rule(entity: Entity) -> Column:
    return _any(breaks_rule(field) for field in entity.fields if field.rule)


def first_failure_reason(entity: Entity, is_duplicate: Column | None = None) -> Column:
    """Return a typed row's first failure reason, or null. Duplicates are checked only if ``is_duplicate`` is given."""
    reason = when(is_incomplete(entity), NULL)
    if is_duplicate is not None:
        reason = reason.when(is_duplicate, DUPLICATE)
    return reason.when(breaks_any_rule(entity), BUSINESS_RULE)


def filter_complete_rows(typed_df: DataFrame, entity: Entity) -> DataFrame:
    return typed_df.where(~is_incomplete(entity))


def filter_valid_rows(typed_df: DataFrame, entity: Entity) -> DataFrame:
    return typed_df.where(~is_incomplete(entity) & ~breaks_any_rule(entity))


def filter_invalid_rows(typed_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the rows that fail the null or business rule check, with their failure reason."""
    return typed_df.withColumn(REASON_COLUMN, first_failure_reason(entity)).where(
        isnotnull(REASON_COLUMN)
    )


def find_duplicate_keys(typed_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the keys that occur in more than one complete row, with the row count as ``key_rows``."""
    counts_df = typed_df.groupBy(*entity.key).agg(
        count_if(~is_incomplete(entity)).alias("key_rows")
    )
    return counts_df.where("key_rows > 1")


def classify(
    typed_df: DataFrame, entity: Entity, existing_keys_df: DataFrame | None = None
) -> DataFrame:
    """Add ``validation_reason`` to every typed row; it is null for silver rows.

    Key counts are partially aggregated before the shuffle and then joined back. A window over the key would send
    all rows of a placeholder id to one task. ``existing_keys_df`` holds the keys of complete rows from earlier loads.
    """
    duplicate_keys_df = find_duplicate_keys(typed_df, entity).select(*entity.key)
    if existing_keys_df is not None:
        duplicate_keys_df = duplicate_keys_df.union(
            existing_keys_df.select(*entity.key)
        ).distinct()
    flagged_df = lookup_join(
        typed_df, duplicate_keys_df.withColumn("_repeats", lit(True)), entity.key
    )
    return flagged_df.withColumn(
        REASON_COLUMN, first_failure_reason(entity, col("_repeats"))
    ).drop("_repeats")


def classify_with_duplicate_keys(
    typed_df: DataFrame, entity: Entity, duplicate_keys_df: DataFrame
) -> DataFrame:
    """Like ``classify``, using stored or cached ``find_duplicate_keys`` output. Few rows with other keys are shuffled."""
    flagged_df = sparse_lookup_join(
        typed_df,
        duplicate_keys_df.select(*entity.key, lit(True).alias("_repeats")),
        entity.key,
    )
    return flagged_df.withColumn(
        REASON_COLUMN, first_failure_reason(entity, col("_repeats"))
    ).drop("_repeats")


def filter_unique_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs exactly once, using one scan and one shuffle.

    Partial aggregation reduces each key to one row per task before the shuffle, so hot keys do not cause skew.
    """
    value_aggs = [
        F.max(name).alias(name) for name in df.columns if name not in key_columns
    ]
    aggregated_df = df.groupBy(*key_columns).agg(
        count("*").alias("key_rows"), *value_aggs
    )
    return aggregated_df.where("key_rows = 1").select(df.columns)


def select_silver_rows(typed_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the rows that pass every check in ``classify``, without classifying the failed rows."""
    complete_df = filter_complete_rows(typed_df, entity).select(
        *entity.columns, breaks_any_rule(entity).alias("_broken")
    )
    return (
        filter_unique_keys(complete_df, entity.key)
        .where(~col("_broken"))
        .drop("_broken")
    )


def select_silver_rows_with_prescan(typed_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the silver rows for jobs that need all columns. An eager key scan avoids shuffling most rows."""
    classified_df = classify_with_duplicate_keys(
        typed_df, entity, materialize(find_duplicate_keys(typed_df, entity))
    )
    return classified_df.where(isnull(REASON_COLUMN)).select(entity.columns)


def outcome_counts() -> list[Column]:
    """Return aggregates over classified rows: the total count, the count per failure reason and the silver count."""
    reason_counts = [
        count_if(col(REASON_COLUMN) == reason).alias(f"{reason}_count")
        for reason in REASONS
    ]
    return [
        count("*").alias("source_count"),
        *reason_counts,
        count_if(isnull(REASON_COLUMN)).alias("silver_count"),
    ]
