"""Diagnostics for unparseable values: source-specific formats and rows with shifted columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_position,
    col,
    count,
    count_if,
    element_at,
    exists,
    forall,
    inline,
    lit,
    regexp_replace,
    reverse,
    sequence,
    struct,
    transform,
)

from assaylake.entities import Entity, Field
from assaylake.functions.casts import is_unreadable, parse_as
from assaylake.functions.text import is_blank
from assaylake.operators.joins import with_columns_evaluated_once
from assaylake.quality.rejections import record_key

_NUMBER_TYPES = ("int", "bigint", "double")


def _mask_digits(field: Field) -> Column:
    return regexp_replace(
        field.name, "[0-9]+" if field.type in _NUMBER_TYPES else "[0-9]", "9"
    )


def profile_value_formats(raw: DataFrame, entity: Entity) -> DataFrame:
    """Profile the formats, such as ``99/99/9999``, of raw keys, dates, timestamps and numbers.

    ``A`` stands for a run of letters, and ``9`` for a digit or, in numeric fields, a run of digits. For each format,
    returns the count of non-blank values, how many of those are unparseable, and when it was first and last seen.
    """
    field_structs = [
        struct(
            lit(field.name).alias("column_name"),
            _mask_digits(field).alias("masked"),
            is_unreadable(col(field.name), field.type).alias("unreadable"),
        )
        for field in entity.fields
        if field.type != "string" or field.name in entity.key
    ]
    non_blank = raw.select("landed_at", inline(array(*field_structs))).where(
        ~is_blank("masked")
    )
    # Masking the digits leaves few distinct values, so the letters are masked only after aggregating.
    mask_counts = non_blank.groupBy("column_name", "masked").agg(
        count("*").alias("values"),
        count_if("unreadable").alias("unreadable"),
        F.min("landed_at").alias("first"),
        F.max("landed_at").alias("last"),
    )
    return mask_counts.groupBy(
        "column_name", regexp_replace("masked", r"\p{L}+", "A").alias("format")
    ).agg(
        F.sum("values").alias("row_count"),
        F.sum("unreadable").alias("unreadable_count"),
        F.min("first").alias("first_landed"),
        F.max("last").alias("last_landed"),
    )


def _is_invalid_for_field(text: Column, field: Field) -> Column:
    """Check whether the text fails to parse as the field's type or violates its rule."""
    unparseable = (
        is_unreadable(text, field.type) if field.type != "string" else lit(False)
    )
    return (
        unparseable | field.rule(parse_as(text, field.type)).eqNullSafe(False)
        if field.rule
        else unparseable
    )


def find_shifted_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    """Find rows whose errors are explained by one missing field shifting all later values one column left.

    Such rows have a blank last column. The missing field is at or before the first value that is invalid in its own
    column, and after the last value that would be invalid in the next column. ``lost_one_of`` lists these candidate
    columns, and ``recoverable`` is true if the realigned row would be complete for every candidate.
    """
    values = [col(name) for name in entity.columns[:-1]]
    invalid_in_own_field = array(*map(_is_invalid_for_field, values, entity.fields))
    invalid_in_next_field = array(
        lit(True), *map(_is_invalid_for_field, values, entity.fields[1:])
    )
    with_bounds = with_columns_evaluated_once(
        raw.where(is_blank(entity.columns[-1])),
        earliest=(
            len(entity.fields)
            + 1
            - array_position(reverse(invalid_in_next_field), True)
        ).cast("int"),
        latest=array_position(invalid_in_own_field, True).cast("int"),
    )
    candidate_positions = sequence("earliest", "latest")

    def is_recoverable(pos: Column) -> Column:
        realigned = array_insert(array(*values), pos, lit(None).cast("string"))
        required_values = array(
            *(realigned[entity.fields.index(field)] for field in entity.required)
        )
        return ~exists(required_values, lambda value: is_blank(value))

    return with_bounds.where("earliest <= latest").select(
        record_key(entity),
        "source_file",
        transform(
            candidate_positions, lambda pos: element_at(lit(entity.columns), pos)
        ).alias("lost_one_of"),
        forall(candidate_positions, is_recoverable).alias("recoverable"),
    )
