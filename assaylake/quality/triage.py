"""Diagnose the root cause of each rejected file and suggest a fix to its sender."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    format_string,
    levenshtein,
    lit,
    split,
    struct,
    substring,
    transform,
    when,
)

from assaylake.entities import ENTITIES, Entity
from assaylake.functions import csv_text
from assaylake.functions.object_keys import LANDING_PREFIX
from assaylake.functions.text import trimmed_lower
from assaylake.operators import admission
from assaylake.operators.joins import lookup_join, with_columns_evaluated_once
from assaylake.session import materialize

MAX_TYPO_DISTANCE = 2
_OTHER_DELIMITERS = r"[;\t|]"
# File signatures for gzip and zip, including zip-based spreadsheets.
_ARCHIVE_MAGIC_BYTES = (b"\x1f\x8b\x08", b"PK\x03")


def _infer_entity(header: Column, entities: Sequence[Entity]) -> Column:
    """Return the name of the first entity whose columns all appear in ``header``, or null."""
    matches = (
        when(array_size(array_except(lit(entity.columns), header)) == 0, entity.name)
        for entity in entities
    )
    return coalesce(*matches)


def _suggest_renames(missing_columns: Column, unknown_columns: Column) -> Column:
    """Map each missing column to '<unknown name> to <column>', or null if no name is within ``MAX_TYPO_DISTANCE``."""

    def suggest_rename(column: Column) -> Column:
        def score_candidate(name: Column) -> Column:
            distance = levenshtein(trimmed_lower(name), column, MAX_TYPO_DISTANCE)
            return when(
                distance >= 0, struct(distance.alias("edits"), name.alias("name"))
            )

        return concat(
            lit("'"),
            array_min(transform(unknown_columns, score_candidate))["name"],
            lit("' to "),
            column,
        )

    return transform(missing_columns, suggest_rename)


def _diagnose_rejection(entities: Sequence[Entity]) -> Column:
    """Return a struct of the first matching ``cause`` for a rejected upload and its ``advice``."""

    def has_any_error(*errors: str) -> Column:
        return arrays_overlap("errors", lit(list(errors)))

    def format_advice(template: str, names: Column) -> Column:
        return format_string(template, concat_ws(", ", names))

    header = col("header")
    expected_columns = admission.expected_columns(entities)
    missing_columns = array_except(expected_columns, header)
    suggestions = _suggest_renames(
        missing_columns, array_except(header, expected_columns)
    )
    inferred_entity = _infer_entity(csv_text.split_fields(col("first_line")), entities)
    causes = {
        "no_records": (
            has_any_error(
                admission.EMPTY_FILE, admission.NO_DATA, admission.NO_RECORDS
            ),
            lit("Send a header and at least one record."),
        ),
        "archive": (
            substring("content", 1, 3).isin(*_ARCHIVE_MAGIC_BYTES),
            lit("Send plain CSV text."),
        ),
        "encoding": (has_any_error(admission.NOT_UTF8), lit("Save the file as UTF-8.")),
        "delimiter": (
            _infer_entity(split("first_line", _OTHER_DELIMITERS), entities).isNotNull(),
            lit("Separate the fields by commas."),
        ),
        "wrong_folder": (
            inferred_entity.isNotNull() & ~inferred_entity.eqNullSafe(col("entity")),
            format_advice(f"Upload the file to {LANDING_PREFIX}/%s/.", inferred_entity),
        ),
        "unknown_feed": (
            expected_columns.isNull(),
            lit("Have the feed declared before sending it."),
        ),
        "misspelt_columns": (
            (array_size(missing_columns) > 0)
            & forall(suggestions, lambda suggestion: suggestion.isNotNull()),
            format_advice("Rename %s.", suggestions),
        ),
        "missing_columns": (
            array_size(missing_columns) > 0,
            format_advice("Add %s.", missing_columns),
        ),
        "repeated_columns": (
            has_any_error(admission.DUPLICATE_COLUMNS),
            lit("Name each column once."),
        ),
        "extension": (
            has_any_error(admission.INVALID_EXTENSION),
            lit("End the file's name in .csv."),
        ),
    }
    diagnoses = (
        when(condition, struct(lit(cause).alias("cause"), advice.alias("advice")))
        for cause, (condition, advice) in causes.items()
    )
    return coalesce(*diagnoses)


def triage_rejections(
    validation_results: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return each rejected upload with its likely ``cause`` and ``advice`` for its sender.

    An upload is ``resolved`` if a valid file landed later with the same entity and file name.
    """
    is_rejected = ~col("valid")
    join_keys = ["entity", "file_name"]
    first_line = when(
        is_rejected, csv_text.first_line(csv_text.decode_leniently(col("content")))
    )
    diagnosed_df = with_columns_evaluated_once(
        validation_results, first_line=first_line
    ).withColumns(
        {
            "order": admission.upload_order(),
            "diagnosis": when(is_rejected, _diagnose_rejection(entities)),
        }
    )
    uploads = materialize(
        diagnosed_df.select(
            "upload_id", "object_key", *join_keys, "valid", "order", "diagnosis"
        )
    )
    latest_valid = (
        uploads.where("valid")
        .groupBy(*join_keys)
        .agg(F.max("order").alias("last_valid"))
    )
    is_resolved = coalesce(col("last_valid") > col("order"), lit(False)).alias(
        "resolved"
    )
    return lookup_join(uploads.where(is_rejected), latest_valid, join_keys).select(
        "upload_id", "object_key", "diagnosis.*", is_resolved
    )
