"""Admission checks for landed files. An upload is one row: ``upload_id``, ``object_key``, ``landed_at``, ``content``.

A file is admitted or rejected as a whole, based on its name, its header and whether it has any data records.
Field counts and values are left to row-level validation.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    every,
    from_json,
    isnull,
    length,
    lit,
    lower,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from assaylake.entities import ENTITIES, Entity
from assaylake.functions import csv_text
from assaylake.functions.object_keys import entity_of, file_name_of, in_landing
from assaylake.operators.joins import lookup_join, with_columns_evaluated_once
from assaylake.session import materialize

# Error messages reported to senders, in the order in which the checks run.
INVALID_EXTENSION = "Invalid file extension. Only CSV files are supported."
INVALID_PATH = "Invalid S3 path. Expected landing/<entity>/<file>."
UNKNOWN_ENTITY = "Unsupported entity: "
EMPTY_FILE = "File is empty."
NOT_UTF8 = "File is not UTF-8."
NO_DATA = "File contains no data."
MISSING_COLUMNS = "Missing required columns: "
DUPLICATE_COLUMNS = "Duplicate column names found."
NO_RECORDS = "CSV contains header but no data records."

# The folder under rejected/ for files whose object key has no entity.
NO_ENTITY_FOLDER = "None"

UPLOAD_KEY = ["upload_id", "object_key"]


def expected_columns(entities: Sequence[Entity] = ENTITIES) -> Column:
    """Return the schema columns of each row's ``entity``, or null for an unknown entity."""
    schemas_json = lit(json.dumps({entity.name: entity.columns for entity in entities}))
    return try_element_at(
        from_json(schemas_json, "map<string, array<string>>"), col("entity")
    )


def upload_order() -> Column:
    """Return a sort key that orders uploads from oldest to newest."""
    return struct("landed_at", "upload_id")


def filter_landing_uploads(uploads: DataFrame) -> DataFrame:
    """Keep the uploads under ``landing/`` and parse ``entity`` and ``file_name`` from their object key."""
    key = col("object_key")
    return uploads.where(in_landing(key)).withColumns(
        {"entity": entity_of(key), "file_name": file_name_of(key)}
    )


def has_csv_extension() -> Column:
    return lower("file_name").endswith(".csv")


def has_valid_entity_path(entities: Sequence[Entity]) -> Column:
    """Check that the object key is well formed and names a known entity. Other files need not be read."""
    return coalesce(
        entity_of(col("object_key")).isin([entity.name for entity in entities]),
        lit(False),
    )


def _file_level_error(schema_columns: Column) -> Column:
    """Return the first error that prevents header validation, or null."""
    return (
        when(isnull("entity"), INVALID_PATH)
        .when(schema_columns.isNull(), concat(lit(UNKNOWN_ENTITY), "entity"))
        .when(col("file_size") == 0, EMPTY_FILE)
        .when(~col("is_utf8"), NOT_UTF8)
        .when(col("is_blank"), NO_DATA)
    )


def _validation_errors(schema_columns: Column) -> Column:
    missing = sort_array(array_except(schema_columns, "header"))
    errors = array(
        when(~has_csv_extension(), INVALID_EXTENSION),
        col("unreadable"),
        when(
            array_size(missing) > 0,
            concat(lit(MISSING_COLUMNS), array_join(missing, ", ")),
        ),
        when(
            array_size("header") > array_size(array_distinct("header")),
            DUPLICATE_COLUMNS,
        ),
        when(col("record_count") == 0, NO_RECORDS),
    )
    return array_compact(errors)


def _with_validation_results(files: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Validate files using their key, ``file_size``, ``is_utf8``, ``is_blank``, ``header`` and ``record_count``."""
    schema_columns = expected_columns(entities)
    is_valid = size("errors") == 0
    file_stats = {
        name: when(isnull("unreadable"), col(name))
        for name in ("file_size", "header", "record_count")
    }
    layer = when(is_valid, "bronze").otherwise("rejected")
    destination = concat_ws(
        "/", layer, coalesce("entity", lit(NO_ENTITY_FOLDER)), "file_name"
    )
    prechecked = files.withColumn(
        "unreadable", _file_level_error(schema_columns)
    ).withColumns(file_stats)
    validated = with_columns_evaluated_once(
        prechecked, errors=_validation_errors(schema_columns)
    ).drop("is_utf8", "is_blank", "unreadable")
    return validated.withColumns({"valid": is_valid, "destination": destination})


def validate_uploads(
    uploads: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Validate every upload under ``landing/``, without a shuffle.

    Adds ``entity``, ``file_name``, ``errors``, ``valid`` and ``destination``, plus ``file_size``, ``header``
    and ``record_count`` for readable files.
    """
    text = col("text")
    decoded = when(
        has_valid_entity_path(entities), csv_text.decode_utf8(col("content"))
    )
    files = with_columns_evaluated_once(
        with_columns_evaluated_once(filter_landing_uploads(uploads), text=decoded),
        file_size=length("content").cast("bigint"),
        is_utf8=text.isNotNull(),
        is_blank=csv_text.is_whitespace(text),
        header=csv_text.header_names(text),
        record_count=csv_text.count_records(text),
    )
    return _with_validation_results(files.drop("text"), entities)


def validate_blocks(
    blocks: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Validate files of any size, given as line-aligned blocks with ``file_size`` and ``offset``.

    The results match ``validate_uploads``. Each block is checked map-side, so only its statistics are shuffled.
    The header is parsed from the first block's ``first_record``.
    """
    is_first = col("offset") == 0
    text = col("text")
    lines = when(is_first, col("content")).otherwise(concat(lit(b"\n"), "content"))
    block_counts = csv_text.count_block_records(text, is_first).alias("tally")
    ordered_counts = sort_array(collect_list(struct("offset", block_counts)))["tally"]
    record = csv_text.decode_utf8(col("first_record"))
    decoded = with_columns_evaluated_once(
        blocks, text=csv_text.decode_utf8(lines), record=record
    )
    files = decoded.groupBy("upload_id", "object_key", "landed_at", "file_size").agg(
        every(text.isNotNull()).alias("is_utf8"),
        every(csv_text.is_whitespace(text)).alias("is_blank"),
        F.max(when(is_first, csv_text.header_names(col("record")))).alias("header"),
        csv_text.merge_block_counts(ordered_counts).alias("record_count"),
    )
    return _with_validation_results(filter_landing_uploads(files), entities)


def flag_latest_per_destination(
    results: DataFrame, previous_results: DataFrame, sort_key: Column
) -> DataFrame:
    """Add ``kept``, which flags the latest upload per destination by ``sort_key``, including ``previous_results``."""
    current_uploads = results.select("destination", "landed_at", *UPLOAD_KEY)
    all_uploads = current_uploads.union(
        previous_results.select(current_uploads.columns)
    )
    latest = all_uploads.groupBy("destination").agg(F.max(sort_key).alias("newest"))
    return (
        lookup_join(results, latest, ["destination"])
        .withColumn("kept", sort_key == col("newest"))
        .drop("newest")
    )


def get_latest_uploads(uploads: DataFrame, per: str) -> DataFrame:
    """Return the latest upload for each value of column ``per``. Spark drops older ones map-side, before the shuffle."""
    row_num = row_number().over(Window.partitionBy(per).orderBy(upload_order().desc()))
    return uploads.withColumn("age", row_num).where("age = 1").drop("age")


def get_admitted_files(
    uploads: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return the validation results, without content, of the latest valid upload for each bronze destination."""
    valid_uploads = validate_uploads(
        uploads.where(has_valid_entity_path(entities)), entities
    ).where("valid")
    return get_latest_uploads(valid_uploads.drop("content"), per="destination")


def bronze_files(
    uploads: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return admitted files with their content, which is not shuffled if the duplicate destinations can be broadcast."""
    valid_uploads = validate_uploads(
        uploads.where(has_valid_entity_path(entities)), entities
    ).where("valid")
    destinations = valid_uploads.groupBy("destination").agg(
        F.max(upload_order()).alias("newest"), count("*").alias("uploads")
    )
    joined = lookup_join(
        valid_uploads,
        materialize(destinations.where("uploads > 1").drop("uploads")),
        ["destination"],
    )
    return joined.where(isnull("newest") | (upload_order() == col("newest"))).drop(
        "newest"
    )


def check_headers(files: DataFrame, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Check each file's ``header`` against its schema. This is stricter than admission, which allows extra columns.

    Adds ``unexpected_columns``, ``passes`` (the header has exactly the schema's columns) and ``reordered``
    (the schema's columns do not appear in their declared order).
    """
    schema_columns = expected_columns(entities)
    return files.withColumns(
        {
            "unexpected_columns": array_except("header", schema_columns),
            "passes": sort_array("header") == sort_array(schema_columns),
            "reordered": array_intersect("header", schema_columns) != schema_columns,
        }
    )
