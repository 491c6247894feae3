"""Parse CSV lines into rows. The input may also be whole files, one per row, in a ``content`` column.

Every line break ends a row, even inside quotes. This keeps large files splittable across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit, posexplode, size, transform

from assaylake.functions import csv_text
from assaylake.functions.text import is_blank
from assaylake.operators.joins import with_columns_evaluated_once


def with_header(files: DataFrame) -> DataFrame:
    """Add each file's decoded ``text`` and the fields of its first line as ``header``."""
    decoded = with_columns_evaluated_once(
        files.drop("header"), text=csv_text.decode_leniently(col("content"))
    )
    return with_columns_evaluated_once(
        decoded, header=csv_text.split_fields(csv_text.first_line(col("text")))
    )


def is_data(is_first_line: Column) -> Column:
    return ~is_first_line & ~is_blank("line")


def explode_lines(files: DataFrame, keep: Sequence[Column | str]) -> DataFrame:
    """Return one row per ``line``, with ``line_number`` and an ``is_data`` flag. ``keep`` is evaluated per file."""
    per_file = with_header(files).select(*keep, "text")
    lines = per_file.select(
        "*", posexplode(csv_text.split_lines(col("text"))).alias("index", "line")
    )
    numbered = lines.withColumn("line_number", col("index").cast("bigint") + 1)
    return numbered.withColumn("is_data", is_data(col("index") == 0)).drop(
        "text", "index"
    )


def header_positions(columns: Column) -> Column:
    """Return the zero-based index of each column in ``header``, aliased as ``places``."""
    return transform(
        columns, lambda name: (array_position("header", name) - 1).cast("int")
    ).alias("places")


def bound_rows(
    lines: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse data lines into string ``columns`` using the indices in ``places``. The ``keep`` columns come first.

    The files must have exactly these columns. Short rows are padded with nulls, long rows are truncated,
    and empty fields become null.
    """
    tokenized = with_columns_evaluated_once(
        lines.where("is_data"),
        fields=csv_text.leading_fields(col("line"), len(columns)),
    )
    column_exprs = [
        f"nullif(get(fields, get(places, {index})), '') AS `{name}`"
        for index, name in enumerate(columns)
    ]
    return tokenized.selectExpr(*keep, *column_exprs)


def parse_csv_rows(
    files: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse whole files with ``bound_rows``, mapping fields to columns by each file's own header."""
    return bound_rows(
        explode_lines(files, [*keep, header_positions(lit(list(columns)))]),
        columns,
        keep,
    )


def find_ragged_lines(files: DataFrame) -> DataFrame:
    """Return the raw lines whose field count differs from their file's header."""
    lines = explode_lines(
        files, ["entity", "file_name", size("header").alias("expected_fields")]
    ).where("is_data")
    with_field_counts = lines.withColumn(
        "found_fields", size(csv_text.split_fields(col("line")))
    )
    return with_field_counts.where("found_fields != expected_fields").select(
        "entity",
        "file_name",
        "line_number",
        "expected_fields",
        "found_fields",
        col("line").alias("raw_line"),
    )
