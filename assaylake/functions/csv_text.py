"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader masks the errors that file validation must detect: it renames duplicate columns, pads short
rows and applies one header to every file. These expressions preserve each file's original structure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    concat,
    from_csv,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    startswith,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
)

BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Quoting starts only at the beginning of a field, embedded quotes are doubled, and an unclosed quote runs to EOF.
# All repetitions are possessive, so matching runs in linear time without growing the stack.
_QUOTED = r'"((?:[^"]++|"")*+)"?'
_FIELD = rf"(?:{_QUOTED})?+[^,\r\n]*+"
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\r\n]){_QUOTED}|")++'
_WELL_FORMED_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def _strip_bom(content: Column) -> Column:
    has_bom = startswith(content, lit(BYTE_ORDER_MARK))
    body = when(has_bom, substr(content, lit(len(BYTE_ORDER_MARK) + 1))).otherwise(
        content
    )
    return body.cast("string")


def decode_utf8(content: Column) -> Column:
    """Decode file content and strip the byte order mark; return null for invalid UTF-8."""
    return try_validate_utf8(_strip_bom(content))


def decode_leniently(content: Column) -> Column:
    """Decode file content and strip the byte order mark, replacing invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(_strip_bom(content))


def is_whitespace(text: Column) -> Column:
    return ~text.rlike(r"\P{IsWhite_Space}")


def split_lines(text: Column) -> Column:
    """Split text at every line break, including those inside quotes, and drop the line terminators."""
    # Splitting on a single literal character bypasses the regex engine and is several times faster.
    normalized = replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    return split(normalized, "\n")


def first_line(text: Column) -> Column:
    return regexp_extract(text, r"\A[^\r\n]*+", 0)


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, rf"\A{_QUOTED}", 1), lit('""'), lit('"'))
    suffix = regexp_replace(field, rf"\A{_QUOTED}", "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a record into fields, removing enclosing quotes and preserving whitespace."""
    quoted_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(record, ",")
    )


def leading_fields(line: Column, num_fields: int) -> Column:
    """Parse at least the first ``num_fields`` fields of a line. Empty fields may be null.

    Lines with quotes use Spark's CSV parser; the rest use a cheaper comma split. Spark's parser special-cases stray
    or unclosed quotes, NUL and the byte order mark, so those rare lines fall back to ``split_fields``.
    """
    names = [f"field_{index}" for index in range(num_fields)]
    parsed = from_csv(
        line, ", ".join(f"{name} string" for name in names), {"escape": '"'}
    )
    has_stray_quotes = ~line.rlike(
        rf"\A{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+\z"
    )
    needs_fallback = (
        has_stray_quotes
        | line.contains("\0")
        | line.startswith(BYTE_ORDER_MARK.decode())
    )
    # Bind the result to a lambda argument so the line is parsed once rather than once per field.
    fields = transform(
        array(parsed), lambda row: array(*(row[name] for name in names))
    )[0]
    return (
        when(~line.contains('"'), split(line, ","))
        .when(needs_fallback, split_fields(line))
        .otherwise(fields)
    )


def _first_line_is_empty(text: Column) -> Column:
    return substring(text, 1, 1).isin("", "\r", "\n")


def header_names(text: Column) -> Column:
    """Parse the header record, which may span lines. Return an empty array if the first line is empty."""
    record = regexp_extract(text, _RECORD, 0)
    return when(_first_line_is_empty(text), array().cast("array<string>")).otherwise(
        split_fields(record)
    )


def _scan_records(text: Column) -> Column:
    """Count the ``records`` starting after the first line and flag whether the last line break is ``in_quotes``."""
    header_count = when(_first_line_is_empty(text), 0).otherwise(1)

    def build_stats(ends: Column) -> Column:
        records = (array_size(ends) - header_count).cast("bigint")
        return struct(
            records.alias("records"),
            try_element_at(ends, lit(-1)).eqNullSafe("\n").alias("in_quotes"),
        )

    last_characters = regexp_extract_all(text, lit(rf"(?s){_RECORD}(?<=(.))"), 2)
    # Bind the matches to a lambda argument so the regex is evaluated once for both struct fields.
    return transform(array(last_characters), build_stats)[0]


def count_records(text: Column) -> Column:
    """Count the records after the header, ignoring quoted line breaks and empty lines."""
    return _scan_records(text)["records"]


def count_block_records(lines: Column, is_first_block: Column) -> Column:
    """Count the records that a block of complete lines, including its preceding line break, adds to its file.

    Whether a block starts inside a quoted field depends on all preceding blocks, so both cases are counted:
    ``outside`` and ``inside``, each with its final ``in_quotes`` state. The first block always starts outside quotes.
    """
    inside = when(~is_first_block, _scan_records(concat(lit('"'), lines)))
    return struct(_scan_records(lines).alias("outside"), inside.alias("inside"))


def merge_block_counts(block_counts: Column) -> Column:
    """Merge ordered per-block counts into the total that ``count_records`` returns for the whole file."""

    def merge_block(acc: Column, counts: Column) -> Column:
        block = when(acc["in_quotes"], counts["inside"]).otherwise(counts["outside"])
        return block.withField("records", acc["records"] + block["records"])

    initial_state = struct(
        lit(0).cast("bigint").alias("records"), lit(False).alias("in_quotes")
    )
    return aggregate(block_counts, initial_state, merge_block)["records"]
