"""Parse raw strings into typed values. Invalid input becomes null regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring_index, trim, when

from assaylake.functions.text import is_blank

# Spark casts validate calendar dates and ranges but accept many formats; these patterns enforce the format.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP = _DATE + r" \d\d:\d\d:\d\d"
_INT = r"\s*[+-]?\d+(?:\.\d*)?\s*"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return when(_matches(text, _DATE), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    return when(_matches(text, _TIMESTAMP), text.try_cast("timestamp"))


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, truncating any fraction: ``7.9`` becomes 7, while ``1e2`` becomes null."""
    return when(_matches(text, _INT), substring_index(text, ".", 1).try_cast("int"))


_STRICT_PARSERS = {"date": parse_date, "timestamp": parse_timestamp, "int": parse_int}


def parse_as(text: Column, type_name: str) -> Column:
    """Parse a string as the given Spark type."""
    parser = _STRICT_PARSERS.get(type_name)
    return parser(text) if parser else text.try_cast(type_name)


def parse_loose_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, ``dd/MM/yyyy`` or ``yyyyMMdd``, ignoring leading and trailing spaces."""
    year_first = regexp_replace(trim(text), r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$2-$1")
    return parse_date(
        regexp_replace(year_first, r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")
    )


def is_unreadable(text: Column, type_name: str) -> Column:
    """Check whether a non-blank string fails to parse as the given type. Never returns null."""
    return ~is_blank(text) & parse_as(text, type_name).isNull()
