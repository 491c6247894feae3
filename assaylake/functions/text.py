"""String normalization. Trimming removes spaces only; tabs and non-breaking spaces are preserved."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    lit,
    lower,
    trim,
    upper,
    when,
)


def trimmed(text: Column | str) -> Column:
    return trim(text)


def trimmed_upper(text: Column | str) -> Column:
    return upper(trim(text))


def trimmed_lower(text: Column | str) -> Column:
    return lower(trim(text))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or only spaces. Never returns null."""
    return coalesce(trim(text) == "", lit(True))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )
