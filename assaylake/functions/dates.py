"""Date helpers. A month is always represented by its first day."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import expr, lit, months_between, to_date, trunc, unix_date


def month_of(timestamp: Column | str) -> Column:
    return trunc(to_date(timestamp), "month")


def months_apart(start_month: Column | str, end_month: Column | str) -> Column:
    return months_between(end_month, start_month).cast("int")


def is_in_dates(date_col: str, dates: Iterable[date | str]) -> Column:
    """Build an ``IN`` filter on a date column that supports predicate pushdown.

    Dates are passed as SQL literals because PySpark cannot convert dates before the year 1000.
    """
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"`{date_col}` IN ({literals})") if literals else lit(False)


def preceding_days(
    partition_cols: list[str], date_col: str, num_days: int
) -> WindowSpec:
    """Build a range window over rows dated 1 to ``num_days`` days before the current row.

    Apply it to daily aggregates so that partition size is bounded by the number of dates.
    """
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(unix_date(date_col))
        .rangeBetween(-num_days, -1)
    )
