"""Exact decimal arithmetic for monetary amounts, which are ingested and stored as doubles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"

# Decimals with up to this many significant digits map to distinct doubles.
_EXACT_DIGITS = 15


def money(amount_col: str) -> Column:
    """Round a double to decimal cents, half away from zero. Return null for NaN, infinity or overflow.

    Spark's cast converts via a string. Nearly all amounts are whole cents and take a fast path that avoids this.
    """
    value = col(amount_col)
    cents = rint(value * 100)
    is_whole_cents = (F.abs(cents) < 10**_EXACT_DIGITS) & (cents / 100 == value)
    from_cents = cents.try_cast("bigint").try_cast(
        f"decimal({_EXACT_DIGITS},0)"
    ) * Decimal("0.01")
    return when(is_whole_cents, from_cents).otherwise(value.try_cast(MONEY))


def money_sum(amount: Column | str) -> Column:
    """Sum decimal amounts exactly, with enough precision to avoid overflow. Return null if there are none."""
    column = col(amount) if isinstance(amount, str) else amount
    return F.sum(column.cast(MONEY_TOTAL))


def or_zero(total: Column) -> Column:
    """Coalesce a null monetary total to 0."""
    return coalesce(total, lit(0)).cast(MONEY_TOTAL)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0.

    Dividing high-precision decimals directly would keep only six decimal places.
    """
    return try_divide(numerator.cast("double"), denominator.cast("double"))
