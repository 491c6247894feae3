"""Tests for deposit interest in months with and without transactions."""

from __future__ import annotations

import pytest

from assaylake.analytics.deposits import monthly_interest
from assaylake.entities import PRODUCT, TRANSACTION
from assaylake.operators.validation import cast_to_schema
from tests.builders import bronze, make_row


def test_inactive_months_are_gap_filled_after_last_sort_and_shuffle(spark, capsys):
    transactions = [
        ("2024-01-22", "DEPOSIT", "310"),
        ("2024-03-11", "WITHDRAWAL", "620"),
        ("2024-05-01", "DEPOSIT", "410"),
    ]
    rows = [
        make_row(
            TRANSACTION, transaction_date=day, transaction_type=txn_type, amount=amount
        )
        for day, txn_type, amount in transactions
    ]
    products_df = bronze(
        spark,
        PRODUCT,
        [make_row(PRODUCT, product_type="DEPOSIT", interest_rate="36.5")],
    )
    interest_df = monthly_interest(
        cast_to_schema(bronze(spark, TRANSACTION, rows), TRANSACTION),
        cast_to_schema(products_df, PRODUCT),
    )

    actual = interest_df.orderBy("month").toPandas()
    assert list(actual.closing_balance) == [310, 310, -310, -310, 100]
    assert list(actual.average_balance) == [100, 310, -110, -310, 100]
    assert list(actual.interest) == pytest.approx([3.1, 8.99, 3.1, 0, 3.1])
    interest_df.explain()
    downstream_plan, generate_node, _ = capsys.readouterr().out.partition("Generate")
    assert generate_node and not any(
        node in downstream_plan for node in ("Exchange", "Sort", "Aggregate")
    )
