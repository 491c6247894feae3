"""Tests for a recall's shuffle volume when the duplicate and recalled key sets are too large to broadcast."""

from __future__ import annotations

from assaylake.entities import CUSTOMER, TRANSACTION
from assaylake.loads.recall import recall_deliveries
from assaylake.operators.validation import cast_to_schema
from assaylake.plans import silver
from assaylake.sources.lake import Lake
from tests.builders import day_to_timestamp, bronze, make_row, values
from tests.shuffles import count_shuffled_rows, disable_broadcasts


def test_recall_avoids_shuffling_most_rows_with_unique_keys(
    spark, root, run, monkeypatch
):
    lake = Lake(disable_broadcasts(spark, monkeypatch), str(root))
    retained_rows = [make_row(TRANSACTION, f"T{index % 490}") for index in range(500)]
    recalled_rows = [
        make_row(TRANSACTION, key, landed_at=day_to_timestamp(2))
        for key in ("T20", "T900")
    ]
    lake.replace(
        "bronze_transaction.parquet",
        bronze(lake.spark, TRANSACTION, retained_rows + recalled_rows),
    )
    silver.write_silver(
        lake,
        CUSTOMER,
        cast_to_schema(bronze(lake.spark, CUSTOMER, [make_row(CUSTOMER)]), CUSTOMER),
    )
    original_write_silver = silver.write_silver
    shuffled_row_counts = []

    def spy_write_silver(lake, entity, df):
        shuffled_row_counts.append(count_shuffled_rows(df, "price"))
        return original_write_silver(lake, entity, df)

    monkeypatch.setattr(silver, "write_silver", spy_write_silver)
    changes_df = recall_deliveries(
        lake, run, [("transaction", day_to_timestamp(2).date())]
    )
    assert values(changes_df, "record_key", "action") == [
        ("T20", "restored"),
        ("T900", "removed"),
    ]
    assert silver.read_silver(lake, TRANSACTION).count() == 480
    assert len(shuffled_row_counts) == 1 and 20 <= shuffled_row_counts[0] < 50
    assert count_shuffled_rows(changes_df, "price") < 50
