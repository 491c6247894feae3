"""Tests for how often a warehouse load shuffles full fact rows when broadcast joins are disabled."""

from __future__ import annotations

import pytest

from assaylake.entities import ENTITIES, TRANSACTION
from assaylake.loads.queries import surrogate_key_load
from assaylake.loads.warehouse import KEYED_FACT
from assaylake.operators import joins, validation
from assaylake.plans.layers import Layers
from assaylake.sources.lake import Lake
from tests.builders import make_bronze_table, make_row, values, write_tables
from tests.comparison import assert_same_rows
from tests.shuffles import count_shuffled_rows, disable_broadcasts


def test_customer_and_account_key_lookups_share_one_fact_shuffle(
    spark, tmp_path, monkeypatch
):
    rows_by_entity = {entity: [make_row(entity)] for entity in ENTITIES}
    rows_by_entity[TRANSACTION] = [
        make_row(TRANSACTION, f"T{number % 490}", account_id=f"A{number % 7}")
        for number in range(500)
    ]
    write_tables(
        tmp_path,
        {
            f"bronze_{entity.name}": make_bronze_table(entity, rows)
            for entity, rows in rows_by_entity.items()
        },
    )
    original_replace = Lake.replace
    shuffled_row_counts = []

    def count_and_replace(lake, dataset, df):
        if dataset == KEYED_FACT:
            shuffled_row_counts.append(count_shuffled_rows(df, "price"))
        return original_replace(lake, dataset, df)

    monkeypatch.setattr(Lake, "replace", count_and_replace)
    members_df = surrogate_key_load(
        disable_broadcasts(spark, monkeypatch), str(tmp_path)
    )
    assert (
        values(members_df.groupBy("dimension").sum("facts"), "sum(facts)") == [480] * 3
    )
    # The product dimension is not broadcast here either, so its join adds a second shuffle.
    assert len(shuffled_row_counts) == 3 and all(
        0 <= count - 2 * 480 < 50 for count in shuffled_row_counts
    )


@pytest.mark.parametrize(
    "how, most_words", [("left", 1), ("left", 1000), ("left_semi", 1000)]
)
def test_sparse_lookup_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, how, most_words
):
    session = disable_broadcasts(spark, monkeypatch)
    monkeypatch.setattr(joins, "_MOST_WORDS", most_words)
    df = session.range(3000).selectExpr(
        "id", "string(nullif(id % 1000, 0)) AS name", "id % 2 AS side"
    )
    lookup_df = df.where("id < 1000 AND id % 9 = 0").withColumnRenamed("id", "found")
    join_keys = ["name", "side"]
    assert_same_rows(
        joins.sparse_lookup_join(df, lookup_df, join_keys, how),
        joins.lookup_join(df, lookup_df, join_keys, how),
    )


def test_prescan_selects_same_silver_rows(spark, awkward, monkeypatch):
    layers = Layers(disable_broadcasts(spark, monkeypatch), str(awkward))
    actual_df = validation.select_silver_rows_with_prescan(
        layers.typed(TRANSACTION), TRANSACTION
    )
    assert_same_rows(actual_df, layers.silver(TRANSACTION))
