"""Tests that compare approximate aggregations with exact results."""

from __future__ import annotations

import numpy as np
import pytest

from assaylake.analytics import queries as analytics
from assaylake.quality import queries as quality
from assaylake.sql_definitions import build_sql
from tests.comparison import connect


@pytest.fixture(params=["awkward", "large_sample"])
def folder(request) -> str:
    return str(request.getfixturevalue(request.param))


def load_completed_transactions(tables_dir: str):
    with connect(tables_dir) as conn:
        completed = conn.sql(
            f"FROM ({build_sql('fact_transaction')}) WHERE status = 'COMPLETED'"
        )
        return completed.to_arrow_table().to_pandas()


def test_approx_active_customers_are_within_five_percent(spark, folder):
    daily_groups = (
        load_completed_transactions(folder).groupby("transaction_date").customer_id
    )
    customers_by_day = daily_groups.agg(set)
    transaction_counts = daily_groups.size()
    estimates = analytics.approx_active_customers(spark, folder).collect()
    assert {
        row.transaction_date: row.transactions for row in estimates
    } == transaction_counts.to_dict()
    for row in estimates:
        window_customer_sets = [
            ids
            for day, ids in customers_by_day.items()
            if 0 <= (row.transaction_date - day).days < 30
        ]
        assert row.daily_customers == pytest.approx(
            len(customers_by_day[row.transaction_date]), rel=0.05, abs=2
        )
        assert row.rolling_customers == pytest.approx(
            len(set().union(*window_customer_sets)), rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_amounts_within_rank_error_bound(spark, folder):
    facts = load_completed_transactions(folder).fillna(
        {"transaction_type": "(null)", "currency": "(null)"}
    )
    groups = dict(
        list(
            facts[np.isfinite(facts.amount)]
            .groupby(["transaction_type", "currency"])
            .amount
        )
    )
    estimates = (
        analytics.approx_amount_quantiles(spark, folder).fillna("(null)").collect()
    )
    assert len(estimates) == len(groups)
    for row in estimates:
        amounts = groups[row.transaction_type, row.currency].sort_values().to_numpy()
        assert row.transactions == len(amounts)
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            ranks = np.flatnonzero(amounts == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(amounts)).min()
                <= 0.001 * len(amounts) + 1
            )


def test_hot_keys_include_frequent_ids_and_exclude_rare_ids(spark, folder):
    with connect(folder) as conn:
        ids_df = conn.sql(
            f"SELECT {', '.join(quality.ID_COLUMNS)} FROM bronze_transaction"
        ).df()
    exact_counts = ids_df.melt().value_counts()
    hot_keys = quality.approx_hot_keys(spark, folder).collect()
    assert {(row.column_name, row.id_value) for row in hot_keys} >= set(
        exact_counts[exact_counts >= 0.001 * len(ids_df)].index
    )
    for row in hot_keys:
        assert row.total_rows == len(ids_df)
        assert exact_counts[row.column_name, row.id_value] >= 0.0005 * len(ids_df)
        assert abs(
            exact_counts[row.column_name, row.id_value] - row.estimated_rows
        ) <= 0.0005 * len(ids_df)
