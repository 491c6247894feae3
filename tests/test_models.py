"""Tests that the models beat simple baselines on held-out data, avoid target leakage and handle edge cases."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, datediff, lit, when

from assaylake.entities import PRODUCT, TRANSACTION, TRANSACTION_TYPES
from assaylake.models import failures, queries, segments
from assaylake.models.anomalies import compute_anomaly_scores
from assaylake.models.forecast import forecast_counts
from assaylake.models.recommendations import build_interactions, recommend
from assaylake.operators.validation import cast_to_schema
from assaylake.plans.layers import Layers
from assaylake.session import materialize
from assaylake.sources.literal import create_local_dataframe
from tests.builders import bronze, make_row, values
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def facts(spark, large_sample):
    return materialize(Layers(spark, str(large_sample)).facts())


@pytest.fixture(scope="module")
def awkward_facts(spark, awkward):
    return materialize(Layers(spark, str(awkward)).facts())


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    ranks, num_positives = scores.rank(), labels.sum()
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def test_failure_model_beats_per_type_baseline_and_reports_auc(lake, facts):
    predictions_pdf = failures.train_and_score(
        lake, facts, queries.TRAIN_BEFORE
    ).toPandas()
    labeled_pdf = failures.build_labeled_features(facts).fillna("(null)").toPandas()
    is_training = labeled_pdf.transaction_date < queries.TRAIN_BEFORE
    train_pdf = labeled_pdf[is_training]
    test_pdf = labeled_pdf[~is_training]
    baseline = test_pdf.transaction_type.map(
        train_pdf.groupby("transaction_type").failed.mean()
    )
    expected_auc = {
        "model": compute_roc_auc(
            predictions_pdf.failure_probability, predictions_pdf.failed
        ),
        "baseline": compute_roc_auc(
            baseline.fillna(train_pdf.failed.mean()), test_pdf.failed
        ),
    }
    assert (
        len(predictions_pdf) == len(test_pdf)
        and expected_auc["model"] > expected_auc["baseline"]
    )
    assert dict(lake.read(failures.METRICS_DATASET).collect()) == pytest.approx(
        expected_auc, abs=1e-3
    )


def test_failure_model_has_no_target_leakage(lake, awkward_facts):
    is_test = col("transaction_date") >= queries.TRAIN_BEFORE
    relabeled_status = when(
        is_test & (col("status") == "COMPLETED"), "FAILED"
    ).otherwise(col("status"))
    original_scores, relabeled_scores = (
        values(
            failures.train_and_score(lake, df, queries.TRAIN_BEFORE),
            "transaction_id",
            "failure_probability",
        )
        for df in (awkward_facts, awkward_facts.withColumn("status", relabeled_status))
    )
    assert original_scores == relabeled_scores and all(
        0 <= probability <= 1 for _, probability in original_scores
    )


@pytest.mark.parametrize("rows", ["facts", "awkward_facts"])
def test_segments_converge_and_are_no_worse_than_baseline_grouping(request, lake, rows):
    segments_pdf = segments.segment_customers(
        lake, request.getfixturevalue(rows)
    ).toPandas()
    shares = segments_pdf[list(segments.SHARE_COLUMNS)]
    assert shares.sum(axis=1).to_numpy() == pytest.approx(1) and set(
        segments_pdf.segment
    ) <= {0, 1, 2, 3}

    def compute_inertia(labels) -> float:
        return (
            ((shares - shares.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    counts = shares.mul(segments_pdf.transactions, axis=0).round()
    column_groups = [
        [f"{transaction_type.lower()}_share" for transaction_type in group]
        for group in segments.INITIAL_TYPE_GROUPS
    ]
    baseline_labels = np.argmax(
        [counts[group].sum(axis=1) for group in column_groups], 0
    )
    assert compute_inertia(segments_pdf.segment) <= compute_inertia(baseline_labels)
    centroids = (
        lake.read(segments.CENTROIDS_DATASET)
        .toPandas()
        .set_index("segment")
        .sort_index()
    )
    assert centroids.to_numpy() == pytest.approx(
        shares.groupby(segments_pdf.segment).mean().to_numpy()
    )
    nearest_segment = centroids.index[
        ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    ]
    assert (nearest_segment == segments_pdf.segment).mean() >= 0.99


@pytest.mark.parametrize("start", [queries.FORECAST_START, date(2025, 3, 10)])
def test_forecast_beats_trailing_mean_baseline(facts, start):
    forecast_pdf = forecast_counts(facts, start).toPandas()
    is_recent = datediff(lit(start), "transaction_date").between(1, 28)
    recent_counts_df = facts.where(is_recent).groupBy("transaction_type").count()
    baseline = forecast_pdf.transaction_type.map(dict(recent_counts_df.collect())) / 28
    assert len(forecast_pdf) == 28 * len(TRANSACTION_TYPES)
    actual = forecast_pdf.actual_count
    assert (forecast_pdf.forecast_count - actual).abs().mean() < (
        baseline - actual
    ).abs().mean()


def test_forecast_uses_only_historical_data(awkward_facts):
    start = queries.FORECAST_START
    history_df = awkward_facts.where(col("transaction_date") < start)
    forecast_df = forecast_counts(awkward_facts, start).drop("actual_count")
    assert_same_rows(
        forecast_df, forecast_counts(history_df, start).drop("actual_count")
    )
    assert forecast_df.where(
        "forecast_count IS NULL OR NOT forecast_count BETWEEN 0 AND 1e9"
    ).isEmpty()


def test_forecast_trains_on_full_history(facts):
    start = queries.FORECAST_START
    recent_df = facts.where(col("transaction_date") >= date(2024, 2, 1))
    full_history_forecast, short_history_forecast = (
        values(forecast_counts(df, start), "forecast_count")
        for df in (facts, recent_df)
    )
    assert full_history_forecast != pytest.approx(short_history_forecast)


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_sample, facts):
    products_df = Layers(spark, str(large_sample)).gold(PRODUCT)
    is_training = col("transaction_date") < queries.TRAIN_BEFORE
    train_df = build_interactions(facts.where(is_training), products_df)
    train_pdf = train_df.toPandas()
    test_interactions = set(
        values(
            build_interactions(facts.where(~is_training), products_df),
            "customer_id",
            "product_id",
        )
    )
    popular_products = train_pdf.product_id.value_counts().index
    baseline = [
        (customer, product)
        for customer, seen_products in train_pdf.groupby("customer_id")
        .product_id.agg(set)
        .items()
        for product in [
            product for product in popular_products if product not in seen_products
        ][:5]
    ]

    def count_customers_with_hits(recommendations) -> int:
        return len(
            {
                customer
                for customer, _ in test_interactions.intersection(recommendations)
            }
        )

    assert count_customers_with_hits(
        values(recommend(train_df), "customer_id", "product_id")
    ) > count_customers_with_hits(baseline)


@pytest.mark.parametrize("rows_per_task", [7, 2048])
def test_recommendations_fill_top_k_with_unseen_products(
    spark, awkward, awkward_facts, rows_per_task
):
    interactions_df = build_interactions(
        awkward_facts, Layers(spark, str(awkward)).gold(PRODUCT)
    )
    seen_by_customer = (
        interactions_df.toPandas().groupby("customer_id").product_id.agg(set)
    )
    catalog = set().union(*seen_by_customer)
    recommendations = dict(
        list(
            recommend(interactions_df, 5, rows_per_task)
            .toPandas()
            .sort_values("place")
            .groupby("customer_id")
        )
    )
    assert set(recommendations) == {
        customer
        for customer, seen_products in seen_by_customer.items()
        if seen_products != catalog
    }
    for customer, top_k in recommendations.items():
        assert list(top_k.place) == list(
            range(1, min(5, len(catalog - seen_by_customer[customer])) + 1)
        )
        assert (
            top_k.product_id.is_unique
            and set(top_k.product_id) <= catalog - seen_by_customer[customer]
        )
        assert np.isfinite(top_k.score).all() and top_k.score.is_monotonic_decreasing


def test_recommends_rare_product_pair_in_large_catalog(spark):
    rng = np.random.default_rng(1)
    interactions = {
        (f"C{customer}", f"P{product}")
        for product in range(1100)
        for customer in rng.choice(2000, 6)
    }
    interactions |= {
        (f"both{index}", product) for index in range(3) for product in ("TA", "TB")
    } | {("one", "TA")}
    recommendations_df = recommend(
        create_local_dataframe(
            spark, sorted(interactions), "customer_id string, product_id string"
        )
    )
    assert values(
        recommendations_df.where("customer_id = 'one' AND place = 1"), "product_id"
    ) == ["TB"]


def test_injected_anomalies_rank_highest_with_correct_reason(spark):
    def make_transaction(account: int, index: int, **overrides) -> dict:
        defaults = dict(
            account_id=f"A{account}",
            amount=str(10**account + index % 3),
            product_id=f"P{account}",
            updated_at=f"2024-01-01 {4 * account:02}:00:00",
        )
        return make_row(TRANSACTION, f"T{account}-{index}", **defaults | overrides)

    # Each injected value is anomalous for its own account but normal for another.
    anomalies = {
        "amount": make_transaction(1, 97, amount="10000"),
        "product": make_transaction(2, 98, product_id="P1"),
    }
    anomalies["hour"] = make_transaction(3, 99, updated_at="2024-01-01 04:00:00")
    rows = [
        make_transaction(account, index)
        for account in range(1, 5)
        for index in range(60)
    ] + list(anomalies.values())
    rows += [
        make_transaction(4, 95, amount="NaN"),
        make_transaction(4, 96, amount="Infinity"),
    ]
    scores_df = compute_anomaly_scores(
        cast_to_schema(bronze(spark, TRANSACTION, rows), TRANSACTION)
    )
    assert values(scores_df.where("NOT finite_amount"), "amount_surprise") == [0, 0]
    top_df = scores_df.where("rank <= 3")
    expected = {reason: row["transaction_id"] for reason, row in anomalies.items()}
    assert dict(values(top_df, "main_reason", "transaction_id")) == expected


def test_every_fact_has_finite_anomaly_score_and_unique_rank(awkward_facts):
    ranked_pdf = compute_anomaly_scores(awkward_facts).toPandas().sort_values("rank")
    assert list(ranked_pdf["rank"]) == list(range(1, awkward_facts.count() + 1))
    assert (
        np.isfinite(ranked_pdf.score).all() and ranked_pdf.score.is_monotonic_decreasing
    )
