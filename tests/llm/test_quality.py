"""Tests for the quadratic discriminant: numerical correctness, edge-case rows and held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql.functions import avg

from assaylake.llm import queries, recipe
from assaylake.llm.quality import GaussianClass, fit_discriminant, quality, statistics
from assaylake.sources.literal import create_local_dataframe
from tests.llm.corpus import documents, make_edge_case_documents, prose


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting synthetic prose."""
    words = prose(seed).split()
    return [
        "### ".join(words),
        "!! ".join(words[:9] * 12).upper(),
        " ".join(words[:1] * 90),
    ][seed % 3]


def test_log_density_matches_reference_formula():
    rng = np.random.default_rng(13)
    mean = rng.normal(size=5)
    points = rng.normal(size=(9, 5))
    covariance = np.cov(rng.normal(size=(5, 40)))
    distances = [
        (point - mean) @ np.linalg.inv(covariance) @ (point - mean) for point in points
    ]
    expected = (
        np.log(12) - np.linalg.slogdet(covariance)[1] / 2 - np.array(distances) / 2
    )
    assert GaussianClass(12, mean, covariance).log_density(points) == pytest.approx(
        expected
    )


def test_model_applies_covariance_shrinkage_and_scores_edge_case_rows(scattered):
    texts = {seed: (junk if seed < 160 else prose)(seed) for seed in range(100, 300)}
    docs_df = documents(scattered, [*make_edge_case_documents(), *texts.items()])
    label_rows = [(seed, int(seed >= 160)) for seed in range(100, 300, 2)] + [
        (None, 0),
        (4, None),
        (100, 0),
    ]
    labels_df = create_local_dataframe(
        scattered, label_rows, "doc_id long, quality int"
    )
    model = fit_discriminant(docs_df, labels_df, pooling=0.5, shrinkage=0.1)

    poor_features, good_features = (
        [statistics(texts[seed].encode()) for seed in range(*bounds, 2)]
        for bounds in [(100, 160), (160, 300)]
    )
    poor_cov, good_cov = (
        np.cov(np.transpose(features), bias=True)
        for features in (poor_features, good_features)
    )
    pooled_cov = 0.3 * poor_cov + 0.7 * good_cov
    assert model.classes[0].mean == pytest.approx(np.mean(poor_features, axis=0))
    assert np.allclose(
        model.classes[0].covariance,
        0.45 * (poor_cov + pooled_cov) + 0.1 * np.diag(np.diag(pooled_cov) + 1e-4),
    )

    scores = docs_df.select("doc_id", quality(docs_df, model)).collect()
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all(
        (score >= recipe.THRESHOLD) == (doc_id >= 160)
        for doc_id, score in scores
        if doc_id in texts
    )


@pytest.mark.parametrize(
    "rows, marks",
    [
        ([], [(1, 1)]),
        ([(1, "a")], []),
        ([(1, "a")], [(1, 0)]),
        ([(1, None), (2, "")], [(1, 0), (2, 1)]),
    ],
)
def test_all_documents_pass_with_degenerate_training_data(spark, rows, marks):
    docs_df = documents(spark, rows)
    model = fit_discriminant(
        docs_df, create_local_dataframe(spark, marks, "doc_id long, quality int")
    )
    assert docs_df.where(quality(docs_df, model) >= recipe.THRESHOLD).count() == len(
        rows
    )


def test_classifies_held_out_documents_accurately(spark, large_sample):
    labels_df = spark.read.parquet(str(large_sample / "labels.parquet"))
    predictions_df = (
        queries.quality_scores(spark, str(large_sample))
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(predictions_df.groupBy("quality").agg(avg("predicted")).collect())
    assert pass_rates[0] < 0.02 and pass_rates[1] > 0.99
