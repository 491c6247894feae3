"""Tests that pipeline stages compose, handle edge-case rows and never train on held-out labels."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from assaylake.llm import queries
from assaylake.llm.documents import select_matching_docs, text_hash
from assaylake.session import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    get_executed_plan,
    prose,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_filters_deduplicates_and_packs_sample(spark, sample, library_ids):
    docs_df, labels_df = (
        spark.read.parquet(str(sample / f"{name}.parquet"))
        for name in ("documents", "labels")
    )
    packed_lengths = dict(
        corpus_pipeline.run(spark, str(sample))
        .groupBy("doc_id")
        .sum("length")
        .collect()
    )
    groups_df = queries.near_duplicate_groups(spark, str(sample))
    rows = docs_df.join(groups_df, "doc_id").join(labels_df, "doc_id", "left").collect()
    group_sizes = Counter(row.component_id for row in rows)

    def get_packed_fraction(predicate) -> float:
        packed_flags = [row.doc_id in packed_lengths for row in rows if predicate(row)]
        return sum(packed_flags) / len(packed_flags)

    assert (
        get_packed_fraction(lambda row: row.toxic == 1) < 0.1
        and get_packed_fraction(lambda row: row.quality == 0) < 0.03
    )
    assert (
        get_packed_fraction(
            lambda row: (row.toxic, row.quality, group_sizes[row.component_id])
            == (0, 1, 1)
        )
        > 0.98
    )
    assert len(
        {row.fingerprint for row in rows if row.doc_id in packed_lengths}
    ) == len(packed_lengths)
    assert packed_lengths == {
        row.doc_id: len(library_ids(row.text))
        for row in rows
        if row.doc_id in packed_lengths
    }


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "none"])
def test_stages_handle_edge_case_rows_and_preserve_columns(spark, tmp_path, rows):
    spark.sql("SELECT 6L AS doc_id, 1 AS quality, 0 AS toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = documents(spark, rows)
    deduplicated_ids = [1, 3, 4, 5, -9, 7, 7, None, 2**62] if rows else []
    expected = {
        "toxicity": [doc_id for doc_id, _ in rows],
        "quality": [doc_id for doc_id, _ in rows],
        "exact_dedup": deduplicated_ids,
        "simhash_dedup": [doc_id for doc_id in deduplicated_ids if doc_id != 3],
    }
    for stage_name, doc_ids in expected.items():
        result_df = materialize(STAGES[stage_name](spark, docs_df, str(tmp_path)))
        assert result_df.columns == docs_df.columns
        assert Counter(
            (row.doc_id, row.kept) for row in result_df.collect()
        ) == Counter((doc_id, "kept") for doc_id in doc_ids)
    assert STAGES["packing"](spark, docs_df, str(tmp_path)).where(
        "start = 0"
    ).count() == len(rows)


def test_select_matching_docs_shuffles_rows_once(scattered, sample):
    docs_df = scattered.read.parquet(str(sample / "documents.parquet"))
    matched_df = select_matching_docs(
        docs_df, materialize(docs_df.select("doc_id", text_hash()))
    )
    assert (
        get_executed_plan(matched_df).count("Exchange") == 2
    ), "one for the rows and one for the verdicts"


def test_keeps_one_document_per_near_duplicate_group(spark, tmp_path):
    rows = [(3, prose(1, 4000)), (2, prose(1, 4000) + " and more"), (1, prose(2, 4000))]
    deduplicated_df = STAGES["simhash_dedup"](
        spark, documents(spark, rows), str(tmp_path)
    )
    assert sorted(
        map(tuple, deduplicated_df.select("doc_id", "text").collect())
    ) == sorted(rows[1:])


@pytest.mark.parametrize(
    "query, folds, fold",
    [(queries.toxicity_scores, 4, 2), (queries.quality_scores, 5, 0)],
)
def test_scores_ignore_held_out_labels_and_extra_columns(
    spark, sample, tmp_path, query, folds, fold
):
    docs_df, labels_df = (
        spark.read.parquet(str(sample / f"{name}.parquet"))
        for name in ("documents", "labels")
    )
    before = query(spark, str(sample)).orderBy("doc_id").collect()
    assert [row.held_out for row in before] == [
        zlib.crc32(b"%d" % n) % folds == fold for n in range(docs_df.count())
    ]

    is_held_out = col("doc_id").isin([row.doc_id for row in before if row.held_out])
    flipped_labels = {
        name: when(is_held_out, 1 - col(name)).otherwise(col(name))
        for name in ("quality", "toxic")
    }
    labels_df.withColumns(flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    after = query(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.score for row in after] == pytest.approx([row.score for row in before])
