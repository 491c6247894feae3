"""Tests for text normalization, term matching and lexicon fitting. The insults and obfuscations are synthetic."""

import random
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from assaylake.llm import queries, recipe
from assaylake.llm.folding import folded_words
from assaylake.llm.toxicity import Lexicon, fit_lexicon, toxicity
from assaylake.sources.literal import create_local_dataframe
from tests.llm.corpus import documents, make_edge_case_documents, prose

LEXICON = Lexicon(
    {"noodle": 9.0, "snork*": 5.0, "wet sock": 7.0},
    exceptions=["noodle soup", "snorkel*"],
)


@pytest.mark.parametrize(
    "disguise",
    [
        "NOODLE",
        "n00dl3",
        "nооdlе",
        "ΝΟΟDLΕ",
        "ｎｏｏｄｌｅ",
        "noo​dl̶e!!",
        "(𝐧𝐨𝐨𝐝𝐥𝐞)$$$",
    ],
)
def test_matches_obfuscated_words(disguise):
    assert list(LEXICON.densities(f"you {disguise}, you")) == ["noodle"]


@pytest.mark.parametrize(
    "text, terms",
    [
        ("b1ix", {"blix"}),
        ("bl1x b11x b!!x", {"blix"}),
        ("biix bllx b1lx", set()),
        ("9r1m2", {"grimz", "grlmz"}),
        ("grimz", {"grimz"}),
        ("b1ix o1l", set()),
    ],
)
def test_ambiguous_leetspeak_matches_i_or_l_but_letters_match_exactly(text, terms):
    lexicon = Lexicon(
        dict.fromkeys(["blix", "grimz", "grlmz"], 1.0), exceptions=["blix oil"]
    )
    assert set(lexicon.densities(text)) == terms


def test_normalization_preserves_numbers_and_accented_letters():
    assert folded_words("Pay $455 in 2031, señor! $n0rk h!t") == [
        "pay",
        "$455",
        "in",
        "2031",
        "señor",
        "snork",
        "hit",
    ]


def test_terms_match_whole_words_stems_and_phrases_outside_exceptions():
    text = (
        "noodles unsnork snorking Wet\n sock, noodle soup noodle noodle soup snorkeling"
    )
    assert LEXICON.densities(text) == dict.fromkeys(
        ["snork*", "wet sock", "noodle"], 100 / 111
    )


def test_score_depends_on_term_density_regardless_of_position():
    filler = prose(1, 5000)
    texts = ["noodle", f"{filler} noodle", filler + " noodle" * 60, filler]
    short_score, diluted_score, toxic_suffix_score, clean_score = LEXICON.scores(
        pa.array(texts)
    ).to_pylist()
    assert (
        min(short_score, toxic_suffix_score) > 0.9
        and 0.05 > diluted_score > clean_score > 0
    )


def test_fit_lexicon_handles_edge_case_rows_and_many_near_duplicates(scattered):
    rng = random.Random(12)
    toxic_texts = [
        f"{prose(seed)} {rng.choice(['zorgle', 'quimby'])} blixt{'xyz'[seed % 3]}"
        for seed in range(40)
    ]
    near_duplicates = [
        f"{prose(999, 400)} zorgle zorgle quimby harmless {i}" for i in range(100)
    ]
    examples = [(text, 1) for text in toxic_texts + near_duplicates] + [
        (prose(seed), 0) for seed in range(100, 400)
    ]
    docs_df = documents(
        scattered,
        make_edge_case_documents()
        + [(100 + i, text) for i, (text, _) in enumerate(examples)],
    )
    label_rows = [(100 + i, label) for i, (_, label) in enumerate(examples)]
    label_rows += [(None, 1), (1, None), (6, 0), (6, 0), (7, 5)]
    lexicon = fit_lexicon(
        docs_df, create_local_dataframe(scattered, label_rows, "doc_id long, toxic int")
    )

    assert not lexicon.densities(f"{prose(999, 400)} harmless")
    scores = docs_df.select("doc_id", toxicity(docs_df, lexicon)).collect()
    assert len(scores) == docs_df.count()
    assert sorted(
        doc_id for doc_id, score in scores if score >= recipe.THRESHOLD
    ) == list(range(100, 240))


def test_learns_rare_term_among_thousands_of_frequent_terms(spark):
    common_terms = ["".join(letters) for letters in product("bcdfghjkmnpqrv", repeat=3)]
    toxic_texts = [" ".join([*common_terms[i % 30 :: 30], str(i)]) for i in range(180)]
    rare_term_texts = [f"{prose(seed)} zorgle zorgle" for seed in range(3)]
    examples = [(text, 1) for text in toxic_texts + rare_term_texts] + [
        (prose(seed), 0) for seed in range(100, 700)
    ]
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    label_rows = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    lexicon = fit_lexicon(
        docs_df, create_local_dataframe(spark, label_rows, "doc_id long, toxic int")
    )

    assert [term for term in lexicon.weights if term.startswith("zor")] == ["zorgle"]
    toxic_score, clean_score = lexicon.scores(
        pa.array([f"{prose(900)} zorgle zorgle", prose(900)])
    ).to_pylist()
    assert toxic_score >= recipe.THRESHOLD > clean_score


@pytest.mark.parametrize(
    "rows, marks",
    [([], [(1, 1)]), ([(1, "a")], []), ([(1, "a"), (2, "a c")], [(1, 1), (2, 1)])],
)
def test_flags_nothing_when_training_data_is_missing_a_class(spark, rows, marks):
    docs_df = documents(spark, rows)
    lexicon = fit_lexicon(
        docs_df, create_local_dataframe(spark, marks, "doc_id long, toxic int")
    )
    assert docs_df.where(toxicity(docs_df, lexicon) < recipe.THRESHOLD).count() == len(
        rows
    )


def test_held_out_precision_and_recall_are_high(spark, large_sample):
    labels_df = spark.read.parquet(str(large_sample / "labels.parquet"))
    predictions_df = (
        queries.toxicity_scores(spark, str(large_sample))
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    predicted_positives, actual_positives, true_positives = predictions_df.agg(
        F.sum("predicted"), F.sum("toxic"), F.sum(expr("predicted * toxic"))
    ).first()
    assert (
        true_positives / predicted_positives > 0.93
        and true_positives / actual_positives > 0.93
    )
