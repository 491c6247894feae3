"""Test that multi-index hashing returns the same nearest neighbors as a brute-force search."""

import random
from collections import Counter

import numpy as np
import pytest

from assaylake.llm import queries
from assaylake.llm.hamming_search import nearest_codes, sign_code
from assaylake.llm.multi_index import MultiIndex
from assaylake.sources.literal import create_local_dataframe
from assaylake.sql_definitions import build_sql
from tests.comparison import assert_matches_sql
from tests.llm.corpus import add_conflicting_columns


def make_codes_df(spark, rows):
    return add_conflicting_columns(
        create_local_dataframe(spark, rows, "id long, code binary").repartition(3)
    )


@pytest.mark.parametrize(
    "width, size, k",
    [(1, 1, 3), (1, 700, 20), (3, 40, 50), (8, 5000, 10), (33, 900, 5)],
)
def test_index_search_matches_brute_force(width, size, k):
    rng = np.random.default_rng(width)
    codes = rng.integers(256, size=(size, width), dtype=np.uint8)
    codes[: size // 3, 1:] = 7
    query_codes = np.concatenate(
        [codes[::97], ~codes[:1], rng.integers(256, size=(20, width), dtype=np.uint8)]
    )
    distances = np.unpackbits(query_codes[:, None] ^ codes, axis=2).sum(axis=2)
    neighbor_indices, neighbor_distances = MultiIndex(codes).search(query_codes, k)
    assert (
        neighbor_indices.tolist()
        == np.argsort(distances, axis=1, kind="stable")[:, :k].tolist()
    )
    assert neighbor_distances.tolist() == np.sort(distances, axis=1)[:, :k].tolist()


def test_sharded_search_matches_brute_force_on_edge_cases(scattered):
    rng = random.Random(10)
    corpus = [
        (code_id, rng.randbytes(2) if code_id % 3 else b"ho") for code_id in range(400)
    ]
    corpus += [
        (400, None),
        (401, b""),
        (402, b"w" * 300),
        (403, b"x" * 300),
        (None, b"hp"),
        (404, b"hp"),
        (404, b"hp"),
    ]
    query_rows = [*corpus[::25], *corpus[400:], (500, b"no match")]

    expected = Counter()
    for query_id, query in query_rows:
        neighbors = sorted(
            (
                (
                    int.from_bytes(query, "big") ^ int.from_bytes(code, "big")
                ).bit_count(),
                code_id is None,
                code_id,
            )
            for code_id, code in corpus
            if query and code and len(code) == len(query)
        )
        expected.update(
            (query_id, rank, code_id, distance)
            for rank, (distance, _, code_id) in enumerate(neighbors[:4], 1)
        )
    result_df = nearest_codes(
        make_codes_df(scattered, query_rows),
        make_codes_df(scattered, corpus),
        4,
        shard_codes=90,
        block_queries=8,
    )
    assert Counter(map(tuple, result_df.collect())) == expected


@pytest.mark.parametrize("asked, corpus", [([], [(1, b"a")]), ([(1, b"a")], [])])
def test_empty_queries_or_corpus_returns_no_rows(spark, asked, corpus):
    assert (
        nearest_codes(
            make_codes_df(spark, asked), make_codes_df(spark, corpus)
        ).collect()
        == []
    )


def test_sign_code_sets_bits_for_positive_values(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.1, -0.1, 5.0], [], None]
    codes_df = create_local_dataframe(
        spark, zip(vectors), "vector array<double>"
    ).select(sign_code("vector"))
    assert [code for (code,) in codes_df.collect()] == [
        bytes([0b10000110, 0b10000000]),
        None,
        None,
    ]


def test_matches_reference_sql_on_sample(spark, large_sample):
    result_df = queries.nearest_sign_codes(spark, str(large_sample))
    assert_matches_sql(result_df, large_sample, build_sql("nearest_sign_codes"))
