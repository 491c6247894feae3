"""Round-trip tests for Re-Pair grammar compression and the sharded token store."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from assaylake.llm import queries, recipe
from assaylake.llm.grammar import Grammar
from assaylake.llm.token_store import TokenStore
from tests.llm.corpus import documents, make_edge_case_documents, prose

RNG = np.random.default_rng(3)
SHARDS = {
    "empty": [],
    "one id": [5],
    "one id repeated": [0] * 1001,
    "runs": np.repeat(RNG.integers(3, size=900), RNG.integers(1, 9, size=900)),
    "two ids": RNG.integers(2, size=5000),
    "a repeated passage": np.tile(RNG.integers(50_000, size=300), 40),
    "no repeats": np.arange(70_000),
}


@pytest.mark.parametrize("name", SHARDS)
def test_decodes_arbitrary_shard_ranges(name):
    ids = list(SHARDS[name])
    grammar = Grammar.from_bytes(Grammar.compress(np.array(ids)).to_bytes())
    assert grammar.extract(0, len(grammar)).tolist() == ids
    for start, stop in np.sort(RNG.integers(len(ids) + 1, size=(50, 2))):
        assert grammar.extract(start, stop).tolist() == ids[start:stop]


def test_replaces_most_frequent_pair_first_and_nests_rules():
    grammar = Grammar.compress(np.array([1, 2, 3, 9] * 50 + [2, 3, 8] * 20))
    assert grammar.rules[0].tolist() == [2, 3]
    assert (
        grammar.lengths.max() >= 16 and len(grammar.symbols) + grammar.rules.size < 50
    )


def test_rejects_truncated_bytes_and_out_of_bounds_ranges():
    grammar = Grammar.compress(np.arange(9))
    with pytest.raises(ValueError):
        Grammar.from_bytes(grammar.to_bytes()[:-1])
    with pytest.raises(IndexError):
        grammar.extract(0, 10)


def test_edge_case_rows_round_trip_in_order_and_support_range_reads(
    scattered, tmp_path, library_ids
):
    rows = make_edge_case_documents() + [
        (doc_id, prose(doc_id, 30)) for doc_id in range(100, 200)
    ]
    store = TokenStore(scattered, str(tmp_path / "the store"))
    store.write(documents(scattered, rows), recipe.document_encoder(), shard_tokens=700)
    actual = sorted(store.read().collect(), key=lambda row: row.start)

    assert store.shards().select("part").distinct().count() > 1
    assert Counter((row.doc_id, row.ids) for row in actual) == Counter(
        (doc_id, np.array(library_ids(text), "<u4").tobytes()) for doc_id, text in rows
    )
    assert [row.doc_id for row in actual] == [None] * 3 + sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    )
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]
    assert Counter(store.read((7, 130)).collect()) == Counter(
        row for row in actual if 7 <= (row.doc_id or 0) <= 130
    )


def test_empty_store_is_readable_and_rejects_overwrite(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), recipe.document_encoder())
    assert store.read().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, [(1, "late")]), recipe.document_encoder())


def test_sample_round_trips(spark, sample, library_ids):
    expected, start = [], 0
    for row in (
        pq.read_table(sample / "documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(library_ids(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.stored_token_ids(spark, str(sample)).collect()))
        == expected
    )
