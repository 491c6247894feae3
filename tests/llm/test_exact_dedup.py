"""Test exact deduplication using Patricia tries, with and without spilling."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from assaylake.llm import queries
from assaylake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from assaylake.llm.patricia import Entry, PatriciaTrie
from assaylake.sql_definitions import build_sql
from tests.comparison import assert_matches_sql
from tests.llm.corpus import documents, make_edge_case_documents, prose


def compute_reference_groups(rows) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            doc_id,
            ids[0],
            len(ids),
            i == 0,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, ids in ids_by_text.items()
        for i, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize("max_bytes", [0, 5000, 1 << 30])
def test_trie_spills_all_or_no_entries_per_key(max_bytes):
    rng = random.Random(6)
    keys = [bytes(rng.choices(b"ab\x00", k=rng.randrange(6))) for _ in range(2000)]
    keys += [b"a" * length + b"b" for length in range(1500)]
    rng.shuffle(keys)
    trie = PatriciaTrie(max_bytes)
    spilled = [
        key
        for i, key in enumerate(keys)
        for key, _ in trie.insert(key, Entry((-i,), 1))
    ]
    in_memory = dict(trie.terminals())

    assert in_memory and bool(spilled) == (max_bytes < 1 << 30)
    assert sum(map(len, in_memory)) <= max(
        max_bytes, 1 << 21
    ) and in_memory.keys().isdisjoint(spilled)
    assert Counter(spilled) + Counter(
        {key: len(node.entries) for key, node in in_memory.items()}
    ) == Counter(keys)
    last_index_by_key = {key: i for i, key in enumerate(keys)}
    assert all(
        node.owner == (-last_index_by_key[key],) for key, node in in_memory.items()
    )


@pytest.mark.parametrize("trie_bytes", [1 << 26, 3000])
def test_groups_duplicates_with_edge_cases_and_hot_key(scattered, trie_bytes):
    hot_key_rows = [(doc_id, "the  hot\ttext") for doc_id in range(1000, 1200)]
    rows = (
        make_edge_case_documents()
        + hot_key_rows
        + [(doc_id, prose(doc_id % 150, 9)) for doc_id in range(100, 500)]
    )
    result_df = exact_duplicates(
        documents(scattered, rows), bucket_texts=128, trie_bytes=trie_bytes
    )
    assert Counter(
        map(tuple, result_df.drop("text_hash").collect())
    ) == compute_reference_groups(rows)


def test_normalizes_only_whitespace_runs(spark):
    rows = enumerate(["a b", "a\r\n b", " a b", "a b ", "A b", "a b", "ab"])
    assert sorted(
        row.doc_id for row in drop_exact_duplicates(documents(spark, rows)).collect()
    ) == [0, 2, 3, 4, 5, 6]


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []


def test_matches_reference_sql_on_sample(spark, sample):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, str(sample)),
        sample,
        build_sql("exact_duplicate_groups"),
    )
