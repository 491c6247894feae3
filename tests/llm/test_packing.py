"""Tests for best-fit decreasing packing: each token is in one piece, and sequences are contiguous and nearly full."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from assaylake.llm import queries, recipe
from assaylake.llm.packing import OpenWindows, pack, padded_sequences
from tests.llm.corpus import documents, make_edge_case_documents, prose


def get_window_token_counts(pieces, window_size) -> list[int]:
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert max(token_counts.values()) <= window_size
    return list(token_counts.values())


def compute_reference_chunks(rows, library_ids, window_size) -> Counter:
    encoded = [(doc_id, np.array(library_ids(text), "<u4")) for doc_id, text in rows]
    return Counter(
        (doc_id, start, len(ids), ids[start : start + window_size].tobytes())
        for doc_id, ids in encoded
        for start in range(0, len(ids), window_size)
    )


def test_open_windows_returns_best_fit_window():
    rng = random.Random(2)
    windows = OpenWindows(100)
    remaining_capacities = {}
    for i in range(3000):
        length = rng.randint(1, 100)
        best_fit_capacity = min(
            (
                capacity
                for capacity in remaining_capacities.values()
                if capacity >= length
            ),
            default=100,
        )
        sequence_id, capacity = windows.take_tightest(length) or (i, 100)
        assert (
            capacity == best_fit_capacity == remaining_capacities.get(sequence_id, 100)
        )
        remaining_capacities[sequence_id] = capacity - length
        windows.add(sequence_id, capacity - length)


def test_single_pool_matches_reference_best_fit_decreasing(spark, library_ids):
    rows = [(doc_id, prose(doc_id, 1 + doc_id % 53)) for doc_id in range(200)]
    expected = []
    for length in sorted(
        (len(ids) // 4 for *_, ids in compute_reference_chunks(rows, library_ids, 64)),
        reverse=True,
    ):
        best_fit_count = max(
            (token_count for token_count in expected if token_count + length <= 64),
            default=0,
        )
        if best_fit_count:
            expected.remove(best_fit_count)
        expected.append(best_fit_count + length)
    pieces = pack(documents(spark, rows), recipe.document_encoder(), 64).collect()
    assert sorted(get_window_token_counts(pieces, 64)) == sorted(expected)


def test_edge_case_rows_keep_all_tokens_regardless_of_partitioning(
    scattered, library_ids
):
    rows = make_edge_case_documents() + [(11, "the same row")] * 40
    first, second = (
        pack(documents(scattered, rows, n), recipe.document_encoder(), 500, 4).collect()
        for n in (1, 4)
    )
    get_window_token_counts(first, 500)
    assert Counter(
        (p.doc_id, p.start, p.doc_tokens, p.ids) for p in first
    ) == compute_reference_chunks(rows, library_ids, 500)
    assert Counter(first) == Counter(second)


def test_empty_input_returns_no_pieces(spark):
    assert pack(documents(spark, []), recipe.document_encoder()).collect() == []


def test_pads_sequences_unless_length_is_power_of_two(spark, library_ids):
    texts = {1: "a b c d e f", 2: "g", 3: "h i j k l m n"}
    pieces_df = pack(
        documents(spark, texts.items()), recipe.document_encoder(), 9
    ).where("doc_id != 2")
    sequences = padded_sequences(pieces_df, 300, 9).collect()
    actual = {
        tuple(row.doc_ids): np.frombuffer(row.ids, "<u4").tolist() for row in sequences
    }
    assert actual == {
        (1,): [*library_ids(texts[1]), 300, 300],
        (3,): library_ids(texts[3]),
    }


def test_packs_entire_sample_with_little_padding(spark, sample, library_ids):
    pieces = queries.packed_pieces(spark, str(sample)).collect()
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(sample / "documents.parquet").to_pylist()
    ]
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in compute_reference_chunks(rows, library_ids, 2048)
    ]
    assert sorted(
        (p.doc_id, p.start, p.doc_tokens, p.ids_crc32) for p in pieces
    ) == sorted(expected)
    assert np.mean(get_window_token_counts(pieces, 2048)) > 0.99 * 2048
