"""Tests that SimHash fingerprints, bit-sliced comparison and grouping match brute-force implementations."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from assaylake.llm import queries
from assaylake.llm.bit_slices import near_pairs
from assaylake.llm.simhash import (
    fingerprint,
    fingerprint_groups,
    near_duplicates,
    table_masks,
)
from assaylake.sources.literal import create_local_dataframe
from tests.llm.corpus import documents, make_edge_case_documents, prose

ALL_BITS = 2**64 - 1


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def compute_reference_groups(rows, radius=4) -> Counter:
    """Label each (doc_id, unsigned fingerprint) row with the minimum doc_id in its connected component."""
    components = {code: {code} for _, code in rows}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= radius and components[left] is not components[
            right
        ]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    rows_with_id = [(doc_id, code) for doc_id, code in rows if doc_id is not None]
    component_ids = {
        code: min(
            (
                other_id
                for other_id, other_code in rows_with_id
                if other_code in components[code]
            ),
            default=None,
        )
        for code in components
    }
    return Counter((doc_id, code, component_ids[code]) for doc_id, code in rows)


def flip_random_bits(
    rng: random.Random, code: int, num_bits: int, among: int = 64
) -> int:
    return code ^ sum(1 << bit for bit in rng.sample(range(among), num_bits))


def to_int64(codes) -> np.ndarray:
    return np.array(codes, np.uint64).view(np.int64)


def test_fingerprints_match_reference_implementation():
    texts = [
        "",
        " \n",
        "one",
        "One  TWO\x0bthree",
        "a b c d",
        "a b c d e",
        "É é x y z",
        "a " * 9,
        prose(1, 70_000),
    ]
    assert [fingerprint(text.encode(), 4) & ALL_BITS for text in texts] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20, 63])
def test_near_pairs_match_brute_force_hamming_search(radius):
    rng = random.Random(radius)
    codes = [
        flip_random_bits(rng, 0xF123456789ABCDEF, rng.randrange(min(radius + 3, 65)))
        for _ in range(300)
    ]
    starts, stops = np.sort([[rng.randrange(301), rng.randrange(301)] for _ in codes]).T
    actual = [
        pair
        for batch in near_pairs(to_int64(codes), starts, stops, radius)
        for pair in zip(*batch)
    ]
    candidate_pairs = ((i, j) for i in range(300) for j in range(starts[i], stops[i]))
    assert sorted(actual) == [
        (i, j)
        for i, j in candidate_pairs
        if (codes[i] ^ codes[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("codes", [0, 10**7, 10**10, 10**15])
def test_four_bit_differences_are_masked_out_by_at_least_one_table(codes):
    rng = random.Random(8)
    masks = table_masks(codes, 4, 1024)
    differences = [flip_random_bits(rng, 0, 4) for _ in range(3000)]
    assert all(
        any(not mask & difference for mask in masks) for difference in differences
    )


def test_groups_match_brute_force_with_chains_and_skewed_bucket(scattered):
    rng = random.Random(9)
    chain = [rng.getrandbits(64)]
    for _ in range(40):
        chain.append(flip_random_bits(rng, chain[-1], 4))
    skewed_codes = [
        flip_random_bits(rng, 1 << 63, rng.randrange(7), among=24) for _ in range(500)
    ]
    codes = (
        chain
        + skewed_codes
        + [
            flip_random_bits(rng, chain[0], 5),
            *[77] * 300,
            *(rng.getrandbits(64) for _ in range(100)),
        ]
    )
    rng.shuffle(codes)
    rows = [(doc_id, 0, code) for doc_id, code in enumerate(to_int64(codes).tolist())]
    result_df = fingerprint_groups(
        create_local_dataframe(
            scattered, rows, "doc_id long, text_hash long, fingerprint long"
        ),
        4,
        16,
    )
    assert Counter(
        (r.doc_id, r.fingerprint & ALL_BITS, r.component_id)
        for r in result_df.collect()
    ) == compute_reference_groups(list(enumerate(codes)))


@pytest.mark.parametrize(
    "rows",
    [[*make_edge_case_documents(), (20, prose(4, 59_990))], []],
    ids=["odd", "none"],
)
def test_groups_edge_case_rows(spark, rows):
    actual = near_duplicates(documents(spark, rows)).collect()
    expected = compute_reference_groups(
        [(doc_id, plain_fingerprint(text)) for doc_id, text in rows]
    )
    assert (
        Counter(
            (row.doc_id, row.fingerprint & ALL_BITS, row.component_id) for row in actual
        )
        == expected
    )


def test_sample_groups_match_brute_force(spark, sample):
    rows = pq.read_table(sample / "documents.parquet").to_pylist()
    expected = compute_reference_groups(
        [(row["doc_id"], plain_fingerprint(row["text"])) for row in rows]
    )
    actual = queries.near_duplicate_groups(spark, str(sample)).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (doc_id, f"{code:016x}", component_id)
        for doc_id, code, component_id in expected
    )
