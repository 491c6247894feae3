"""Near-duplicate detection with SimHash (Charikar, 2002; Manku et al., 2007).

Only distinct fingerprints are compared, so exact duplicates add no comparisons. Fingerprints within the Hamming
radius differ in at most that many bit segments, so one *hash table* per combination of matching segments guarantees
that they share a bucket. Buckets are searched by bit-sliced comparison, and large buckets are split into tiles
across tasks without losing any match. Tasks emit a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from assaylake.llm.arrays import expand_ranges, list_offsets
from assaylake.llm.bit_slices import BITS, unpack_bits, near_pairs
from assaylake.llm.documents import select_id_and_text, select_matching_docs, text_hash
from assaylake.llm.workers import prepare_executors
from assaylake.operators.components import assign_connected_components
from assaylake.operators.joins import lookup_join
from assaylake.session import materialize

_SEED = 42
_HASH_BATCH_SIZE = (1 << 16) - 1
_MAX_TABLES = 128


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Compute the SimHash as a signed integer: the bits set in over half of the shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. Text with fewer than ``shingle_size`` words forms a single
    shingle, and text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_size, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_votes = np.zeros(BITS, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), np.uint64)):
        bit_votes += 2 * unpack_bits(hash_batch).sum(axis=0, dtype=np.uint16).astype(
            np.int64
        ) - len(hash_batch)
    return int.from_bytes(
        np.packbits(bit_votes > 0, bitorder="little").tobytes(), "little", signed=True
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_size: int = 4096
) -> DataFrame:
    """Group documents whose fingerprints are within Hamming distance ``radius``, directly or transitively.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (a signed 64-bit integer), ``component_id`` (the group's
    smallest id), ``kept`` (true for the group's first row and its exact duplicates with the same id) and ``text_hash``.
    A task compares about ``tile_size`` by ``tile_size`` fingerprints at a time; this does not affect the result.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Rows with duplicate ids are
    grouped independently by text. ``component_id`` is null only if every id in the group is null. Empty input returns
    no rows, and extra columns are ignored.
    """
    if shingle_words < 1 or not 0 <= radius < BITS:
        raise ValueError(
            f"shingle_words must be positive, and radius from 0 to {BITS - 1}."
        )
    prepare_executors(docs.sparkSession)

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    hashed_docs = materialize(
        select_id_and_text(docs).select(
            "doc_id", text_hash(), fingerprint_udf("text").alias("fingerprint")
        )
    )
    return fingerprint_groups(hashed_docs, radius, tile_size)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep one row per ``near_duplicates`` group, preserving all input columns."""
    return select_matching_docs(
        docs, near_duplicates(docs, shingle_words, radius).where("kept")
    )


def fingerprint_groups(
    hashed_docs: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Compute ``near_duplicates`` groups from materialized ``doc_id``, ``text_hash`` and ``fingerprint`` rows."""
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    masks = table_masks(hashed_docs.count(), radius, max(1, tile_size // 4))
    tiles = _build_tiles(hashed_docs.select("fingerprint").distinct(), masks, tile_size)
    forest = tiles.mapInArrow(
        lambda batches: _spanning_forests(batches, radius),
        "fingerprint long, root long",
    )
    # A task retry may produce different trees for the same groups, so materialize them before any shuffle.
    components = assign_connected_components(
        materialize(forest), "fingerprint", "root", "group"
    )

    joined = lookup_join(
        hashed_docs,
        components.select("fingerprint", "group").distinct(),
        ["fingerprint"],
    )
    grouped = materialize(joined.withColumn("group", coalesce("group", "fingerprint")))
    return lookup_join(
        grouped, grouped.groupBy("group").agg(F.min(sort_key).alias("first")), ["group"]
    ).select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("kept"),
        "text_hash",
    )


def table_masks(n_codes: int, radius: int, target_bucket_size: int) -> list[int]:
    """Return bit masks such that any two codes within ``radius`` are equal under at least one mask.

    More segments mean more tables with smaller buckets. Uses the fewest tables that keep the mean bucket size within
    ``target_bucket_size`` for uniformly distributed codes, so the work per code stays constant as the corpus grows.
    """
    n_segments = radius + 1
    while n_codes >> BITS * (n_segments - radius) // n_segments > target_bucket_size:
        if n_segments == BITS or math.comb(n_segments + 1, radius) > _MAX_TABLES:
            break
        n_segments += 1
    segment_masks = [
        sum(1 << bit for bit in range(segment, BITS, n_segments))
        for segment in range(n_segments)
    ]
    return (
        np.array(
            list(map(sum, combinations(segment_masks, n_segments - radius))), np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _build_tiles(
    fingerprints: DataFrame, masks: list[int], tile_size: int
) -> DataFrame:
    """Build one row per tile, where the first ``probes`` entries of ``codes`` are compared with the rest.

    If all entries are probes, they are compared pairwise.
    """
    bucket_keys = ["mask", "key"]
    masked = fingerprints.withColumn("mask", explode(lit(masks).cast("array<long>")))
    bucketed = masked.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
    large_buckets = (
        bucketed.groupBy(*bucket_keys)
        .agg(ceil(count("*") / tile_size).alias("slices"))
        .where("slices > 1")
    )

    n_slices = coalesce("slices", lit(1))
    sliced = lookup_join(bucketed, large_buckets, bucket_keys).select(
        *bucket_keys,
        "fingerprint",
        pmod(xxhash64("fingerprint"), n_slices).alias("own"),
        explode(sequence(lit(0), n_slices - 1)).alias("other"),
    )

    def collect_codes(condition: Column) -> Column:
        return collect_list(when(condition, col("fingerprint")))

    is_probe = col("own") <= col("other")
    tiles = sliced.groupBy(
        *bucket_keys, least("own", "other"), greatest("own", "other")
    ).agg(
        concat(collect_codes(is_probe), collect_codes(~is_probe)).alias("codes"),
        count_if(is_probe).alias("probes"),
    )
    return tiles.where(size("codes") > 1).select("codes", "probes")


def _spanning_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """For each batch of tiles, yield every matched fingerprint with its union-find root."""
    for batch in batches:
        codes = batch["codes"].flatten().to_numpy()
        offsets = list_offsets(batch["codes"])
        tile_indices, positions = expand_ranges(offsets[:-1], np.diff(offsets))
        probe_stop = (offsets[:-1] + batch["probes"].to_numpy())[tile_indices]
        stop = offsets[1:][tile_indices]
        start = np.select(
            [probe_stop == stop, positions < probe_stop],
            [positions + 1, probe_stop],
            stop,
        )

        unique_codes, nodes = np.unique(codes, return_inverse=True)
        roots = np.arange(len(unique_codes))
        for left, right in near_pairs(codes, start, stop, radius):
            roots = _union_roots(roots, nodes[left], nodes[right])
        has_match = np.bincount(roots)[roots] > 1
        yield pa.record_batch(
            [unique_codes[has_match], unique_codes[roots[has_match]]],
            names=["fingerprint", "root"],
        )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find over the edges: attach each root to its smallest neighbour, then compress paths."""
    while len(unmerged_edges := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged_edges]]
        right = roots[right[unmerged_edges]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
