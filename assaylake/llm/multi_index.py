"""Exact nearest-neighbour search in Hamming space using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Bits are assigned round-robin to ``m`` segments, each with its own hash table. Search step ``r`` probes table
``r % m`` for keys that differ from the query's in exactly ``r // m`` bits. Any code not found by step ``r`` differs
in more than ``r`` bits, so a query terminates once its kth verified distance is at most ``r``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np

from assaylake.llm.arrays import expand_ranges, offsets_from_sizes, slices_by_size

_LOOKUP_BATCH_SIZE = 1 << 17


@cache
def _flip_masks(bits: int, flipped: int) -> np.ndarray:
    """Return all bitmasks of width ``bits`` with exactly ``flipped`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << bits)) == flipped)


def _as_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64)


class MultiIndex:
    """A Hamming search index over one or more binary codes, given as the rows of a byte matrix."""

    def __init__(self, codes: np.ndarray) -> None:
        self._bits = 8 * codes.shape[1]
        # Segments of about log2(n) bits give roughly one code per bucket.
        n_segments = math.ceil(self._bits / max(len(codes).bit_length(), 4))
        self._segments = [
            range(segment, self._bits, n_segments) for segment in range(n_segments)
        ]
        self._words, self._keys = _as_words(codes), self._keys_of(codes)
        self._rows = np.argsort(self._keys, axis=1).astype(np.int32)
        self._starts = [
            offsets_from_sizes(np.bincount(keys, minlength=1 << len(bits)))
            for keys, bits in zip(self._keys, self._segments)
        ]

    def _keys_of(self, codes: np.ndarray) -> np.ndarray:
        keys = np.zeros((len(self._segments), len(codes)), np.int32)
        for segment, bits in enumerate(self._segments):
            for bit in bits:
                keys[segment] = keys[segment] << 1 | codes[:, bit // 8] >> bit % 8 & 1
        return keys

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and distances of each query's ``k`` nearest codes, sorted by distance, then row."""
        n_codes = len(self._words)
        n_segments = len(self._segments)
        words = _as_words(queries)
        keys = self._keys_of(queries)
        # Encode each result as distance * n_codes + row, so that a single comparison ranks it.
        top_k = np.full((len(queries), min(k, n_codes)), (self._bits + 1) * n_codes)
        active_queries = np.arange(len(queries))
        for step in count():
            for query_idx, row_idx in self._candidates(
                keys, active_queries, *divmod(step, n_segments)
            ):
                scores = (
                    np.bitwise_count(words[query_idx] ^ self._words[row_idx]).sum(
                        axis=1, dtype=np.int64
                    )
                    * n_codes
                    + row_idx
                )
                improved_idx = np.flatnonzero(scores < top_k[query_idx, -1])
                # Accept a code only at the first step that finds it, which avoids tracking a visited set.
                segment_distances = np.bitwise_count(
                    keys[:, query_idx[improved_idx]]
                    ^ self._keys[:, row_idx[improved_idx]]
                ).astype(np.int64)
                new_idx = improved_idx[
                    (segment_distances.T * n_segments + np.arange(n_segments)).min(
                        axis=1
                    )
                    == step
                ]
                _update_top_k(top_k, query_idx[new_idx], scores[new_idx])
            active_queries = active_queries[top_k[active_queries, -1] // n_codes > step]
            if not len(active_queries):
                return top_k % n_codes, top_k // n_codes

    def _candidates(
        self, keys: np.ndarray, active_queries: np.ndarray, radius: int, segment: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query indices, row indices) whose segment keys differ in exactly ``radius`` bits."""
        masks = _flip_masks(len(self._segments[segment]), radius)
        offsets = self._starts[segment]
        for query_idx in (
            active_queries[span]
            for span in slices_by_size(
                np.full(len(active_queries), len(masks)), _LOOKUP_BATCH_SIZE
            )
        ):
            buckets = (keys[segment, query_idx, None] ^ masks).ravel()
            starts = offsets[buckets]
            sizes = offsets[buckets + 1] - offsets[buckets]
            for span in slices_by_size(sizes, _LOOKUP_BATCH_SIZE):
                probe_idx, positions = expand_ranges(starts[span], sizes[span])
                yield query_idx[(span.start + probe_idx) // len(masks)], self._rows[
                    segment
                ][positions]


def _update_top_k(top_k: np.ndarray, query_idx: np.ndarray, scores: np.ndarray) -> None:
    updated_queries = np.unique(query_idx)
    k = top_k.shape[1]
    query_idx = np.concatenate([query_idx, updated_queries.repeat(k)])
    scores = np.concatenate([scores, top_k[updated_queries].ravel()])
    order = np.lexsort((scores, query_idx))
    top_k[updated_queries] = scores[order][
        np.searchsorted(query_idx[order], updated_queries)[:, None] + np.arange(k)
    ]
