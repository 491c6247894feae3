"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000), with random access.

Each pass replaces a whole frequency band of the most common pairs instead of a single pair, so it can be vectorized.
Where two occurrences overlap, the more frequent pair takes precedence, as it would in the sequential algorithm.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from assaylake.llm.arrays import hash_slots, offsets_from_sizes, sliding_view
from assaylake.llm.tokens import ID_TYPE

# Magic bytes, bytes per value, then the counts of terminals, rules and top-level symbols.
_HEADER = struct.Struct("<4sBQQQ")
_MAGIC = b"RPG1"

# A frequency band extends from the highest pair count down to that count divided by this factor.
_BAND = 8


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below ``terminals`` are token ids; ``terminals + i`` expands to the pair ``rules[i]``.

    Attributes:
        lengths: The number of token ids each rule expands to.
        symbols: The shard's symbol sequence after all replacements.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def compress(
        cls, ids: np.ndarray, min_count: int = 4, min_saving: float = 0.02
    ) -> Grammar:
        """Build a grammar by repeatedly replacing pairs that occur at least ``min_count`` times.

        Stops once a pass at that threshold saves no more than a ``min_saving`` fraction of the remaining symbols.
        """
        symbols = np.array(ids, ID_TYPE)
        terminals = int(symbols.max(initial=0)) + 1
        rules = np.empty((0, 2), ID_TYPE)
        lengths = np.ones(terminals, np.int64)
        count_threshold = len(symbols)
        while len(symbols) > min_count:
            pairs = sliding_view(symbols, "<u8").copy()
            top_pairs, count_threshold = _frequent_pairs(
                pairs, count_threshold, min_count
            )
            positions, ranks = _drop_overlaps(*_find_occurrences(pairs, top_pairs))
            is_rule = np.bincount(ranks, minlength=len(top_pairs)) > 1
            positions = positions[is_rule[ranks]]
            ranks = ranks[is_rule[ranks]]

            new_rules = top_pairs[is_rule].view(ID_TYPE).reshape(-1, 2)
            symbols[positions] = (len(lengths) + np.cumsum(is_rule) - 1)[ranks]
            symbols = np.delete(symbols, positions + 1)
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1)])
            if count_threshold == min_count and len(positions) <= min_saving * len(
                symbols
            ):
                break
        return cls(terminals, rules, lengths[terminals:], symbols)

    def __len__(self) -> int:
        return int(self._starts[-1])

    @cached_property
    def _widths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.lengths])

    @cached_property
    def _starts(self) -> np.ndarray:
        return offsets_from_sizes(self._widths[self.symbols])

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, using rule lengths to expand only rules that overlap the range."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"The shard has {len(self)} ids, not {start} to {stop}.")
        first = np.searchsorted(self._starts, start, "right") - 1
        last = np.searchsorted(self._starts, stop)
        symbols = self.symbols[first:last]
        positions = self._starts[first:last] - start
        ids = np.empty(stop - start, ID_TYPE)
        while len(symbols):
            is_terminal = symbols < self.terminals
            terminal_idx = np.flatnonzero(is_terminal)
            nonterminal_idx = np.flatnonzero(~is_terminal)
            ids[positions[terminal_idx]] = symbols[terminal_idx]
            left, right = self.rules.take(
                symbols[nonterminal_idx] - self.terminals, axis=0
            ).T
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [
                    positions[nonterminal_idx],
                    positions[nonterminal_idx] + self._widths[left],
                ]
            )
            in_range = (positions < len(ids)) & (positions + self._widths[symbols] > 0)
            symbols = symbols[in_range]
            positions = positions[in_range]
        return ids

    def to_bytes(self) -> bytes:
        """Serialize the header, followed by the rules, lengths and symbols.

        Values are stored as byte planes, least significant first, which compresses better under entropy coding.
        """
        values = np.concatenate(
            [self.rules.ravel(), self.lengths.astype(ID_TYPE), self.symbols]
        )
        width = (int(values.max(initial=1)).bit_length() + 7) // 8
        header = _HEADER.pack(
            _MAGIC, width, self.terminals, len(self.rules), len(self.symbols)
        )
        return (
            header
            + np.ascontiguousarray(
                values.view(np.uint8).reshape(-1, 4).T[:width]
            ).tobytes()
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Grammar:
        magic, width, terminals, n_rules, n_symbols = _HEADER.unpack_from(content)
        n_values = 3 * n_rules + n_symbols
        if magic != _MAGIC or len(content) != _HEADER.size + width * n_values:
            raise ValueError("These bytes are not a whole grammar.")
        padded = np.zeros((n_values, 4), np.uint8)
        for byte_idx, plane in enumerate(
            np.frombuffer(content, np.uint8, offset=_HEADER.size).reshape(
                width, n_values
            )
        ):
            padded[:, byte_idx] = plane
        rules, lengths, symbols = np.split(
            padded.view(ID_TYPE).ravel(), [2 * n_rules, 3 * n_rules]
        )
        return cls(terminals, rules.reshape(-1, 2), lengths, symbols)


def _frequent_pairs(
    pairs: np.ndarray, prev_threshold: int, min_count: int
) -> tuple[np.ndarray, int]:
    """Return the pairs in the next frequency band, most frequent first, and that band's count threshold."""
    sorted_pairs = np.sort(pairs)
    # A pair that occurs n times passes this filter n - lag times, so the many rare pairs are never counted.
    lag = min_count - 1
    repeated = sorted_pairs[lag:][
        sorted_pairs[lag:] == sorted_pairs[: len(sorted_pairs) - lag]
    ]
    run_starts = np.flatnonzero(np.diff(repeated, prepend=~repeated[:1]))
    counts = np.diff(run_starts, append=len(repeated)) + lag
    count_threshold = max(
        min_count, min(prev_threshold, int(counts.max(initial=0))) // _BAND
    )
    selected_idx = np.flatnonzero(counts >= count_threshold)
    return (
        repeated[
            run_starts[selected_idx[np.argsort(-counts[selected_idx], kind="stable")]]
        ],
        count_threshold,
    )


def _find_occurrences(
    pairs: np.ndarray, top_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and frequency rank of each occurrence of ``top_pairs``.

    On a hash collision, the less frequent pair is deferred to a later pass.
    """
    if not len(top_pairs):
        return np.empty(0, np.intp), np.empty(0, np.int32)
    bits = len(top_pairs).bit_length() + 3
    rank_table = np.full(1 << bits, len(top_pairs) - 1, np.int32)
    np.minimum.at(
        rank_table,
        hash_slots(top_pairs, bits),
        np.arange(len(top_pairs), dtype=np.int32),
    )
    ranks = rank_table.take(hash_slots(pairs, bits))
    positions = np.flatnonzero(top_pairs.take(ranks) == pairs)
    return positions, ranks.take(positions)


def _drop_overlaps(
    positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop occurrences that overlap a more frequent pair, and every second occurrence in a run of one symbol."""
    overlaps = np.diff(positions) == 1
    rank_diff = np.diff(ranks)
    keep_mask = np.ones(len(positions), bool)
    keep_mask[1:] &= ~(overlaps & (rank_diff > 0))
    keep_mask[:-1] &= ~(overlaps & (rank_diff < 0))
    run_idx = np.flatnonzero(overlaps & (rank_diff == 0)) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(run_idx, prepend=-1) > 1, run_idx, 0)
    )
    keep_mask[run_idx[(run_idx - run_starts) % 2 == 0]] = False
    keep_idx = np.flatnonzero(keep_mask)
    return positions.take(keep_idx), ranks.take(keep_idx)
