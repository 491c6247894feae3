"""Small steps on Arrow batches and NumPy arrays that several operators take inside their tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

_OUTPUT_BYTES = 4 << 20
_ROW_BYTES = 256
# 2**64 divided by the golden ratio.
_FIBONACCI_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Stream batches that are sorted by an integer ``key`` as one run of batches per value."""

    def pieces() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            changes = np.flatnonzero(np.diff(batch[key].to_numpy())) + 1
            yield from (
                batch[start:stop] for start, stop in pairwise([0, *changes, len(batch)])
            )

    return groupby(pieces(), lambda piece: piece[key][0].as_py())


def to_rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in columns))


def to_batches(
    rows: Iterable[Sequence], schema: pa.Schema, bulky: str
) -> Iterator[pa.RecordBatch]:
    """Gather rows into batches of a few megabytes, measured by the binary column ``bulky``."""
    place = schema.get_field_index(bulky)
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += _ROW_BYTES + len(row[place] or b"")
        if size >= _OUTPUT_BYTES:
            yield pa.record_batch(list(map(list, zip(*waiting))), schema=schema)
            waiting, size = [], 0
    if waiting:
        yield pa.record_batch(list(map(list, zip(*waiting))), schema=schema)


def slices_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cover all items with consecutive slices whose sizes add up to ``budget`` at most, or that hold one item."""
    before = offsets_from_sizes(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(before, before[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def offsets_from_sizes(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each item starts if all are laid end to end, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """The offsets of the lists in ``lists.flatten()``. A null list is empty."""
    return offsets_from_sizes(lists.value_lengths().fill_null(0).to_numpy())


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every value of the ranges ``[start, start + size)``, as the number of its range and the value."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return (
        owners,
        np.arange(len(owners)) + (starts - offsets_from_sizes(sizes)[:-1])[owners],
    )


def sliding_view(values: np.ndarray, dtype: str) -> np.ndarray:
    """A view whose item ``i`` reads the values from ``i`` onwards as one wider number."""
    count = len(values) - np.dtype(dtype).itemsize // values.itemsize + 1
    return np.ndarray(count, dtype, values, strides=values.strides)


def hash_slots(values: np.ndarray, bits: int) -> np.ndarray:
    """Spread unsigned 64-bit values over ``2 ** bits`` slots by Fibonacci hashing."""
    return (values * _FIBONACCI_MULTIPLIER >> np.uint64(64 - bits)).view(np.int64)


def logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
