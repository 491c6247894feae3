"""Cache token ids so each distinct word is encoded once, the main optimization when tokenizing a corpus."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assaylake.llm.arrays import (
    hash_slots,
    offsets_from_sizes,
    sliding_view,
    slices_by_size,
)

ID_LIST_TYPE = pa.list_(pa.int32())

_SLOT_BITS = 23
_ENCODE_BATCH_SIZE = 1 << 14
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordCache:
    """Split texts into words and cache their token ids in Arrow arrays limited to roughly ``max_bytes``.

    ``boundaries[a, b]`` is true if a text can be split between bytes ``a`` and ``b`` without changing its token ids.
    Words are looked up by hash and verified by comparison. Words seen first tend to be the most frequent, so they
    keep their slots on a collision, and a full cache evicts its newer half.
    """

    def __init__(
        self,
        encode_word: Callable[[str], list[int]],
        boundaries: np.ndarray,
        max_bytes: int = 40 << 20,
    ) -> None:
        self._encode_word = encode_word
        self._cuts = boundaries.ravel("F")
        self._max_bytes = max_bytes
        # A free slot points to the empty word.
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words = pa.array([""], pa.string())
        self._ids = pa.array([[]], ID_LIST_TYPE)

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids of each UTF-8 text."""
        text_starts = offsets_from_sizes(list(map(len, texts)))
        content = np.frombuffer(b"".join([*texts, bytes(8)]), np.uint8)
        is_start = np.concatenate(
            [[True], self._cuts[sliding_view(content, "<u2")[: text_starts[-1]]]]
        )
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        words = pa.StringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts.astype("i4")), pa.py_buffer(content)
        )
        ids = self._ids_of(words, _hash_words(content, starts))
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(starts, text_starts)), ids.values
        )

    def _ids_of(self, words: pa.StringArray, slots: np.ndarray) -> pa.ListArray:
        while self._words.nbytes + self._ids.nbytes > self._max_bytes and (
            half := len(self._words) // 2
        ):
            self._words, self._ids = self._words[:half], self._ids[:half]
            self._slots[self._slots >= half] = 0
        cache_indices = self._slots[slots]
        misses = (
            pc.indices_nonzero(pc.not_equal(self._words.take(cache_indices), words))
            .to_numpy()
            .view(np.int64)
        )
        new_words = words.take(misses).dictionary_encode()
        free_slot_misses = misses[cache_indices[misses] == 0]
        cache_indices[misses] = len(self._words) + new_words.indices.to_numpy()
        self._remember(new_words.dictionary)
        self._slots[slots[free_slot_misses]] = cache_indices[free_slot_misses]
        return self._ids.take(cache_indices)

    def _remember(self, words: pa.StringArray) -> None:
        batches = (
            words[span]
            for span in slices_by_size(
                pc.binary_length(words).to_numpy(), _ENCODE_BATCH_SIZE
            )
        )
        ids = [
            pa.array(list(map(self._encode_word, batch.to_numpy(False))), ID_LIST_TYPE)
            for batch in batches
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._ids, *ids])


def _hash_words(content: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash each word by its length and its first and last eight bytes."""
    uint64_view = sliding_view(content, "<u8")
    lengths = np.diff(starts)
    widths = np.minimum(lengths, 8)
    head, tail = (
        uint64_view[offsets] & _PREFIX_MASKS[widths]
        for offsets in (starts[:-1], starts[1:] - widths)
    )
    return hash_slots(
        (hash_slots(head, 48) + lengths).view(np.uint64) ^ tail, _SLOT_BITS
    )
