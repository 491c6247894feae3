"""Bit-sliced search for 64-bit codes within a Hamming radius.

Codes are transposed into bit planes: one machine word holds the same bit of a *block* of 64 codes. Distances use
vertical counters with one word per binary digit, so a few bitwise operations update 64 at once. Counters are
initialized to overflow as soon as the distance exceeds the radius, and a block is pruned once all have overflowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from assaylake.llm.arrays import expand_ranges, slices_by_size

BITS = 64

_LANES = 64
_ALL_LANES = ~np.uint64(0)
_PLANES_PER_CHECK = 8
_SCAN_BATCH_SIZE = 1 << 13


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def bit_planes(codes: np.ndarray) -> np.ndarray:
    """Transpose codes so ``planes[bit, block]`` holds that bit of each code in the block, first code in the LSB."""
    bits = unpack_bits(np.pad(codes, (0, -len(codes) % _LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def near_pairs(
    codes: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs ``(i, j)`` with ``starts[i] <= j < stops[i]`` within Hamming distance ``radius``.

    Codes must be signed integers. Pairs are yielded in batches of bounded size.
    """
    planes = bit_planes(codes)
    num_blocks = np.where(
        starts < stops, (stops - 1) // _LANES - starts // _LANES + 1, 0
    )
    for batch in slices_by_size(num_blocks, _SCAN_BATCH_SIZE):
        probes, blocks = expand_ranges(starts[batch] // _LANES, num_blocks[batch])
        probes += batch.start
        skip_lo = np.maximum(starts[probes] - blocks * _LANES, 0).astype(np.uint64)
        skip_hi = np.maximum((blocks + 1) * _LANES - stops[probes], 0).astype(np.uint64)
        scans, masks = _scan(
            planes,
            codes[probes],
            blocks,
            (_ALL_LANES << skip_lo) & (_ALL_LANES >> skip_hi),
            radius,
        )
        matches, lanes = np.nonzero(unpack_bits(masks))
        yield probes[scans[matches]], blocks[scans[matches]] * _LANES + lanes


def _scan(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's lanes selected by ``masks``. Return matching scan indices and lane masks."""
    scans = np.arange(len(probes))
    digits = [
        np.full_like(masks, 0 if radius >> pos & 1 else _ALL_LANES)
        for pos in range(radius.bit_length())
    ]
    for start in range(0, BITS, _PLANES_PER_CHECK):
        bits = range(start, start + _PLANES_PER_CHECK)
        differences = [
            planes[bit][blocks] ^ (-(probes >> bit & 1)).view(np.uint64) for bit in bits
        ]
        masks = masks & ~_carry_save_add(digits, differences)
        active = np.flatnonzero(masks)
        scans, probes, blocks, masks, *digits = (
            values[active] for values in (scans, probes, blocks, masks, *digits)
        )
    return scans, masks


def _carry_save_add(digits: list[np.ndarray], addends: list[np.ndarray]) -> np.ndarray:
    """Add one-bit addends to the vertical counters using a carry-save adder tree. Return the overflow masks."""
    for pos, digit in enumerate(digits):
        carries = []
        for left, right in zip(addends[::2], [*addends[1::2], np.uint64(0)]):
            partial_sum = left ^ right
            carries.append(left & right | partial_sum & digit)
            digit = digit ^ partial_sum
        digits[pos], addends = digit, carries
    return np.bitwise_or.reduce(addends)
