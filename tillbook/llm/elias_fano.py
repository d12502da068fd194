"""Elias-Fano encoding: a sorted sequence in about 2 + log2(range / length) bits per value, searchable in place.

The low bits of each value are bit-packed. The high bits identify a bucket and are encoded in
unary: a 0 starts each bucket, followed by a 1 for each value in it. All queries are vectorised.
"""

from __future__ import annotations

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets

_HEADER_WORDS = 4
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = _BYTE_LSB_MASK << 7

# Lookup table of bit positions for each byte value, with the set bits listed first.
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SET_BIT_POSITIONS = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable").ravel()


def encode(values: np.ndarray) -> np.ndarray:
    """Encode non-negative, non-decreasing 64-bit `values` into the word array that `EliasFano` reads."""
    count = len(values)
    max_value = int(values.max(initial=0))
    low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
    lows = (values & ((1 << low_bits) - 1)).astype(np.uint64)
    offsets = np.arange(count) * low_bits
    shifts = (offsets & 63).astype(np.uint64)
    packed = np.zeros(count * low_bits // 64 + 2, np.uint64)
    np.add.at(packed, offsets >> 6, lows << shifts)
    np.add.at(packed, (offsets >> 6) + 1, lows >> 1 >> (63 - shifts))

    unary = np.zeros(((count + (max_value >> low_bits) + 2) // 128 + 1) * 128, bool)
    unary[(values >> low_bits) + np.arange(1, count + 1)] = True
    highs = np.packbits(unary, bitorder="little").view(np.uint64)
    ones_before = lengths_to_offsets(np.bitwise_count(highs))[:-1].astype(np.uint32)
    header = np.array([count, max_value, low_bits, len(highs)], np.uint64)
    return np.concatenate([header, highs, ones_before.view(np.uint64), packed])


class EliasFano:
    """A view over encoded `words`, which may be backed by a memory-mapped file."""

    def __init__(self, words: np.ndarray) -> None:
        self._count, self._top, self._low_bits, num_high_words = words[
            :_HEADER_WORDS
        ].tolist()
        self._highs, rank_directory, self._lows = np.split(
            words[_HEADER_WORDS:], [num_high_words, num_high_words * 3 // 2]
        )
        self._ones_before = rank_directory.view(np.uint32)
        self._zeros_before = (
            np.arange(0, 64 * num_high_words, 64, np.uint32) - self._ones_before
        )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._select(indices, ones=True) - indices - 1
        ) << self._low_bits | self._low(indices)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value (the length if none), and an exact-match mask."""
        capped = np.minimum(values, self._top + 1)
        buckets = capped >> self._low_bits
        target_lows = capped & ((1 << self._low_bits) - 1)
        left = self._select(buckets, ones=False) - buckets
        right = self._select(buckets + 1, ones=False) - buckets - 1
        is_match = np.zeros(len(values), bool)
        active = np.flatnonzero(left < right)
        while len(active):
            middle = (left[active] + right[active]) >> 1
            difference = self._low(middle) - target_lows[active]
            is_below = difference < 0
            left[active[is_below]], right[active[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
            is_match[active[difference == 0]] = True
            active = active[left[active] < right[active]]
        return left, is_match

    def _low(self, indices: np.ndarray) -> np.ndarray:
        offsets = indices * self._low_bits
        word_indices = offsets >> 6
        shifts = (offsets & 63).view(np.uint64)
        bits = self._lows[word_indices] >> shifts | self._lows[
            word_indices + 1
        ] << 1 << (63 - shifts)
        return bits.view(np.int64) & ((1 << self._low_bits) - 1)

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Locate the 1 (or 0) bit with each rank, using the rank directory for its word and prefix sums for its byte."""
        rank_directory = self._ones_before if ones else self._zeros_before
        word_indices = (
            np.searchsorted(rank_directory, ranks.astype(np.uint32), "right") - 1
        )
        bits = self._highs[word_indices] if ones else ~self._highs[word_indices]
        ranks_in_word = (ranks - rank_directory[word_indices]).view(np.uint64)
        prefix_sums = (
            np.bitwise_count(bits.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
        )
        shifts = (
            np.bitwise_count(
                ((ranks_in_word * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - prefix_sums)
                & _BYTE_MSB_MASK
            )
            << 3
        )
        lookup_indices = (bits >> shifts & 255) << 3 | ranks_in_word - (
            prefix_sums << 8 >> shifts & 255
        )
        return (
            64 * word_indices
            + shifts
            + _SET_BIT_POSITIONS[lookup_indices.view(np.int64)]
        )
