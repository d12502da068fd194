"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a fixed set of landmarks.

Similarity is based on shared three-character subsequences, including word boundary markers. A
subsequence's weight decays with each skipped character, so "idxiot" stays close to "idiot", while
words that only share the same letters score low.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    parent_indices,
    slice_by_size,
    run_offsets,
    span_indices,
)

DECAY = 0.9
MAX_SKIPPED = 4
# Exponent applied to the normalised kernel to suppress weak similarities. The result is still a valid kernel.
POWER = 3

_GAPS = [
    (first_gap, skipped - first_gap)
    for skipped in range(MAX_SKIPPED + 1)
    for first_gap in range(skipped + 1)
]
_FEATURE_BITS = 40
_CHUNK_CHARS = 3_000


class _Profiles(NamedTuple):
    """Sparse feature vectors with one weight per distinct (word, subsequence) pair, L2-normalised per word."""

    words: np.ndarray
    features: np.ndarray
    weights: np.ndarray


class Landmarks:
    """Landmark words with an inverted index of their subsequences."""

    def __init__(self, words: Sequence[str]) -> None:
        self.words = list(words)
        profiles = _build_profiles(self.words)
        order = np.argsort(profiles.features, kind="stable")
        self._holders = profiles.words[order]
        self._weights = profiles.weights[order]
        offsets = run_offsets(profiles.features[order])
        # Append a sentinel larger than any real feature so binary searches stay in bounds.
        self._features = np.append(
            profiles.features[order][offsets[:-1]], 1 << _FEATURE_BITS
        )
        self._bounds = np.append(offsets, offsets[-1])

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix between `words` and the landmarks, with values in [0, 1]."""
        return np.vstack([np.empty((0, len(self.words))), *self._kernel_chunks(words)])

    def weigh(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Compute `kernel(words) @ coefficients` in chunks to bound memory usage."""
        sums = (
            np.einsum("ij,j->i", chunk, coefficients)
            for chunk in self._kernel_chunks(words)
        )
        return np.concatenate([np.empty(0), *sums])

    def whitening(self) -> np.ndarray:
        """Return the Nystroem projection matrix. Inner products of projected kernel rows approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(self.words))
        return eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )

    def _kernel_chunks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        for rows in slice_by_size(
            np.fromiter(map(len, words), np.int64, len(words)) + 2, _CHUNK_CHARS
        ):
            profiles = _build_profiles(words[rows])
            shape = (rows.stop - rows.start, len(self.words))
            positions = np.searchsorted(self._features, profiles.features)
            matches = np.flatnonzero(self._features[positions] == profiles.features)
            starts = self._bounds[positions[matches]]
            counts = self._bounds[positions[matches] + 1] - starts
            postings = span_indices(starts, counts)
            flat_indices = (
                np.repeat(profiles.words[matches] * shape[1], counts)
                + self._holders[postings]
            )
            products = (
                np.repeat(profiles.weights[matches], counts) * self._weights[postings]
            )
            cosines = np.bincount(flat_indices, products, shape[0] * shape[1]).reshape(
                shape
            )
            yield cosines * cosines ** (POWER - 1)


def _build_profiles(words: Sequence[str]) -> _Profiles:
    """Build the subsequence feature vector of each word.

    The subsequence hash, word index and gap length are packed into one integer so a single sort groups duplicates.
    """
    chars = np.frombuffer(
        "".join(f"<{word}>" for word in words).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)) + 2)
    char_to_word = parent_indices(offsets)
    remaining_chars = offsets[char_to_word + 1] - np.arange(len(char_to_word)) - 1
    low_bits = 64 - _FEATURE_BITS

    keys = []
    for first_gap, second_gap in _GAPS:
        skipped = first_gap + second_gap
        starts = np.flatnonzero(remaining_chars >= skipped + 2)
        trigrams = (
            chars[starts] << 42
            | chars[starts + first_gap + 1] << 21
            | chars[starts + skipped + 2]
        )
        keys.append(
            trigrams * GOLDEN_GAMMA >> low_bits << low_bits
            | (char_to_word[starts] << 4 | skipped).view(np.uint64)
        )
    keys = np.sort(np.concatenate(keys))

    runs = run_offsets(keys >> 4)
    weights = np.bincount(
        parent_indices(runs), (DECAY ** np.arange(16))[(keys & 15).view(np.int64)]
    )
    keys = keys[runs[:-1]]
    word_indices = ((keys & ((1 << low_bits) - 1)) >> 4).view(np.int64)
    norms = np.sqrt(np.bincount(word_indices, weights**2))
    return _Profiles(
        word_indices, (keys >> low_bits).view(np.int64), weights / norms[word_indices]
    )
