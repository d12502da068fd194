"""Dictionary-encode the words of texts so that expensive operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillbook.llm.arrays import lengths_to_offsets, span_indices


class Words(NamedTuple):
    """Dictionary-encoded words: text `i` consists of `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Null and blank texts have no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    lengths = word_lists.value_lengths().fill_null(0).to_numpy()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.intp),
        lengths_to_offsets(lengths),
    )


def to_strings(column: pa.Array) -> list[str]:
    """Convert to a Python list like `to_pylist`, but without creating intermediate Arrow scalars."""
    return column.to_numpy(zero_copy_only=False).tolist()


def hash_strings(column: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    encoded = column.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class WordCache:
    """Maps each word to a list of numeric values and caches the results.

    `compute` takes words and returns their flattened values and the number of values per word. A broadcast
    cache is shared by all tasks in a Python worker. Entries are keyed by word hash, and the cache is
    cleared once it exceeds `capacity` entries.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        capacity: int = 1_500_000,
    ):
        self._compute = compute
        self._capacity = capacity
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._entries = np.empty(0, np.int32)
        self._bounds = np.zeros(1, np.int64)
        self._numbers = self._compute([])[0]

    def expand(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened values of all words in order, and the offsets of each text."""
        entries = self._look_up(words.vocabulary)
        starts = self._bounds[entries]
        lengths = (self._bounds[entries + 1] - starts)[words.codes]
        return (
            self._numbers[span_indices(starts[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _look_up(self, vocabulary: pa.Array) -> np.ndarray:
        if len(self._hashes) > self._capacity:
            self._forget()
        hashes = hash_strings(vocabulary)
        order = np.argsort(hashes)
        hashes = hashes[order]
        positions = np.searchsorted(self._hashes, hashes)
        is_cached = positions < len(self._hashes)
        is_cached[is_cached] = self._hashes[positions[is_cached]] == hashes[is_cached]

        entries = np.empty(len(order), np.int32)
        misses = order[~is_cached]
        entries[order[is_cached]] = self._entries[positions[is_cached]]
        entries[misses] = len(self._entries) + np.arange(len(misses))
        values, lengths = self._compute(to_strings(vocabulary.take(misses)))
        self._hashes = np.insert(
            self._hashes, positions[~is_cached], hashes[~is_cached]
        )
        self._entries = np.insert(self._entries, positions[~is_cached], entries[misses])
        self._bounds = np.concatenate(
            (self._bounds, self._bounds[-1] + lengths_to_offsets(lengths)[1:])
        )
        self._numbers = np.concatenate((self._numbers, values))
        return entries
