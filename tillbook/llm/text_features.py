"""Language-agnostic text features based on character classes, word shapes and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    from_binary,
    parent_indices,
    run_offsets,
    window_hashes,
    window_starts,
)
from tillbook.llm.words import Words, split_words

# ASCII character classes. Bytes outside these classes mostly belong to letters.
_SYMBOL_GROUPS = (".", ",;:", "!?", "\"'()-", "#$%&*+=@^_`~", "/<>[\\]{|}")
_SYMBOL_CLASSES = (string.ascii_uppercase, string.digits, " \t", "\n", *_SYMBOL_GROUPS)
_PUNCTUATION = ".,;:!?\"'()"

# Inclusive lower bound of each word-length bin after the first.
_LENGTH_BIN_EDGES = (3, 5, 8, 12, 20)

# Word n-gram sizes used to measure repetition.
_REPEAT_WIDTHS = (2, 5)

_HASH_BITS = 40


def describe(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, computed over the full text. Ratios are square-root transformed."""
    words = split_words(texts)
    lengths = np.diff(words.bounds)
    counts = np.column_stack([*_word_counts(words), *_repeat_counts(words)])
    ratios = np.column_stack(
        [_symbol_ratios(texts), counts / np.maximum(lengths, 1)[:, None]]
    )
    return np.column_stack([np.sqrt(ratios), np.log1p(lengths) / 10])


def _symbol_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = from_binary(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    class_counts = np.column_stack(
        [byte_counts[:, list(chars.encode())].sum(axis=1) for chars in _SYMBOL_CLASSES]
    )
    return class_counts / np.maximum(np.diff(offsets), 1)[:, None]


def _word_counts(words: Words) -> list[np.ndarray]:
    """Count the words in each text by shape and by length bin."""
    stripped = pc.utf8_trim(words.vocabulary, _PUNCTUATION)
    is_alpha, is_lower, is_title, is_numeric = (
        predicate(stripped).to_numpy(zero_copy_only=False)
        for predicate in (
            pc.utf8_is_alpha,
            pc.utf8_is_lower,
            pc.utf8_is_title,
            pc.utf8_is_numeric,
        )
    )
    lengths = pc.utf8_length(stripped).to_numpy()
    shapes = [
        is_alpha & is_lower,
        is_alpha & is_title,
        is_alpha,
        is_numeric,
        lengths <= 1,
    ]
    text_indices = parent_indices(words.bounds)
    n_texts = len(words.bounds) - 1
    return [
        np.bincount(
            text_indices * n_bins + bins[words.codes], minlength=n_texts * n_bins
        ).reshape(n_texts, n_bins)
        for bins, n_bins in (
            (np.select(shapes, range(len(shapes)), len(shapes)), len(shapes) + 1),
            (np.digitize(lengths, _LENGTH_BIN_EDGES), len(_LENGTH_BIN_EDGES) + 1),
        )
    ]


def _repeat_counts(words: Words) -> list[np.ndarray]:
    """Count repeats in each text: of the previous word, any earlier word, the most frequent word, and n-grams."""
    text_indices = parent_indices(words.bounds)
    n_texts = len(words.bounds) - 1
    keys = text_indices << _HASH_BITS | words.codes
    counts = [_count_adjacent_duplicates(keys, n_texts)]

    keys.sort()
    runs = run_offsets(keys)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, keys[runs[:-1]] >> _HASH_BITS, np.diff(runs) - 1)
    counts += [_count_adjacent_duplicates(keys, n_texts), max_repeats]

    for width in _REPEAT_WIDTHS:
        starts, _ = window_starts(words.bounds, width)
        hashes = window_hashes(words.codes.astype(np.uint64), width)[starts] >> (
            64 - _HASH_BITS
        )
        counts.append(
            _count_adjacent_duplicates(
                np.sort(text_indices[starts] << _HASH_BITS | hashes.view(np.int64)),
                n_texts,
            )
        )
    return counts


def _count_adjacent_duplicates(keys: np.ndarray, n_texts: int) -> np.ndarray:
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> _HASH_BITS, minlength=n_texts)
