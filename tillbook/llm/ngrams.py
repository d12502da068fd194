"""Tokenization, n-gram extraction and shard routing for blocks of texts.

An n-gram is a row across columns of word keys, last word first. N-grams are partitioned by their last
two words (Brants et al., 2007), which co-locates all orders that predict a given token and spreads
even the most frequent word's n-grams across all shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import GOLDEN_GAMMA, distinct, span_indices
from tillbook.llm.ngram_trie import KEY_BITS
from tillbook.llm.parcels import Router
from tillbook.llm.words import hash_strings, split_words

Columns = Sequence[np.ndarray]

# Bytes of text per block. Larger blocks combine more repeated words and n-grams before the shuffle.
BLOCK_BYTES = 8_000_000

# The end token also serves as each text's start token. Earlier positions are padding, which is never counted.
_END_HASH = 0
PADDING = (1 << KEY_BITS) - 1


class Block(NamedTuple):
    """Dictionary-encoded texts, where `codes` index into the `keys` of the distinct tokens."""

    keys: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    def ngrams(self, order: int) -> tuple[Columns, np.ndarray]:
        """Return the distinct n-grams and, for each token, the index of the n-gram that ends at it."""
        columns = [np.roll(self.codes, lag) for lag in range(order)]
        for lag in range(2, order):
            columns[lag][
                span_indices(
                    self.bounds[:-1], np.minimum(np.diff(self.bounds), lag - 1)
                )
            ] = len(self.keys)
        unique_ngrams, inverse = distinct_rows(columns)
        keys = np.append(self.keys, PADDING)
        return [keys[column] for column in unique_ngrams], inverse


def tokenize(texts: pa.Array) -> tuple[np.ndarray, Block]:
    """Tokenize texts and return the sorted 63-bit hashes of the distinct tokens, along with the encoded block.

    Texts are lowercased (A to Z only) and split on ASCII whitespace. An end token is appended to each text.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes, codes = distinct(
        np.append((hash_strings(words.vocabulary) >> 1).view(np.int64), _END_HASH)
    )
    token_ids = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
    return hashes, Block(
        hashes_to_keys(hashes),
        codes[token_ids],
        words.bounds + np.arange(len(words.bounds)),
    )


def hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
    """Truncate word hashes to the shorter keys used in n-grams."""
    return hashes >> (63 - KEY_BITS)


def route_to_shards(ngrams: Columns, num_shards: int) -> Router:
    """Build a router that hash-partitions n-grams or single words across shards."""
    shard_keys = ngrams[0] if len(ngrams) == 1 else ngrams[0] << KEY_BITS | ngrams[1]
    return Router(
        (
            ((shard_keys.view(np.uint64) * GOLDEN_GAMMA >> 32) * np.uint64(num_shards))
            >> 32
        ).view(np.int64)
    )


def distinct_rows(columns: Columns) -> tuple[Columns, np.ndarray]:
    """Return the sorted distinct rows and the inverse indices that map each input row to one of them."""
    inverse = columns[0] if len(columns) > 1 else distinct(columns[0])[1]
    for column in columns[1:]:
        _, inverse = distinct(
            inverse << int(column.max(initial=0)).bit_length() | column
        )
    unique_indices = np.empty(inverse.max(initial=-1) + 1, np.intp)
    unique_indices[inverse] = np.arange(len(inverse))
    return [column[unique_indices] for column in columns], inverse


def find_row_indices(rows: Columns, queries: Columns) -> np.ndarray:
    """Return the index of each query row in `rows`, which must be sorted, distinct and contain every query."""
    return distinct_rows([np.concatenate(pair) for pair in zip(rows, queries)])[1][
        len(rows[0]) :
    ]


def sum_by(
    group_ids: np.ndarray, values: np.ndarray, min_length: int = 0
) -> np.ndarray:
    return np.bincount(group_ids, values, min_length).astype(np.int64)
