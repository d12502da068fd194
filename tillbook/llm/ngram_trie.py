"""File format for a language model shard: an Elias-Fano trie (Pibiri and Venturini, 2017), queried in place.

N-grams are stored in reverse, last word first, so a single traversal finds every order. Each level
has two monotonic sequences. The pointers give the child range of each node in the parent level. The
keys are the children's word keys, each offset by the last key before its parent's range, so looking up
a word under a context takes one successor search. Probabilities and backoff weights take one byte each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tillbook.llm import elias_fano, files
from tillbook.llm.arrays import lengths_to_offsets, parent_indices, run_offsets
from tillbook.llm.elias_fano import EliasFano

KEY_BITS = 31

# Quantisation codebook: values run from 1 down to 1e-12, with finer steps near 1. The last code represents 0.
_DECADES = 12
CERTAIN, IMPOSSIBLE = 0, 255
CODEBOOK = np.append(10 ** (-_DECADES * np.linspace(0, 1, IMPOSSIBLE) ** 2), 0)


class Level(NamedTuple):
    """The trie nodes at one depth, sorted by `parents` (indices into the previous level) and then by `keys`."""

    parents: np.ndarray
    keys: np.ndarray
    probabilities: np.ndarray
    backoffs: np.ndarray


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise positive probabilities to one-byte codebook indices."""
    scaled_neg_logs = np.clip(-np.log10(probabilities) / _DECADES, 0, 1)
    return np.rint(np.sqrt(scaled_neg_logs) * (IMPOSSIBLE - 1)).astype(np.uint8)


def encode_trie(
    word_hashes: np.ndarray, word_counts: np.ndarray, levels: Sequence[Level]
) -> bytes:
    """Serialise a shard's sorted word hashes, exact word counts and trie levels."""
    sections = [
        elias_fano.encode(word_hashes),
        elias_fano.encode(lengths_to_offsets(word_counts)),
    ]
    num_parents = 1
    for level in levels:
        pointers = lengths_to_offsets(np.bincount(level.parents, minlength=num_parents))
        deltas = np.diff(level.keys, prepend=0)
        first_children = run_offsets(level.parents)[:-1]
        deltas[first_children] = level.keys[first_children] + 1
        sections += [
            elias_fano.encode(pointers),
            elias_fano.encode(lengths_to_offsets(deltas)),
        ]
        for codes in (level.probabilities, level.backoffs):
            sections.append(
                np.pad(codes.astype(np.uint8), (0, -len(codes) % 8)).view(np.uint64)
            )
        num_parents = len(level.keys)
    header = np.array([len(sections), *map(len, sections)], np.uint64)
    return np.concatenate([header, *sections]).tobytes()


class Trie:
    """A view over a trie serialised by `encode_trie`."""

    def __init__(self, content: bytes) -> None:
        buffer = np.frombuffer(content, np.uint64)
        section_lengths, body = np.split(buffer[1:], [int(buffer[0])])
        hashes, count_sums, *level_sections = np.split(
            body, np.cumsum(section_lengths[:-1]).tolist()
        )
        self._word_hashes = EliasFano(hashes)
        self._count_sums = EliasFano(count_sums)
        self._levels = [
            (
                EliasFano(pointers),
                EliasFano(keys),
                probabilities.view(np.uint8),
                backoffs.view(np.uint8),
            )
            for pointers, keys, probabilities, backoffs in zip(
                *[iter(level_sections)] * 4
            )
        ]

    @classmethod
    def open(cls, uri: str) -> Trie:
        with files.open_mapped(uri) as file:
            return cls(file.read_buffer())

    def counts(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return each word's count in the training data, or 0 for unknown words."""
        indices, found = self._word_hashes.successor(word_hashes)
        counts = np.zeros(len(word_hashes), np.int64)
        counts[found] = (
            self._count_sums[indices[found] + 1] - self._count_sums[indices[found]]
        )
        return counts

    def descend(
        self, paths: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse `paths` (one key array per depth), yielding the probability and backoff codes at each depth.

        Once a path has no matching node, its probability is 0 and its backoff is 1. Consecutive lookups
        of the same node share one search, so sorted paths are fastest.
        """
        active = np.arange(len(paths[0]))
        nodes = np.zeros(len(paths[0]), np.int64)
        for words, (pointers, keys, probabilities, backoffs) in zip(
            paths, self._levels
        ):
            runs = run_offsets(nodes << KEY_BITS | words[active])
            nodes = _find_children(
                pointers, keys, nodes[runs[:-1]], words[active[runs[:-1]]]
            )[parent_indices(runs)]
            active = active[nodes >= 0]
            nodes = nodes[nodes >= 0]
            codes = np.full(len(words), IMPOSSIBLE, np.uint8), np.full(
                len(words), CERTAIN, np.uint8
            )
            for output_codes, stored_codes in zip(codes, (probabilities, backoffs)):
                if len(stored_codes):
                    output_codes[active] = stored_codes[nodes]
            yield codes


def _find_children(
    pointers: EliasFano, keys: EliasFano, parents: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Return the child node index for each (parent, word) pair, or -1 if there is no such child."""
    parent_runs = run_offsets(parents)
    run_ids = parent_indices(parent_runs)
    parents = parents[parent_runs[:-1]]
    base_keys = keys[pointers[parents]]
    range_ends = pointers[parents + 1]
    # The key sequence has a leading 0, so the key of node i is at index i + 1.
    indices, is_match = keys.successor(base_keys[run_ids] + words + 1)
    return np.where(is_match & (indices <= range_ends[run_ids]), indices - 1, -1)
