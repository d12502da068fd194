"""BagMinHash signatures (Ertl, 2018) and exact weighted Jaccard similarity of bags of word shingles.

A shingle that occurs `w` times covers weight levels 1 to `w`. Each level of each shingle has a
Poisson process of rate 1 whose points are assigned to random signature components, and each component
keeps its earliest point. Two bags match in a component if and only if the earliest point of their
union comes from a level that both cover, which happens with probability sum(min) / sum(max).

Levels aren't simulated individually. They are the leaves of a binary tree, and one process runs for each
of the subtrees 1, 2, 3-4, 5-8, ... that a weight reaches, at the combined rate of its levels. Random
bits then assign each point to a leaf, and the point is accepted if that level is covered. A process stops
once its time exceeds every signature component, which for a long text happens at its first point.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    parent_indices,
    run_offsets,
    span_indices,
    window_hashes,
    window_starts,
)
from tillbook.llm.words import hash_strings, split_words

SIGNATURE_LENGTH = 128

_UNSET = np.iinfo(np.uint64).max
_TAG_MASK = np.uint64(0xFF)
_MATRIX_CELLS = 2_000_000


class ShingleBags(NamedTuple):
    """Shingle hashes for a batch of texts, sorted within each text, with per-text offsets in `bounds`."""

    shingles: np.ndarray
    bounds: np.ndarray

    def repeats(self) -> np.ndarray:
        """Return the offsets of the runs of identical shingles within each text."""
        is_boundary = np.zeros(len(self.shingles) + 1, bool)
        is_boundary[run_offsets(self.shingles)] = is_boundary[self.bounds] = True
        return np.flatnonzero(is_boundary)


def shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Build bags of lowercased `width`-word shingles. A shorter or empty text yields a single shingle."""
    words = split_words(texts)
    lengths = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[span_indices(padded_offsets[:-1], lengths)] = hash_strings(
        pc.utf8_lower(words.vocabulary)
    )[words.codes]
    starts, offsets = window_starts(padded_offsets, width)
    shingles = window_hashes(padded, width)[starts]
    for start, stop in zip(offsets, offsets[1:]):
        shingles[start:stop].sort()
    return ShingleBags(shingles, offsets)


def compute_signatures(bags: ShingleBags) -> np.ndarray:
    """Return one signature row per bag, where each component is the one-byte tag of its earliest point."""
    repeat_offsets = bags.repeats()
    weights = np.diff(repeat_offsets)
    subtree_offsets = lengths_to_offsets(np.frexp(weights - 1)[1] + 1)
    elements = parent_indices(subtree_offsets)
    depths = np.arange(len(elements)) - subtree_offsets[elements]
    levels_below = (1 << depths) >> 1
    rates = np.maximum(levels_below, 1)
    covered_levels = weights[elements] - levels_below
    bag_ids = parent_indices(bags.bounds)[repeat_offsets[elements]]

    rng_states = mix64(
        bags.shingles[repeat_offsets[elements]]
        + (depths + 1).astype(np.uint64) * GOLDEN_GAMMA
    )
    times = _to_exponential(rng_states) / rates
    min_points = np.full((len(bags.bounds) - 1, SIGNATURE_LENGTH), _UNSET)
    # Most bags fill every component within this time limit; it is extended for those that don't.
    time_limits = (
        SIGNATURE_LENGTH * (np.log(SIGNATURE_LENGTH) + 1.5) / np.diff(bags.bounds)
    )
    while True:
        active = np.flatnonzero(times <= time_limits[bag_ids])
        while len(active):
            rng_states[active] += GOLDEN_GAMMA
            draws = mix64(rng_states[active])
            time = times[active]
            rate = rates[active]
            bag_id = bag_ids[active]
            bits = draws.view(np.int64)
            is_accepted = (bits >> 24) & (rate - 1) < covered_levels[active]
            # Positive floats sort in the same order as their bit patterns. Replace the low byte with a random tag.
            points = time.view(np.uint64) & ~_TAG_MASK | draws & _TAG_MASK
            flat_indices = bag_id * SIGNATURE_LENGTH + (
                (bits >> 8) & (SIGNATURE_LENGTH - 1)
            )
            np.minimum.at(
                min_points.reshape(-1),
                flat_indices,
                np.where(is_accepted, points, _UNSET),
            )
            times[active] = time = time + _to_exponential(mix64(draws)) / rate
            active = active[time <= time_limits[bag_id]]
        is_incomplete = (min_points == _UNSET).any(axis=1)
        if not is_incomplete.any():
            return min_points.astype(np.uint8)
        time_limits[is_incomplete] *= 1.5


def count_matching_components(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching components for every pair of `left` and `right` signatures."""
    counts = np.empty((len(left), len(right)), np.uint8)
    chunk_size = max(1, _MATRIX_CELLS // max(right.size, 1))
    for start in range(0, len(left), chunk_size):
        matches = left[start : start + chunk_size, None] == right
        counts[start : start + chunk_size] = np.einsum(
            "ijk->ij", matches.view(np.uint8)
        )
    return counts


def weighted_jaccard(bags: ShingleBags, left: slice, right: slice) -> np.ndarray:
    """Compute the exact similarity sum(min) / sum(max) for every pair of `left` and `right` bags.

    Numbering each occurrence of a shingle turns bags into sets. Members that appear in exactly the same
    bags are merged into one weighted column, and intersection sizes are a product of the incidence matrices.
    """
    repeat_offsets = bags.repeats()
    sizes = np.diff(bags.bounds)
    occurrences = np.arange(len(bags.shingles)) - np.repeat(
        repeat_offsets[:-1], np.diff(repeat_offsets)
    )
    members = bags.shingles + occurrences.astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(members)
    bag_ids = parent_indices(bags.bounds)[order]
    posting_offsets = run_offsets(members[order])

    shared = np.flatnonzero(np.diff(posting_offsets) > 1)
    posting_hashes = np.add.reduceat(
        mix64(np.arange(1, len(sizes) + 1, dtype=np.uint64))[bag_ids],
        posting_offsets[:-1],
    )
    _, first_indices, weights = np.unique(
        posting_hashes[shared], return_index=True, return_counts=True
    )

    exact_dtype = np.float32 if sizes.max() < 1 << 24 else np.float64
    intersections = np.zeros((len(sizes[left]), len(sizes[right])), exact_dtype)
    chunk_size = max(1, _MATRIX_CELLS // len(sizes))
    for start in range(0, len(first_indices), chunk_size):
        columns = shared[first_indices[start : start + chunk_size]]
        lengths = posting_offsets[columns + 1] - posting_offsets[columns]
        incidence = np.zeros((len(sizes), len(columns)), exact_dtype)
        incidence[
            bag_ids[span_indices(posting_offsets[columns], lengths)],
            np.repeat(np.arange(len(columns)), lengths),
        ] = 1
        intersections += (
            incidence[left] * weights[start : start + chunk_size].astype(exact_dtype)
        ) @ incidence[right].T
    unions = np.add.outer(sizes[left], sizes[right], dtype=np.float64)
    unions -= intersections
    return np.divide(intersections, unions, out=unions)


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    return -np.log(((draws >> 12).view(np.int64) + 0.5) / (1 << 52))
