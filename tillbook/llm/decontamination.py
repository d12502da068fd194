"""Detect benchmark questions in documents, including variants with different numbers, names or units.

Both sides are split into sliding token windows, each hashed verbatim and as a template. A Bloom filter of
the benchmark hashes drops nearly all corpus windows on the map side; the rest are joined with the
benchmark windows. Windows that match at the same relative offset form an alignment, which counts only if its
slots are consistent: a question that names Ann twice doesn't match a text with two different names in those slots.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import parent_indices, window_hashes, window_starts
from tillbook.llm.frames import select_id_and_text, sanitize_text
from tillbook.llm.tasks import Batches, map_batches, rebatch_by_size
from tillbook.llm.templates import Canonicaliser
from tillbook.operators.skew import Lookup
from tillbook.scratch import checkpoint_with_metrics

# Bloom filter bits per window, capped at 32 MB in total. A saturated filter only passes more windows to the join.
_BITS_PER_WINDOW = 64
_MOST_BITS = 1 << 28
_PROBE_SHIFTS = (0, 18, 36)

# A window that is nearly all slots is too generic as a template and must match verbatim.
_MIN_WORD_SHARE = 1 / 3


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    Consistent alignments of `window`-token windows must cover at least `least_tokens` of the item's
    tokens, or the fraction `least_coverage` of them. An alignment's consistency is the smaller of the two
    sides' distinct slot value counts divided by the number of distinct value pairs, so a one-to-one
    substitution scores 1. Items shorter than a window must match in full; those under `shortest_item`
    tokens are too short to identify and are ignored.
    """

    window: int = 8
    least_tokens: int = 13
    least_coverage: float = 0.8
    least_consistency: float = 0.8
    shortest_item: int = 5


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs where a document contains an item of `benchmark` (`item_id`, `text`).

    Each pair has the item's `matched_tokens`, the matched fraction as `coverage`, and `reparameterised`,
    which is true if any matched slot has a different value. Matching ignores case, punctuation and
    whitespace. Null and empty texts never match, and rows with a null id are dropped. Items with
    identical text are deduplicated to the lowest id, and matches are combined across texts with the same
    document id. Other columns are ignored, and the result is empty if either input is empty.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text("text").alias("text")
    ).dropna()
    items = (
        items.groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("wording", F.xxhash64("text"))
    )
    schema = "key long, item_id long, wording long, size long, place long, expected array<long>, slots array<boolean>"
    windows, metrics = checkpoint_with_metrics(
        map_batches(items, partial(_item_windows, rules), schema),
        rows=F.count("*"),
        widths=F.collect_set(F.size("slots")),
    )
    prefilter = documents.sparkSession.sparkContext.broadcast(
        (Canonicaliser(), _build_bloom_filter(windows, metrics["rows"]))
    )
    candidates = map_batches(
        select_id_and_text(documents).filter(F.col("doc_id").isNotNull()),
        partial(_candidate_windows, prefilter, metrics["widths"]),
        "key long, doc_id long, position long, seen array<long>",
    )
    alignments = _merge_alignments(
        Lookup(windows, ["key"], metrics["rows"]).join(candidates)
    )
    pairs = (
        alignments.filter(F.col("consistency") >= rules.least_consistency)
        .groupBy("doc_id", "item_id", "wording", "size")
        .agg(
            F.size(_array_union_agg("places")).alias("matched_tokens"),
            F.bool_or("changed").alias("reparameterised"),
        )
        .withColumn("coverage", F.col("matched_tokens") / F.col("size"))
        .filter(
            (F.col("matched_tokens") >= rules.least_tokens)
            | (F.col("coverage") >= rules.least_coverage)
        )
    )
    best_match = F.max(F.struct("coverage", "matched_tokens", "reparameterised")).alias(
        "best"
    )
    return (
        pairs.groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.*")
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the `doc_id`, a `contaminated` flag and the highest-coverage match for each row of `documents`.

    Ties go to the lowest `item_id`. Clean documents have a null `item_id` and 0 coverage. See `find_contamination`.
    """
    best_match = F.min(
        F.struct(
            (-F.col("coverage")).alias("order"),
            "item_id",
            "coverage",
            "reparameterised",
        )
    )
    matches = Lookup(
        find_contamination(documents, benchmark, rules)
        .groupBy("doc_id")
        .agg(best_match.alias("best")),
        ["doc_id"],
    )
    return matches.join_unskewed(documents.select("doc_id"), "left").selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "best.item_id",
        "coalesce(best.coverage, 0) AS coverage",
        "coalesce(best.reparameterised, false) AS reparameterised",
    )


def _merge_alignments(matches: DataFrame) -> DataFrame:
    """Merge windows that match at the same relative offset. Aggregation state is bounded by the item's length."""
    expected, observed = (
        F.filter(column, lambda _, i: F.get("slots", i))
        for column in ("expected", "seen")
    )
    pair_hashes = F.zip_with(expected, observed, lambda x, y: F.xxhash64(x, y))
    min_distinct = F.least(
        F.size(_array_union_agg(expected)), F.size(_array_union_agg(observed))
    )
    return matches.groupBy(
        "doc_id", "item_id", "wording", "size", F.col("position") - F.col("place")
    ).agg(
        _array_union_agg(
            F.sequence("place", F.col("place") + F.size("slots") - 1)
        ).alias("places"),
        F.coalesce(
            F.try_divide(min_distinct, F.size(_array_union_agg(pair_hashes))),
            F.lit(1.0),
        ).alias("consistency"),
        F.bool_or(expected != observed).alias("changed"),
    )


def _array_union_agg(array_col: Column | str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_col)))


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> np.ndarray:
    num_bits = min(_MOST_BITS, _BITS_PER_WINDOW << num_windows.bit_length())
    probes = F.array(
        *(
            F.shiftright("key", shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    bits_by_word = windows.select(F.explode(probes).alias("bit")).groupBy(
        F.shiftright("bit", 6).alias("cell")
    )
    word_masks = bits_by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS mask")
    ).toArrow()
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[word_masks["cell"].to_numpy()] = word_masks["mask"].to_numpy()
    return bitset


def _probe_bloom_filter(bitset: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that the Bloom filter might contain."""
    indices = None
    for shift in _PROBE_SHIFTS:
        bit_indices = keys >> shift & (64 * len(bitset) - 1)
        hits = np.flatnonzero(bitset[bit_indices >> 6] >> (bit_indices & 63) & 1)
        keys = keys[hits]
        indices = hits if indices is None else indices[hits]
    return indices


def _item_windows(rules: MatchRules, batches: Batches) -> Batches:
    canonicalise = Canonicaliser()
    for batch in rebatch_by_size(batches):
        tokens = canonicalise(batch["text"])
        sizes = np.diff(tokens.bounds)
        widths = np.where(
            sizes >= rules.shortest_item, np.minimum(sizes, rules.window), 0
        )
        for width in np.unique(widths[widths > 0]):
            starts, offsets = window_starts(tokens.bounds, width)
            row_indices = parent_indices(offsets)
            word_counts = width - tokens.slots[starts[:, None] + np.arange(width)].sum(
                axis=1
            )
            verbatim_mask = widths[row_indices] == width
            template_mask = (
                verbatim_mask
                & (word_counts < width)
                & (word_counts >= _MIN_WORD_SHARE * rules.window)
            )
            for token_hashes, mask in (
                (tokens.values, verbatim_mask),
                (tokens.template, template_mask),
            ):
                yield pa.record_batch(
                    {
                        "key": _window_keys(token_hashes, width)[starts[mask]],
                        "item_id": batch["item_id"].take(row_indices[mask]),
                        "wording": batch["wording"].take(row_indices[mask]),
                        "size": sizes[row_indices[mask]],
                        "place": (starts - tokens.bounds[row_indices])[mask],
                        "expected": _window_lists(
                            tokens.values.view(np.int64), starts[mask], width
                        ),
                        "slots": _window_lists(tokens.slots, starts[mask], width),
                    }
                )


def _candidate_windows(
    screen: Broadcast, widths: Sequence[int], batches: Batches
) -> Batches:
    canonicalise, bitset = screen.value
    for batch in rebatch_by_size(batches):
        tokens = canonicalise(batch["text"])
        for width in widths:
            verbatim = _window_keys(tokens.values, width)
            templated = _window_keys(tokens.template, width)
            with_slots = np.flatnonzero(verbatim != templated)
            candidates = (verbatim, _probe_bloom_filter(bitset, verbatim)), (
                templated,
                with_slots[_probe_bloom_filter(bitset, templated[with_slots])],
            )
            for keys, starts in candidates:
                row_indices = np.searchsorted(tokens.bounds, starts, "right") - 1
                within_text = starts + width <= tokens.bounds[row_indices + 1]
                starts = starts[within_text]
                row_indices = row_indices[within_text]
                yield pa.record_batch(
                    {
                        "key": keys[starts],
                        "doc_id": batch["doc_id"].take(row_indices),
                        "position": starts - tokens.bounds[row_indices],
                        "seen": _window_lists(
                            tokens.values.view(np.int64), starts, width
                        ),
                    }
                )


def _window_keys(token_hashes: np.ndarray, width: int) -> np.ndarray:
    return window_hashes(token_hashes, width).view(np.int64)


def _window_lists(values: np.ndarray, starts: np.ndarray, width: int) -> pa.Array:
    offsets = (np.arange(len(starts) + 1) * width).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, values[starts[:, None] + np.arange(width)].ravel()
    )
