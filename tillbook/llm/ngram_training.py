"""Stages for training a sharded n-gram language model, with a shuffle of messages between consecutive stages.

1. `count_blocks` counts the words and n-grams in each block of texts and routes the counts to their shards.
2. `sum_counts` aggregates the counts and sends continuation statistics to the shard that owns each context.
3. `weigh_contexts` computes each context's backoff weight from its leftover mass and replies with its total count.
4. `write_shard` normalises the discounted counts by those totals and writes the trie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillbook.llm import files
from tillbook.llm.arrays import distinct
from tillbook.llm.ngram_trie import CERTAIN, Level, encode_trie, quantise
from tillbook.llm.ngrams import (
    BLOCK_BYTES,
    PADDING,
    Columns,
    distinct_rows,
    hashes_to_keys,
    find_row_indices,
    route_to_shards,
    sum_by,
    tokenize,
)
from tillbook.llm.parcels import Inbox, Message
from tillbook.llm.tasks import Batches, rebatch_by_size

SHARD_COLUMNS = "tokens long, words long, ngrams long, file_bytes long"

_NO_CODES = np.empty(0, np.uint8)


@dataclass(frozen=True)
class ModelLayout:
    """Model configuration shared by all tasks."""

    folder: str
    shards: int
    order: int
    discount: float

    def file(self, shard: int) -> str:
        return f"{self.folder}/{shard // 1000:05d}/{shard:08d}.trie"

    @property
    def lengths(self) -> range:
        """The n-gram orders that have a context, from bigrams up to the model order."""
        return range(2, self.order + 1)


def count_blocks(layout: ModelLayout, batches: Batches) -> Iterator[Message]:
    for batch in rebatch_by_size(batches, BLOCK_BYTES):
        hashes, block = tokenize(batch["text"])
        yield from route_to_shards([block.keys], layout.shards).send(
            "words", 0, [hashes, np.bincount(block.codes)]
        )
        ngrams, inverse = block.ngrams(layout.order)
        yield from route_to_shards(ngrams, layout.shards).send(
            "ngrams", 0, [*ngrams, np.bincount(inverse)]
        )


def sum_counts(layout: ModelLayout, inbox: Inbox) -> Iterator[Message]:
    shard = inbox.address
    hashes, counts = inbox.joined("words", 2)
    hashes, inverse = distinct(hashes)
    yield Message.of(shard, "words", shard, [hashes, sum_by(inverse, counts)])

    max_order_ngrams = inbox.joined("ngrams", layout.order + 1)
    for order in layout.lengths:
        ngrams, inverse = distinct_rows(max_order_ngrams[:order])
        counts = sum_by(inverse, max_order_ngrams[-1])
        # Prune n-grams whose count does not exceed the discount: they and their extensions have no probability to store.
        keep_mask = (counts > layout.discount) & (ngrams[-1] != PADDING)
        max_order_ngrams = _filter_rows(max_order_ngrams, keep_mask[inverse])
        *ngrams, counts = _filter_rows([*ngrams, counts], keep_mask)
        yield Message.of(shard, f"ngrams {order}", shard, [*ngrams, counts])

        contexts, inverse = distinct_rows(ngrams[1:])
        context_stats = [*contexts, sum_by(inverse, counts), np.bincount(inverse)]
        yield from route_to_shards(contexts, layout.shards).send(
            f"claims {order}", shard, context_stats
        )


def weigh_contexts(layout: ModelLayout, inbox: Inbox) -> Iterator[Message]:
    shard = inbox.address
    yield from inbox["words"]
    for order in layout.lengths:
        yield from inbox[f"ngrams {order}"]
        *contexts, totals = _table(inbox, order - 1)
        *requested_contexts, counts, continuations = inbox.joined(
            f"claims {order}", order + 1
        )
        context_indices = find_row_indices(contexts, requested_contexts)
        leftover_mass = totals - sum_by(context_indices, counts, len(totals))
        leftover_mass = leftover_mass + layout.discount * sum_by(
            context_indices, continuations, len(totals)
        )
        yield Message.of(
            shard, f"backoffs {order - 1}", shard, [quantise(leftover_mass / totals)]
        )

        start = 0
        for request in inbox[f"claims {order}"]:
            stop = start + len(request.open()[0])
            yield Message.of(
                request.sender,
                f"totals {order}",
                shard,
                [totals[context_indices[start:stop]]],
            )
            start = stop


def write_shard(layout: ModelLayout, inbox: Inbox) -> pa.RecordBatch:
    # The first level holds the shard's own words, plus the last word of each of its n-grams as a parent node.
    shard_words = _table(inbox, 1)[0]
    last_words = _table(inbox, 2)[0]
    parent_ngrams, inverse = distinct_rows([np.concatenate([shard_words, last_words])])
    backoffs = np.full(len(parent_ngrams[0]), CERTAIN)
    backoffs[inverse[: len(shard_words)]] = inbox.joined("backoffs 1", 1)[0]
    levels = [
        Level(np.zeros_like(parent_ngrams[0]), parent_ngrams[0], _NO_CODES, backoffs)
    ]

    for order in layout.lengths:
        *ngrams, counts = _table(inbox, order)
        contexts, inverse = distinct_rows(ngrams[1:])
        totals = route_to_shards(contexts, layout.shards).restore(
            *inbox.joined(f"totals {order}", 1)
        )
        probabilities = quantise((counts - layout.discount) / totals[inverse])
        [backoffs] = inbox.joined(f"backoffs {order}", 1)
        levels.append(
            Level(
                find_row_indices(parent_ngrams, ngrams[:-1]),
                ngrams[-1],
                probabilities,
                backoffs,
            )
        )
        parent_ngrams = ngrams

    hashes, counts = inbox.joined("words", 2)
    content = encode_trie(hashes, counts, levels)
    files.write_atomically(layout.file(inbox.address), content)
    num_ngrams = sum(len(level.keys) for level in levels[1:])
    stats = {
        "tokens": int(counts.sum()),
        "words": len(hashes),
        "ngrams": num_ngrams,
        "file_bytes": len(content),
    }
    return pa.RecordBatch.from_pylist([stats])


def _table(inbox: Inbox, order: int) -> Columns:
    """Return the shard's sorted n-grams of the given order, with their counts as the last column."""
    if order > 1:
        return inbox.joined(f"ngrams {order}", order + 1)
    hashes, counts = inbox.joined("words", 2)
    keys, inverse = distinct(hashes_to_keys(hashes))
    return [keys, sum_by(inverse, counts)]


def _filter_rows(columns: Columns, mask: np.ndarray) -> Columns:
    row_indices = np.flatnonzero(mask)
    return [column[row_indices] for column in columns]
