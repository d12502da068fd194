"""Score texts with a distributed n-gram model that is trained on a full corpus and grows with it.

The model uses interpolated absolute discounting (Ney, Essen and Kneser, 1994): an n-gram seen `c` times
gets (c - discount) / count(context), and the remaining probability mass is distributed according to the
next lower order, down to unigram frequencies with add-0.5 smoothing.

The model is sharded, with one Elias-Fano trie file per shard, so no task has to load all of it. Each
block of texts sends lookup requests for its distinct n-grams to their shards. The task that has
memory-mapped a shard serves its requests, and the responses are cogrouped with the original block.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import ngram_training, parcels
from tillbook.llm.frames import freeing_shuffles, select_id_and_text, sanitize_text
from tillbook.llm.ngram_training import ModelLayout
from tillbook.llm.ngram_trie import CODEBOOK, Trie
from tillbook.llm.ngrams import (
    BLOCK_BYTES,
    Block,
    hashes_to_keys,
    route_to_shards,
    tokenize,
)
from tillbook.llm.parcels import Inbox, Message
from tillbook.llm.tasks import Batches, map_batches, map_groups, rebatch_by_size
from tillbook.sources.filesystem import Folder

_METADATA_FILE = "model.json"
_SCORE_COLUMNS = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_SCORE_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "n_tokens", "n_known"), pa.int64())
    | dict.fromkeys(("base_score", "score"), pa.float64())
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with counts of training `tokens`, distinct `words`, stored `ngrams` and `file_bytes`."""

    layout: ModelLayout
    tokens: int
    words: int
    ngrams: int
    file_bytes: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        model_dir = Folder(spark, path)
        metadata = json.loads(model_dir.read_text(_METADATA_FILE))
        return cls(
            ModelLayout(model_dir.uri, **metadata["layout"]), **metadata["sizes"]
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two log10 probabilities per row.

        `score` uses the full model and `base_score` uses unigram frequencies only. A null or blank text
        is scored as a single end token. Null and duplicate ids are preserved, other columns are ignored,
        and empty input returns no rows.
        """
        # Sort so that blocks are deterministic across task retries and earlier responses match recomputed requests.
        texts = select_id_and_text(documents).sortWithinPartitions("doc_id", "text")
        messages = map_batches(
            texts, partial(_run_map_step, self._ask), parcels.COLUMNS
        )
        messages = messages.repartition(self.layout.shards, "address")

        # Null out content so both branches reuse one shuffle. A filter would be pushed below it, creating two.
        blocks = messages.withColumn(
            "content", F.expr("IF(kind = 'block', content, NULL)")
        )
        requests = messages.withColumn(
            "content", F.expr("IF(kind = 'block', NULL, content)")
        )
        responses = map_batches(
            requests, partial(_run_map_step, self._answer), parcels.COLUMNS
        )
        cogrouped = blocks.groupBy("address").cogroup(responses.groupBy("address"))
        return cogrouped.applyInArrow(
            lambda left, right: self._add_up(left, right), _SCORE_COLUMNS
        )

    def _ask(self, batches: Batches) -> Iterator[Message]:
        for batch_index, batch in enumerate(rebatch_by_size(batches, BLOCK_BYTES)):
            # Block addresses are negative; shard addresses are non-negative.
            address = ~(TaskContext.get().partitionId() << 32 | batch_index)
            hashes, block = tokenize(batch["text"])
            ids = batch["doc_id"].fill_null(0).to_numpy(), batch[
                "doc_id"
            ].is_null().to_numpy(zero_copy_only=False)
            yield Message.of(address, "block", address, [*ids, *block])
            yield from route_to_shards([block.keys], self.layout.shards).send(
                "words", address, [hashes]
            )
            ngrams, _ = block.ngrams(self.layout.order)
            yield from route_to_shards(ngrams, self.layout.shards).send(
                "ngrams", address, ngrams
            )

    def _answer(self, batches: Batches) -> Iterator[Message]:
        open_shard = cache(lambda shard: Trie.open(self.layout.file(shard)))
        for request in (
            msg
            for batch in batches
            for msg in parcels.rows_to_messages(batch)
            if msg.content
        ):
            trie, query = open_shard(request.address), request.open()
            if request.kind == "words":
                [(_, backoffs)] = trie.descend([hashes_to_keys(*query)])
                response = [trie.counts(*query), backoffs]
            else:
                # Unigrams are looked up on their own shard, and the highest-order n-gram is never a context.
                response = [codes for level in trie.descend(query) for codes in level][
                    2:-1
                ]
            yield Message.of(request.sender, request.kind, request.address, response)

    def _add_up(self, block_messages: pa.Table, responses: pa.Table) -> pa.Table:
        if not responses.num_rows:
            return _SCORE_ARROW_SCHEMA.empty_table()
        ids, is_null, *block = Inbox(block_messages)["block"][0].open()
        block, inbox, order = Block(*block), Inbox(responses), self.layout.order
        counts, backoffs = map(
            route_to_shards([block.keys], self.layout.shards).restore,
            inbox.joined("words", 2),
        )
        ngrams, ngram_indices = block.ngrams(order)
        codes = map(
            route_to_shards(ngrams, self.layout.shards).restore,
            inbox.joined("ngrams", 2 * order - 3),
        )

        base_probs = probs = ((counts + 0.5) / (self.tokens + 0.5 * (self.words + 1)))[
            block.codes
        ]
        weights = [
            CODEBOOK[backoffs][block.codes],
            *(CODEBOOK[level][ngram_indices] for level in codes),
        ]
        for backoff, discounted_probs in zip(weights[::2], weights[1::2]):
            # A token's context is the lower-order n-gram ending at the previous token.
            probs = discounted_probs + np.roll(backoff, 1) * probs

        in_vocab = (counts > 0).astype(np.int64)[block.codes]
        sums = (
            np.add.reduceat(x, block.bounds[:-1])
            for x in (in_vocab, np.log10(base_probs), np.log10(probs))
        )
        return pa.table(
            [pa.array(ids, mask=is_null > 0), np.diff(block.bounds), *sums],
            schema=_SCORE_ARROW_SCHEMA,
        )


def train_language_model(
    documents: DataFrame,
    path: str,
    order: int = 3,
    discount: float = 1.0,
    shard_bytes: int = 8_000_000,
) -> LanguageModel:
    """Count all n-grams in the `text` column and write the model to `path`, which must not already contain one.

    With a `discount` of 1, singleton n-grams pass all their probability mass to lower orders and are not
    stored. There is one shard per `shard_bytes` of text; a task needs about 25 times that in memory,
    so raise it on larger executors. Shard size doesn't affect scores. Words are counted by 63-bit hashes;
    within n-grams, words whose hashes collide in the first 31 bits share their statistics.

    A null or blank text counts as a single end token, and duplicate rows are counted each time. With
    empty input, the vocabulary is empty and every token has probability 1.
    """
    if order < 2 or discount <= 0:
        raise ValueError("the order must be at least 2, and the discount positive")
    spark = documents.sparkSession
    texts = documents.select(sanitize_text("text").alias("text"))
    model_dir = Folder(spark, path)
    if model_dir.has(_METADATA_FILE):
        raise FileExistsError(f"{path} holds a model already")
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(
        text_bytes // shard_bytes + 1, spark.sparkContext.defaultParallelism
    )
    settings = {"shards": num_shards, "order": order, "discount": discount}
    layout = ModelLayout(model_dir.uri, **settings)

    counts = map_batches(
        texts,
        partial(_run_map_step, partial(ngram_training.count_blocks, layout)),
        parcels.COLUMNS,
    )
    messages = counts.union(
        spark.range(num_shards, numPartitions=1).selectExpr(
            "id", "'start'", "0L", "array(X'')"
        )
    )
    for step in (ngram_training.sum_counts, ngram_training.weigh_contexts):
        messages = map_groups(
            messages,
            "address",
            partial(_run_reduce_step, step, layout),
            parcels.COLUMNS,
        )
    shard_stats = map_groups(
        messages,
        "address",
        lambda rows: [ngram_training.write_shard(layout, Inbox(rows))],
        ngram_training.SHARD_COLUMNS,
    )
    with freeing_shuffles(spark):
        [sizes] = shard_stats.agg(
            *(F.sum(column).alias(column) for column in shard_stats.columns)
        ).collect()
    model_dir.publish_text(
        _METADATA_FILE, json.dumps({"layout": settings, "sizes": sizes.asDict()})
    )
    return LanguageModel(layout, **sizes.asDict())


def _run_map_step(
    step: Callable[[Batches], Iterator[Message]], batches: Batches
) -> Batches:
    return parcels.load(step(batches))


def _run_reduce_step(
    step: Callable[[ModelLayout, Inbox], Iterator[Message]],
    layout: ModelLayout,
    rows: pa.RecordBatch,
) -> Batches:
    return parcels.load(step(layout, Inbox(rows)))
