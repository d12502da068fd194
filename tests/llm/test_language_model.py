"""Tests for the compressed, sharded n-gram model against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    prose,
    sample_rows,
)
from tillbook.llm import elias_fano, jobs
from tillbook.llm.language_model import LanguageModel, train_language_model
from tillbook.llm.ngram_trie import CODEBOOK, quantise
from tillbook.llm.parcels import Message

NUMBERS = st.lists(
    st.integers(0, 40) | st.integers(0, 5000) | st.integers(0, 2**63 - 2)
)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


class ReferenceModel:
    def __init__(
        self,
        texts,
        order,
        discount,
        rounded=lambda probability: CODEBOOK[quantise(probability)],
    ):
        self.order = order
        self.discount = discount
        self.rounded = rounded
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.words = {
            ngram[0]: count for ngram, count in self.counts.items() if len(ngram) == 1
        }
        self.total = sum(self.words.values()) + 0.5 * (len(self.words) + 1)
        self.claimed = Counter()
        for ngram, count in self.counts.items():
            self.claimed[ngram[:-1]] += max(count - discount, 0)

    def grams(self, text):
        padded = [None, *tokens(text)]
        return [
            tuple(padded[max(end - self.order, 0) : end])
            for end in range(2, len(padded) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / self.total
        backoff_prob = self.probability(ngram[1:])
        context_count = self.counts[ngram[:-1]]
        discounted = self.counts[ngram] - self.discount
        if not context_count:
            return backoff_prob
        return (
            self.rounded(discounted / context_count) if discounted > 0 else 0
        ) + self.rounded(1 - self.claimed[ngram[:-1]] / context_count) * backoff_prob

    def score(self, text):
        ngrams = self.grams(text)
        unigram_score, ngram_score = (
            sum(math.log10(self.probability(ngram[-length:])) for ngram in ngrams)
            for length in (1, self.order)
        )
        return (
            len(ngrams),
            sum(ngram[-1] in self.words for ngram in ngrams),
            unigram_score,
            ngram_score,
        )


@settings(deadline=None)
@given(NUMBERS, NUMBERS)
def test_elias_fano_round_trip_and_successor_lookup(values, queries):
    values, queries = np.array(sorted(values), np.int64), np.array(
        queries + values, np.int64
    )
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    indices, is_match = encoded.successor(queries)
    assert encoded[np.arange(len(encoded))].tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, queries).tolist()
    assert is_match.tolist() == np.isin(queries, values).tolist()


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(1).integers(0, 100_000 << 8, 100_000))
    assert elias_fano.encode(values).nbytes * 8 / len(values) < 8 + 4


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**31) | st.integers(-(2**63), 2**63 - 1)))
def test_message_round_trips_int64_arrays(values):
    arrays = [values, sorted(values), [value % 300 for value in values]]
    message = Message.of(0, "", 0, [np.array(array, np.int64) for array in arrays])
    assert [array.tolist() for array in message.open()] == arrays


def test_smoothed_probabilities_sum_to_one_per_context():
    texts = [prose(seed % 20, 60) for seed in range(30)]
    for model, tolerance in (
        (ReferenceModel(texts, 3, 1.0, rounded=float), 1e-9),
        (ReferenceModel(texts, 3, 1.0), 0.05),
    ):
        for ngram in model.grams(texts[0])[:10]:
            total = sum(
                model.probability((*ngram[:-1], word))
                for word in [*model.words, b"unseen"]
            )
            assert total == pytest.approx(1, abs=tolerance)


@pytest.mark.parametrize(
    ("order", "discount", "shard_bytes"),
    [(3, 1.0, 10**7), (2, 1.0, 10**7), (4, 0.75, 5000)],
)
def test_scores_match_reference_model(spark, tmp_path, order, discount, shard_bytes):
    train_texts = [
        *EDGE_CASE_TEXTS * 2,
        "la " * 5000,
        *(prose(seed % 25) for seed in range(40)),
    ]
    texts = [
        *train_texts,
        "unseen words",
        replace_words(prose(1), 10, 1),
        prose(99, 20_000),
    ]
    doc_ids = [None, -(2**63), 7, 7, *range(4, len(texts))]
    trained = train_language_model(
        make_documents(spark, train_texts), str(tmp_path), order, discount, shard_bytes
    )
    reference = ReferenceModel(train_texts, order, discount)
    loaded = LanguageModel.load(spark, str(tmp_path))
    assert loaded == trained and (trained.words, trained.tokens) == (
        len(reference.words),
        sum(reference.words.values()),
    )
    assert_rows_equal(
        loaded.score(make_documents(spark, texts, doc_ids)),
        [(doc_id, *reference.score(text)) for doc_id, text in zip(doc_ids, texts)],
    )


def test_empty_tables(spark, tmp_path):
    model = train_language_model(make_documents(spark, []), str(tmp_path))
    assert_rows_equal(
        model.score(make_documents(spark, ["two words"])), [(0, 3, 0, 0.0, 0.0)]
    )
    assert model.score(make_documents(spark, [])).isEmpty()
    with pytest.raises(FileExistsError):
        train_language_model(make_documents(spark, ["more"]), str(tmp_path))


def test_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, plan
):
    texts = {row["doc_id"]: row["text"] for row in sample_rows(sample_dir, "documents")}
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 5 == 1}
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 1, 1.0
    )
    scored_df = jobs.score_fluency(spark, sample_dir)
    rows = scored_df.collect()
    assert_rows_equal(
        [
            (row.doc_id, row.held_out, row.n_tokens, row.n_known, row.base_score)
            for row in rows
        ],
        [
            (doc_id, doc_id in held_out_ids, *reference.score(text)[:3])
            for doc_id, text in texts.items()
        ],
    )
    assert {row.train_tokens for row in rows} == {sum(reference.words.values())}
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.8
    assert "ReusedExchange" in plan(scored_df)
