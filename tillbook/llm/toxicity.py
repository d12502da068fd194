"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The SVM learns insults from labelled texts without a word list. Its kernel tolerates inserted letters,
and preprocessing removes symbols or spaces between letters. A logistic regression model then pools
the sentence margins into one score per text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import parent_indices, release_memory, sigmoid
from tillbook.llm.bagminhash import shingle_bags
from tillbook.llm.frames import bounded_sample, select_id_and_text
from tillbook.llm.sentence_svm import SentenceSVM, train_svm
from tillbook.llm.sentences import Sentences, concat_sentences, split_sentences
from tillbook.llm.string_kernel import Landmarks
from tillbook.llm.tasks import apply_text_udf, text_slices
from tillbook.llm.words import WordCache
from tillbook.scratch import checkpoint_with_metrics, temporary_table

_L2_PENALTY = 0.1
_NEWTON_STEPS = 30
_SUMMARY_WIDTH = 4
_FIT_SLICE_BYTES = 1_000_000

# Texts are treated as duplicates if this many of their smallest shingle hashes match.
_DEDUP_HASHES = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level SVM and the `pooling` weights that aggregate its margins into a score per text."""

    machine: SentenceSVM
    pooling: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return a toxicity score in [0, 1] based on every sentence.

        Null and blank texts score 0. Identical texts get the same score.
        """
        cache = SparkSession.active().sparkContext.broadcast(
            WordCache(partial(_score_words, self.machine))
        )
        return apply_text_udf(
            partial(_score, cache, self.machine.bias, self.pooling), "double", text
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 2500,
    sample_bytes: int = 6_000_000,
    n_landmarks: int = 384,
) -> ToxicityModel:
    """Train on the `documents` (`doc_id`, `text`), or single sentences, with a 0/1 `toxic` value in `labels`.

    Collects a random sample of at most `sample_rows` texts and `sample_bytes` bytes per class. The
    sample is deduplicated so that benign words in repeated texts aren't learned as toxic. Null ids, null
    labels and blank texts are excluded; an id with conflicting labels is treated as toxic. Other columns
    are ignored. All texts score near 0 if there are no toxic examples, and near 1 if all examples are toxic.
    """
    texts, is_toxic, toxic_rate = _sample(
        select_id_and_text(documents), labels, sample_rows, sample_bytes
    )
    texts, is_toxic = _deduplicate_texts(texts, is_toxic)
    if is_toxic.all() or not is_toxic.any():
        intercept_only = np.append(
            np.zeros(_SUMMARY_WIDTH - 1), 10 if is_toxic.any() else -10
        )
        return ToxicityModel(
            SentenceSVM(Landmarks([]), np.empty(0), -1.0), intercept_only
        )
    sentences = concat_sentences(
        [split_sentences(texts[rows]) for rows in text_slices(texts, _FIT_SLICE_BYTES)]
    )
    release_memory()
    svm = train_svm(sentences, is_toxic, n_landmarks)
    pooling = _fit_logistic(
        _pool_sentence_margins(sentences, svm.margins(sentences.words)), is_toxic
    )
    # The sample over-represents the minority class, so adjust the intercept to the prior of all labelled texts.
    pooling[-1] += _log_odds(toxic_rate) - _log_odds(is_toxic.mean())
    del texts, sentences
    release_memory()
    return ToxicityModel(svm, pooling)


def _sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray, float]:
    """Return sampled texts, their labels, and the toxic rate across all labelled texts.

    Ids are sampled first to avoid shuffling the text column.
    """
    labelled = (
        labels.groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    labelled, metrics = checkpoint_with_metrics(
        labelled.join(documents.select("doc_id"), "doc_id", "left_semi"),
        toxic_share=F.avg(F.col("toxic").cast("int")),
    )
    clean, toxic = (
        bounded_sample(labelled.filter(labelled.toxic == label), max_rows, "doc_id")
        for label in (False, True)
    )
    candidates = documents.join(F.broadcast(clean.union(toxic)), "doc_id")
    with temporary_table(
        candidates.selectExpr("text", "toxic", "xxhash64(text, toxic) AS key")
    ) as texts:
        texts = texts.filter(
            F.col("text").rlike(r"\S") & (F.octet_length("text") <= max_bytes)
        )
        remaining_bytes = {False: max_bytes, True: max_bytes}
        cutoff_keys = {}
        for key, label, length in sorted(
            texts.selectExpr("key", "toxic", "octet_length(text)").distinct().collect()
        ):
            remaining_bytes[label] -= length
            if remaining_bytes[label] >= 0:
                cutoff_keys[label] = key
        within_budget = F.col("key") <= F.when(
            F.col("toxic"), cutoff_keys.get(True)
        ).otherwise(cutoff_keys.get(False))
        sample = texts.filter(within_budget).distinct().toArrow().sort_by("key")
    return (
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy(),
        metrics["toxic_share"],
    )


def _deduplicate_texts(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    first_row_by_key = {}
    for rows in text_slices(texts, _FIT_SLICE_BYTES):
        bags = shingle_bags(texts[rows], 5)
        for row, bag in enumerate(
            np.split(bags.shingles, bags.bounds[1:-1]), rows.start
        ):
            first_row_by_key.setdefault(
                (is_toxic[row], bag[:_DEDUP_HASHES].tobytes()), row
            )
    unique_indices = np.fromiter(first_row_by_key.values(), np.int64)
    return texts.take(unique_indices), is_toxic[unique_indices]


def _pool_sentence_margins(sentences: Sentences, margins: np.ndarray) -> np.ndarray:
    """Return per-text features: maximum sentence score, total score, score density and an intercept term.

    Sentence scores range from 0 at the non-toxic edge of the SVM margin to 1 at the toxic edge.
    """
    text_indices = parent_indices(sentences.text_bounds)
    n_texts = len(sentences.text_bounds) - 1
    scores = np.clip((margins + 1) / 2, 0, 1)
    max_scores = np.zeros(n_texts)
    np.maximum.at(max_scores, text_indices, scores)
    totals = np.bincount(text_indices, scores**2, n_texts)
    word_counts = np.diff(sentences.words.bounds[sentences.text_bounds])
    return np.column_stack(
        [
            max_scores,
            np.log1p(totals),
            np.log1p(200 * totals / (word_counts + 20)),
            np.ones(n_texts),
        ]
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = sigmoid(features @ weights)
        hessian = (
            features.T * (scores * (1 - scores))
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, (scores - labels) @ features + _L2_PENALTY * weights
        )
    return weights


def _log_odds(probability: float) -> float:
    return np.log(probability / (1 - probability))


def _score_words(
    machine: SentenceSVM, words: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    return machine.weigh(words), np.ones(len(words), np.int64)


def _score(
    memo: Broadcast, bias: float, pooling: np.ndarray, texts: pa.Array
) -> pa.Array:
    sentences = split_sentences(texts)
    weights, offsets = memo.value.expand(sentences.words)
    features = _pool_sentence_margins(
        sentences, bias + np.bincount(parent_indices(offsets), weights)
    )
    return pa.array(
        sigmoid((features * pooling).sum(axis=1)) * (np.diff(sentences.text_bounds) > 0)
    )
