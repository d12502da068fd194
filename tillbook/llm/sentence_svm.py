"""Train a sentence-level support vector machine (SVM) using a landmark approximation of the string kernel.

The kernel between two sentences is the sum of the subsequence kernel over all their word pairs. Under the
Nystroem feature map (Williams and Seeger, 2001), a sentence is the sum of its word vectors and the SVM
is linear, so a sentence's margin is a bias plus one weight per word.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    lengths_to_offsets,
    distinct,
    parent_indices,
    slice_by_size,
    span_indices,
)
from tillbook.llm.sentences import Sentences
from tillbook.llm.string_kernel import Landmarks
from tillbook.llm.words import Words, to_strings

_COST = 3.0
_MINING_PASSES = 2
_SENTENCES_PER_PASS = 3000
_OBFUSCATED_CUES = 500
_NEWTON_STEPS = 25

# Maximum number of rows in a temporary matrix that has one column per landmark.
_CHUNK_ROWS = 2000

# Words are also scored by prefix, so that words sharing a stem pool their evidence.
_STEM_LENGTHS = range(3, 8)
# A toxic word is assumed to reduce the probability of a clean label by this factor, relative to the base rate.
_CLEAN_RARITY = 20


@dataclass(frozen=True)
class SentenceSVM:
    """An SVM whose sentence margin is `bias` plus each word's landmark kernel values weighted by `coefficients`."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float

    def weigh(self, words: list[str]) -> np.ndarray:
        return self.landmarks.weigh(words, self.coefficients)

    def margins(self, sentences: Words) -> np.ndarray:
        weights = self.weigh(to_strings(sentences.vocabulary))
        return self.bias + np.bincount(
            parent_indices(sentences.bounds), weights[sentences.codes]
        )


def train_svm(
    sentences: Sentences, is_toxic: np.ndarray, num_landmarks: int
) -> SentenceSVM:
    """Train a sentence SVM from the text-level labels in `is_toxic`. Both classes must contain words.

    Every sentence in a clean text is a negative. In a toxic text, sentences that contain a cue word are
    positives and the rest are excluded, so a single-sentence text keeps its label. Up to two thirds of
    the landmarks are cue words. The rest come from hard negative mining: each pass adds the clean words
    closest to being misclassified as landmarks, and the highest-scoring clean sentences as negatives.
    """
    words = sentences.words
    is_cue = _find_cues(sentences, is_toxic)
    cue_counts = np.bincount(words.codes[is_cue], minlength=len(words.vocabulary))
    landmark_ids = _top(
        cue_counts, min(np.count_nonzero(cue_counts), -(-num_landmarks * 2 // 3))
    )

    rng = np.random.default_rng(0)
    sentence_ids = parent_indices(words.bounds)
    is_clean = ~is_toxic[parent_indices(sentences.text_bounds)]
    clean_ids = np.flatnonzero(is_clean)
    positives = rng.permutation(np.unique(sentence_ids[is_cue]))[
        : 2 * _SENTENCES_PER_PASS
    ]
    negatives = rng.permutation(clean_ids)[:_SENTENCES_PER_PASS]
    examples = _augment_with_obfuscations(
        words, rng.choice(np.flatnonzero(is_cue), _OBFUSCATED_CUES), rng
    )
    positives = np.append(
        positives, np.arange(len(words.bounds), len(examples.bounds)) - 1
    )
    model = _fit_svm(examples, landmark_ids, positives, negatives)
    for _ in range(_MINING_PASSES):
        weights = model.weigh(to_strings(words.vocabulary))
        hard_negatives = _top(
            np.bincount(sentence_ids, weights[words.codes])[clean_ids],
            _SENTENCES_PER_PASS,
        )
        negatives = np.union1d(negatives, clean_ids[hard_negatives])
        hardness = (
            np.bincount(words.codes[is_clean[sentence_ids]], minlength=len(weights))
            * np.maximum(weights, 0) ** 4
        )
        hardness[landmark_ids] = -1
        landmark_ids = np.union1d(
            landmark_ids, _top(hardness, num_landmarks // 3 // _MINING_PASSES)
        )
        model = _fit_svm(examples, landmark_ids, positives, negatives)
    return model


def minimise_hinge(inputs: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Find the weights minimising |w|^2 / 2 + cost * sum of squared hinge losses by Newton's method (Chapelle, 2007)."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + cost * (np.maximum(1 - labels * (inputs @ weights), 0) ** 2).sum()
        )

    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        is_support = labels * (inputs @ weights) < 1
        hessian = np.eye(len(weights)) / (2 * cost)
        for rows in slice_by_size(is_support, _CHUNK_ROWS):
            support_vectors = inputs[rows][is_support[rows]]
            hessian += support_vectors.T @ support_vectors
        step = np.linalg.solve(hessian, (labels * is_support) @ inputs) - weights
        if np.abs(step).max() < 1e-6:
            break
        weights = min(
            (weights + step / 2**halvings for halvings in range(6)), key=objective
        )
    return weights


def _find_cues(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the cue words in the sentences.

    A cue is a word in a toxic text that is significantly associated with the toxic label. If a toxic
    text has no such word, its highest-scoring words are used instead.
    """
    words = sentences.words
    texts = np.split(words.codes, words.bounds[sentences.text_bounds[1:-1]])
    word_llrs = pooled_llrs = _log_likelihood_ratios(
        texts, is_toxic, len(words.vocabulary)
    )
    for length in _STEM_LENGTHS:
        stems = (
            pc.utf8_slice_codeunits(words.vocabulary, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        has_suffix = pc.utf8_length(words.vocabulary).to_numpy() > length
        pooled_llrs = np.where(
            has_suffix,
            np.maximum(pooled_llrs, np.bincount(stems, word_llrs * has_suffix)[stems]),
            pooled_llrs,
        )
    pooled_llrs, threshold = np.where(word_llrs > 0, pooled_llrs, word_llrs), np.log(
        len(word_llrs)
    )
    llrs_by_text = (pooled_llrs[codes] for codes in texts)
    return np.concatenate(
        [
            label & (llrs >= min(llrs.max(initial=-np.inf), threshold))
            for label, llrs in zip(is_toxic, llrs_by_text)
        ]
    )


def _log_likelihood_ratios(
    texts: list[np.ndarray], is_toxic: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return each word's log-likelihood ratio (LLR) of toxic versus neutral, from the labels of the texts it is in."""
    clean_rate = 1 - is_toxic.mean()
    text_llrs = np.where(
        is_toxic,
        np.log((1 - clean_rate / _CLEAN_RARITY) / (1 - clean_rate)),
        -np.log(_CLEAN_RARITY),
    )
    word_llrs = np.zeros(vocab_size)
    for codes, llr in zip(texts, text_llrs):
        # Fancy-indexed += updates a repeated index only once, so each word counts once per text.
        word_llrs[codes] += llr
    return word_llrs


def _augment_with_obfuscations(
    words: Words, positions: np.ndarray, rng: np.random.Generator
) -> Words:
    """Append a copy of the sentence at each word position, with a random letter inserted into that word.

    This lets the model learn obfuscated spellings.
    """
    obfuscated = []
    for word in to_strings(words.vocabulary.take(words.codes[positions])):
        insert_at = rng.integers(1, max(len(word), 2))
        obfuscated.append(
            word[:insert_at]
            + rng.choice(list(string.ascii_lowercase))
            + word[insert_at:]
        )
    sentence_ids = np.searchsorted(words.bounds, positions, "right") - 1
    starts = words.bounds[sentence_ids]
    lengths = np.diff(words.bounds)[sentence_ids]
    codes = words.codes[span_indices(starts, lengths)]
    offsets = lengths_to_offsets(lengths)
    codes[offsets[:-1] + positions - starts] = len(words.vocabulary) + np.arange(
        len(positions)
    )
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array(obfuscated, words.vocabulary.type)]
    )
    return Words(
        vocabulary,
        np.append(words.codes, codes),
        np.append(words.bounds, len(words.codes) + offsets[1:]),
    )


def _top(values: np.ndarray, k: int) -> np.ndarray:
    return np.argsort(-values, kind="stable")[:k]


def _fit_svm(
    words: Words, landmark_ids: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> SentenceSVM:
    landmarks = Landmarks(to_strings(words.vocabulary.take(landmark_ids)))
    whitening = landmarks.whitening()
    examples = np.concatenate([positives, negatives])
    inputs = np.ones((len(examples), whitening.shape[1] + 1))
    lengths = np.diff(words.bounds)[examples]
    for rows in slice_by_size(lengths, _CHUNK_ROWS):
        unique_codes, inverse = distinct(
            words.codes[span_indices(words.bounds[examples[rows]], lengths[rows])]
        )
        kernel = landmarks.kernel(to_strings(words.vocabulary.take(unique_codes)))
        sums = [
            kernel[indices].sum(axis=0)
            for indices in np.split(inverse, lengths_to_offsets(lengths[rows])[1:-1])
        ]
        inputs[rows, :-1] = sums @ whitening
    weights = minimise_hinge(
        inputs, np.repeat([1.0, -1.0], [len(positives), len(negatives)]), _COST
    )
    return SentenceSVM(landmarks, whitening @ weights[:-1], weights[-1])
