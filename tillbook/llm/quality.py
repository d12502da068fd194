"""A text quality classifier trained by positive-unlabelled (PU) learning, with trusted texts as the positives.

If a fraction `prior` of the corpus is positive, the loss on its negatives is the loss on the whole corpus
minus `prior` times the loss on the trusted texts. This estimate is unbiased, but overfitting can drive it
negative, so it is clipped at zero (Kiryo et al., 2017). The class prior is estimated from the top-scoring
texts, which are assumed to be all positive (Garg et al., 2021). Fitting alternates with prior estimation.

The optimiser runs on samples. Full passes over the features of all documents then estimate the prior
and correct the sample's loss and gradient to match the whole corpus (Jordan, Lee and Yang, 2019).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillbook.llm.arrays import from_binary, sigmoid, to_binary
from tillbook.llm.frames import bounded_sample, filter_by_ids
from tillbook.llm.tasks import Batches, map_batches, apply_text_udf
from tillbook.llm.text_features import describe
from tillbook.scratch import temporary_table

_SAMPLE_PASSES = 4
_CORPUS_PASSES = 2
_STEPS = 150
_STEP_SIZE = 0.03
_L2_PENALTY = 1e-3
# Proximal penalty that keeps a corrected fit close to the weights at which the correction was computed.
_ANCHOR_PENALTY = 1e-2
# Lower bound on the scale used to standardise features that are nearly constant in trusted texts.
_MIN_SPREAD = 0.03
_MARGIN_EDGES = np.linspace(-12, 12, 481)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over each text feature's positive and negative deviation from the trusted texts."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, text: Column | str) -> Column:
        """Score similarity to the trusted texts from 0 to 1. Null and blank texts score 0; identical texts tie."""
        return apply_text_udf(self._score, "double", text)

    def inputs(self, features: np.ndarray) -> np.ndarray:
        z_scores = (features - self.centre) / self.spread
        log_deviations = np.log(np.maximum(np.hstack([z_scores, -z_scores]), 1))
        return np.column_stack([log_deviations, np.ones(len(features))])

    def _score(self, texts: pa.Array) -> pa.Array:
        features = describe(texts)
        return pa.array(
            sigmoid((self.inputs(features) * self.weights).sum(axis=1))
            * (features[:, -1] > 0)
        )


class _ScoreStats(NamedTuple):
    """A model's mean score over a set of texts, the gradient of that mean, and a histogram of the margins."""

    score: float
    gradient: np.ndarray
    histogram: np.ndarray


def fit_quality(
    documents: DataFrame, trusted: DataFrame, sample_rows: int = 10_000
) -> QualityModel:
    """Fit a quality model on `documents` (`doc_id`, `text`), using those whose `doc_id` is in `trusted` as positives.

    Collects at most `sample_rows` trusted and `sample_rows` unlabelled documents to the driver, as a few dozen
    features each. A null text is treated as empty, a null id is never trusted, and rows are not deduplicated.
    Other columns are ignored. If there are no trusted documents, every text that contains words scores 0.5.
    """
    features = apply_text_udf(
        lambda texts: to_binary(describe(texts).astype(np.float32)), "binary", "text"
    )
    with temporary_table(
        documents.select("doc_id", features.alias("figures"))
    ) as corpus_df:
        positives, unlabelled = (
            _decode_features(
                bounded_sample(df, sample_rows, "doc_id")
                .toArrow()["figures"]
                .combine_chunks()
            )
            for df in (filter_by_ids(corpus_df, trusted), corpus_df)
        )
        num_features = positives.shape[1]
        model = QualityModel(
            np.zeros(num_features),
            np.ones(num_features),
            np.zeros(2 * num_features + 1),
            prior=0.5,
        )
        if not len(positives):
            return model
        model = replace(
            model,
            centre=np.median(positives, axis=0),
            spread=np.maximum(positives.std(axis=0), _MIN_SPREAD),
        )
        positives, unlabelled = model.inputs(positives), model.inputs(unlabelled)

        for _ in range(_SAMPLE_PASSES):
            weights = _minimise_risk(model, positives, unlabelled)
            prior = estimate_prior(
                _compute_score_stats(weights, positives).histogram,
                _compute_score_stats(weights, unlabelled).histogram,
            )
            model = replace(model, weights=weights, prior=prior)
        for _ in range(_CORPUS_PASSES):
            corpus_stats = _compute_corpus_stats(model, corpus_df)
            model = replace(
                model,
                prior=estimate_prior(
                    _compute_score_stats(model.weights, positives).histogram,
                    corpus_stats.histogram,
                ),
            )
            model = replace(
                model,
                weights=_minimise_risk(model, positives, unlabelled, corpus_stats),
            )
        return model


def estimate_prior(trusted_hist: np.ndarray, unlabelled_hist: np.ndarray) -> float:
    """Estimate the fraction of positives among the unlabelled texts from the margin histograms of both sets.

    For any margin threshold, the ratio of the unlabelled to the trusted tail fraction is at least the prior, and
    equals it if no negative scores that high. Uses the threshold with the lowest upper confidence bound.
    """
    trusted_tail, unlabelled_tail = (
        np.cumsum(hist[::-1]) / hist.sum() for hist in (trusted_hist, unlabelled_hist)
    )
    confidence_radius = sum(
        np.sqrt(np.log(40) / (2 * hist.sum()))
        for hist in (trusted_hist, unlabelled_hist)
    )
    best_bin = np.argmax(trusted_tail / (unlabelled_tail + confidence_radius))
    return float(unlabelled_tail[best_bin] / trusted_tail[best_bin])


def _minimise_risk(
    model: QualityModel,
    positives: np.ndarray,
    unlabelled: np.ndarray,
    corpus_stats: _ScoreStats | None = None,
) -> np.ndarray:
    """Minimise prior * (1 - P) + max(0, U - prior * P) with Adam; P and U are the mean positive and unlabelled scores."""
    score_correction = 0.0
    grad_correction = np.zeros_like(model.weights)
    proximal_penalty = 0.0
    if corpus_stats:
        score, grad = _mean_score(model.weights, unlabelled)
        score_correction = corpus_stats.score - score
        grad_correction = corpus_stats.gradient - grad
        proximal_penalty = _ANCHOR_PENALTY

    weights = model.weights
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _STEPS + 1):
        delta = weights - model.weights
        pos_score, pos_grad = _mean_score(weights, positives)
        score, grad = _mean_score(weights, unlabelled)
        loss_grad = (
            _L2_PENALTY * np.append(weights[:-1], weights[-1] / 10)
            + proximal_penalty * delta
            - model.prior * pos_grad
        )
        if score + score_correction + grad_correction @ delta > model.prior * pos_score:
            loss_grad += grad + grad_correction - model.prior * pos_grad
        first_moment = 0.9 * first_moment + 0.1 * loss_grad
        second_moment = 0.99 * second_moment + 0.01 * loss_grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
        )
        weights = weights - _STEP_SIZE * (1 - step / _STEPS) * direction
    return weights


def _mean_score(weights: np.ndarray, inputs: np.ndarray) -> tuple[float, np.ndarray]:
    scores = sigmoid(inputs @ weights)
    return scores.mean(), (scores * (1 - scores)) @ inputs / len(inputs)


def _compute_score_stats(weights: np.ndarray, inputs: np.ndarray) -> _ScoreStats:
    bins = np.searchsorted(_MARGIN_EDGES, inputs @ weights)
    return _ScoreStats(
        *_mean_score(weights, inputs),
        np.bincount(bins, minlength=len(_MARGIN_EDGES) + 1),
    )


def _compute_corpus_stats(model: QualityModel, corpus_df: DataFrame) -> _ScoreStats:
    partials_df = map_batches(
        corpus_df.select("figures"),
        partial(_compute_partial_stats, model),
        "place long, amount double",
    )
    totals = np.array(
        [
            total
            for _, total in sorted(partials_df.groupBy("place").sum("amount").collect())
        ]
    )
    (score,), gradient, histogram = np.split(totals, [1, 1 + len(model.weights)])
    return _ScoreStats(score / histogram.sum(), gradient / histogram.sum(), histogram)


def _compute_partial_stats(model: QualityModel, batches: Batches) -> Batches:
    for batch in batches:
        stats = _compute_score_stats(
            model.weights, model.inputs(_decode_features(batch["figures"]))
        )
        sums = np.hstack(
            [stats.score * len(batch), stats.gradient * len(batch), stats.histogram]
        )
        yield pa.record_batch({"place": np.arange(len(sums)), "amount": sums})


def _decode_features(column: pa.Array) -> np.ndarray:
    return (
        from_binary(column)[0]
        .view(np.float32)
        .reshape(len(column), describe(pa.array([""])).shape[1])
    )
