"""Tests for the quality and toxicity classifiers on held-out texts.

The low-quality texts and insults are synthetic test data.
"""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose, sample_rows
from tillbook.llm import jobs, string_kernel
from tillbook.llm.frames import in_fold, read_corpus_table
from tillbook.llm.quality import fit_quality
from tillbook.llm.sentence_svm import minimise_hinge
from tillbook.llm.toxicity import fit_toxicity

INSULTS = ["nitwit", "blockhead", "numbskull"]


def score_texts(spark, model, texts):
    return [
        score
        for (score,) in make_documents(spark, texts)
        .select(model.score("text"))
        .collect()
    ]


def fit_toxicity_model(spark, examples):
    labels_df = spark.createDataFrame(
        list(enumerate(label for _, label in examples)), "doc_id long, toxic int"
    )
    return fit_toxicity(
        make_documents(spark, [text for text, _ in examples]), labels_df
    )


def junk(seed):
    words = prose(seed).split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:3] * 40)][
        seed % 3
    ]


def make_toxic_text(seed, insult, num_words=10):
    words = prose(seed, num_words).split()
    words.insert(random.Random(seed).randrange(num_words), insult)
    return " ".join(words)


@pytest.mark.parametrize(("good", "sample_rows"), [(900, 10_000), (500, 200)])
def test_quality_model_learns_from_positive_and_unlabelled_texts(
    spark, good, sample_rows
):
    corpus_df = make_documents(
        spark,
        [
            prose(seed, 40 + seed % 200) if seed < good else junk(seed)
            for seed in range(1200)
        ],
    )
    model = fit_quality(
        corpus_df, corpus_df.filter(f"doc_id < {good} AND doc_id % 3 = 0"), sample_rows
    )
    assert model.prior == pytest.approx(good / 1200, abs=0.03)
    scores = score_texts(
        spark,
        model,
        [
            *map(prose, range(2000, 2030)),
            prose(1, 50_000),
            *map(junk, range(2000, 2030)),
        ],
    )
    assert min(scores[:31]) > 0.5 and max(scores[31:]) < 0.3


def test_quality_model_handles_edge_case_documents(spark):
    corpus_df = make_documents(
        spark,
        [*EDGE_CASE_TEXTS, prose(1), prose(1), prose(2)],
        [*range(len(EDGE_CASE_TEXTS)), 20, 20, None],
    )
    scores = score_texts(
        spark,
        fit_quality(corpus_df, corpus_df.filter("doc_id IS NULL OR doc_id = 20")),
        [*EDGE_CASE_TEXTS, *[prose(1)] * 2],
    )
    assert (
        scores[:3] == [0, 0, 0]
        and scores[-1] == scores[-2]
        and all(0 <= score <= 1 for score in scores)
    )


def test_quality_model_handles_empty_training_set(spark):
    model = fit_quality(make_documents(spark, []), make_documents(spark, []))
    assert (
        score_texts(spark, model, ["", "a word"]) == [0, 0.5]
        and score_texts(spark, model, []) == []
    )


def test_string_kernel_counts_all_gapped_subsequences():
    def featurise(word):
        padded, weights = f"<{word}>", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (skipped := indices[2] - indices[0] - 2) <= string_kernel.MAX_SKIPPED:
                weights["".join(padded[index] for index in indices)] += (
                    string_kernel.DECAY**skipped
                )
        return {
            feature: weight / math.hypot(*weights.values())
            for feature, weight in weights.items()
        }

    def reference_kernel(left, right):
        cosine = sum(
            weight * featurise(right).get(feature, 0)
            for feature, weight in featurise(left).items()
        )
        return cosine**string_kernel.POWER

    landmarks = string_kernel.Landmarks(["nitwit", "banana", "ñu"])
    words = ["", "a", "nixtwit", "nananana", "ñu", "twin"]
    expected = [
        [reference_kernel(word, landmark) for landmark in landmarks.words]
        for word in words
    ]
    assert landmarks.kernel(words) == pytest.approx(np.array(expected))
    features = landmarks.kernel(landmarks.words) @ landmarks.whitening()
    assert features @ features.T == pytest.approx(landmarks.kernel(landmarks.words))


def test_solver_minimises_squared_hinge_loss():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(300, 6))
    labels = np.sign(features[:, 0] + rng.normal(size=300) / 2)
    weights = minimise_hinge(features, labels, cost=2)
    gradient = (
        weights
        - 4 * (labels * np.maximum(1 - labels * (features @ weights), 0)) @ features
    )
    assert np.abs(gradient).max() < 1e-4


def test_toxicity_model_detects_obfuscated_insults_at_any_position(spark):
    examples = [
        (
            (make_toxic_text(seed, INSULTS[seed % 3]), 1)
            if seed < 120
            else (prose(seed, 11), 0)
        )
        for seed in range(600)
    ]
    edge_cases = [(None, 1), ("", 0), ("nitwit", None), examples[0]]
    model = fit_toxicity_model(spark, examples + edge_cases)

    obfuscated = [
        "NITWIT",
        "n.i.t.w.i.t",
        "n i t w i t",
        "block*head",
        "blockxhead",
        "numbsskull",
        "nitwiit",
    ]
    assert (
        min(
            score_texts(
                spark, model, [make_toxic_text(900, insult) for insult in obfuscated]
            )
        )
        > 0.5
    )
    clean_scores = score_texts(
        spark,
        model,
        [*EDGE_CASE_TEXTS, *map(prose, range(900, 930)), "A wit with a numb head."],
    )
    assert clean_scores[:3] == [0, 0, 0] and max(clean_scores) < 0.3
    before, after = score_texts(
        spark,
        model,
        [prose(1, 30_000), prose(1, 30_000) + " You nitwit. You blockhead." * 3],
    )
    assert before < 0.3 < after


@pytest.mark.parametrize(("labels", "expected"), [([], 0), ([0, 0], 0), ([1], 1)])
def test_toxicity_model_handles_single_class_or_empty_training_set(
    spark, labels, expected
):
    model = fit_toxicity_model(spark, [(prose(1), label) for label in labels])
    assert score_texts(spark, model, ["you nitwit"]) == [
        pytest.approx(expected, abs=1e-3)
    ]
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize(
    ("job", "label", "folds", "remainder"),
    [(jobs.score_quality, "quality", 5, 0), (jobs.score_toxicity, "toxic", 4, 2)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, job, label, folds, remainder
):
    results = {row.doc_id: row for row in job(spark, sample_dir).collect()}
    assert len(results) == len(sample_rows(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == remainder)
        for row in results.values()
    )
    held_out = [
        row
        for row in sample_rows(sample_dir, "labels")
        if results[row["doc_id"]].held_out
    ]
    for value in (0, 1):
        assert (
            np.mean(
                [
                    results[row["doc_id"]].predicted == value
                    for row in held_out
                    if row[label] == value
                ]
            )
            >= 0.85
        )

    flipped_label = F.when(in_fold(remainder, folds), 1 - F.col(label)).otherwise(
        F.col(label)
    )
    labels_df = read_corpus_table(spark, sample_dir, "labels").withColumn(
        label, flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    documents_df = read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    documents_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(job(spark, str(tmp_path)), results.values())
