"""Tests for BagMinHash and near-duplicate clustering against exact pairwise similarity."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    prose,
    sample_rows,
)
from tillbook.llm import bagminhash, jobs, linking
from tillbook.llm.near_duplicates import near_duplicate_classes


def count_shingles(text):
    words = re.findall(r"\S+", (text or "").lower(), re.ASCII)
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def exact_weighted_jaccard(left, right):
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap and overlap / (left.total() + right.total() - overlap)


def expected_clusters(texts):
    bags = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        if (
            clusters[left] is not clusters[right]
            and exact_weighted_jaccard(bags[left], bags[right]) >= 0.8
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(members), doc_id != min(members))
        for doc_id, members in clusters.items()
    ]


@pytest.mark.parametrize(
    ("one", "other"),
    [([1, 1, 0], [1, 1, 1]), ([3, 100], [7, 70]), ([5], [6]), ([1] * 300, [2] * 300)],
)
def test_signatures_estimate_weighted_jaccard_without_bias(one, other):
    def make_signatures(weights):
        texts = [
            "".join(f"{trial}-{word} " * weight for word, weight in enumerate(weights))
            for trial in range(200)
        ]
        return bagminhash.compute_signatures(
            bagminhash.shingle_bags(pa.array(texts), 1)
        )

    jaccard = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    match_prob = jaccard + (1 - jaccard) / 256
    estimates = (make_signatures(one) == make_signatures(other)).mean(axis=1)
    assert estimates.mean() == pytest.approx(match_prob, abs=0.012)
    assert estimates.std() == pytest.approx(
        np.sqrt(match_prob * (1 - match_prob) / bagminhash.SIGNATURE_LENGTH), rel=0.25
    )


def test_weighted_jaccard_is_exact():
    texts = [
        prose(1),
        replace_words(prose(1), 3, 1),
        prose(1) * 3,
        "la " * 50,
        "la " * 41,
        "",
        prose(2),
    ]
    actual = bagminhash.weighted_jaccard(
        bagminhash.shingle_bags(pa.array(texts), 5), slice(None), slice(None)
    )
    for i, j in combinations(range(len(texts)), 2):
        assert (
            actual[i, j]
            == actual[j, i]
            == exact_weighted_jaccard(
                count_shingles(texts[i]), count_shingles(texts[j])
            )
        )


def test_handles_edge_case_texts_duplicates_and_threshold_boundary(spark):
    boundary_texts = ["la " * 104, "la " * 84, "mi " * 104, "mi " * 83]
    long_text = prose(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        long_text,
        replace_words(long_text, 500, 1),
        prose(2),
        prose(2).upper().replace(" ", "\n "),
    ]
    assert_rows_equal(
        near_duplicate_classes(make_documents(spark, texts)),
        expected_clusters(dict(enumerate(texts))),
    )


def test_preserves_clusters_when_groups_exceed_block_size(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 16)
    edit_chain = [prose(1, 200)]
    for step in range(25):
        edit_chain.append(replace_words(edit_chain[-1], 3, step))
    boundary_texts = [
        replace_words(prose(2, 200), 2 + seed % 3, seed) for seed in range(120)
    ]
    texts = [*boundary_texts, *edit_chain, *[prose(3)] * 80]
    expected = expected_clusters(dict(enumerate(texts)))
    assert 10 < len({cluster_id for _, cluster_id, _ in expected}) < 100
    assert_rows_equal(near_duplicate_classes(make_documents(spark, texts)), expected)


def test_star_graph_merges_in_one_pass_without_shuffle(spark, monkeypatch, plan):
    original_map_batches = linking.map_batches
    plans = []

    def record_plan(df, *args):
        plans.append(plan(df))
        return original_map_batches(df, *args)

    monkeypatch.setattr(linking, "map_batches", record_plan)
    components_df = linking.find_components(
        spark.range(1, 3000).selectExpr("0L AS a", "id AS b")
    )
    assert_rows_equal(components_df.groupBy("group").count().select("count"), [(3000,)])
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_handles_null_and_duplicate_ids(spark):
    clusters_df = near_duplicate_classes(
        make_documents(spark, [prose(1)] * 3 + [prose(2)] * 2, [None, 5, 5, 5, -3])
    )
    assert_rows_equal(clusters_df, [(-3, -3, False), (5, -3, True)])


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(make_documents(spark, [])).isEmpty()


def test_matches_brute_force_clustering_on_sample_data(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in sample_rows(sample_dir, "documents")}
    assert_rows_equal(
        jobs.find_near_duplicates(spark, sample_dir), expected_clusters(texts)
    )
