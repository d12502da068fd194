from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, replace_words, prose
from tillbook.llm import fingerprints
from tillbook.llm.fingerprints import sketch


def shingles(text):
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(5))))


def make_sketches(spark, scale, **texts):
    return spark.createDataFrame([texts]).select(
        *(sketch(name, scale).alias(name) for name in texts)
    )


def test_similarity_metrics_are_exact_at_scale_one(spark):
    left = prose(1, 300)
    right = replace_words(prose(1, 300), 9, 2) + " " + prose(3)
    metrics_df = make_sketches(spark, 1, one=left, other=right).select(
        F.size("one"),
        fingerprints.containment("one", "other"),
        fingerprints.jaccard_similarity("one", "other"),
    )
    left, right = shingles(left), shingles(right)
    assert metrics_df.first() == (
        len(left),
        len(left & right) / len(left),
        len(left & right) / len(left | right),
    )


def test_containment_detects_passage_in_long_document(spark):
    passage = prose(1, 1500)
    book = " ".join([prose(2, 90_000), prose(1, 1500), prose(3, 60_000)])
    sketches_df = make_sketches(
        spark,
        8,
        passage=passage,
        half=f"{passage} {prose(4, 1500)}",
        other=prose(5, 1500),
        book=book,
    )
    metrics_df = sketches_df.select(
        F.size("book"),
        *(
            fingerprints.containment(name, "book")
            for name in ("passage", "half", "other")
        ),
    )
    assert metrics_df.first() == (
        pytest.approx(len(shingles(book)) / 8, rel=0.03),
        1,
        pytest.approx(0.5, abs=0.08),
        0,
    )


def test_sketch_merge_downsample_and_text_round_trip(spark):
    words = prose(1, 400).split()
    texts_df = spark.createDataFrame(
        [(" ".join(words[:204]), " ".join(words[200:]), " ".join(words))],
        ["a", "b", "whole"],
    )
    checks_df = texts_df.select(
        fingerprints.merge(sketch("a"), sketch("b")) == sketch("whole"),
        fingerprints.downsample(sketch("whole", 2), 16) == sketch("whole", 16),
        fingerprints.from_text(fingerprints.to_text(sketch("whole", 1)))
        == sketch("whole", 1),
    )
    assert all(checks_df.first())


def test_sketch_handles_edge_case_texts(spark, plan):
    sketches_df = make_documents(spark, EDGE_CASE_TEXTS).select(
        sketch("text", 1).alias("hashes")
    )
    rows = sketches_df.withColumn(
        "own", fingerprints.containment("hashes", "hashes")
    ).collect()
    assert rows[:3] == [([], None)] * 3 and rows[3] == rows[4]
    assert all(row.hashes and row.own == 1 for row in rows[3:])
    assert (
        "Python" not in plan(sketches_df)
        and make_documents(spark, []).select(sketch("text")).isEmpty()
    )
