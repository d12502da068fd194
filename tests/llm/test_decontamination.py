"""Tests for benchmark contamination detection. The questions are synthetic test data."""

from __future__ import annotations

import re

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents,
    prose,
    sample_rows,
)
from tillbook.llm import decontamination, jobs

QUESTION_TEMPLATE = (
    "{0} buys {4} {6} of flour for ${5} and hands half of it to {1}. How much flour does {2} keep, "
    "and what does {3} owe for the rest?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", "Bob", "Ann", "Bob", "12", "3.50", "kg"
)


def items(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


def embed_in_prose(text):
    return f"{prose(1)} {text} {prose(2)}"


@pytest.mark.parametrize("strained", [False, True])
def test_detects_only_copies_and_consistent_variants(
    spark, request, monkeypatch, strained
):
    if strained:
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr(decontamination, "_MOST_BITS", 64)
    texts = [
        embed_in_prose(ORIGINAL_QUESTION),
        ORIGINAL_QUESTION.upper().replace(",", " ;").replace(" ", "\n"),
        embed_in_prose(
            QUESTION_TEMPLATE.format(
                "Mei", "Omar", "Mei", "Omar", "forty", "1,200", "pounds"
            )
        ),
        embed_in_prose(
            QUESTION_TEMPLATE.format("Bob", "Ann", "Bob", "Ann", "12", "3.50", "kg")
        ),
        embed_in_prose(
            QUESTION_TEMPLATE.format("Mei", "Omar", "Ida", "Lev", "7", "9", "g")
        ),
        embed_in_prose(
            QUESTION_TEMPLATE.format("Mei", "Omar", "Omar", "Mei", "7", "9", "g")
        ),
        embed_in_prose("Mei buys 3 kg of flour for $2 and bakes a cake."),
        "Red Blue Green 1 2 3 Cyan " * 20,
        ORIGINAL_QUESTION[:40],
        ORIGINAL_QUESTION[40:85],
    ]
    matches_df = decontamination.find_contamination(
        make_documents(spark, texts), items(spark, [(7, ORIGINAL_QUESTION)])
    )
    assert_rows_equal(
        matches_df.drop("matched_tokens"),
        [(0, 7, 1.0, False), (1, 7, 1.0, False), (2, 7, 1.0, True), (3, 7, 1.0, True)],
    )


def test_minimum_match_length_for_short_and_long_items(spark):
    words = prose(5, 100).split()
    benchmark_df = items(
        spark,
        [(1, "Who painted the old lighthouse?"), (2, "Why not?"), (3, " ".join(words))],
    )
    texts = [
        "So who painted the old lighthouse",
        "Why not?",
        " ".join(words[30:43]),
        " ".join(words[30:42]),
    ]
    matches_df = decontamination.find_contamination(
        make_documents(spark, texts), benchmark_df
    )
    assert_rows_equal(
        matches_df.select("doc_id", "item_id", "matched_tokens", "coverage"),
        [(0, 1, 5, 1.0), (2, 3, 13, 0.13)],
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    benchmark_df = items(
        spark,
        [
            (9, ORIGINAL_QUESTION),
            (4, ORIGINAL_QUESTION),
            (4, ORIGINAL_QUESTION),
            (None, prose(3)),
            *enumerate(EDGE_CASE_TEXTS[:5], 10),
        ],
    )
    texts = [
        *EDGE_CASE_TEXTS,
        prose(3),
        *[f"{prose(4, 60_000)} {ORIGINAL_QUESTION}"] * 2,
        ORIGINAL_QUESTION,
    ]
    clean_ids = range(len(EDGE_CASE_TEXTS) + 1)
    flags_df = decontamination.flag_contaminated(
        make_documents(spark, texts, [*clean_ids, 50, 50, None]), benchmark_df
    )
    assert_rows_equal(
        flags_df,
        [
            *((doc_id, False, None, 0.0, False) for doc_id in (*clean_ids, None)),
            *[(50, True, 4, 1.0, False)] * 2,
        ],
    )


def test_empty_tables(spark):
    assert decontamination.find_contamination(
        make_documents(spark, [ORIGINAL_QUESTION]), items(spark, [])
    ).isEmpty()
    assert decontamination.flag_contaminated(
        make_documents(spark, []), items(spark, [(1, ORIGINAL_QUESTION)])
    ).isEmpty()


def test_matches_brute_force_search_on_sample_data(spark, sample_dir):
    def normalise_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    passages = list(map(normalise_text, sample_rows(sample_dir, "benchmark")))
    texts = {
        row["doc_id"]: normalise_text(row)
        for row in sample_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, any(passage in text for passage in passages))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        jobs.flag_contaminated(spark, sample_dir).select("doc_id", "contaminated"),
        expected,
    )
