"""End-to-end tests for the corpus pipeline, using synthetic low-quality, toxic, duplicate and contaminated texts."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, replace_words, prose
from tillbook import cli
from tillbook.llm import jobs, stages

QUESTION = prose(999, 25)
CLEAN = {doc_id: prose(doc_id, 100 + doc_id) for doc_id in range(150)}
LOW_QUALITY = {
    doc_id: " | ".join(prose(doc_id).upper().split()) for doc_id in range(200, 230)
}
TOXIC = {
    doc_id: f"{prose(doc_id, 60)} Ka nitwit ne. {prose(-doc_id, 60)} Ru blockhead."
    for doc_id in range(300, 340)
}
DUPLICATES = {
    400: CLEAN[1],
    401: replace_words(CLEAN[140], 1, 1).replace("edit0.", "ka"),
}
CONTAMINATED = {500: f"{prose(500)} {QUESTION}"}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = (
        CLEAN | LOW_QUALITY | TOXIC | DUPLICATES | CONTAMINATED | {600: None, 601: ""}
    )
    labels = [
        (doc_id, int(doc_id not in LOW_QUALITY), int(doc_id in TOXIC))
        for doc_id in range(0, 340, 2)
        if doc_id in texts
    ]
    tables = {
        "documents": make_documents(spark, list(texts.values()), texts),
        "labels": spark.createDataFrame(
            [*labels, (1, None, None), (None, 1, 1)],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_stages_drop_expected_documents_and_interrupted_run_resumes(
    spark, data_dir, tmp_path
):
    def fail_if_rerun(*_):
        raise InterruptedError

    expected_ids = {*CLEAN, *TOXIC, *DUPLICATES, *CONTAMINATED}
    for index, dropped_docs in enumerate([{}, TOXIC, DUPLICATES, CONTAMINATED]):
        completed = [
            (name, fail_if_rerun) for name, _ in corpus_pipeline.STAGES[:index]
        ]
        result_df = stages.run_stages(
            spark, data_dir, [*completed, corpus_pipeline.STAGES[index]], str(tmp_path)
        )
        expected_ids -= set(dropped_docs)
        assert sorted(row.doc_id for row in result_df.collect()) == sorted(expected_ids)
    assert {
        chunk.doc_id
        for chunk in corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    } == set(CLEAN)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_documents_and_empty_input(spark, data_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1), prose(2)]
    doc_ids = [*range(1000, 1000 + len(EDGE_CASE_TEXTS)), 5, 5, None]
    input_df = make_documents(spark, texts, doc_ids).selectExpr(
        "* EXCEPT (doc_id)", "doc_id"
    )
    dropped_ids = {
        "quality": [1000, 1001, 1002],
        "near_duplicates": [1001, 1002, 1004, 5],
    }.get(name, [])
    for doc_id in dropped_ids:
        doc_ids.remove(doc_id)

    result_df = stage(spark, input_df, data_dir)
    assert name == "packing" or result_df.columns == input_df.columns
    assert_rows_equal(
        (result_df.filter("start = 0") if name == "packing" else result_df).select(
            "doc_id"
        ),
        zip(doc_ids),
    )
    assert stage(spark, make_documents(spark, []), data_dir).isEmpty()


def test_jobs_run_from_cli(spark, data_dir, tmp_path):
    cli.main(
        [
            "pack_documents",
            "--data",
            data_dir,
            "--capacity",
            "50",
            "--output",
            f"{tmp_path}/plan",
        ],
        [jobs],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/plan").selectExpr("max(offset + length)"),
        [(50,)],
    )
