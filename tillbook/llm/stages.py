"""Pipeline stages that wrap the corpus operators.

Each stage takes a Spark session, the previous stage's output, and the data directory containing `labels`
and `benchmark`. Filter stages return the retained rows with their columns unchanged. Rows with a null
id are never treated as labelled, duplicated or contaminated. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.decontamination import find_contamination
from tillbook.llm.files import unique_name
from tillbook.llm.frames import read_corpus_table, filter_by_ids, exclude_ids
from tillbook.llm.near_duplicates import near_duplicate_classes
from tillbook.llm.packing import build_packing_plan
from tillbook.llm.quality import fit_quality
from tillbook.llm.tokens import default_tokenizer_file
from tillbook.llm.toxicity import fit_toxicity
from tillbook.scratch import checkpoint, create_scratch_dir
from tillbook.sources.filesystem import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Minimum classifier score for a positive prediction.
THRESHOLD = 0.3

# End-of-document token id.
END_ID = 1


def keep_good(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents similar to those labelled high quality.

    Blank texts are always dropped. If there are no labels, all other documents are kept.
    """
    positive_labels = read_corpus_table(spark, data_dir, "labels").filter("quality = 1")
    return documents.filter(
        fit_quality(documents, positive_labels).score("text") >= THRESHOLD
    )


def drop_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all documents it flags as toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return documents.filter(fit_toxicity(documents, labels).score("text") < THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and deduplicate rows that share an id."""
    deduplicated = exclude_ids(
        documents, near_duplicate_classes(documents).filter("is_duplicate")
    )
    duplicate_ids = checkpoint(
        documents.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return deduplicated
    return exclude_ids(deduplicated, duplicate_ids).union(
        filter_by_ids(deduplicated, duplicate_ids).dropDuplicates(["doc_id"])
    )


def drop_contaminated(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    return exclude_ids(
        documents,
        find_contamination(documents, read_corpus_table(spark, data_dir, "benchmark")),
    )


def pack(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences and return one row per document chunk."""
    return build_packing_plan(documents, default_tokenizer_file(), END_ID)


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    work_dir: str | None = None,
) -> DataFrame:
    """Run the named `stages` in order on the `documents` table in `data_dir`, checkpointing each as Parquet.

    Pass the `work_dir` of a previous run on the same data to resume it and skip completed stages.
    """
    folder = (
        Folder(spark, work_dir) if work_dir else create_scratch_dir(spark, "stages")
    )
    documents = read_corpus_table(spark, data_dir, "documents")
    for stage_number, (name, stage) in enumerate(stages, 1):
        done_marker = f"{stage_number}-{name}.done"
        if not folder.has(done_marker):
            output_name = unique_name(f"{stage_number}-{name}", ".parquet")
            stage(spark, documents, data_dir).write.parquet(
                f"{folder.path}/{output_name}"
            )
            folder.publish_text(done_marker, output_name)
        documents = spark.read.parquet(f"{folder.path}/{folder.read_text(done_marker)}")
    return documents
