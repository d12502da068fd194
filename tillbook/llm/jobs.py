"""Jobs that run the operators on the tables in a data directory: `documents`, `pages`, `labels` and `benchmark`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import capture_index, decontamination, packing, warc
from tillbook.llm.frames import in_fold, read_corpus_table
from tillbook.llm.language_model import train_language_model
from tillbook.llm.main_text import main_text
from tillbook.llm.near_duplicates import near_duplicate_classes
from tillbook.llm.quality import fit_quality
from tillbook.llm.stages import END_ID, THRESHOLD
from tillbook.llm.tokens import default_tokenizer_file
from tillbook.llm.toxicity import fit_toxicity
from tillbook.scratch import create_scratch_dir


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    archive: str | None = None,
    crawled_at: str | None = None,
    least_revisit_bytes: int = 0,
) -> DataFrame:
    """Write the pages as WARC files, merge the per-file indexes, and read every record back via the merged index.

    The capture timestamp is `captured_at`, or `crawled_at` if the table has no such column. Sorting the
    result by `part` and `position` gives each URL's capture history.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    captures = pages.select(
        F.col("page_id").alias("capture_id"),
        "url",
        (
            "captured_at"
            if "captured_at" in pages.columns
            else F.lit(crawled_at).alias("captured_at")
        ),
        F.col("html").cast("binary").alias("payload"),
    )
    archive_dir = archive or create_scratch_dir(spark, "archive").path
    index = capture_index.merge_runs(
        warc.write_archive(captures, archive_dir, least_revisit_bytes)
    )
    return warc.read_records(index, archive_dir).selectExpr(
        "record.capture_id AS page_id",
        "record.payload_bytes",
        "record.payload_digest",
        "record.record_type",
        "record.refers_to",
        "url_key",
        "timestamp",
        "part",
        "position",
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every page."""
    texts = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def score_quality(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each document's similarity to those labelled high quality. One fifth of the labels are held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, folds=5)
    positive_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~held_out & (F.col("quality") == 1)
    )
    return _predict_labels(
        documents,
        held_out,
        fit_quality(documents, positive_labels).score("text"),
        threshold,
    )


def score_toxicity(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Score how likely each document is to be labelled toxic. One quarter of the labels are held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, folds=4)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return _predict_labels(
        documents,
        held_out,
        fit_toxicity(documents, train_labels).score("text"),
        threshold,
    )


def score_fluency(
    spark: SparkSession, data_dir: str, *, model: str | None = None, order: int = 3
) -> DataFrame:
    """Train an n-gram model on four fifths of the documents and return the log10 probability of every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, folds=5)
    lm = train_language_model(
        documents.filter(~held_out),
        model or create_scratch_dir(spark, "model").path,
        order,
    )
    return lm.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(lm.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def find_near_duplicates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Assign every document to a near-duplicate cluster."""
    return near_duplicate_classes(
        read_corpus_table(spark, data_dir, "documents"), threshold
    )


def flag_contaminated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(documents, benchmark)


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    capacity: int = packing.SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack the documents' tokens into training sequences and return the position of each chunk."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return packing.build_packing_plan(
        documents, tokenizer_file or default_tokenizer_file(), end_id, capacity
    )


def _predict_labels(
    documents: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
