"""Pipeline that turns raw documents into packed training sequences.

Per-document filters run first to reduce the input to deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import stages

STAGES = [
    ("quality", stages.keep_good),
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run `STAGES` on the `documents` table in `sf_dir`. Pass the `work_dir` of an interrupted run to resume it."""
    return stages.run_stages(spark, sf_dir, STAGES, work_dir)
