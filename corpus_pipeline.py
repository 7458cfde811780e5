"""From raw documents to training sequences, in five stages.

Each stage gets the documents that the one before has kept. All but the last return
the columns of ``documents``; the last returns the packed pieces.

Documents without text are rejected by the first stage. Of repeated rows the near-duplicate stage
keeps one. Empty tables pass through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.decontaminate import find_benchmark_text
from leadflow.llm.line_dedup import drop_repeated_lines
from leadflow.llm.quality import fit_importance, judge_quality
from leadflow.llm.queries import packed_sequences, table, trusted_documents
from leadflow.llm.simhash import keep_one_of_each_group
from leadflow.session import stored


def quality_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents that pass the text checks and read like trusted ones."""
    importance = fit_importance(docs, trusted_documents(spark, tables_dir))
    return judge_quality(docs, importance).where("kept").select(*docs.columns)


def line_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes lines that many documents share."""
    cleaned = drop_repeated_lines(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-copies."""
    return keep_one_of_each_group(docs, shingle=3, max_distance=3)


def benchmark_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes documents that contain passages of benchmark items."""
    found = find_benchmark_text(docs, table(spark, tables_dir, "benchmark"))
    return found.where("n_hit = 0").select(*docs.columns)


def packing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("quality rules", quality_stage),
    ("line dedup", line_stage),
    ("near-duplicates", near_duplicate_stage),
    ("benchmark passages", benchmark_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the stages to the ``documents`` table, each result stored before the next begins."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
