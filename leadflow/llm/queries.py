"""The text operators applied to whole tables, one function for each job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.decontaminate import find_benchmark_text
from leadflow.llm.language import fit_languages, predict_languages
from leadflow.llm.licences import scan_licences
from leadflow.llm.line_dedup import drop_repeated_lines
from leadflow.llm.packing import pack, tokenize_pieces
from leadflow.llm.phrases import find_collocations
from leadflow.llm.quality import fit_importance, judge_quality
from leadflow.llm.sharding import assign_shards
from leadflow.llm.simhash import near_duplicate_groups
from leadflow.llm.tokens import count_tokens
from leadflow.llm.warc import archive_and_read_back


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines that five or more documents share."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or contains."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_licences(docs).drop("text")


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents that people labelled as good and not toxic."""
    labels = table(spark, tables_dir, "labels")
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether it is good enough to train on."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    importance = fit_importance(docs, trusted_documents(spark, tables_dir))
    return judge_quality(docs, importance).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "score")


def hilbert_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards of documents, clustered by source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(docs, ["source", "lang", "size"], 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near-copies it belongs to."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs, shingle=3, max_distance=3).select(
        F.col("id").alias("doc_id"), "fingerprint", "component_id")


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into sequences of 4,096 tokens."""
    return packed_sequences(table(spark, tables_dir, "documents"))


def packed_sequences(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` with their sequences, for the word-level vocabulary of 49,000 tokens."""
    return pack(tokenize_pieces(docs, tokenizer_path("word_bpe_49k.json")))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document belong to passages of benchmark items."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of each document, and how much of it fits a context of 1,024."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_path("byte_bpe_50k.json"), 1024).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars")


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record of each web page, as read back from the archives written."""
    pages = table(spark, tables_dir, "pages")
    return archive_and_read_back(pages).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return find_collocations(table(spark, tables_dir, "documents").select("lang", "text"))


def language_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each text, learned from two thirds of the documents; the rest is held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
