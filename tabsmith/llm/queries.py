"""One function per corpus job, over a folder that holds the tables as ``<table>.parquet``.

``documents`` has doc_id, text, lang, source and n_chars; ``labels`` has doc_id, quality and
toxic; ``pages`` has page_id, url and html; ``benchmark`` has item_id and text. Jobs that need
a tokenizer read ``word_bpe_49k.json`` from the folder in the environment variable
TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.llm.decontaminate import find_leaks
from tabsmith.llm.exact_copies import exact_copies
from tabsmith.llm.filter_audit import audit_filters
from tabsmith.llm.html_text import extract_main_text
from tabsmith.llm.middle_infill import infill_texts, restore_texts
from tabsmith.llm.packing import pack_documents
from tabsmith.llm.quality import judge_quality
from tabsmith.llm.repeated_text import remove_repeats
from tabsmith.llm.shard_table import assign_shards
from tabsmith.llm.similar_sets import similar_classes
from tabsmith.llm.token_counts import count_tokens
from tabsmith.llm.toxicity import fit_toxicity, score_texts
from tabsmith.llm.web_archive import archive_pages, read_captures

SHARDS = tuple(f"shard-{k:04d}" for k in range(256))
MOST_TOKENS = 2048


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without any 200-byte string that also begins elsewhere."""
    kept = remove_repeats(read(spark, data_dir, "documents"), length=200)
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = score_texts(docs, fit_toxicity(docs.filter(~held_out), labels.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    return similar_classes(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), tokenizer_path(), capacity=4096, end_id=1)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(read(spark, data_dir, "documents"), SHARDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from newly written and indexed web archives."""
    pages = read(spark, data_dir, "pages")
    records = read_captures(*archive_pages(pages))
    page_id = pages.schema["page_id"].dataType
    return records.select(F.col("page_id").cast(page_id), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(page_id))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    judged = judge_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality_score")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    counts = count_tokens(read(spark, data_dir, "documents"), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, paraphrased or not."""
    return find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, and the text restored from it."""
    texts = restore_texts(infill_texts(read(spark, data_dir, "documents")))
    return texts.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def copied_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of those with exactly the same text."""
    docs = read(spark, data_dir, "documents").withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return exact_copies(docs, other_cols=["text_sha256"])


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes in every order of the five, for every language."""
    return audit_filters(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
