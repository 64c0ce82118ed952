"""From raw documents to packed training sequences, in five stored stages.

Every stage takes ``(spark, docs, data_dir)`` and returns a table that is written and read
again as the next one's ``docs``. All but the last keep the columns of ``documents``. Documents
without an id cannot be told apart, so no stage but the quality rules removes them.

Stages lower the session's ``spark.sql.execution.arrow.maxBytesPerBatch`` to ``BATCH_BYTES`` and leave
it there, because their results are computed after they return. Executors then hold a few megabytes
of text outside the heap for every task instead of a whole partition.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.llm.decontaminate import find_leaks
from tabsmith.llm.packing import pack_documents
from tabsmith.llm.quality import judge_quality
from tabsmith.llm.queries import read, tokenizer_path
from tabsmith.llm.repeated_text import remove_repeats
from tabsmith.llm.similar_sets import similar_classes
from tabsmith.operators.lookups import checked_broadcast
from tabsmith.session import materialize

BATCH_BYTES = 4 << 20
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _in_small_batches(stage: Stage) -> Stage:
    """``stage`` with texts handed to Python ``BATCH_BYTES`` at a time."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, data_dir)
    return run_stage


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``docs`` without the ids in ``rejected``."""
    return docs.join(checked_broadcast(materialize(rejected.select("doc_id").distinct(), name)), "doc_id", "left_anti")


@_in_small_batches
def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and the quality model."""
    judged = judge_quality(docs, read(spark, data_dir, "labels"))
    return _without(docs, judged.filter("not kept"), "low-quality")


@_in_small_batches
def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every class of near copies."""
    return _without(docs, similar_classes(docs).filter("component_id < doc_id"), "near-copies")


@_in_small_batches
def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds too; those with nothing left go.

    A null text becomes an empty one.
    """
    kept = remove_repeats(docs, length=200, keep_first=True, other_cols=("lang", "source"))
    text = F.col("kept").cast("string")
    # A run may begin or end inside a character, whose other bytes go with it.
    text = F.when(F.size("removed") == 0, text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit("")))
    kept = kept.withColumn("text", text).withColumn("n_chars", F.char_length("text"))
    return kept.filter((F.size("removed") == 0) | F.regexp_like("text", F.lit(r"\S"))).select(
        "doc_id", "text", "lang", "source", F.col("n_chars").cast("long"))


@_in_small_batches
def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, find_leaks(docs, read(spark, data_dir, "benchmark")), "leaks")


@_in_small_batches
def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every remaining document in training sequences."""
    return pack_documents(docs, tokenizer_path(), capacity=4096, end_id=1)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_copies),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", benchmark_passages),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
