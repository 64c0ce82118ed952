"""What every filter of a chain removes, for all orders of the filters at once.

Whether a document fails each of five filters is worked out once. The documents of a part (a
language, say) are then only a table of 2 x 2 x 2 x 2 x 2 counts, however many there are, and
any question about an order is a contraction of that table: along each axis take those that
pass, those that fail, or all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsmith.session import materialize

FILTERS = "ABCDE"
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
SPACE = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column, words: Column) -> list[Column]:
    """Too short, too repetitive, too many capitals, odd symbols: the filters that see one text only."""
    capitals = F.char_length(text) - F.char_length(F.translate(text, CAPITALS, ""))
    return [F.size(words) < 200, 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            100 * capitals > 3 * F.char_length(text), F.regexp_like(text, F.lit(r"[#$%&*|]"))]


def _selectors(orders: list[tuple[int, ...]]) -> dict[str, np.ndarray]:
    """For every order and step, what to take along each axis (shape: orders x steps, axes, 2)."""
    chosen = {"kept": [], "removed": [], "fails": [], "unique_fails": []}
    for order in orders:
        for step, current in enumerate(order):
            passed = {axis: PASS for axis in order[:step]}
            chosen["kept"].append(passed | {current: PASS})
            chosen["removed"].append(passed | {current: FAIL})
            chosen["fails"].append({current: FAIL})
            chosen["unique_fails"].append({axis: PASS for axis in order} | {current: FAIL})
    return {name: np.array([[take.get(axis, ALL) for axis in range(len(FILTERS))] for take in rows], dtype=np.int64)
            for name, rows in chosen.items()}


def contract(tables: np.ndarray, select: np.ndarray) -> np.ndarray:
    """Sums of ``tables`` (..., 2, 2, 2, 2, 2) over what each row of ``select`` takes along the axes."""
    return np.einsum("...abcde,ra,rb,rc,rd,re->...r", tables, *np.moveaxis(select, 1, 0), optimize="greedy")


def audit_orders(cells: DataFrame) -> DataFrame:
    """Every order and step of the filters for each ``part`` of ``cells``.

    ``cells`` has a row per part and combination of failures (``fails``, filter A as the highest
    of five bits) with ``n``, ``good`` and ``toxic`` documents; absent combinations count as zero.
    """
    orders = list(permutations(range(len(FILTERS))))
    names = ["".join(FILTERS[axis] for axis in order) for order in orders]
    current = np.array(orders).ravel()

    def audit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        select = _selectors(orders)
        for frame in frames:
            for part, rows in zip(frame["part"], frame["cells"], strict=True):
                table = np.zeros((3, 2 ** len(FILTERS)), dtype=np.int64)
                for row in rows:
                    table[:, row["fails"]] += (row["n"], row["good"], row["toxic"])
                table = table.reshape(3, *[2] * len(FILTERS))
                removed, good, toxic = contract(table, select["removed"])
                shares = np.bincount(current, weights=removed, minlength=len(FILTERS)).astype(np.int64)
                yield pd.DataFrame({
                    "part": part, "filter_order": np.repeat(names, len(FILTERS)),
                    "step": np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders)),
                    "kept": contract(table[0], select["kept"]), "removed": removed,
                    "redundant": contract(table[0], select["fails"]) - removed,
                    "unique_fails": contract(table[0], select["unique_fails"]),
                    "good_lost": good, "toxic_lost": toxic, "shapley": shares[current]})

    # At most 32 entries a part.
    tables = cells.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))
    return tables.mapInPandas(audit, "part string, filter_order string, step int, "
                              + ", ".join(f"{name} long" for name in COUNTS))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How five filters remove documents in each of their 120 orders, for every language.

    A: under 200 words. B: less than half of the words distinct. C: over 3% capitals A-Z. D: a
    symbol of ``#$%&*|``. E: the same text as a document with a smaller id. ``labels`` tells good
    and toxic documents. A null text is empty, a null language the part "". Of rows that repeat an
    id and its text one counts as the first; rows without an id come after all others. Several
    labels of one document count as its largest. No documents give no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("words", F.array_remove(F.split("text", SPACE), ""))
    bits = sum(F.when(failed, 1 << place).otherwise(0) for place, failed in
               zip((4, 3, 2, 1), text_failures(F.col("text"), F.col("words")), strict=True))
    judged = texts.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), bits.alias("fails"))
    judged = materialize(judged.join(marks, "doc_id", "left").select(
        "doc_id", "part", "digest", "fails", *[F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c) for c in ("good", "toxic")]),
        "filter-failures")

    # Counted as copies first; the first document of every text then moves to those that pass E.
    counts = [F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    copies = judged.groupBy("part", (F.col("fails") + 1).alias("fails")).agg(*counts)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "part", "fails", "good", "toxic")
    firsts = judged.groupBy("digest").agg(F.min(order).alias("d")).groupBy("d.part", "d.fails").agg(
        F.count("*").alias("n"), F.sum("d.good").alias("good"), F.sum("d.toxic").alias("toxic"))
    moved = firsts.select("part", F.col("fails") + 1, -F.col("n"), -F.col("good"), -F.col("toxic"))
    cells = copies.unionAll(firsts).unionAll(moved).groupBy("part", "fails").agg(
        *[F.sum(c).alias(c) for c in ("n", "good", "toxic")])
    return audit_orders(cells)
