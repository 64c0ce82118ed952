"""Benchmark passages in documents, paraphrased or not.

A document holds an item when a longest common subsequence covers most of the item's words, its
closing words (where the answer stands) included. Comparing every item with every place of every
document would take too long, so each item is looked up by its rarest words: enough of them
that no passage can cover the item without holding several. Which words are rare in the
corpus decides how many places are compared, never which items are found, so an item may be made
of common words or stand in any number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.llm.text_arrays import PUNCTUATION, RangeHash, find_words, text_slices

SEEDS_HELD = 3
ITEMS_AT_ONCE = 5_000


def word_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a text column: the first row, where each row's words begin, and the hash of every word."""
    for piece in text_slices(column):
        words = find_words(piece, PUNCTUATION)
        yield piece.first, words.first, RangeHash(piece.data, fold_case=True)(words.starts, words.ends)


@dataclass
class Vocabulary:
    """Sorted word hashes of the benchmark, with a table that rules out most other words at once."""

    words: np.ndarray

    def __post_init__(self):
        self._maybe = np.zeros(1 << 20, dtype=bool)
        self._maybe[self.words & np.uint64(0xFFFFF)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that hold a known word, and which word each is."""
        at = np.flatnonzero(self._maybe[hashes & np.uint64(0xFFFFF)])
        word = np.minimum(np.searchsorted(self.words, hashes[at]), len(self.words) - 1)
        known = self.words[word] == hashes[at]
        return at[known], word[known]


def common_words(item: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Flags of the words of ``item`` in one longest common subsequence with ``passage``."""
    table = np.zeros((len(item) + 1, len(passage) + 1), dtype=np.int32)
    for i, word in enumerate(item):
        match = table[i, :-1] + (passage == word)
        table[i + 1, 1:] = np.maximum.accumulate(np.maximum(match, table[i, 1:]))
    flags, i, j = np.zeros(len(item), dtype=bool), len(item), len(passage)
    while i and j:
        if table[i, j] == table[i - 1, j]:
            i -= 1
        elif table[i, j] == table[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            flags[i] = True
    return flags


class ItemSearch:
    """Places where documents may hold an item, looked up by the item's rarest words.

    A passage that covers ``least_overlap`` of an item lacks at most the rest of its words. The seeds of
    an item are its rarest words, as many as may be lacking and ``SEEDS_HELD`` more, so every such
    passage holds that many seeds.
    """

    def __init__(self, items: list[np.ndarray], vocabulary: Vocabulary, counts: np.ndarray, least_overlap: float):
        self.lengths = np.array([len(x) for x in items])
        self.held = np.zeros(len(items), dtype=np.int64)
        words, owners = [], []
        for k, item in enumerate(items):
            needed = max(1, int(np.argmax(np.arange(len(item) + 1) / len(item) >= least_overlap)))
            self.held[k] = min(SEEDS_HELD, needed)
            kinds, times = np.unique(np.searchsorted(vocabulary.words, item), return_counts=True)
            rarest = np.argsort(counts[kinds], kind="stable")
            enough = np.searchsorted(np.cumsum(times[rarest]), len(item) - needed + self.held[k]) + 1
            words.append(kinds[rarest[:enough]])
            owners.append(np.full(len(words[-1]), k))
        word, owner = np.concatenate(words), np.concatenate(owners)
        seeds, seed = np.unique(word, return_inverse=True)
        self.seeds = Vocabulary(vocabulary.words[seeds])
        self.owners = owner[np.argsort(seed, kind="stable")]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(seed))))

    def places(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, item and position in ``hashes`` of passages that hold enough seeds; row r begins at ``first[r]``."""
        at, seed = self.seeds.find(hashes)
        times = self.first[seed + 1] - self.first[seed]
        begin = np.repeat(self.first[seed] - np.cumsum(times) + times, times)
        item = self.owners[begin + np.arange(len(begin))]
        at = np.repeat(at, times)
        row = np.searchsorted(first, at, side="right") - 1
        order = np.argsort(row * len(self.lengths) + item, kind="stable")
        row, item, at = row[order], item[order], at[order]
        last = np.arange(len(at)) + self.held[item] - 1
        inside = last < len(at)
        last = np.minimum(last, len(at) - 1)
        close = inside & (row[last] == row) & (item[last] == item) & (at[last] - at < 2 * self.lengths[item])
        row, item, at = row[close], item[close], at[close]
        # Neighbouring places see the same passage; one for every half length of the item is enough.
        stretch = at // np.maximum(self.lengths[item] // 2, 1)
        new = np.ones(len(at), dtype=bool)
        new[1:] = (np.diff(row) != 0) | (np.diff(item) != 0) | (np.diff(stretch) != 0)
        return row[new], item[new], at[new]


def _find_in_block(docs: DataFrame, items: list, least_overlap: float, least_answer: float) -> DataFrame:
    """Leaks of one block of benchmark items, given as rows of id and text."""
    found = [h[a:b] for _, first, h in word_hashes(pa.array([r[1] for r in items], pa.string()))
             for a, b in zip(first[:-1], first[1:], strict=True)]
    vocabulary = Vocabulary(np.unique(np.concatenate(found)))
    n_words, id_type = len(vocabulary.words), docs.schema[0].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(n_words, dtype=np.int64)
        for batch in batches:
            for _, _, hashes in word_hashes(batch.column(0)):
                times += np.bincount(vocabulary.find(hashes)[1], minlength=n_words)
        held = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(times[held])], names=["word", "times"])

    counts = np.zeros(n_words, dtype=np.int64)
    for row in docs.select("text").mapInArrow(count, "word int, times long").groupBy("word").agg(F.sum("times")).collect():
        counts[row[0]] = row[1]
    search = ItemSearch(found, vocabulary, counts, least_overlap)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for begin, first, hashes in word_hashes(batch.column(1)):
                for row, k, at in zip(*(x.tolist() for x in search.places(hashes, first)), strict=True):
                    item = found[k]
                    passage = hashes[max(first[row], at - len(item)):min(first[row + 1], at + 2 * len(item))]
                    if np.isin(item, passage).mean() < least_overlap:
                        continue  # no subsequence can be longer than the words in common
                    common = common_words(item, passage)
                    shares = common.mean(), common[-max(1, len(item) // 4):].mean()
                    if shares[0] >= least_overlap and shares[1] >= least_answer:
                        best[begin + row, k] = max(best.get((begin + row, k), shares), shares)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([row for row, _ in best], pa.int64())), pa.array([k for _, k in best], pa.int32()),
                 *(pa.array([shares[x] for shares in best.values()], pa.float64()) for x in (0, 1))],
                names=["id", "item", "overlap", "answer"])

    leaks = docs.mapInArrow(confirm, f"id {id_type}, item int, overlap double, answer double")
    names = F.array(*(F.lit(r[0]) for r in items))
    return leaks.select("id", F.element_at(names, F.col("item") + 1).alias("item_id"), "overlap", "answer")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", least_overlap: float = 0.6,
               least_answer: float = 0.5) -> DataFrame:
    """Pairs of document and benchmark item whose text the document holds, paraphrased or not.

    Columns: ``id_col``, ``item_id``, ``overlap`` (share of the item's words in the longest common
    subsequence) and ``answer`` (the same for its last quarter). Null and empty texts match
    nothing; a repeated document row gives repeated pairs; documents without an id are not
    searched. Benchmarks are taken ``ITEMS_AT_ONCE`` items at a time.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(F.col("id").isNotNull())
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).filter(
        F.regexp_like("text", F.lit(r"[\p{L}\p{N}]"))).distinct()
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = []
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        if rows:
            found.append(_find_in_block(docs, rows, least_overlap, least_answer))
    if not found:
        found = [docs.limit(0).select("id", F.lit(None).cast(items.schema[0].dataType).alias("item_id"),
                                      F.lit(0.0).alias("overlap"), F.lit(0.0).alias("answer"))]
    return reduce(DataFrame.unionAll, found).withColumnRenamed("id", id_col)
