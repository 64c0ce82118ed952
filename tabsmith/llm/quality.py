"""Document quality: text statistics, base rules and boosted trees over the statistics.

``document_statistics`` measures every text in one scan. ``fit_quality_trees`` fits
gradient-boosted trees for a 0/1 quality label on those statistics, with chosen features
held monotonic (more symbols, more repetition: never better). The fitted trees are complete
binary trees stored as flat NumPy arrays, so a batch of documents is scored level by level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.llm.text_arrays import RangeHash, TextSlice, find_words, mix, ngrams, row_sums, text_slices
from tabsmith.session import materialize

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper_words", "n_digits", "n_marks", "n_letters")
FEATURES = ("n_words", "mean_word_chars", "symbols_per_word", "dup_line_share", "repeat_word_share",
            "words_per_line", "upper_word_share", "digits_per_char", "marks_per_word", "letters_per_char")
# -1: the quality score never rises with the feature; 0: free.
MONOTONIC = {"symbols_per_word": -1, "dup_line_share": -1, "repeat_word_share": -1, "upper_word_share": -1}


def _table(characters: str) -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    flags[[ord(c) for c in characters]] = True
    return flags


_SYMBOLS = _table("#*$%&|<>")
_MARKS = _table("!?")
_DIGITS = _table("0123456789")
_UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWER = _table("abcdefghijklmnopqrstuvwxyz")


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the entries equal to another one, and of those equal to an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    any_[order[1:][same]] = any_[order[:-1][same]] = True
    later[order[1:][same]] = True
    return any_, later


def slice_statistics(piece: TextSlice) -> np.ndarray:
    """One row of ``COUNTS`` for every text of a slice."""
    data, bounds, words = piece.data, piece.bounds, find_words(piece)
    rows = np.arange(piece.rows, dtype=np.uint64)
    out = np.zeros((piece.rows, len(COUNTS)), dtype=np.int64)
    out[:, 0] = np.diff(words.first)
    if not len(words.starts):
        return out
    hashes = RangeHash(data)
    word_row = np.repeat(rows, out[:, 0])
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    out[:, 1] = _between(characters[words.ends] - characters[words.starts], words.first)
    out[:, 2] = row_sums(_SYMBOLS[data], bounds)

    # Lines that hold a word, and whether an earlier line of the same text is equal.
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate((bounds[:-1], breaks + 1)))
    starts = starts[starts < len(data)]
    ends = np.searchsorted(breaks, starts)
    ends = np.minimum(np.append(breaks, len(data))[ends],
                      bounds[np.searchsorted(bounds, starts, side="right")])
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    line_row = np.searchsorted(bounds, starts, side="right") - 1
    _, later = _repeated(hashes(starts, ends) ^ mix(line_row.astype(np.uint64)))
    out[:, 3] = np.bincount(line_row, later, piece.rows)
    out[:, 5] = np.bincount(line_row, minlength=piece.rows)

    # Words inside a three-word run that occurs at least twice in the text.
    runs = ngrams(hashes(words.starts, words.ends), 3)
    covered = np.zeros(len(words.starts), dtype=bool)
    if len(runs):
        inside = np.flatnonzero(word_row[2:] == word_row[:-2])
        any_, _ = _repeated(runs[inside] ^ mix(word_row[inside]))
        for k in range(3):
            covered[inside[any_] + k] = True
    out[:, 4] = row_sums(covered, words.first)

    upper = np.concatenate(([0], np.cumsum(_UPPER[data])))
    lower = np.concatenate(([0], np.cumsum(_LOWER[data])))
    shout = (upper[words.ends] - upper[words.starts] > 1) & (lower[words.ends] == lower[words.starts])
    out[:, 6] = row_sums(shout, words.first)
    out[:, 7] = row_sums(_DIGITS[data], bounds)
    out[:, 8] = row_sums(_MARKS[data], bounds)
    out[:, 9] = upper[bounds[1:]] - upper[bounds[:-1]] + lower[bounds[1:]] - lower[bounds[:-1]] \
        + row_sums(data >= 0xC0, bounds)
    return out


def _between(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values)))[first])


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the ``COUNTS`` of every text, one row per input row; a null text counts as empty.

    Other columns of ``docs`` are ignored.
    """
    schema = T.StructType([docs.select(id_col).schema[0], *(T.StructField(c, T.LongType()) for c in COUNTS)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(1)):
                counts = slice_statistics(piece)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, piece.rows), *(pa.array(x) for x in counts.T)],
                    names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(measure, schema)


def base_failed() -> Column:
    """Too short, or mostly repeated: rejected whatever the model says."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def features(counts: np.ndarray) -> np.ndarray:
    """``FEATURES`` from rows of ``COUNTS``."""
    words, chars, symbols, dup, repeat, lines, shout, digits, marks, letters = counts.T.astype(np.float64)
    some, full = np.maximum(words, 1), np.maximum(chars, 1)
    return np.column_stack((words, chars / some, symbols / some, dup / np.maximum(lines, 1), repeat / some,
                            words / np.maximum(lines, 1), shout / some, digits / full, marks / some, letters / full))


@dataclass
class TreeModel:
    """Boosted complete binary trees: node n of a tree has the children 2n + 1 and 2n + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``x``."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), dtype=np.int64)
        rows = np.arange(len(x))[:, None]
        for _ in range(int(np.log2(self.feature.shape[1] + 1))):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        return 1 / (1 + np.exp(-self.bias - self.value[trees, node - self.feature.shape[1]].sum(axis=1)))


def fit_trees(x: np.ndarray, y: np.ndarray, monotonic: np.ndarray, n_trees: int = 60, depth: int = 3,
              rate: float = 0.2, n_bins: int = 64, least_weight: float = 2.0, ridge: float = 1.0) -> TreeModel:
    """Newton-boosted trees on histogram bins for a 0/1 label.

    ``monotonic[f]`` is 1, -1 or 0. A split that would order its two sides the wrong way is
    not taken, and the values below a split stay on their side of its midpoint.
    """
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, n_bins + 1)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(q, c) for q, c in zip(cuts, x.T, strict=True)])
    bias = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    margin = np.full(len(y), bias)
    inner = 2 ** depth - 1
    feature = np.zeros((n_trees, inner), dtype=np.int64)
    threshold = np.full((n_trees, inner), np.inf)
    value = np.zeros((n_trees, inner + 1))
    for tree in range(n_trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(len(y), dtype=np.int64)
        for at in range(inner):
            own = np.flatnonzero(node == at)
            best = (1e-9, -1, 0, 0.0, 0.0)
            g, h = gradient[own].sum(), weight[own].sum()
            for f, q in enumerate(cuts):
                if not len(q) or not len(own):
                    continue
                gl = np.cumsum(np.bincount(binned[own, f], gradient[own], len(q) + 1))[:-1]
                hl = np.cumsum(np.bincount(binned[own, f], weight[own], len(q) + 1))[:-1]
                left = np.clip(gl / (hl + ridge), low[at], high[at])
                right = np.clip((g - gl) / (h - hl + ridge), low[at], high[at])
                gain = gl ** 2 / (hl + ridge) + (g - gl) ** 2 / (h - hl + ridge) - g ** 2 / (h + ridge)
                gain[(hl < least_weight) | (h - hl < least_weight) | (monotonic[f] * (right - left) < 0)] = 0
                k = int(gain.argmax())
                if gain[k] > best[0]:
                    best = (float(gain[k]), f, k, float(left[k]), float(right[k]))
            low[2 * at + 1:2 * at + 3], high[2 * at + 1:2 * at + 3] = low[at], high[at]
            _, f, k, left_value, right_value = best
            if f >= 0:
                feature[tree, at], threshold[tree, at] = f, cuts[f][k]
                if monotonic[f]:
                    middle = (left_value + right_value) / 2
                    below, above = (2 * at + 1, 2 * at + 2) if monotonic[f] > 0 else (2 * at + 2, 2 * at + 1)
                    high[below], low[above] = middle, middle
            node[own] = 2 * at + 1 + (x[own, feature[tree, at]] > threshold[tree, at])
        leaf = node - inner
        raw = np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + ridge)
        value[tree] = rate * np.clip(raw, low[inner:], high[inner:])
        margin += value[tree][leaf]
    return TreeModel(feature, threshold, value, bias)


def fit_quality_trees(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                      label_col: str = "quality", max_rows: int = 50_000) -> TreeModel | None:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Rows whose label is null are left out. None when both labels do not occur.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).dropna()
    labelled = statistics.join(known, F.col(id_col) == F.col("_id")).withColumn("_hash", F.xxhash64("_id"))
    # Without a bound on the hash, every partition would send its own max_rows first rows to the driver.
    share = min(1.0, 1.2 * max_rows / max(labelled.count(), 1))
    highest = min(int(share * 2 ** 64) - 2 ** 63, 2 ** 63 - 1)
    rows = (labelled.filter(F.col("_hash") <= highest).orderBy("_hash", *COUNTS)
            .limit(max_rows).select("_label", *COUNTS).toPandas().to_numpy(dtype=np.int64))
    if len(np.unique(rows[:, 0])) < 2:
        return None
    return fit_trees(features(rows[:, 1:]), rows[:, 0].astype(float), np.array([MONOTONIC.get(f, 0) for f in FEATURES]))


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least_score: float = 0.5) -> DataFrame:
    """Statistics and verdict of every document, one row per input row.

    Adds ``base_failed``, ``quality_score`` and ``kept`` to the ``COUNTS``. A null or empty text
    has zero counts and fails the base rules. Without usable labels the score is null and
    only the base rules decide.
    """
    statistics = materialize(document_statistics(docs, id_col, text_col), "text-statistics")
    model = fit_quality_trees(statistics, labels, id_col)
    if model is None:
        scored = statistics.withColumn("quality_score", F.lit(None).cast("double"))
    else:
        schema = T.StructType([*statistics.schema, T.StructField("quality_score", T.DoubleType())])

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = np.column_stack([c.to_numpy() for c in batch.columns[1:]])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(features(counts)))],
                                                 names=schema.names)

        scored = statistics.mapInArrow(score, schema)
    verdict = ~base_failed() & (F.coalesce(F.col("quality_score"), F.lit(1.0)) >= least_score)
    return scored.withColumn("base_failed", base_failed()).withColumn("kept", verdict)
