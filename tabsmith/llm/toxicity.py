"""Toxicity scores from confirmed toxic examples and unlabelled text.

Confirmed examples are few and everything else is unknown, not clean. The classifier
therefore minimises the positive-unlabelled risk: the unlabelled texts count as negatives
after the share that the known prevalence of toxic text explains is taken out, and that
corrected part is held non-negative so that it cannot be over-fitted. The model is linear in
the presence of words; it is fitted with NumPy on a bounded sample and scores all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.session import materialize

_WORD = re.compile(r"[^\W\d_]+")


def distinct_words(text: str | None) -> set[str]:
    """Lower-cased runs of letters."""
    return set(_WORD.findall(text.lower())) if text else set()


@dataclass
class WordModel:
    """Linear model over the presence of words."""

    words: dict[str, int]
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for every text; a null or empty text scores by the bias alone."""
        known = self.words.keys()
        margins = [self.bias + sum(self.weights[self.words[w]] for w in known & distinct_words(t)) for t in texts]
        return 1 / (1 + np.exp(-np.clip(np.array(margins, dtype=float), -500, 500)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400,
                            rate: float = 0.05, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled logistic risk.

    The risk is ``prior * E+[l(x)] + max(0, Eu[l(-x)] - prior * E+[l(-x)])`` with the logistic
    loss l. While the second part is negative, the step undoes that over-fit instead.
    """
    n = positive.shape[1]
    theta = np.zeros(n + 1)
    theta[n] = np.log(prior / (1 - prior))
    first, second = np.zeros(n + 1), np.zeros(n + 1)
    best, least = theta.copy(), np.inf

    def mean_gradient(x: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return np.append(slope.astype(np.float32) @ x, slope.sum()) / len(x)

    for step in range(1, steps + 1):
        zp, zu = (x @ theta[:n].astype(np.float32) + theta[n] for x in (positive, unlabelled))
        pp, pu = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        positive_risk = prior * np.logaddexp(0, -zp).mean()
        negative_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        negative = mean_gradient(unlabelled, pu) - prior * mean_gradient(positive, pp)
        gradient = prior * mean_gradient(positive, pp - 1) + negative if negative_risk >= 0 else -negative
        gradient[:n] += penalty * theta[:n]
        total = positive_risk + max(negative_risk, 0) + penalty / 2 * (theta[:n] ** 2).sum()
        if total < least:
            best, least = theta.copy(), total
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        theta = theta - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return best[:n], float(best[n])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_positive: int = 6_000, max_unlabelled: int = 12_000,
                 max_words: int = 800, least_texts: int = 4,
                 least_lift: float = 3.0) -> WordModel | None:
    """Fit on at most ``max_positive`` toxic examples and ``max_unlabelled`` other documents.

    Both samples follow a hash of the id. ``labels`` gives the confirmed examples and their
    prevalence; a 0 there is not used as a negative example. A word becomes a feature when at least
    ``least_texts`` toxic examples hold it, ``least_lift`` times the share of the other sample;
    beyond ``max_words``, those with the largest difference do. None when there is no toxic example with text.
    """
    prior = labels.agg(F.avg(F.col(label_col).cast("double"))).first()[0]
    if not prior or prior >= 1:
        return None
    chosen = [
        ids.select(F.col(id_col).alias("_id")).dropna().orderBy(F.xxhash64("_id"), "_id").limit(most)
        .withColumn("_positive", F.lit(positive))
        for ids, most, positive in ((labels.filter(F.col(label_col) == 1), max_positive, True),
                                    (docs, max_unlabelled, False))]
    sample = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(
        F.broadcast(chosen[0].unionAll(chosen[1])), "_id")  # at most max_positive + max_unlabelled ids

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(distinct_words(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))],
                                             names=["positive", "words"])

    sample = materialize(sample.select("_positive", "_text").mapInArrow(words, "positive boolean, words array<string>"),
                         "toxicity-sample")
    sizes = {r["positive"]: r["count"] for r in sample.groupBy("positive").count().collect()}
    if len(sizes) < 2:
        return None
    in_toxic = F.count_if("positive") / sizes[True]
    in_others = F.count_if(~F.col("positive")) / sizes[False]
    vocabulary = [r["word"] for r in
                  sample.select("positive", F.explode("words").alias("word")).groupBy("word")
                  .agg(F.count_if("positive").alias("n"),
                       (in_toxic / (in_others + 1e-9)).alias("lift"),
                       ((in_toxic - in_others) / F.sqrt(in_others + 1 / sizes[False])).alias("difference"))
                  .filter((F.col("n") >= least_texts) & (F.col("lift") >= least_lift)).orderBy(F.desc("difference"), "word").limit(max_words).collect()]
    if not vocabulary:
        return None
    index = {w: k for k, w in enumerate(vocabulary)}

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = np.zeros((batch.num_rows, len(index)), dtype=bool)
            for row, found in enumerate(batch.column(1).to_pylist()):
                flags[row, [index[w] for w in found if w in index]] = True
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.tobytes() for x in np.packbits(flags, axis=1)], pa.binary())],
                names=["positive", "flags"])

    rows = sample.mapInArrow(presence, "positive boolean, flags binary").toPandas()
    flags = np.unpackbits(np.frombuffer(b"".join(rows["flags"]), dtype=np.uint8).reshape(len(rows), -1), axis=1)
    flags = flags[:, :len(index)].astype(np.float32)
    positive = rows["positive"].to_numpy(dtype=bool)
    weights, bias = fit_positive_unlabelled(flags[positive], flags[~positive], float(prior))
    return WordModel(index, weights, bias)


def score_texts(docs: DataFrame, model: WordModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every text, one row per input row; 0 without a model."""
    schema = T.StructType([docs.select(id_col).schema[0], T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(batch.column(1).to_pylist()) if model else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(score, schema)
