"""L2-penalised binary logistic regression, fitted by distributed Newton steps and
applied as a Column.

The objective is ``0.5 * sum(pen_j * w_j^2) + C * sum_i(weight_i * log-loss_i)`` on
unscaled features: the usual "inverse regularisation strength" form, with the
intercept either free (``pen = 0``) or penalised like a weight.

Why Newton rather than MLlib's L-BFGS: the optimum must be reached to about 1e-6 of
each coefficient, and L-BFGS stops on a relative change of the objective, which on
unscaled inputs (incomes in the millions) leaves some coefficients about 1e-4 away.
Newton's method converges quadratically; with a handful of features it needs about
ten passes over the data. The rows are packed into blocks of doubles once, which NumPy reads
in place. In each pass every partition computes its share of the loss, gradient and Hessian
from its blocks, and Spark sums the
``p^2`` per-partition values position by position, so only ``O(p^2)`` numbers reach the
Spark driver per pass and the ``p x p`` solve happens there. The pass's plan stays small
whatever the coefficients, so repeated passes cost no planning or code generation.
Weights are scaled by the features' root mean squares, so the Hessian stays well
conditioned; the blocks are persisted for the duration of the fit.

Scoring never needs the solver: the fitted weights become one arithmetic Column, so
scoring is a map-only projection inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTERCEPT = "intercept"
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class LogisticModel:
    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    means: tuple[float, ...] = ()  # of the features over the training rows, where known

    def margin(self, columns: dict[str, Column] | None = None) -> Column:
        """``intercept + sum(w_i * x_i)``; ``columns`` may supply feature expressions."""
        columns = columns or {}
        expr = F.lit(self.intercept)
        for name, w in zip(self.features, self.coefficients):
            expr = expr + F.lit(w) * columns.get(name, F.col(name)).cast("double")
        return expr

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """One row per feature plus 'intercept': (position, feature, coefficient, mean)."""
        means = self.means or (None,) * len(self.features)
        rows = [(i, f, float(w), m) for i, (f, w, m) in enumerate(zip(self.features, self.coefficients, means))]
        rows.append((len(rows), INTERCEPT, float(self.intercept), None))
        schema = T.StructType([T.StructField("position", T.IntegerType()),
                               T.StructField("feature", T.StringType()),
                               T.StructField("coefficient", T.DoubleType()),
                               T.StructField("mean", T.DoubleType())])
        return spark.createDataFrame(rows, schema)

    @classmethod
    def from_rows(cls, rows) -> "LogisticModel":
        ordered = sorted(rows, key=lambda r: r["position"])
        feats = [r for r in ordered if r["feature"] != INTERCEPT]
        intercept = next(r["coefficient"] for r in ordered if r["feature"] == INTERCEPT)
        means = tuple(r["mean"] for r in feats)
        return cls(tuple(r["feature"] for r in feats), tuple(r["coefficient"] for r in feats), intercept,
                   () if None in means else means)

    def contributions(self, columns: dict[str, Column] | None = None) -> Column:
        """Per feature its ``value`` and how far it moves the margin from that of a row with mean values.

        An array of structs (feature, value, contribution); the contributions of a row sum to its
        margin minus the mean margin of the training rows.
        """
        columns = columns or {}
        if not self.means:
            raise ValueError("the model was saved without the means of its features")
        parts = []
        for name, w, mean in zip(self.features, self.coefficients, self.means):
            value = columns.get(name, F.col(name)).cast("double")
            parts.append(F.struct(F.lit(name).alias("feature"), value.alias("value"),
                                  (F.lit(w) * (value - F.lit(mean))).alias("contribution")))
        return F.array(*parts)


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def predict(margin: Column) -> Column:
    """Class 1 exactly when the margin is above 0."""
    return (margin > 0).cast("int")


def _pack(rows: DataFrame) -> DataFrame:
    """Rows of doubles as blocks of bytes, each the values of one column after those of another."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                columns = batch.slice(first, BLOCK_ROWS).columns
                block = np.stack([c.to_numpy(zero_copy_only=False) for c in columns])
                yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())], names=["block"])
    return rows.mapInArrow(pack, "block binary")


def _partition_stats(v: np.ndarray):
    """Per partition: loss, gradient and Hessian of the unpenalised problem at ``v``.

    Runs on blocks with NumPy and yields one row per partition, so the pass
    ships only ``O(p^2)`` numbers per partition to the aggregate.
    """
    p = len(v)

    def stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, grad, hess = 0.0, np.zeros(p), np.zeros((p, p))
        for batch in batches:
            for block in batch.column(0):
                rows = np.frombuffer(block.as_buffer()).reshape(p + 2, -1)
                x, y, w = rows[:p], rows[p], rows[p + 1]
                m = v @ x
                prob = 0.5 * (1.0 + np.tanh(0.5 * m))
                loss += float(np.sum(w * (np.logaddexp(0.0, m) - y * m)))
                grad += x @ (w * (prob - y))
                hess += (x * (w * prob * (1.0 - prob))) @ x.T
        found = np.concatenate([[loss], grad, hess.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([found], pa.list_(pa.float64()))], names=["stats"])
    return stats


def _evaluate(blocks: DataFrame, v: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, gradient and Hessian over all rows: partial sums per partition, then a
    position-wise sum of the small per-partition vectors."""
    p = len(v)
    summed = (blocks.mapInArrow(_partition_stats(v), "stats array<double>").select(F.posexplode("stats").alias("i", "x"))
              .groupBy("i").agg(F.sum("x").alias("x")).collect())
    vals = np.zeros(1 + p + p * p)
    for row in summed:
        vals[row["i"]] = row["x"]
    hess = vals[1 + p:].reshape(p, p)
    return vals[0], vals[1:1 + p], 0.5 * (hess + hess.T)


class NotConverged(RuntimeError):
    """The fit ended before it reached the optimum."""


def spark_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def fit_logistic(df: DataFrame, features: Sequence[str], label: str, C: float = 1.0,
                 penalize_intercept: bool = False, weight_col: str | None = None,
                 max_iter: int = 100, tol: float = 1e-12) -> LogisticModel:
    """Fit on ``df``; rows with a null feature or label must be removed beforehand.

    ``weight_col`` gives row multiplicities, so identical rows may be collapsed into
    one weighted row before fitting.
    """
    features = list(features)
    p = len(features) + 1
    rows = df.select(*[F.col(c).cast("double").alias(f"x{j}") for j, c in enumerate(features)], F.lit(1.0).alias("bias"),
                     F.col(label).cast("double").alias("y"),
                     (F.col(weight_col).cast("double") if weight_col else F.lit(1.0)).alias("w"))
    blocks = _pack(rows).repartition(spark_parallelism(df)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # With all weights at 0 the Hessian is a quarter of the features' products: their sums and squares.
        first = _evaluate(blocks, np.zeros(p))
        products = 4.0 * first[2]
        n = products[-1, -1]
        if not n:
            raise ValueError("no training rows")
        scale = np.sqrt(np.diag(products) / n)
        scale[scale == 0] = 1.0
        pen = np.ones(p)
        if not penalize_intercept:
            pen[-1] = 0.0
        prec = pen / scale ** 2

        def total(v, loss, grad, hess):
            """The penalised objective in the scaled weights ``v``."""
            return (C * loss + 0.5 * float(np.sum(prec * v * v)), C * grad / scale + prec * v,
                    C * hess / np.outer(scale, scale) + np.diag(prec))

        v = np.zeros(p)
        f, g, h = total(v, *first)
        for _ in range(max_iter):
            step = np.linalg.solve(h, g)
            decrement = float(g @ step)
            if decrement <= 2 * tol * max(1.0, abs(f)):
                v = v - step
                break
            t = 1.0
            while True:
                v_new = v - t * step
                f_new, g_new, h_new = total(v_new, *_evaluate(blocks, v_new / scale))
                if f_new <= f - 1e-4 * t * decrement:
                    break
                t *= 0.5
                if t < 1e-8:
                    raise NotConverged(f"no step lowers the loss; the decrement is still {decrement:g}")
            v, f, g, h = v_new, f_new, g_new, h_new
            if np.max(np.abs(t * step) * (1.0 / scale)) <= tol * max(1.0, np.max(np.abs(v / scale))):
                break
        else:
            raise NotConverged(f"not converged after {max_iter} steps")
    finally:
        blocks.unpersist()
    w = v / scale
    means = tuple(float(x) for x in products[-1, :-1] / n)
    return LogisticModel(tuple(features), tuple(float(x) for x in w[:-1]), float(w[-1]), means)
