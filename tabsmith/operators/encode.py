"""One-hot encoding over fitted level lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsmith.operators.lookups import attach_scalar


def fit_levels(df: DataFrame, col: str) -> list[str]:
    """Distinct non-null values in code-point order: fitted state, one entry per level."""
    rows = df.where(F.col(col).isNotNull()).select(col).distinct().collect()
    return sorted((r[0] for r in rows), key=lambda s: s.encode("utf-8"))


def dummy_pairs(value: Column, levels: Sequence[str], prefix: str) -> list[tuple[str, Column]]:
    """(name, 0/1 column) for every level but the first; null gives 0 everywhere."""
    return [(f"{prefix}{lv}", F.coalesce(value == F.lit(lv), F.lit(False)).cast("int"))
            for lv in list(levels)[1:]]


def level_row(df: DataFrame, col: str) -> DataFrame:
    """One row, column ``levels``: the distinct non-null values as an array in code-point order.

    The levels never pass through the Spark driver, and a plan that uses them doesn't grow with them.
    """
    return df.select(col).distinct().agg(F.array_sort(F.collect_set(col)).alias("levels"))


def but_first(levels: Column) -> Column:
    """An array without its first element; an empty one stays empty."""
    return F.slice(levels, F.lit(2), F.greatest(F.size(levels) - 1, F.lit(0)))


def dummies_long(df: DataFrame, keep: Sequence[str], value: Column,
                 levels: Sequence[str] | DataFrame) -> DataFrame:
    """One row per input row and level but the first: ``keep..., level, flag``.

    ``levels`` is a list or the one row of :func:`level_row`.
    """
    if isinstance(levels, DataFrame):
        rows = attach_scalar(df.select(*keep, value.alias("_value")), levels.select(but_first(F.col("levels")).alias("_levels")))
        value, others = F.col("_value"), F.col("_levels")
    elif len(levels) <= 1:
        return df.select(*keep, F.lit(None).cast("string").alias("level"),
                         F.lit(None).cast("int").alias("flag")).where(F.lit(False))
    else:
        rows, others = df, F.lit(list(levels)[1:])
    flags = F.transform(others, lambda lv: F.struct(
        lv.alias("level"), F.coalesce(value == lv, F.lit(False)).cast("int").alias("flag")))
    return rows.select(*keep, F.inline(flags))
