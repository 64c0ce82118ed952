"""Filling missing values from fitted statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.operators.ranges import RANGE, range_totals, running_total, sort_into_ranges


def exact_group_medians(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Exact median of ``value`` per group (mean of the middle two for even counts).

    Rows are counted per (group, value) with a map-side partial aggregate, and these counts are
    sorted by group and value over many tasks. How many rows each task holds of a group tells
    which task has the middle ones, and only there are values ranked. So neither the rows nor the
    distinct values of one group have to fit in a task. Rows with a null key or value are
    ignored; a group with no known value is absent.

    Returns ``keys..., n, median``.
    """
    keys = list(keys)
    known = df.where(F.col(value).isNotNull())
    for k in keys:
        known = known.where(F.col(k).isNotNull())
    counts = known.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    counts = sort_into_ranges(counts, [*keys, value], "value-counts")
    totals = range_totals(counts, keys, ["_c"]).withColumnRenamed("_c_total", "n")
    lower, upper = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = totals.where((F.col("_c_before") < upper) & (lower <= F.col("_c_before") + F.col("_c_held")))
    ranked = counts.join(middle, [*keys, RANGE]).withColumn("_cum", running_total("_c", keys, [value]))
    return ranked.groupBy(*keys, "n").agg(
        ((F.min(F.when(F.col("_cum") >= lower, F.col(value)))
          + F.min(F.when(F.col("_cum") >= upper, F.col(value)))) / 2).alias("median"))


def mode_value(df: DataFrame, col: str) -> DataFrame:
    """One row, column ``mode``: the most frequent non-null value, smallest on a tie.

    Counts per value are pre-aggregated map-side; null when every value is null.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    return counts.agg(F.min_by(col, F.struct(-F.col("_c"), F.col(col))).alias("mode"))
