"""Running totals over sorted values without gathering a group in one task.

Counts are sorted by group and value over many tasks, and each row remembers its task's range.
What a range holds of a group is one small row, so the totals before it are cheap, and only the
values inside a range are ever ranked by a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.session import materialize

RANGE = "_range"


def sort_into_ranges(counts: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """``counts`` sorted by ``by`` over many tasks, stored, with the number of each row's range.

    It is stored so that a retried task cannot draw other ranges.
    """
    return materialize(counts.repartitionByRange(*by).withColumn(RANGE, F.spark_partition_id()), name)


def range_totals(ranged: DataFrame, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Per group and range: ``<c>_held`` in it, ``<c>_before`` it and ``<c>_total`` of the group."""
    group = Window.partitionBy(*keys)
    earlier = group.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    held = ranged.groupBy(*keys, RANGE).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}_held") for c in sums])
    return held.select(*keys, RANGE, *[x for c in sums for x in (
        F.col(f"{c}_held"), F.coalesce(F.sum(f"{c}_held").over(earlier), F.lit(0)).alias(f"{c}_before"),
        F.sum(f"{c}_held").over(group).alias(f"{c}_total"))])


def running_total(column: str, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Total of ``column`` up to each row of its group, for rows joined with :func:`range_totals`."""
    inside = Window.partitionBy(*keys, RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return F.col(f"{column}_before") + F.coalesce(F.sum(column).over(inside), F.lit(0))
