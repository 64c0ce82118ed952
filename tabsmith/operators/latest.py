"""Latest values per key without a global sort or a window.

Both operators aggregate with a map-side partial step, so a key holding a large share
of the rows is reduced where it is read and never gathered into one task:

* :func:`latest_non_null` uses two hash aggregates with fixed-width buffers: the
  largest value per (key, date), then ``max_by`` per key over that small table;
* :func:`latest_row_per_key` needs a lexicographic tie-break over several columns,
  so it takes ``max(struct(...))``; struct buffers make Spark use its sort-based
  aggregate, which still combines per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       values: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple (then ``values`` tuple).

    Rows with a null key or a null first order column are ignored.
    """
    ranked = df.where(F.col(order[0]).isNotNull())
    for k in keys:
        ranked = ranked.where(F.col(k).isNotNull())
    best = F.max(F.struct(*[F.col(c) for c in list(order) + list(values)])).alias("_best")
    return ranked.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + list(values)])


def latest_non_null(df: DataFrame, key: str, date: str,
                    columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Per key, for each column separately: its value on the latest date where it is known.

    ``columns`` maps a source column to ``(date_alias, value_alias)``. Ties on the date
    take the largest value. A column never known for a key gives nulls; later rows with
    a null value never hide an earlier known one. Rows with a null key or date are
    ignored.
    """
    per_day = (df.where(F.col(key).isNotNull() & F.col(date).isNotNull())
               .groupBy(key, date).agg(*[F.max(c).alias(f"_{i}") for i, c in enumerate(columns)]))
    aggs = []
    for i, (date_alias, value_alias) in enumerate(columns.values()):
        known_date = F.when(F.col(f"_{i}").isNotNull(), F.col(date))
        aggs += [F.max(known_date).alias(date_alias),
                 F.max_by(F.col(f"_{i}"), known_date).alias(value_alias)]
    return per_day.groupBy(key).agg(*aggs)
