"""Projections and row filters that keep pandas-like meanings explicit."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align_columns(df: DataFrame, cols: Sequence[str], fill=0) -> DataFrame:
    """Exactly ``cols`` in that order: extras dropped, absent ones added as ``fill``.

    Existing nulls stay null.
    """
    present = set(df.columns)
    return df.select(*[F.col(c) if c in present else F.lit(fill).alias(c) for c in cols])


def exclude_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Remove rows whose ``col`` is one of ``values``; rows where it is null stay."""
    c = F.col(col)
    return df.where(c.isNull() | ~c.isin(*list(values)))
