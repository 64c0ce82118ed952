"""Lookup joins whose broadcast is decided by a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast; larger ones use a shuffle join
# (where adaptive execution can still split a skewed key).
MAX_BROADCAST_ROWS = 2_000_000


def checked_broadcast(table: DataFrame, rows: int | None = None,
                      limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast only when it has at most ``limit`` rows.

    ``rows`` may pass a count that is already known; otherwise the table is counted,
    which is cheap for the small, materialised fitted tables this is meant for.
    """
    n = table.count() if rows is None else rows
    return F.broadcast(table) if n <= limit else table


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row global aggregate to every row.

    ``one_row`` must come from a global aggregation (exactly one row), which makes the
    broadcast bounded.
    """
    return df.crossJoin(F.broadcast(one_row))
