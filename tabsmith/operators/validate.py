"""Row checks that list what failed instead of dropping rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def errors_column(failures: Mapping[str, Column]) -> Column:
    """Sorted names (code-point order) of the checks whose condition is true.

    A null condition counts as a failure, so a check can never be skipped silently.
    """
    flagged = [F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in failures.items()]
    return F.array_sort(F.array_compact(F.array(*flagged)))


def range_failure(col: str, low=None, high=None, low_open: bool = False,
                  nullable: bool = False) -> Column:
    """True when ``col`` is outside [low, high] (or (low, high] with ``low_open``).

    A null fails unless ``nullable``.
    """
    c = F.col(col)
    ok = F.lit(True)
    if low is not None:
        ok = ok & ((c > low) if low_open else (c >= low))
    if high is not None:
        ok = ok & (c <= high)
    if nullable:
        return c.isNotNull() & ~ok
    return c.isNull() | ~ok


def choice_failure(col: str, values, nullable: bool = False) -> Column:
    c = F.col(col)
    if nullable:
        return c.isNotNull() & ~c.isin(*values)
    return c.isNull() | ~c.isin(*values)
