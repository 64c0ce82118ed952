"""Coding categorical text as numbers and bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_codes(column: Column, mapping: dict, default) -> Column:
    """Exact-text lookup; unmatched and null values take ``default``."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, column), F.lit(default))


def flag(condition: Column) -> Column:
    """A 0/1 integer flag; a null condition counts as false."""
    return F.coalesce(condition, F.lit(False)).cast("int")


def bin_right_closed(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins with the lowest edge included: [e0, e1], (e1, e2], ...

    Values outside all bins, and null, give null.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    expr = F.when((value >= edges[0]) & (value <= edges[1]), F.lit(labels[0]))
    for lo, hi, label in zip(edges[1:-1], edges[2:], labels[1:]):
        expr = expr.when((value > lo) & (value <= hi), F.lit(label))
    return expr
