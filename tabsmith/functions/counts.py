"""Coercing report counts to integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fractional part.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?\z"


def count_from_text(text: Column, default: int | None = 0) -> Column:
    """Decimal text truncated toward zero; any other text (``-``, ``1,234``, ``12#``,
    empty, null) gives ``default``.

    The integer part is taken textually, so no digits are lost to floating point.
    """
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast("bigint")
    value = F.when(text.rlike(DECIMAL_TEXT), whole)
    return value if default is None else F.coalesce(value, F.lit(default).cast("bigint"))


def truncate_count(value: Column, fill: int | None = 0) -> Column:
    """A floating count truncated toward zero; null (and NaN) become ``fill``."""
    known = F.when(~F.isnan(value), value).cast("bigint")
    return known if fill is None else F.coalesce(known, F.lit(fill).cast("bigint"))
