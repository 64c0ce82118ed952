"""Parsing report dates.

Feeds write dates day first, in several layouts. Each layout is recognised by its
exact shape (a four-digit year is exactly four digits, a two-digit year exactly two)
and then parsed; the first layout giving a real calendar date wins. Parsing is
independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first layouts tried in order: (shape of the text, Spark datetime pattern).
# A two-digit year means 2000 + yy.
DAY_FIRST_LAYOUTS = (
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$", "d/M/yy"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
)

STRICT_DMY = (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$", "dd-MM-yyyy")


def parse_date_lenient(text: Column, layouts=DAY_FIRST_LAYOUTS) -> Column:
    """The first layout that gives a real date, else null (bad text never fails)."""
    return F.coalesce(*[F.when(text.rlike(shape), F.try_to_date(text, pattern))
                        for shape, pattern in layouts])


def parse_date_strict(text: Column, layout=STRICT_DMY, what: str = "date") -> Column:
    """Parse one exact layout; null stays null and any other unparsable text fails the job."""
    shape, pattern = layout
    parsed = F.when(text.rlike(shape), F.try_to_date(text, pattern))
    return F.when(text.isNull(), F.lit(None).cast("date")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"malformed {what}, expected {pattern}: '"), text, F.lit("'"))),
    ).otherwise(parsed)
