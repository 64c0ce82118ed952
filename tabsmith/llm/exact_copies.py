"""Documents with exactly the same text, found by splitting on successive bytes.

All texts begin in one group. Each pass splits every group by its next run of bytes and drops
what is decided: a text alone in its group has no copy, and the texts of a group that end there
are equal. Only the others are written out again, without the bytes already compared, so after
the first pass little more than real copies is left. Runs grow sixteenfold per pass, which
bounds the passes by the logarithm of the longest text.

Groups are counted with a map-side partial aggregate, so any number of copies of one text is a
few rows in the shuffle. The groups go back to their texts by broadcast when their bytes are few,
else by a join whose hot groups adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.session import materialize

FIRST_RUN = 64
RUN_GROWTH = 16
BROADCAST_BYTES = 32 << 20
ROW_BYTES = 64  # what a group takes besides its text


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 other_cols: Sequence[str] = ()) -> DataFrame:
    """One row per input row: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``other_cols``.

    Texts are equal when all their bytes are; a null text is an empty one. Of equal texts the
    largest id stays (``keep_id``). Rows without an id go when a copy has one, and all stay when
    none has. Rows that repeat the id that stays all count as kept.
    """
    other = F.struct(*[F.col(c) for c in other_cols]) if other_cols else F.lit(None).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("rest"),
                       F.lit(0).cast("long").alias("prefix"), other.alias("other"))
    decided, run = [], FIRST_RUN
    while True:
        split = rows.withColumns({"next_bytes": F.substring("rest", 1, run), "ended": F.octet_length("rest") <= run})
        keys = ["prefix", "next_bytes", "ended"]
        groups = split.groupBy(*keys).agg(F.count("*").alias("size"), F.max("id").alias("keep")).filter("size > 1")
        groups = materialize(groups.withColumn("group", F.monotonically_increasing_id()), "equal-prefixes")
        size = groups.agg(F.sum(F.octet_length("next_bytes") + ROW_BYTES)).first()[0] or 0
        placed = split.join(F.broadcast(groups) if size <= BROADCAST_BYTES else groups, keys, "left")
        undecided = F.col("size").isNotNull() & ~F.col("ended")
        placed = materialize(placed.select(
            "id", "other", F.coalesce("size", F.lit(1)).alias("size"), F.coalesce("keep", "id").alias("keep"),
            F.when(undecided, F.expr(f"substring(rest, {run + 1})")).alias("rest"), F.col("group").alias("prefix")), "split-texts")
        decided.append(placed.filter("rest is null").select("id", "keep", "size", "other"))
        rows = placed.filter("rest is not null").select("id", "rest", "prefix", "other")
        if rows.isEmpty():
            break
        run *= RUN_GROWTH
    found = reduce(DataFrame.unionAll, decided)
    return found.select(F.col("id").alias(id_col), F.col("keep").alias("keep_id"), F.col("size").cast("long").alias("group_size"),
                        F.coalesce(F.col("id") == F.col("keep"), F.col("keep").isNull()).alias("kept"),
                        *[F.col("other")[c].alias(c) for c in other_cols])
