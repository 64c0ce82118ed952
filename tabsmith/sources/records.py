"""Records of CSV files whose quoted cells may hold line breaks, put together by many tasks.

Whether a line begins a record depends on all lines before it, as a quote may still be open. Each
block of a file is therefore walked through for both cases at once. What the blocks do to an open quote,
one row per block, then tells which case holds in each.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.session import materialize

# A line whose last cell has an open quote. Quotes inside a cell that does not begin with one are text,
# and so is all that stands between a closing quote and the next comma.
_ENDED_CELL = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|(?!")[^,]*+)'
OPEN_LINE = rf'\A(?:{_ENDED_CELL},)*+"[^"]*+(?:""[^"]*+)*+\z'


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the CSV files at ``path`` as text (column ``record``), without the headings.

    The lines are stored in the shared folder first, so that their places in the files stay the same.
    """
    def walk(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        # For no open quote at the start of the block and for one: is one open before the line, and how
        # many records have begun up to it?
        last = None
        for batch in batches:
            places = []
            for block, closed, opened, blank in zip(*[column.tolist() for column in batch]):
                if block != last:
                    last, a, b, begun_a, begun_b = block, False, True, 0, 0
                begun_a += not (a or blank)
                begun_b += not (b or blank)
                places.append((a, b, begun_a, begun_b))
                a, b = opened if a else closed, opened if b else closed
            yield pd.DataFrame(places, columns=["a", "b", "begun_a", "begun_b"])

    def follow(blocks: pd.DataFrame) -> pd.DataFrame:
        # From block to block of a file: is a quote open at its start, and how many records began earlier?
        opened, earlier, rows = False, 0, []
        for row in blocks.sort_values("block").itertuples():
            rows.append((row.file, row.block, opened, earlier))
            earlier += row.begun_b if opened else row.begun_a
            opened = row.leaves_b if opened else row.leaves_a
        return pd.DataFrame(rows, columns=["file", "block", "opened", "earlier"])

    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), F.col("value").rlike(OPEN_LINE).alias("if_closed"),
        F.concat(F.lit('"'), "value").rlike(OPEN_LINE).alias("if_open"))
    place = F.pandas_udf(walk, "a boolean, b boolean, begun_a long, begun_b long")
    lines = materialize(lines.withColumn(
        "place", place(F.xxhash64("file", "block"), "if_closed", "if_open", F.col("value") == "")), "csv-lines")

    def after(case: str) -> Column:
        return F.when(F.col(case), F.col("if_open")).otherwise(F.col("if_closed"))

    ends = lines.groupBy("file", "block").agg(F.max_by(F.struct(
        after("place.a").alias("leaves_a"), after("place.b").alias("leaves_b"), "place.begun_a", "place.begun_b"),
        "line").alias("end")).select("file", "block", "end.*")
    starts = ends.groupBy("file").applyInPandas(follow, "file string, block long, opened boolean, earlier long")

    def known(if_closed: str, if_open: str) -> Column:
        return F.when(F.col("opened"), F.col(if_open)).otherwise(F.col(if_closed))

    lines = (lines.join(F.broadcast(starts), ["file", "block"])
             .withColumn("inside", known("place.a", "place.b")).withColumn("leaves", after("inside"))
             .withColumn("number", F.col("earlier") + known("place.begun_a", "place.begun_b"))
             .where("number > 1"))  # the first record has the headings
    whole = lines.where("NOT inside AND NOT leaves AND value != ''").select(F.col("value").alias("record"))
    parts = lines.where("inside OR leaves").groupBy("file", "number").agg(
        F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("parts"))
    return whole.unionAll(parts.select(F.array_join("parts.value", "\n").alias("record")))
