"""Exact, reproducible stratified train/test split.

The test side gets ``ceil(test_size * n)`` rows. Class ``c`` with ``n_c`` rows gets a
training quota of ``floor(n_train * n_c / n)``; places left over go one each to the
classes with the largest remainders, the lower label first on ties. Within a class,
rows are ordered by ``md5('<seed>:<id>')`` (lowercase hex) and then by id; the first
``quota`` rows train, the rest test. The result depends on neither row order nor
partitioning.

How it runs without ranking or writing the whole table:

1. Rows are counted per class and bucket, the first four hex digits of the hash. This is
   a partial aggregate over the id and label columns, so the shuffle carries at most
   classes x 65,536 rows whatever the input size.
2. Cumulative counts name the one bucket per class that holds its last training row. Only the
   ids in these buckets are ranked, which gives a cut per class: the hash and id of
   that row.
3. The split is then a comparison of every row with the cut of its class. Later steps read
   only the columns they use.
4. Rows that share an id must be identical copies (they are interchangeable). When a cut falls
   among copies, these are counted and re-emitted in chunks as so many training and test rows, so
   a heavily repeated id is never gathered into one task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsmith.operators.lookups import checked_broadcast
from tabsmith.session import materialize

BUCKET_DIGITS = 4
EMIT_CHUNK = 1 << 16


def class_quotas(class_counts: dict, test_size: float) -> dict:
    """Training quota per class by largest remainders (lower label first on ties)."""
    n = sum(class_counts.values())
    frac = Fraction(str(test_size)) if not isinstance(test_size, Fraction) else test_size
    n_test = math.ceil(frac * n)
    n_train = n - n_test
    quotas, remainders = {}, []
    for label in sorted(class_counts):
        share = Fraction(n_train * class_counts[label], n) if n else Fraction(0)
        quotas[label] = math.floor(share)
        remainders.append((-(share - quotas[label]), label))
    leftover = n_train - sum(quotas.values())
    for _, label in sorted(remainders)[:leftover]:
        quotas[label] += 1
    return quotas


def split_hash(id_col: str, seed: int) -> F.Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def fold_of(id_col: str, folds: int, seed: int = 42) -> F.Column:
    """The fold of a row, from 0: the first eight hex digits of its hash as a number, modulo ``folds``."""
    number = F.conv(F.substring(split_hash(id_col, seed), 1, 8), 16, 10).cast("bigint")
    return (number % folds).cast("int")


def stratified_split(df: DataFrame, label: str, id_col: str, test_size: float = 0.2,
                     seed: int = 42, split_col: str = "split") -> DataFrame:
    """``df`` with a ``split`` column of 'train' or 'test' (all input columns kept).

    ``label`` must be non-null; no rows give no rows. Rows with equal ``id_col`` must be identical.
    """
    columns = df.columns
    place = F.struct(F.coalesce(split_hash(id_col, seed), F.lit("")).alias("hash"), F.col(id_col).alias("id"))
    ids = df.select(label, place.alias("_at")).withColumn("_b", F.substring("_at.hash", 1, BUCKET_DIGITS))

    # Small (classes x buckets) and read twice: once for class totals, once for offsets.
    counts = materialize(ids.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n")), "class-buckets")
    per_class = counts.groupBy(label).agg(F.sum("_n").alias("_n")).collect()
    if not per_class:
        return df.withColumn(split_col, F.lit("train")).where(F.lit(False))
    if any(r[label] is None for r in per_class):
        raise ValueError(f"{label!r} has nulls; filter them before splitting")
    quotas = class_quotas({r[label]: r["_n"] for r in per_class}, test_size)
    label_type = df.schema[label].dataType
    quota_of = F.create_map(*[x for k, v in quotas.items()
                              for x in (F.lit(k).cast(label_type), F.lit(v).cast("long"))])

    def before(n: str, order: str) -> F.Column:
        earlier = Window.partitionBy(label).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(n).over(earlier), F.lit(0))

    def holds_last(quota: str, n: str) -> F.Column:
        return (F.col("_before") < F.col(quota)) & (F.col(quota) <= F.col("_before") + F.col(n))

    buckets = (counts.withColumn("_quota", quota_of[F.col(label)]).withColumn("_before", before("_n", "_b"))
               .where(holds_last("_quota", "_n"))
               .select(label, "_b", (F.col("_quota") - F.col("_before")).alias("_left")))
    cuts = materialize(
        ids.join(checked_broadcast(buckets, len(per_class)), [label, "_b"])
        .groupBy(label, "_at", "_left").agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_before", before("_copies", "_at")).where(holds_last("_left", "_copies"))
        .select(label, F.col("_at").alias("_cut"), (F.col("_left") - F.col("_before")).alias("_train"), "_copies"),
        "split-cuts")

    marked = df.join(checked_broadcast(cuts, len(per_class)), label, "left")
    side = F.when(place <= F.col("_cut"), F.lit("train")).otherwise(F.lit("test")).alias(split_col)
    if cuts.where("_train < _copies").isEmpty():
        return marked.select(*columns, side)

    divided = F.coalesce((place == F.col("_cut")) & (F.col("_train") < F.col("_copies")), F.lit(False))
    others = [c for c in columns if c not in (label, id_col)]
    groups = marked.where(divided).groupBy(label, id_col, "_train", "_copies").agg(
        *[F.any_value(c).alias(c) for c in others] or [F.count(F.lit(1))])
    chunks = groups.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), ((F.col("_copies") - 1) / EMIT_CHUNK).cast("long"))))
    copies = chunks.repartition(label, "_chunk").withColumn("_i", F.explode(F.sequence(
        F.col("_chunk") * EMIT_CHUNK + 1,
        F.least((F.col("_chunk") + 1) * EMIT_CHUNK, F.col("_copies")))))
    regenerated = copies.select(
        *columns,
        F.when(F.col("_i") <= F.col("_train"), F.lit("train")).otherwise(F.lit("test"))
        .alias(split_col))
    return marked.where(~divided).select(*columns, side).unionByName(regenerated)
