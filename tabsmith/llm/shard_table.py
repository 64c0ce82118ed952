"""Placement of rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size. The
shards take turns claiming their next free slot until the table is full, so each gets the
same number of slots (give or take one), and adding or removing a shard moves little more
than its own share. A row is placed by one lookup of its hashed key in the broadcast table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard (its position in ``shards``) of every slot; ``size`` must be prime."""
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shards must be distinct names, at least one and at most as many as slots")
    if size < 2 or any(size % k == 0 for k in range(2, int(size ** 0.5) + 1)):
        raise ValueError(f"the table size must be prime, not {size}")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8]) % size for d in digests]
    skip = [int.from_bytes(d[8:16]) % (size - 1) + 1 for d in digests]
    table, free = [-1] * size, size
    while True:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % size
            table[at[shard]] = shard
            free -= 1
            if not free:
                return table


def slot_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows of ``slot`` and ``shard_id``."""
    packed = F.lit(b"".join(shard.to_bytes(4) for shard in fill_table(shards, size)))
    shard = F.conv(F.hex(F.substring(packed, F.col("id").cast("int") * 4 + 1, F.lit(4))), 16, 10)
    return spark.range(size).select(F.col("id").alias("slot"), shard.cast("int").alias("shard_id"))


def assign_shards(df: DataFrame, shards: Sequence[str], key_cols: Sequence[str] = ("doc_id",),
                  size: int = TABLE_SIZE) -> DataFrame:
    """``key_cols`` and the ``shard_id`` of every row of ``df``, one row per input row.

    Equal keys share a shard, nulls included; name further columns in ``key_cols`` to
    spread rows that lack an id. The broadcast table always has ``size`` rows.
    """
    keyed = df.select(*key_cols, F.pmod(F.xxhash64(*key_cols), F.lit(size)).alias("slot"))
    return keyed.join(F.broadcast(slot_table(df.sparkSession, shards, size)), "slot").select(*key_cols, "shard_id")
