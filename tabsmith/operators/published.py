"""Fitted state that is published as a whole or not at all.

A state is a folder of Parquet tables. Its manifest lists every table with its row count and
checksum and is written last, so a folder without one was never finished, and a table that was
lost or changed since is noticed before anything is scored with it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "manifest"


class IncompleteState(RuntimeError):
    """Saved state lacks a table, or holds other rows than were published."""


def _contents(name: str, table: DataFrame) -> DataFrame:
    """Rows and checksum of ``table``; the order of its rows doesn't matter."""
    return table.agg(
        F.lit(name).alias("part"), F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))
        .cast("string").alias("checksum"))


def publish(spark: SparkSession, path: str, parts: Mapping[str, DataFrame]) -> None:
    """Write ``parts`` as tables under ``path``, then the manifest. Fails if any of them exists."""
    manifest = None
    for name, table in parts.items():
        table.write.mode("errorifexists").parquet(f"{path}/{name}")
        entry = _contents(name, spark.read.parquet(f"{path}/{name}"))
        manifest = entry if manifest is None else manifest.unionAll(entry)
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{path}/{MANIFEST}")


def load_published(spark: SparkSession, path: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """The tables ``names`` of the state at ``path``, each compared with the manifest first."""
    try:
        listed = {r["part"]: r for r in spark.read.parquet(f"{path}/{MANIFEST}").collect()}
    except AnalysisException as error:
        raise IncompleteState(f"{path} holds no finished state") from error
    tables = {}
    for name in names:
        try:
            tables[name] = spark.read.parquet(f"{path}/{name}")
        except AnalysisException as error:
            raise IncompleteState(f"{path}: {name} is missing") from error
        if name not in listed or _contents(name, tables[name]).first() != listed[name]:
            raise IncompleteState(f"{path}: {name} is not the table that was published")
    return tables
