"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (columns ``a``, ``b``).

    Neighbours are rewired to the smallest node they share, in alternating passes over the
    larger and the smaller ones, until every component is a star. A pass is a grouped minimum
    and a join, so a node with very many links is never gathered in one task. Each pass is
    stored, which bounds what a lost executor costs.
    """
    edges, before = materialize(_oriented(links), "links"), None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hub = both.groupBy("a").agg(F.least("a", F.min("b")).alias("hub"))
        larger = both.join(hub, "a").filter("b > a").select(F.col("b").alias("a"), F.col("hub").alias("b"))
        larger = _oriented(larger)
        hub = larger.groupBy("a").agg(F.min("b").alias("hub"))
        smaller = larger.join(hub, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("hub").alias("b")),
            F.struct("a", F.col("hub").alias("b")))).alias("e")).select("e.*")
        edges = materialize(_oriented(smaller), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionAll(stars.select(F.col("component").alias("node"), "component").distinct())


def _oriented(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node, loops left out."""
    return links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
