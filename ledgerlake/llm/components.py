"""Connected components of a link table by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import Workspace


def _to_least(edges: DataFrame, among: DataFrame) -> DataFrame:
    """Link every neighbour in ``edges`` (u, v) to the least node known to u."""
    least = among.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def components(links: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its least node.

    Each round is a few joins and grouped minima. The rounds grow with the
    logarithm of the longest chain; nothing but one checksum a round reaches
    the driver.
    """
    edges = work.write(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    )
    before = None
    while True:
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_least(both.where("v > u"), both).select(F.col("v").alias("u"), F.col("m").alias("v"))
        # a node without a smaller neighbour is its own least one, so its larger neighbours keep their link to it
        large = large.where("u <> v").distinct()
        small = _to_least(large, large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
        edges = work.write(small.where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
