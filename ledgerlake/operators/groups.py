"""Groups of linked values, through chains of any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.context import new_workspace, stored


def linked_groups(links: DataFrame) -> DataFrame:
    """(member, group) for every value in ``links`` (a, b); a group is named by one of its members.

    Each round ranks the values by a new hash and merges each into the
    best-ranked of itself and its neighbours. A fair share of the values goes in
    every round whatever the shape of the chains, so the rounds grow with the
    logarithm of their number. The merges are then followed back to the start.
    """
    folder = new_workspace(links.sparkSession, "groups")
    links = links.where("a <> b")
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{folder}/links-0")
    merges: list[DataFrame] = []
    while not merges or not edges.isEmpty():
        nth = len(merges)

        def ranked(value: str) -> Column:
            return F.struct(F.xxhash64(F.lit(nth), value).alias("rank"), F.col(value).alias("value"))

        best = edges.groupBy("a").agg(F.min(ranked("b")).alias("best"))
        into = stored(best.select("a", F.least("best", ranked("a"))["value"].alias("into")), f"{folder}/merges-{nth}")
        merges.append(into)
        left, right = into.toDF("a", "left"), into.toDF("b", "right")
        moved = edges.join(left, "a").join(right, "b").where("left <> right")
        edges = stored(moved.select(F.col("left").alias("a"), F.col("right").alias("b")).distinct(), f"{folder}/links-{nth + 1}")

    groups = merges.pop().toDF("member", "group")
    while merges:
        later = groups.toDF("into", "later")
        joined = merges.pop().join(later, "into", "left")
        groups = stored(joined.select(F.col("a").alias("member"), F.coalesce("later", "into").alias("group")), f"{folder}/groups-{len(merges)}")
    return groups
