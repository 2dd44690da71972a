"""Dealing documents out to shards of fixed capacity, with groups that must stay together.

Groups are packed by best fit decreasing: sorted by size, each enters the open
shard with the least room that still takes it, or opens a new one. The shards lie
in a balanced tree ordered by their room.

Packing needs only how many groups there are of each size. Sizes are rounded up to
13 significant bits, so that list has a few hundred thousand entries at most,
whatever the number of groups, and equal groups are placed in one step. The tasks
then give each group its shard by its number among those of its size.
"""

from __future__ import annotations

import random
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import Workspace

SIZE_BITS = 13
ROWS_IN_PART = 250_000


@dataclass
class _Node:
    """A shard in the tree: ``key`` is its room and number; a treap's random ``height`` keeps the tree balanced."""

    key: tuple[int, int]
    height: float
    left: _Node | None = None
    right: _Node | None = None


def _split(node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
    """The nodes below ``key`` and the others."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, rest = _split(node.right, key)
        return node, rest
    rest, node.left = _split(node.left, key)
    return rest, node


def _merge(low: _Node | None, high: _Node | None) -> _Node | None:
    if low is None or high is None:
        return low or high
    if low.height > high.height:
        low.right = _merge(low.right, high)
        return low
    high.left = _merge(low, high.left)
    return high


def best_fit(sizes: Iterable[tuple[int, int]], capacity: int) -> list[tuple[int, int, int]]:
    """Place groups, given as (size, how many), in shards: (size, shard, how many) in the order of placing.

    A group above the capacity gets a shard of its own.
    """
    rng, root, shards, out = random.Random(1), None, 0, []
    for size, left in sorted(sizes, reverse=True):
        while left:
            low, high = _split(root, (size, -1))
            if high is None:
                shard, room = shards, max(capacity, size)
                shards += 1
            else:
                tightest = high
                while tightest.left:
                    tightest = tightest.left
                room, shard = tightest.key
                _, high = _split(high, (room, shard + 1))
            # the shard stays the tightest one until no further group of this size fits
            some = min(left, room // size)
            out.append((size, shard, some))
            left -= some
            root = _merge(low, high)
            below, above = _split(root, (room - some * size, shard))
            root = _merge(_merge(below, _Node((room - some * size, shard), rng.random())), above)
    return out


def least_capacity(sizes: list[tuple[int, int]], shards: int) -> int:
    """The least capacity found, by halving, with which best fit needs no more than ``shards`` shards."""
    total = sum(size * n for size, n in sizes)
    low, high = max(-(-total // shards), max(size for size, _ in sizes)), total
    while low < high:
        middle = (low + high) // 2
        if max(shard for _, shard, _ in best_fit(sizes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return high


def numbered(table: DataFrame, within: str, order: str, into: str, parts: int) -> DataFrame:
    """Number the rows of each value of ``within`` from 0 without gaps.

    The rows of one value are numbered in ``parts`` parts, so a value with a
    large share of all rows is spread over tasks. ``table`` is read twice and
    must be a written one; ``order`` should be unique within a value.
    """
    table = table.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts)))
    before = Window.partitionBy(within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = table.groupBy(within, "_part").agg(F.count("*").alias("_rows"))
    starts = counts.select(within, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    nth = F.row_number().over(Window.partitionBy(within, "_part").orderBy(order)) - 1
    return table.join(starts, [within, "_part"]).withColumn(into, (F.col("_start") + nth).cast("long")).drop("_part", "_start")


def _rounded(size: Column) -> Column:
    """The size rounded up to its first bits, so that there are few different ones."""
    unit = F.call_function("shiftleft", F.lit(1).cast("long"), F.greatest(F.lit(0), F.length(F.bin(size)) - SIZE_BITS))
    return F.ceil(size / unit) * unit


def shard_groups(docs: DataFrame, group: str, size: str, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """``docs`` with columns shard and slot (its place there, without gaps); rows of one ``group`` share a shard.

    Give either the ``capacity`` of a shard, of which as few as possible are
    filled, or the number of ``shards``, which are then made as even as the groups
    allow. ``size`` is a positive whole number. Rows whose group is NULL are one
    group. Repeated rows count each. Without rows the result is empty. Columns
    named group, bytes, shard, slot or with a leading underscore are overwritten.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either the number of shards or their capacity")
    work = Workspace(docs, "sharding")
    key = F.xxhash64(group, F.col(group).isNull())
    rows = work.write(docs.withColumn("_group", key).withColumn("_row", F.monotonically_increasing_id()))
    groups = rows.groupBy("_group").agg(F.sum(size).alias("_bytes"), F.count("*").alias("_members"))
    groups = work.write(groups.withColumn("_size", _rounded(F.col("_bytes"))))
    found = groups.groupBy("_size").agg(F.count("*").alias("n"), F.sum("_members").alias("members")).collect()
    sizes, parts = [(r["_size"], r["n"]) for r in found], 1 + sum(r["members"] for r in found) // ROWS_IN_PART
    placed = best_fit(sizes, capacity or least_capacity(sizes, shards)) if sizes else []
    runs, done = [], {}
    for of, shard, n in placed:
        first = done.get(of, 0)
        runs.append((of, first, first + n, shard))
        done[of] = first + n
    runs = docs.sparkSession.createDataFrame(runs, "_size long, _from long, _to long, shard int")
    nth = F.col("_nth")
    homes = numbered(groups.select("_group", "_size"), "_size", "_group", "_nth", parts).join(F.broadcast(runs), "_size")
    # written first, so that the join can split a group with very many rows
    homes = work.write(homes.where((nth >= F.col("_from")) & (nth < F.col("_to"))).select("_group", "shard"))
    dealt = work.write(rows.drop("shard", "slot").join(homes, "_group"))
    return numbered(dealt, "shard", "_row", "slot", parts).drop("_group", "_row")


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 16) -> DataFrame:
    """All documents in shards of nearly equal size in bytes; equal texts share a shard, and a NULL text counts as an empty one.

    Shards are filled by size alone, so their number can't grow without dealing
    all documents anew: grown_shard is NULL.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same")
    )
    dealt = shard_groups(docs, "same", "size", shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
