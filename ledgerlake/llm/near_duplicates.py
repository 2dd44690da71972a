"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

A document's set holds its distinct five-word shingles. A few small collections
of minhashes are computed for it; every pair of collections is the key of one
hash table. 11 collections of 3 minhashes make 55 tables of 6 minhashes each
from 33 minhash functions instead of 330. Two documents meet in a table when
both collections agree.

Documents that meet are compared exactly, but not all pairs of a table's group
are formed:

* documents with equal sets are one class from the start;
* a shingle that no other candidate has lies in no intersection. Its count
  bounds a document's similarity to all others from above, and drops most
  pairs without a comparison;
* each set has a 256-bit parity map. Sets that are similar enough differ in few
  shingles, and so in no more bits;
* each group first compares its members with one hub, the member with the
  smallest share of such shingles. Only members that are still in different
  components are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import words
from ledgerlake.llm.components import components
from ledgerlake.llm.tables import Workspace


@dataclass(frozen=True)
class Settings:
    """Link documents whose sets' Jaccard similarity is ``percent`` / 100 or more.

    With 11 collections of 3, a pair at a similarity of 0.85 is found with a
    probability of 0.9995, and more similar pairs with a higher one.
    """

    shingle: int = 5
    percent: int = 85
    collections: int = 11
    minhashes: int = 3
    seed: int = 17


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of each text, for some neighbouring rows at a time."""
    values = words.byte_values(lower=True)
    for part in words.slices(texts):
        hashes, rows = words.word_hashes(part, values)
        yield part.first, [np.unique(words.shingle_hashes(hashes[a:b], size)) for a, b in zip(rows[:-1], rows[1:])]


def _signatures(docs: DataFrame, settings: Settings) -> DataFrame:
    """(doc_id, n_shingles, content, collections) of each document; content names its set."""
    rng = np.random.default_rng(settings.seed)
    factors = rng.integers(1, 1 << 62, settings.collections * settings.minhashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            n = np.zeros(len(part), np.int64)
            content: list[bytes] = [b""] * len(part)
            found = np.zeros((len(part), settings.collections), np.uint64)
            for first, sets in shingle_sets(part.column(1), settings.shingle):
                sizes = np.array([len(s) for s in sets])
                n[first : first + len(sets)] = sizes
                some = np.flatnonzero(sizes)
                if len(some) == 0:
                    continue
                shingles = np.concatenate(sets)
                at = (np.cumsum(sizes) - sizes)[some]
                names = np.stack([np.add.reduceat(words.mix(shingles ^ np.uint64(k)), at) for k in (1, 2)], 1)
                for row, name in zip(some, names):
                    content[first + row] = name.tobytes()
                for k, factor in enumerate(factors):
                    least = np.minimum.reduceat(words.mix(shingles * factor), at)
                    c = k // settings.minhashes
                    found[first + some, c] = words.mix(found[first + some, c] * np.uint64(31) + least)
            lists = pa.ListArray.from_arrays(
                np.arange(0, found.size + 1, settings.collections, dtype=np.int32), pa.array(found.ravel().view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(n), pa.array(content, pa.binary()), lists],
                names=["doc_id", "n_shingles", "content", "collections"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, "doc_id long, n_shingles long, content binary, collections array<long>"
    )


def _table_rows(classes: DataFrame, count: int) -> DataFrame:
    """One (key, node) row for each class and pair of collections."""
    keys = F.array(*[F.xxhash64(F.lit(i * count + j), F.col("collections")[i], F.col("collections")[j]) for i, j in combinations(range(count), 2)])
    return classes.select("node", F.explode(keys).alias("key"))


def _met(rows: DataFrame) -> DataFrame:
    """The (key, node) rows whose key several classes have.

    Spark takes the exploded rows to be no larger than the classes, so without
    the hint it would broadcast them all.
    """
    shared = rows.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").select("key")
    return rows.join(shared.hint("merge"), "key")


PARITY = [f"parity{k}" for k in range(4)]


def _full_sets(docs: DataFrame, chosen: DataFrame, settings: Settings) -> DataFrame:
    """(node, shingles, parity map) of the chosen classes, read again from one document of each."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, sets in shingle_sets(part.column(1), settings.shingle):
                ends, every = np.cumsum([0, *map(len, sets)]), np.concatenate(sets)
                lists = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(every.view(np.int64)))
                bit, at = np.uint64(1) << (every & np.uint64(63)), every >> np.uint64(6) & np.uint64(3)
                parity = [np.bitwise_xor.reduceat(np.where(at == k, bit, np.uint64(0)), ends[:-1]) for k in range(4)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).slice(first, len(sets)), lists, *(pa.array(p.view(np.int64)) for p in parity)],
                    names=["node", "shingles", *PARITY],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("member"), "text").join(chosen.select("node", "member"), "member")
    return texts.select("node", "text").mapInArrow(batches, "node long, shingles array<long>, " + ", ".join(f"{p} long" for p in PARITY))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two classes can reach the similarity, given their sizes, the shingles that others have too, and the maps."""
    most = F.least(f"{a}.shared", f"{b}.shared")
    total = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    differing = sum((F.bit_count(F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}"))) for p in PARITY), F.lit(0))
    return (100 * most >= percent * (total - most)) & ((100 + percent) * differing <= (100 - percent) * total)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "a").join(right, "b").where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b")


def near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Group the documents (doc_id, text) that are linked, directly or through others.

    Returns doc_id, n_shingles (size of the set), component_id (least doc_id of
    the group) and kept (true for that document). A text with fewer than five
    words is one shingle. An empty or NULL text has an empty set and is linked
    with nothing. Rows that repeat a doc_id are documents of their own with the
    same id. Other columns are ignored.
    """
    work = Workspace(docs, "near-duplicates")
    signatures = work.write(_signatures(docs, settings))
    classes = work.write(
        signatures.where("n_shingles > 0")
        .groupBy("content")
        .agg(F.min("doc_id").alias("member"), F.first("n_shingles").alias("n_shingles"), F.first("collections").alias("collections"))
        .where("member is not null")
        .withColumn("node", F.monotonically_increasing_id())
    )
    met = work.write(_met(_table_rows(classes, settings.collections)))
    candidates = classes.join(met.select("node").distinct(), "node").select("node", "member", "n_shingles")
    sets = work.write(_full_sets(docs, candidates, settings))
    alone = (
        sets.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .where("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("alone"))
    )
    sizes = work.write(
        candidates.join(sets.select("node", *PARITY), "node").join(alone, "node", "left")
        .select("node", "n_shingles", *PARITY, (F.col("n_shingles") - F.coalesce("alone", F.lit(0))).alias("shared"))
        .where(100 * F.col("shared") >= settings.percent * F.col("n_shingles"))
    )
    members = work.write(met.join(sizes, "node"))
    hubs = members.groupBy("key").agg(
        F.min_by(F.struct("node", "n_shingles", "shared", *PARITY), F.struct(F.col("n_shingles") - F.col("shared"), "node")).alias("hub")
    ).select("key", "hub.*")
    first = (
        members.alias("m").join(hubs.alias("h"), "key")
        .where(F.col("m.node") != F.col("h.node")).where(_may_link("m", "h", settings.percent))
        .select(F.least("m.node", "h.node").alias("a"), F.greatest("m.node", "h.node").alias("b")).distinct()
    )
    links = work.write(_confirmed(first, sets, settings.percent))
    found = components(links, work)

    labelled = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    open_rows = work.write(labelled.join(mixed, "key"))
    rest = (
        open_rows.alias("m").join(open_rows.alias("o"), F.col("m.key") == F.col("o.key"))
        .where("m.node < o.node and m.component <> o.component").where(_may_link("m", "o", settings.percent))
        .select(F.col("m.node").alias("a"), F.col("o.node").alias("b")).distinct()
    )
    more = work.write(_confirmed(rest, sets, settings.percent))
    if not more.isEmpty():
        found = components(links.union(more), work)

    grouped = classes.select("content", "member", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("member").alias("component_id"))
    named = grouped.join(least, "component").select("content", "component_id")
    return (
        signatures.join(named, "content", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
