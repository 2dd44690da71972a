"""Finding passages of a benchmark in a corpus, with DataFrame functions alone.

Windows as long as an item are taken from the documents and get a 64-bit
SimHash of their words. A multi-index finds the items near each window: the
fingerprint is cut into eight blocks, and each item is listed under its own
value of every block and all values up to two bits away. Two fingerprints that
differ in at most 23 bits agree to within two bits in some block, so none is missed.
The candidates are then compared exactly, by the weighted Jaccard similarity of
their five-word shingles, where a shingle weighs as often as it occurs.

A window that reaches the similarity has a shingle in common with the item, in
about the same place. So only windows laid over shared shingles are taken, and
each is looked up only among the items it shares a shingle with.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import Workspace

BLOCKS, BLOCK_BITS = 8, 8
FLIPS = [v for v in range(1 << BLOCK_BITS) if v.bit_count() <= 2]


@dataclass(frozen=True)
class Settings:
    """``similarity`` is the least weighted Jaccard similarity of a leak, ``radius`` the most differing bits (23 at most)."""

    shingle: int = 5
    similarity: float = 0.8
    radius: int = 23


def _words(text: str) -> Column:
    """Lower-case words without punctuation; none for a NULL text."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words; a shorter text is one shingle, one without words none."""
    word = lambda i, k: F.get(F.col(words), i + k)
    n = F.size(words)
    runs = F.transform(F.sequence(F.lit(0), F.greatest(n - size, F.lit(0))), lambda i: F.xxhash64(*[word(i, k) for k in range(size)]))
    return F.when(n > 0, runs).otherwise(F.array().cast("array<bigint>"))


def _fingerprinted(table: DataFrame) -> DataFrame:
    """Add the SimHash of the words: each bit is what the hashes of most words have there."""
    hashed = table.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))

    def bit(b: Column) -> Column:
        ones = F.aggregate("hashes", F.lit(0), lambda s, h: s + F.getbit(h, b))
        return F.when(2 * ones > F.size("hashes"), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))

    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), bit)
    return hashed.withColumn("fingerprint", F.aggregate(bits, F.lit(0).cast("long"), lambda s, x: s.bitwiseOR(x))).drop("hashes")


def _blocks() -> Column:
    """One number for each block of the fingerprint: its place, followed by its bits."""
    def numbered(k: Column) -> Column:
        bits = F.call_function("shiftrightunsigned", F.col("fingerprint"), k * BLOCK_BITS).bitwiseAND((1 << BLOCK_BITS) - 1)
        return k * (1 << BLOCK_BITS) + bits.cast("int")

    return F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), numbered)


def _near_items(windows: DataFrame, items: DataFrame, radius: int) -> DataFrame:
    """Look each window up in the index of the items, among those it shares a shingle with.

    Spark takes the exploded index for as small as the items and would build it
    whole on the driver, so it is shuffled.
    """
    near = F.flatten(F.transform(_blocks(), lambda at: F.transform(F.lit(FLIPS), lambda flip: at.bitwiseXOR(flip))))
    index = items.select("item", "n", F.col("fingerprint").alias("item_print"), F.explode(near).alias("at")).hint("merge")
    return (
        windows.select("doc_id", "start", "n", "fingerprint", F.explode("items").alias("item"))
        .select("*", F.explode(_blocks()).alias("at")).join(index, ["item", "n", "at"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= radius)
        .select("doc_id", "start", "n", "item", "fingerprint").distinct()
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that match an item of ``benchmark`` (item_id, text).

    Returns one row for each document and item: doc_id, item_id, start (first
    word of the best window, from 0), n_words and similarity. Punctuation and
    case don't count. An item with fewer than five words matches only texts of
    exactly these words; an item without words matches nothing. Repeated rows
    and rows with the same id are reported once.
    """
    if settings.radius > 3 * BLOCKS - 1:
        raise ValueError(f"the index finds fingerprints within {3 * BLOCKS - 1} bits at most")
    work = Workspace(docs, "decontamination")
    items = benchmark.select("item_id", _words("text").alias("words")).where(F.size("words") > 0).distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "words"))  # items that share this key are only compared once more
    items = work.write(_fingerprinted(items).withColumn("n", F.size("words")).withColumn("shingles", _shingles("words", settings.shingle)))
    anchors = items.select("item", "n", F.posexplode("shingles").alias("item_at", "shingle")).distinct()

    texts = docs.select("doc_id", _words("text").alias("words"))
    placed = texts.select("doc_id", F.size("words").alias("size"), F.posexplode(_shingles("words", settings.shingle)).alias("at", "shingle"))
    spans = (
        placed.join(anchors, "shingle")
        .select("doc_id", "n", F.greatest(F.lit(0), F.least(F.col("at") - F.col("item_at"), F.col("size") - F.col("n"))).alias("start"), "item")
        .groupBy("doc_id", "start", "n").agg(F.collect_set("item").alias("items"))
    )
    spans = work.write(spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "n", "items")).alias("spans")))

    window = F.slice("words", F.col("span.start") + 1, F.col("span.n"))
    windows = (
        docs.select("doc_id", "text").join(spans, "doc_id").select("doc_id", _words("text").alias("words"), "spans")
        .select("doc_id", "words", F.explode("spans").alias("span"))
        .select("doc_id", "span.start", "span.n", "span.items", window.alias("words")).where("size(words) > 0")
    )
    windows = work.write(_fingerprinted(windows).withColumn("shingles", _shingles("words", settings.shingle)))

    candidates = (
        _near_items(windows, items, settings.radius)
        .join(windows.select("doc_id", "start", "n", "fingerprint", "shingles"), ["doc_id", "start", "n", "fingerprint"])
        .join(items.select("item", "n", "item_id", F.col("shingles").alias("item_shingles")), ["item", "n"])
    )
    count = lambda among, x: F.size(F.filter(among, lambda y: y == x))
    both = F.aggregate(
        F.array_intersect("shingles", "item_shingles"), F.lit(0),
        lambda s, x: s + F.least(count("shingles", x), count("item_shingles", x)),
    )
    scored = candidates.withColumn("both", both).withColumn(
        "similarity", F.col("both") / (F.size("shingles") + F.size("item_shingles") - F.col("both"))
    )
    return (
        scored.where(F.col("similarity") >= settings.similarity).groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", -F.col("start"), "n")).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.col2")).alias("start"), F.col("best.n").alias("n_words"), "best.similarity")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the place."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
