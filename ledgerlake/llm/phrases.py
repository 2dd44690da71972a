"""Finding each language's most strongly bound phrases of two and three words.

A phrase that occurs ``a`` times scores a * a / (l * r), in millionths, where l and r
are the counts of the parts on either side of a cut; its lowest-scoring cut counts.
It can't score more than a / l, and so no phrase that begins with the words x y
scores more than count(x y) / count(x).

That bound orders the growth. All pairs of words are counted first. Then the pairs
with the best bounds are extended to three words, as far down as the score at which
a language has enough phrases. What is left unextended scores less. If phrases
dropped for lying inside longer ones leave too few, the growth goes on further
down.

Words are compared by 64-bit hashes, and only the words of phrases that may be
returned are read as text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm import words
from ledgerlake.llm.tables import Workspace

BREAKS = np.zeros(256, bool)
BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
CLASSES = (~BREAKS).astype(np.uint8)
CLASSES[[9, 32]] = 0
FILTER_BITS = 24
WHOLE = "decimal(15,0)"


@dataclass(frozen=True)
class Settings:
    """The ``top`` phrases of a language among those that occur ``least`` times.

    A phrase is dropped if a longer one that contains it occurs at least
    ``inside`` percent as often.
    """

    top: int = 2000
    least: int = 10
    inside: int = 50


def _words(part: words.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, hash and row of each word, and whether the next word follows it in the same piece."""
    start, end, rows = words.runs(part, CLASSES)
    hashes = words.span_hash(words.prefix_hash(part.data, words.byte_values(lower=True)), start, end)
    row = np.repeat(np.arange(len(part)), np.diff(rows))
    broken = np.cumsum(BREAKS[part.data])
    next_too = np.zeros(len(start), bool)
    if len(start) > 1:
        next_too[:-1] = (row[1:] == row[:-1]) & (broken[end[:-1] - 1] == broken[start[1:]])
    return start, end, hashes.view(np.int64), row, next_too


def _counted(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The different rows of some columns and how often each occurs."""
    mixed = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        mixed = words.mix(mixed + column.view(np.uint64))
    _, at, n = np.unique(mixed, return_index=True, return_counts=True)
    return [column[at] for column in columns], n


def _short_phrases(texts: DataFrame) -> DataFrame:
    """Counts of all words (y is NULL) and pairs of neighbours, by language; one row per slice of text and phrase."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            language = part.column(0).to_numpy()
            for some in words.slices(part.column(1), 8 * words.SLICE_BYTES):
                _, _, hashes, row, next_too = _words(some)
                tongue = language[some.first + row]
                (lang, x), n = _counted([tongue, hashes])
                yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(x), pa.nulls(len(x), pa.int64()), pa.array(n)], names=["lang", "x", "y", "n"])
                first = np.flatnonzero(next_too)
                (lang, x, y), n = _counted([tongue[first], hashes[first], hashes[first + 1]])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (lang, x, y, n)], names=["lang", "x", "y", "n"])

    return texts.mapInArrow(batches, "lang long, x long, y long, n long")


def _bits(keys: DataFrame) -> np.ndarray:
    """A filter of fixed size with the bits of all keys (one column of longs) set."""
    bit = F.col(keys.columns[0]).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    parts = keys.select(F.shiftright(bit, 15).alias("part"), bit.bitwiseAND(F.lit((1 << 15) - 1)).alias("place"))
    out = np.zeros((1 << FILTER_BITS - 15, 1 << 12), np.uint8)
    for row in parts.groupBy("part").agg(F.bitmap_construct_agg("place").alias("bits")).collect():
        out[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def _has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & ((1 << FILTER_BITS) - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _pair_key(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """A number for a pair of neighbours; ``_pair_column`` gives the same."""
    return x ^ (y << 1) ^ (y >> 7)


def _pair_column(x: str, y: str) -> Column:
    return F.col(x).bitwiseXOR(F.shiftleft(y, 1)).bitwiseXOR(F.shiftright(y, 7))


def _grown(texts: DataFrame, heads: np.ndarray, tails: np.ndarray) -> DataFrame:
    """Counts of the three-word phrases that begin with a pair in ``heads`` or end with one in ``tails``, and perhaps of some more."""
    shared = texts.sparkSession.sparkContext.broadcast((heads, tails))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heads, tails = shared.value
        for part in parts:
            language = part.column(0).to_numpy()
            for some in words.slices(part.column(1), 8 * words.SLICE_BYTES):
                _, _, hashes, row, next_too = _words(some)
                first = np.flatnonzero(next_too[:-1] & next_too[1:])
                pair = _pair_key(hashes[:-1], hashes[1:])
                first = first[_has(heads, pair[first]) | _has(tails, pair[first + 1])]
                columns, n = _counted([language[some.first + row[first]], hashes[first], hashes[first + 1], hashes[first + 2]])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, n)], names=["lang", "x", "y", "z", "n"])

    return texts.mapInArrow(batches, "lang long, x long, y long, z long, n long").groupBy("lang", "x", "y", "z").agg(F.sum("n").alias("a"))


def _spellings(texts: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(word, text) of the words whose hashes are in the filter, and perhaps of some more."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)
    low = np.arange(256, dtype=np.uint8)
    low[65:91] += 32

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for some in words.slices(part.column(1), 8 * words.SLICE_BYTES):
                start, end, hashes, _, _ = _words(some)
                at = np.flatnonzero(_has(shared.value, hashes))
                found, first = np.unique(hashes[at], return_index=True)
                data = low[some.data].tobytes()
                text = [data[a:b].decode() for a, b in zip(start[at[first]], end[at[first]])]
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(text, pa.string())], names=["word", "text"])

    return texts.mapInArrow(batches, "word long, text string").distinct()


def score(a: str | Column, l: str | Column, r: str | Column) -> Column:
    """1,000,000 * a * a / (l * r), rounded down, exact for counts up to 15 digits."""
    a, l, r = [(F.col(c) if isinstance(c, str) else c).cast(WHOLE) for c in (a, l, r)]
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def _best_cut(*cuts: Column) -> Column:
    """The lowest-scoring of some (score, k, l, r); the first one of equals."""
    return F.least(*cuts) if len(cuts) > 1 else cuts[0]


def _nth(table: DataFrame, n: int, *order: str) -> DataFrame:
    """Each language's n-th row by descending ``order``."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*[F.desc(c) for c in order]))
    return table.withColumn("rank", rank).where(F.col("rank") <= n).where(F.col("rank") == n).select("lang", *order)


def bound_phrases(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of the best phrases of each language of ``docs`` (lang, text).

    ``n`` is the number of words of the language. Phrases don't cross line ends or
    any of ``. , ; : ! ?``; only A-Z are lower-cased. A NULL language is ``und``,
    and NULL and empty texts have no words. Repeated rows count each time. Equal
    scores go by the count, then by the phrase.
    """
    work, least = Workspace(docs, "phrases"), settings.least
    name = F.coalesce("lang", F.lit("und"))
    texts = docs.select(F.xxhash64(name).alias("lang"), "text")
    # Slices of text have counted their own phrases and share few others, so another count before the shuffle would save little.
    short = _short_phrases(texts).repartition("lang", "x", "y").groupBy("lang", "x", "y").agg(F.sum("n").alias("n"))
    # the words that are too rare for phrases are kept as one row, for the sum of all words
    rare = (F.col("n") < least) & F.col("y").isNull()
    counts = short.where((F.col("n") >= least) | F.col("y").isNull()).groupBy("lang", F.when(~rare, F.col("x")).alias("x"), "y").agg(F.sum("n").alias("n"))
    counts = work.write(counts)
    totals = counts.where("y is null").groupBy("lang").agg(F.sum("n").alias("n"))
    single = counts.where("y is null and x is not null").select("lang", "x", "n")
    pairs = (
        counts.where("y is not null").withColumnRenamed("n", "a")
        .join(single.withColumnRenamed("n", "l"), ["lang", "x"]).join(single.select("lang", F.col("x").alias("y"), F.col("n").alias("r")), ["lang", "y"])
    )
    pairs = work.write(pairs.withColumn("score", score("a", "l", "r")).withColumn("bound", score("a", "l", "a")))

    depth = 2 * settings.top
    while True:
        floor = _nth(pairs, depth, "score").withColumnRenamed("score", "floor")
        near = pairs.join(F.broadcast(floor), "lang", "left").withColumn("floor", F.coalesce("floor", F.lit(0)))
        heads = near.where("bound >= floor").select(_pair_column("x", "y"))
        tails = near.where("score >= floor").select(_pair_column("x", "y"))
        triples = _grown(texts, _bits(heads), _bits(tails)).where(F.col("a") >= least)
        phrases = work.write(_with_longer(pairs, single, work.write(triples), settings))
        settled = phrases.join(F.broadcast(floor), "lang").where("score >= floor").groupBy("lang").agg(F.count("*").alias("settled"))
        open_ = floor.join(settled, "lang", "left").where(F.coalesce("settled", F.lit(0)) < settings.top)
        if open_.isEmpty():
            break
        depth *= 16
    phrases = phrases.join(F.broadcast(floor), "lang", "left").where("floor is null or score >= floor").drop("floor")

    last = _nth(phrases, settings.top, "score", "a").select("lang", F.struct("score", "a").alias("last"))
    chosen = work.write(phrases.join(F.broadcast(last), "lang", "left").where(F.col("last").isNull() | (F.struct("score", "a") >= F.col("last"))).drop("last"))
    used = chosen.select(F.explode(F.array("x", "y", "z")).alias("word")).where("word is not null").distinct()
    texts_of = work.write(_spellings(texts, _bits(used)).join(used, "word"))
    for word in ("x", "y", "z"):
        chosen = chosen.join(texts_of.select(F.col("word").alias(word), F.col("text").alias(f"{word}_text")), word, "left")
    chosen = chosen.withColumn("phrase", F.concat_ws(" ", "x_text", "y_text", "z_text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = chosen.withColumn("rank", rank).where(F.col("rank") <= settings.top)
    names = docs.select(F.xxhash64(name).alias("lang"), name.alias("name")).distinct()
    return ranked.join(totals, "lang").join(names, "lang").select(F.col("name").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")


def _with_longer(pairs: DataFrame, single: DataFrame, triples: DataFrame, settings: Settings) -> DataFrame:
    """The phrases of three words with their scores, and those of two that don't mostly occur inside one of them."""
    pair = pairs.select("lang", "x", "y", "a")
    head = pair.select("lang", "x", "y", F.col("a").alias("xy"))
    tail = pair.select("lang", F.col("x").alias("y"), F.col("y").alias("z"), F.col("a").alias("yz"))
    scored = (
        triples.join(head, ["lang", "x", "y"]).join(tail, ["lang", "y", "z"]).join(single.withColumnRenamed("n", "fx"), ["lang", "x"])
        .join(single.select("lang", F.col("x").alias("z"), F.col("n").alias("fz")), ["lang", "z"])
    )
    cut = lambda k, l, r: F.struct(score("a", l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
    three = scored.withColumn("cut", _best_cut(cut(1, "fx", "yz"), cut(2, "xy", "fz"))).select("lang", "x", "y", "z", "a", "cut.l", "cut.r", "cut.score")
    longest = triples.select("lang", "x", "y", "a").union(triples.select("lang", "y", "z", "a")).groupBy("lang", "x", "y").agg(F.max("a").alias("longer"))
    two = pairs.join(longest, ["lang", "x", "y"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < settings.inside * F.col("a")))
    return three.unionByName(two.select("lang", "x", "y", F.lit(None).cast("long").alias("z"), "a", "l", "r", "score"))


def corpus_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 most strongly bound phrases of each language of the documents."""
    return bound_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet"))
