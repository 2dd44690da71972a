"""Removing lines that repeat an earlier line exactly or nearly, by an exact set-similarity join.

A line is the set of its words. Lines match if the Jaccard similarity of their
sets is high enough. Words are ordered by their rarity in the whole corpus. Two
matching lines must then share a word among the first few of each, so only
these go into the join. Candidates are dropped without a comparison when

* their lengths differ too much,
* too few words follow the shared one (positional filter),
* parity maps of their sets (64 bits, 128 for long lines) differ in more bits than
  matching sets can, or
* they share too few of their first words for the rest to make up for it.

The others are compared on their full sets. Sets are never stored: those of the
candidates alone are read from the texts again. Each line is first compared with the
earliest lines that share two of its three minhashes, which settles most copies
of one passage; only unsettled lines then look for matches by their rare words.

The earlier line stays, in the order of doc_id and position, and the later one
goes.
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
from ledgerlake.llm.tables import Workspace

PARTS = 64
MINHASHES = 3
FILTER_BITS = 27
PART_BITS = 15
SETTLED = 1 << 30
#: From this many different words on, lines have a second parity map, of the half of their words
#: with a certain hash bit: one map of 64 bits can't tell two unrelated long lines apart.
LONG_LINE = 80


@dataclass(frozen=True)
class Settings:
    """Lines match from ``percent`` / 100 on.

    ``counters`` is the size of the table of word counts; words that share a
    counter only blur the order by rarity, not the result.
    """

    percent: int = 80
    counters: int = 1 << 20


def _line_words(part: words.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a slice's words, the line of each, and the row and position of each line."""
    hashes, rows = words.word_hashes(part, words.byte_values(lower=True))
    start, _, _ = words.runs(part)
    breaks = np.concatenate([[0], np.cumsum(part.data == 10)])
    line = breaks[start] + np.repeat(np.arange(len(part)), np.diff(rows))
    first = breaks[part.bounds[:-1]] + np.arange(len(part))
    row = np.repeat(np.arange(len(part)), np.diff(np.append(first, breaks[-1] + len(part))))
    return hashes, line, row, np.arange(len(row)) - first[row]


def word_rarity(docs: DataFrame, counters: int) -> np.ndarray:
    """How often the words of each counter occur in all texts, as 8 * log2 of the count; the result has a fixed size.

    Only words that occur once have the value 0.
    """
    shift = np.uint64(65 - counters.bit_length())

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(counters, np.int64)
        for part in parts:
            for some in words.slices(part.column(0)):
                hashes, _ = words.word_hashes(some, words.byte_values(lower=True))
                np.add.at(total, (hashes >> shift).astype(np.int64), 1)
        # larger counts of one task needn't be told apart
        yield packed(enumerate(np.minimum(total, 2**16 - 1).astype(np.uint16).reshape(PARTS, -1)))

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for part in parts:
            for k, counts in zip(part.column(0).to_pylist(), part.column(1)):
                total[k] = total.get(k, 0) + np.frombuffer(counts.as_py(), np.uint16).astype(np.int64)
        yield packed((k, np.minimum(8 * np.log2(np.maximum(c, 1)), 255).astype(np.uint8)) for k, c in total.items())

    def packed(rows) -> pa.RecordBatch:
        rows = list(rows)
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.int32()), pa.array([c.tobytes() for _, c in rows], pa.binary())], names=["part", "counts"])

    kind = "part int, counts binary"
    sums = docs.select("text").mapInArrow(count, kind).repartition(PARTS, "part").mapInArrow(add, kind).collect()
    out = np.zeros((PARTS, counters // PARTS), np.uint8)
    for row in sums:
        out[row["part"]] = np.frombuffer(row["counts"], np.uint8)
    return out.reshape(-1)


def _named_lines(part: words.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A slice's word hashes and the line of each; the name, row and position of each line with a word."""
    hashes, line, row, position = _line_words(part)
    begins = np.flatnonzero(np.diff(line, prepend=-1))
    size = np.diff(np.append(begins, len(hashes)))
    nth = np.arange(len(hashes)) - np.repeat(begins, size)
    mixed = words.mix(hashes + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    name = np.add.reduceat(mixed, begins) if len(begins) else mixed
    held = line[begins]
    return hashes, np.repeat(np.arange(len(begins)), size), name.view(np.int64), row[held], position[held]


def _distinct(hashes: np.ndarray, line: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each line's different words, rarest first: their hashes, how often they are ``seen``, and where each line begins."""
    order = np.lexsort((hashes, seen, line))
    hashes, line, seen = hashes[order], line[order], seen[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (line[1:] != line[:-1])
    return hashes[new], seen[new], np.flatnonzero(np.diff(line[new], prepend=-1))


def _leading(hashes: np.ndarray, begins: np.ndarray, size: np.ndarray, alone: np.ndarray, percent: int) -> pa.ListArray:
    """The words of each line of which a matching line must have one.

    Words that occur once in all texts come first and are left out: no other line
    has them. The shortest lines match equal sets only, so they meet by a hash of
    the whole set.
    """
    fewest, most = -(-size * percent // 100), size * 100 // percent
    whole = fewest == most
    n = np.where(whole, alone == 0, np.maximum(size - fewest + 1 - alone, 0))
    first = np.cumsum(n) - n
    out = hashes[np.repeat(begins + alone - first, n) + np.arange(n.sum())]
    of_set = words.mix(np.add.reduceat(words.mix(hashes), begins))
    out[first[whole & (n > 0)]] = of_set[whole & (n > 0)]
    return _lists(_short(out), n)


def _lines(docs: DataFrame, settings: Settings, rarity: np.ndarray) -> DataFrame:
    """Each line with a word: its name, doc_id and position, the size, parity maps and a few minhashes of its set, how many of its words occur once in all texts, and its leading words."""
    shared = docs.sparkSession.sparkContext.broadcast(rarity)
    shift = np.uint64(65 - settings.counters.bit_length())

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for some in words.slices(part.column(1)):
                hashes, line, name, row, position = _named_lines(some)
                if len(hashes) == 0:
                    continue
                hashes, seen, begins = _distinct(hashes, line, shared.value[(hashes >> shift).astype(np.int64)])
                size = np.diff(np.append(begins, len(hashes)))
                alone = np.add.reduceat(seen == 0, begins, dtype=np.int64)
                parity = np.bitwise_xor.reduceat(np.uint64(1) << (hashes & np.uint64(63)), begins)
                upper = np.where(hashes & np.uint64(64) > 0, np.uint64(1) << (hashes & np.uint64(63)), np.uint64(0))
                least = [np.minimum.reduceat(words.mix(hashes ^ np.uint64(k)), begins) for k in range(1, MINHASHES + 1)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(name),
                        part.column(0).take(pa.array(some.first + row)),
                        pa.array(position.astype(np.int32)),
                        pa.array(size.astype(np.int32)),
                        pa.array(parity.view(np.int64)),
                        pa.array(np.bitwise_xor.reduceat(upper, begins).view(np.int64), mask=size < LONG_LINE),
                        _lists(_short(np.stack(least, 1).ravel()), np.full(len(name), MINHASHES)),
                        pa.array(alone.astype(np.int32)),
                        _leading(hashes, begins, size, alone, settings.percent),
                    ],
                    names=["line", "doc_id", "position", "n", "parity", "upper", "sketch", "alone", "leading"],
                )

    return _texts(docs).mapInArrow(
        batches, "line long, doc_id long, position int, n int, parity long, upper long, sketch array<int>, alone int, leading array<int>"
    )


def _places(docs: DataFrame) -> DataFrame:
    """(line, doc_id, position) of each line with a word."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for some in words.slices(part.column(1)):
                _, _, name, row, position = _named_lines(some)
                columns = [pa.array(name), part.column(0).take(pa.array(some.first + row)), pa.array(position.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["line", "doc_id", "position"])

    return _texts(docs).mapInArrow(batches, "line long, doc_id long, position int")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")


def _sets(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """(line, doc_id, position, words) of the ``chosen`` lines (line, doc_id, position), and perhaps of some more.

    The chosen lines reach the tasks as a bitmap of fixed size. The more of them
    there are, the more others pass with them.
    """
    key = F.col("line").bitwiseXOR(F.col("doc_id")).bitwiseXOR(F.shiftleft(F.col("position").cast("long"), 12))
    bit = key.bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    places = chosen.select(F.shiftright(bit, PART_BITS).alias("part"), bit.bitwiseAND(F.lit((1 << PART_BITS) - 1)).alias("place"))
    bits = np.zeros((1 << FILTER_BITS - PART_BITS, 1 << PART_BITS - 3), np.uint8)
    # shuffled first, so that each part of the bitmap is made once and not by every task
    for row in places.repartition("part").groupBy("part").agg(F.bitmap_construct_agg("place").alias("bits")).collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids = part.column(0).to_numpy()
            for some in words.slices(part.column(1)):
                hashes, line, name, row, position = _named_lines(some)
                doc_id = ids[some.first + row]
                bit = (name ^ doc_id ^ (position << 12)) & ((1 << FILTER_BITS) - 1)
                wanted = (shared.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
                if not wanted.any():
                    continue
                there = wanted[line]
                hashes, _, begins = _distinct(hashes[there], line[there], np.zeros(there.sum(), np.uint8))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(name[wanted]), pa.array(doc_id[wanted]), pa.array(position[wanted].astype(np.int32)),
                        _lists(_short(hashes), np.diff(np.append(begins, len(hashes)))),
                    ],
                    names=["line", "doc_id", "position", "words"],
                )

    return _texts(docs).mapInArrow(batches, "line long, doc_id long, position int, words array<int>")


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values))


def _least_overlap(percent: int) -> Column:
    """Words that the sets of x and y must share to match."""
    return F.ceil((F.col("x.n") + F.col("y.n")) * percent / (100 + percent) - 1e-9)


def _least_shared(percent: int) -> Column:
    """How many of their leading words x and y must share to match.

    Of the two lines, take the one whose leading words end first in the order by
    rarity. The other line has none of these except as a leading word of its own,
    so all else that they share is among the words that follow in the first line.
    """
    follow = F.ceil(F.greatest("x.n", "y.n") * percent / 100 - 1e-9) - 1
    return _least_overlap(percent) - follow


def _alike_in_halves(percent: int) -> Column:
    """Whether x and y may match by the parity maps of both halves of their words; true unless both are long lines."""
    whole, upper = F.col("x.parity").bitwiseXOR(F.col("y.parity")), F.col("x.upper").bitwiseXOR(F.col("y.upper"))
    apart = F.bit_count(upper) + F.bit_count(whole.bitwiseXOR(upper))
    return upper.isNull() | (F.col("x.n") + F.col("y.n") - apart >= 2 * _least_overlap(percent))


def _candidates(joined: DataFrame, percent: int, times: Column | int = 1) -> DataFrame:
    """Pairs (a, b) of ids of the joined lines x and y that may match by length and parity map and were joined ``times`` times or more."""
    x, y = F.col("x.n"), F.col("y.n")
    return (
        joined.where(100 * F.least(x, y) >= percent * F.greatest(x, y))
        .where(x + y - F.bit_count(F.col("x.parity").bitwiseXOR(F.col("y.parity"))) >= 2 * _least_overlap(percent))
        .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b"), F.lit(times).cast("int").alias("times")).where("a <> b")
        .groupBy("a", "b").agg(F.count("*").alias("met"), F.max("times").alias("times")).where("met >= times").select("a", "b")
    )


def _matched(found: DataFrame, lines: DataFrame, docs: DataFrame, work: Workspace, percent: int) -> DataFrame:
    """The later line of each pair whose full sets match, by its name, with the first document that it matches.

    Only sets of lines in pairs are looked up.
    """
    pairs = work.write(found)
    chosen = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    chosen = work.write(lines.join(chosen, "id").select("id", "line", "first.doc_id", "first.position"))
    sets = work.write(_sets(docs, chosen).join(chosen, ["line", "doc_id", "position"]).select("id", "words", F.struct("doc_id", "position", "line").alias("place")))
    joined = pairs.join(sets.select(F.col("id").alias("a"), F.struct("words", "place").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.struct("words", "place").alias("y")), "b"
    )
    both = F.size(F.array_intersect("x.words", "y.words"))
    alike = joined.where(100 * both >= percent * (F.size("x.words") + F.size("y.words") - both))
    return (
        alike.select(F.greatest("x.place", "y.place").alias("later"), F.least("x.place", "y.place").alias("earlier"))
        .groupBy("later.line").agg(F.min("earlier.doc_id").alias("match"))
    )


def repeated_lines(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """(doc_id, position, earlier) of every line of ``docs`` (doc_id, text) that matches an earlier one, which document ``earlier`` has.

    Positions count the text's lines from 0. Case doesn't count. NULL and empty
    texts have no lines, and rows without a doc_id are left alone. Rows that
    repeat a doc_id count as one document: a line at the same position is the
    same line if it is equal.
    """
    work, percent = Workspace(docs, "line-dedup"), settings.percent
    every = _lines(docs, settings, word_rarity(docs, settings.counters))
    lines = work.write(
        every.select("line", F.struct("doc_id", "position").alias("place"), F.struct("n", "parity", "upper", "sketch", "alone", "leading").alias("set"))
        .groupBy("line").agg(F.min("place").alias("first"), F.first("set").alias("set")).select("line", "first", "set.*")
        .withColumn("id", F.monotonically_increasing_id())
    )

    # A line whose leading words all occur once matches no other.
    able = lines.where("size(leading) > 0")
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("sketch")[i], F.col("sketch")[j]) for i, j in combinations(range(MINHASHES), 2)])
    # both sides of the join below use the same columns, so Spark shuffles them once
    alike = able.select("id", "n", "parity", "first", F.explode(keys).alias("key")).repartition("key")
    hubs = alike.groupBy("key").agg(F.count("*").alias("holders"), F.min(F.struct("first", "id", "n", "parity")).alias("hub"))
    hubs = hubs.where("holders > 1").select("key", "hub.*")
    # Spark underrates the size of exploded rows, so both joins are kept from broadcasting them.
    met = alike.alias("x").join(hubs.alias("y").hint("merge"), "key").where(F.col("x.first") > F.col("y.first"))
    settled = work.write(_matched(_candidates(met, percent), lines, docs, work, percent))

    # A settled line takes part as the earlier one only: its places lie so far below 0 that the positional filter drops it as x.
    # Both sides of the join are then the same narrow rows, which Spark shuffles once.
    place = F.col("at") + F.col("alone") - F.when(F.col("settled"), SETTLED).otherwise(0)
    rare = (
        able.join(settled.select("line", F.lit(True).alias("settled")), "line", "left")
        .select("id", "n", "parity", "upper", "alone", "settled", F.posexplode("leading").alias("at", "word"))
        .select("word", "id", "n", "parity", "upper", place.alias("at"))
    )
    x_at, y_at = F.col("x.at"), F.col("y.at").bitwiseAND(F.lit(SETTLED - 1))
    follow = F.least(F.col("x.n") - x_at, F.col("y.n") - y_at) >= _least_overlap(percent) - F.least(x_at, y_at)
    once = (F.col("x.id") > F.col("y.id")) | (F.col("y.at") < 0)
    met = rare.alias("x").join(rare.alias("y").hint("merge"), F.col("x.word") == F.col("y.word")).where(once & follow & _alike_in_halves(percent))
    matched = settled.union(_matched(_candidates(met, percent, _least_shared(percent)), lines, docs, work, percent)).groupBy("line").agg(F.min("match").alias("match"))

    verdicts = lines.select("line", "first").join(matched, "line", "left")
    earlier = F.when(F.struct("doc_id", "position") != F.col("first"), F.col("first.doc_id")).otherwise(F.col("match"))
    return (
        _places(docs).join(verdicts, "line").withColumn("earlier", earlier)
        .where("earlier is not null").groupBy("doc_id", "position").agg(F.min("earlier").alias("earlier"))
    )


def _without_lines(docs: DataFrame, repeated: DataFrame, least_words: int = 1) -> DataFrame:
    """Add _gone, the positions of a document's repeated lines, _earlier, the documents that have them already, and _left, its text without those of ``least_words`` words or more.

    _gone and _earlier are NULL if no line repeats, and _left if no other line has words.
    """
    found = repeated.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("position", "earlier"))).alias("found"))
    gone = found.select("doc_id", F.col("found.position").alias("_gone"), F.col("found.earlier").alias("_earlier"))

    def cut(lines: Column) -> Column:
        without = lambda some: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), some), lambda k: F.get(lines, k))
        long = F.filter("_gone", lambda k: F.get(lines, k).rlike(rf"[^\x20\x09-\x0D]+(?:[\x20\x09-\x0D]+[^\x20\x09-\x0D]+){{{least_words - 1}}}"))
        own = F.exists(without("_gone"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return F.when(own, F.array_join(without(long), "\n"))

    return docs.join(gone, "doc_id", "left").withColumn("_left", F.transform(F.array(F.split("text", "\n", -1)), cut)[0])


def remove_lines(docs: DataFrame, repeated: DataFrame, least_words: int = 1) -> DataFrame:
    """Take the repeated lines out of the texts; all columns stay, and n_chars follows the text where there is one.

    Repeated lines with fewer than ``least_words`` words stay. A document whose
    words are all on repeated lines, short or long, goes altogether: what it
    said is in earlier documents.
    """
    whole = F.col("_gone").isNull()
    out = _without_lines(docs, repeated, least_words).where(whole | F.col("_left").isNotNull())
    out = out.withColumn("text", F.when(whole, F.col("text")).otherwise(F.col("_left")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(whole, F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return out.select(*docs.columns)


def repeated_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's repeated lines, the earlier document of each, and the characters left without these lines."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    left = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.col("_left"))
    return _without_lines(docs, repeated_lines(docs)).select(
        "doc_id", F.coalesce("_gone", F.array().cast("array<int>")).alias("repeated_lines"),
        F.coalesce("_earlier", F.array().cast("array<bigint>")).alias("earlier_docs"), F.coalesce(F.length(left), F.lit(0)).alias("n_chars"),
    )
