"""Packing of tokenized documents into fixed-length training sequences.

Each document's ids are cut into full windows, a head whose length is a
multiple of a block, and a tail shorter than a block. So all pieces have one of
a few lengths, whatever the corpus, and a small histogram describes them.
Combinations of up to three heads that fill a window exactly are enumerated, and
non-negative least squares finds how often to repeat each one to use up the
histogram. The counts are rounded down, and what is left over is packed
greedily, longest first. Pieces are then dealt to their places by their rank
among the pieces of their length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.tables import Workspace

WINDOW = 2048
BLOCK = 32
END_ID = 1


class Encoder:
    """Ids of texts from a tokenizers file whose tokens never span white space.

    The ids of each distinct stretch between spaces or line breaks are looked up
    in the library once and kept, up to ``most_kept`` of them.
    """

    def __init__(self, path: str, most_kept: int = 1_000_000) -> None:
        self.library = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}
        self.most_kept = most_kept

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for text in texts:
            if "<|" not in text:  # the file lower-cases all but special tokens, so A-Z needn't be told apart
                text = text.encode().lower().decode()
            stretches = text.replace("\n", " ").split(" ")
            new = list(set(stretches).difference(self.known))
            if new:
                if len(self.known) + len(new) > self.most_kept:
                    self.known = {"": b""}
                    new = list(set(stretches) - {""})
                for stretch, made in zip(new, self.library.encode_batch_fast(new, add_special_tokens=False)):
                    self.known[stretch] = np.array(made.ids, "<u4").tobytes()
            yield b"".join(map(self.known.__getitem__, stretches))


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each worker process; it encodes in the task's own thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


def cuts(length: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document with so many ids."""
    full, rest = divmod(length, WINDOW)
    head = rest - rest % BLOCK
    pieces = [(k * WINDOW, WINDOW) for k in range(full)]
    return pieces + [(a, n) for a, n in ((full * WINDOW, head), (full * WINDOW + head, rest - head)) if n]


def pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Cut the documents (doc_id, text) into pieces: doc_id, start, length, ids, doc_tokens.

    Every document ends with an end id, so a NULL or empty text is that id
    alone. Repeated rows give their pieces again.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(0, len(part), 500):
                some = part.slice(at, 500)
                row, start, ids, total = [], [], [], []
                for k, made in enumerate(encoder(tokenizer).encode([t or "" for t in some.column(1).to_pylist()])):
                    made += END_ID.to_bytes(4, "little")
                    for a, n in cuts(len(made) // 4):
                        row.append(k)
                        start.append(a)
                        ids.append(made[4 * a : 4 * (a + n)])
                        total.append(len(made) // 4)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(row, pa.int64())), pa.array(start, pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(total, pa.int64())],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, "doc_id long, start long, length long, ids binary, doc_tokens long"
    )


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the least ||a x - b||, by the active-set method."""
    n = a.shape[1]
    x, free = np.zeros(n), np.zeros(n, bool)
    for _ in range(3 * n):
        gain = a.T @ (b - a @ x)
        gain[free] = -np.inf
        if free.all() or gain.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        free[int(gain.argmax())] = True
        while True:
            trial = np.zeros(n)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            if (trial[free] > 0).all():
                x = trial
                break
            low = free & (trial <= 0)
            x += np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300)) * (trial - x)
            free &= x > 1e-12 * max(1.0, x.max())
            x[~free] = 0
    return x


def plan(histogram: dict[int, int]) -> list[tuple[list[int], int]]:
    """Lengths that share a sequence, and how many such sequences there are; every counted piece is placed."""
    left = {n: c for n, c in histogram.items() if c}
    units = WINDOW // BLOCK
    mixes = [[units]] + [[units - i, i] for i in range(1, units // 2 + 1)]
    mixes += [[units - i - j, j, i] for i in range(1, units // 3 + 1) for j in range(i, (units - i) // 2 + 1)]
    use = np.zeros((units, len(mixes)))
    for k, mix in enumerate(mixes):
        np.add.at(use[:, k], np.array(mix) - 1, 1)
    counts = np.array([left.get(BLOCK * (k + 1), 0) for k in range(units)], float)
    made = []
    for mix, repeats in zip(mixes, np.floor(nonnegative_least_squares(use, counts) + 1e-6).astype(int)):
        lengths = [BLOCK * k for k in mix]
        repeats = min([int(repeats), *(left.get(n, 0) // lengths.count(n) for n in lengths)])
        if repeats > 0:
            made.append((lengths, repeats))
            for n in lengths:
                left[n] -= repeats
    while left := {n: c for n, c in left.items() if c}:
        lengths, room = [], WINDOW
        for n in sorted(left, reverse=True):
            fit = min(left[n], room // n)
            lengths += [n] * fit
            room -= n * fit
        repeats = min(left[n] // lengths.count(n) for n in set(lengths))
        made.append((lengths, repeats))
        for n in lengths:
            left[n] -= repeats
    return made


def _places(made: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, ranks, first sequence, offset) of each position in the plan."""
    rows, used, sequence = [], {}, 0
    for lengths, repeats in made:
        offset = 0
        for n in lengths:
            rows.append((n, used.get(n, 0), repeats, sequence, offset))
            used[n] = used.get(n, 0) + repeats
            offset += n
        sequence += repeats
    return rows


def arrange(cut: DataFrame) -> DataFrame:
    """Give every piece of a written table (with its length) a sequence_id and an offset there.

    Ranks are counted in parts of each length and then joined up, so a length
    that most pieces share isn't ranked in one task.
    """
    spark = cut.sparkSession
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}  # one row for each length
    places = spark.createDataFrame(
        _places(plan(counts)), "length long, first_rank long, ranks long, first_sequence long, offset long"
    )
    group = Window.partitionBy("length", "part").orderBy("piece")
    ranked = cut.withColumn("part", F.pmod(F.hash("piece"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions")))))
    before = ranked.groupBy("length", "part").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    )
    ranked = ranked.withColumn("nth", F.row_number().over(group) - 1).join(before.drop("count"), ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("nth") + F.col("before")).drop("nth", "before", "part")
    # the plan has a few hundred rows at most, whatever the number of pieces
    placed = ranked.join(F.broadcast(places), "length").where("rank >= first_rank and rank < first_rank + ranks")
    return placed.withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank")).drop(
        "rank", "first_rank", "ranks", "first_sequence"
    )


def packed_sequences(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """sequence_id and the ids (binary, little-endian 32-bit) of each packed sequence, for a training run to read."""
    work = Workspace(docs, "packing")
    cut = work.write(pieces(docs, tokenizer).withColumn("piece", F.monotonically_increasing_id()))
    placed = arrange(cut.select("piece", "length")).select("piece", "sequence_id", "offset")
    ordered = cut.join(placed, "piece").groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("p"))
    return ordered.select("sequence_id", F.aggregate("p.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies among the packed sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return piece_places(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def piece_places(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pack documents and describe their pieces, without the ids themselves."""
    cut = pieces(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    cut = Workspace(docs, "packing").write(cut.withColumn("piece", F.monotonically_increasing_id()))
    return arrange(cut).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
