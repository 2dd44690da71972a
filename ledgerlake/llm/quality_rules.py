"""Rule-based quality filter with boilerplate lines found across documents.

Lines are normalised (lower case, single spaces) and hashed. For each host the
distinct texts that carry a line are counted. A line on more than a fixed number
of them is boilerplate and counts as removed, however large the host is. A
document that keeps too little of its words is depleted and rejected, as is one
that fails the rules on its own text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import words
from ledgerlake.llm.tables import Workspace


@dataclass(frozen=True)
class Settings:
    """Limits of the rules.

    A line is boilerplate on a host if more than ``line_texts`` of the host's
    distinct texts have it. A document is depleted if less than ``least_left`` of
    its words remain.
    """

    least_words: int = 50
    most_repeated: float = 0.5
    line_texts: int = 10
    least_left: float = 0.2


SYMBOLS = b"#*$%&|<>"


def text_statistics(texts: pa.Array) -> list[np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text."""
    out = np.zeros((5, len(texts)), np.int64)
    values = words.byte_values(lower=False)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    first_byte = words.WORD_CLASSES.astype(bool)
    first_byte[128:192] = False  # these continue a code point
    for part in words.slices(texts):
        hashes, rows = words.word_hashes(part, values)
        span = slice(part.first, part.first + len(part))
        out[0, span] = np.diff(rows)
        for k, counted in ((1, first_byte), (2, symbol)):
            total = np.concatenate([[0], np.cumsum(counted[part.data])])
            out[k, span] = np.diff(total[part.bounds])
        for row, (a, b) in enumerate(zip(rows[:-1], rows[1:])):
            if b - a > 3:
                out[4, part.first + row] = _repeated(words.shingle_hashes(hashes[a:b], 3))
    for row, text in enumerate(texts):
        lines = [x for x in (text.as_py() or "").split("\n") if x.strip(" \t\n\v\f\r")]
        out[3, row] = len(lines) - len(set(lines))
    return list(out)


def _repeated(windows: np.ndarray) -> int:
    """Words in three-word windows that occur more than once."""
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if len(twice) == 0:
        return 0
    again = np.isin(windows, twice)
    covered = np.zeros(len(windows) + 2, bool)
    for k in range(3):
        covered[k : k + len(windows)] |= again
    return int(covered.sum())


def _lines(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Each non-blank line of each document: host, hash and number of words of the normalised line, and its position."""
    line = F.trim(F.regexp_replace(F.lower("line"), r"[\x20\x09-\x0D]+", " "))
    cut = docs.select("host", *columns, F.posexplode(F.split("text", "\n")).alias("position", "line"))
    cut = cut.withColumn("line", line).where("line <> ''")
    n = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    return cut.select("host", *columns, "position", F.xxhash64("line").alias("line"), n.alias("n"))


def filter_documents(docs: DataFrame, host: str = "source", settings: Settings = Settings()) -> DataFrame:
    """Statistics and verdict for each document (doc_id, text and a host column).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, removed_words (words on boilerplate lines) and
    kept. A NULL text has no words and fails; a NULL host is a host of its own.
    Repeated rows get the same verdict each.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"))
    docs = docs.withColumn("content", F.xxhash64("text"))
    spread = _lines(docs, "content").groupBy("host", "line").agg(F.countDistinct("content").alias("texts"))
    # a table of its own, so that Spark knows its size and can split a line that very many documents have
    common = Workspace(docs, "quality-rules").write(spread.where(F.col("texts") > settings.line_texts).select("host", "line"))
    removed = (
        _lines(docs, "doc_id", "content").join(common, ["host", "line"])
        .groupBy("doc_id", "host", "content", "position").agg(F.max("n").alias("n"))  # repeated rows count once
        .groupBy("doc_id", "host", "content").agg(F.sum("n").alias("removed_words"))
    )

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            counts = map(pa.array, text_statistics(part.column(3)))
            yield pa.RecordBatch.from_arrays([*part.columns[:3], *counts], names=["doc_id", "host", "content", *names])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "host", "content", "text").mapInArrow(
        batches, f"doc_id {id_type}, host string, content long, " + ", ".join(f"{n} long" for n in names)
    )
    failed = (F.col("n_words") < settings.least_words) | (F.col("n_repeat_words") > settings.most_repeated * F.col("n_words"))
    left = F.col("n_words") - F.col("removed_words")
    key = [counted[c].eqNullSafe(removed[c]) for c in ("doc_id", "host", "content")]
    return (
        counted.join(removed, key[0] & key[1] & key[2], "left")
        .select(counted["doc_id"], *names, F.coalesce("removed_words", F.lit(0)).alias("removed_words"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (left >= settings.least_left * F.col("n_words")))
    )


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document; its source is the host."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return filter_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words"
    )
