"""Ranked lexical search: the documents that best match each item of a query table.

Documents are reduced to the terms that occur in some item. A task sorts the terms
of its documents, rarest first, and lays the documents out as a tree in which equal
beginnings share a path. A node knows the largest tf of each term on its path and
the least m below it. With both, no document below can score more for an item
than the node's bound. The tree is searched depth first, for all items at once; an
item leaves a subtree if its bound there is below the worst score that it has kept.

Terms are the runs of ASCII letters and digits and of all non-ASCII characters;
only A-Z are lower-cased. Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm import words
from ledgerlake.llm.tables import Workspace

TERM_CLASSES = np.zeros(256, np.uint8)
TERM_CLASSES[[*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


@dataclass(frozen=True)
class Settings:
    """``top`` documents are kept for each item.

    Items are searched in blocks with about ``block_terms`` terms in all, which
    bounds what is sent to the tasks. A tree holds ``tree_terms`` terms of documents.
    """

    top: int = 50
    block_terms: int = 1 << 18
    tree_terms: int = 1 << 20


@dataclass(frozen=True)
class Block:
    """Some items: their terms' hashes, rarest first, and for each term the items with it; term k has entries starts[k] to starts[k + 1]."""

    hashes: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    n_items: int


def _terms(part: words.Slice) -> tuple[np.ndarray, np.ndarray]:
    start, end, rows = words.runs(part, TERM_CLASSES)
    return words.span_hash(words.prefix_hash(part.data, words.byte_values(lower=True)), start, end).view(np.int64), rows


def _item_terms(items: DataFrame) -> DataFrame:
    """(item, term) of a table (item, text), each pair once."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for some in words.slices(part.column(1)):
                hashes, rows = _terms(some)
                owner = some.first + np.repeat(np.arange(len(some)), np.diff(rows))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(owner)), pa.array(hashes)], names=["item", "term"])

    return items.mapInArrow(batches, "item long, term long").distinct()


def _vectors(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Each document with a term: its id, number of terms, and those in ``known`` (sorted hashes) by place, with how often each occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for some in words.slices(part.column(1)):
                hashes, rows = _terms(some)
                place = np.minimum(np.searchsorted(shared.value, hashes), len(shared.value) - 1)
                there = shared.value[place] == hashes
                owner = np.repeat(np.arange(len(some)), np.diff(rows))[there]
                pairs, tf = np.unique(owner * len(shared.value) + place[there], return_counts=True)
                bounds = np.searchsorted(pairs, np.arange(len(some) + 1) * len(shared.value)).astype(np.int32)
                made = [
                    part.column(0).slice(some.first, len(some)), pa.array(np.diff(rows)),
                    pa.ListArray.from_arrays(bounds, pa.array((pairs % len(shared.value)).astype(np.int32))),
                    pa.ListArray.from_arrays(bounds, pa.array(tf.astype(np.int32))),
                ]
                yield pa.RecordBatch.from_arrays(made, names=["doc_id", "n", "terms", "tf"]).filter(pa.array(np.diff(rows) > 0))

    return docs.mapInArrow(batches, "doc_id long, n long, terms array<int>, tf array<int>")


def part_score(weight: np.ndarray, tf: np.ndarray, m: np.ndarray | int) -> np.ndarray:
    """What a term adds to a document's score; grows with tf and falls with m."""
    return weight * ((1_000_000_000 * tf) // (1000 * tf + 20 * m))


class Best:
    """The best documents of each item so far; equal scores go by the smaller doc_id."""

    def __init__(self, n_items: int, top: int) -> None:
        self.top = top
        self.kept: list[list[tuple[int, int]]] = [[] for _ in range(n_items)]
        self.worst = np.ones(n_items, np.int64)

    def offer(self, items: np.ndarray, scores: np.ndarray, doc_id: int) -> None:
        for item, score in zip(items.tolist(), scores.tolist()):
            kept = self.kept[item]
            if len(kept) < self.top:
                heapq.heappush(kept, (score, -doc_id))
            else:
                heapq.heappushpop(kept, (score, -doc_id))
            if len(kept) == self.top:
                self.worst[item] = kept[0][0]


class Tree:
    """Documents as paths of terms, rarest first; equal beginnings are one path.

    The documents are sorted by their terms, so a node is a run of neighbouring
    documents and the length of the path that they share.
    """

    def __init__(self, block: Block, ids: np.ndarray, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tf: np.ndarray) -> None:
        self.block = block
        starts = np.concatenate([[0], np.cumsum(sizes)])
        raw = terms.astype(">i4").tobytes()
        order = sorted(range(len(ids)), key=lambda i: (raw[4 * starts[i] : 4 * starts[i + 1]], -m[i]))
        self.ids, self.m = ids[order], m[order]
        self.terms = [terms[starts[i] : starts[i + 1]] for i in order]
        self.tf = [tf[starts[i] : starts[i + 1]].astype(np.int64) for i in order]
        self.shared = [self._common(a, b) for a, b in zip(self.terms, self.terms[1:])]
        top_tf = np.zeros(len(block.hashes), np.int64)
        np.maximum.at(top_tf, terms, tf)
        # the most that each term can add anywhere in this tree
        most = part_score(block.weights, top_tf, int(m.min(initial=1 << 40)))
        self.most = np.repeat(most, np.diff(block.starts))

    @staticmethod
    def _common(a: np.ndarray, b: np.ndarray) -> int:
        n = min(len(a), len(b))
        differ = a[:n] != b[:n]
        return int(differ.argmax()) if differ.any() else n

    def _added(self, terms: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The sum of the terms' values for each item that has them."""
        low, n = self.block.starts[terms], self.block.starts[terms + 1] - self.block.starts[terms]
        at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.bincount(self.block.items[at], np.repeat(values, n), self.block.n_items).astype(np.int64)

    def _passed(self, low: int, high: int) -> np.ndarray:
        """The most that the terms from ``low`` up to ``high`` can add to each item."""
        a, b = self.block.starts[low], self.block.starts[high]
        return np.bincount(self.block.items[a:b], self.most[a:b], self.block.n_items).astype(np.int64)

    def search(self, best: Best) -> None:
        """Offer every document to each item that it may be among the best of."""
        root = self._passed(0, len(self.block.hashes))
        todo = [(0, len(self.ids), 0, np.zeros(self.block.n_items, np.int64), root)] if len(self.ids) else []
        while todo:
            low, high, depth, path, rest = todo.pop()
            if not (path + rest >= best.worst).any():
                continue
            if high - low == 1 or min(self.shared[low : high - 1]) == len(self.terms[low]) == len(self.terms[high - 1]):
                # all documents here have the same terms
                for k in range(low, high):
                    scores = self._added(self.terms[k], part_score(self.block.weights[self.terms[k]], self.tf[k], self.m[k]))
                    items = np.flatnonzero(scores >= best.worst)
                    best.offer(items, scores[items], int(self.ids[k]))
                continue
            for first, last in reversed(self._children(low, high, depth)):
                if depth == len(self.terms[first]):
                    todo.append((first, last, depth, path, np.zeros_like(rest)))
                    continue
                end = len(self.terms[first]) if last - first == 1 else min(self.shared[first : last - 1])
                terms = self.terms[first][:end]
                tf = self.tf[first][:end] if last - first == 1 else np.max([self.tf[k][:end] for k in range(first, last)], axis=0)
                bound = self._added(terms, part_score(self.block.weights[terms], tf, int(self.m[first:last].min())))
                todo.append((first, last, end, bound, self._passed(int(terms[-1]) + 1, len(self.block.hashes))))

    def _children(self, low: int, high: int, depth: int) -> list[tuple[int, int]]:
        """Runs of documents that share more than ``depth`` terms, or have no more."""
        cuts = [k + 1 for k in range(low, high - 1) if self.shared[k] <= depth]
        return list(zip([low, *cuts], [*cuts, high]))


def _search(vectors: DataFrame, block: Block, places: np.ndarray, mean: tuple[int, int], settings: Settings) -> DataFrame:
    """(item, doc_id, score) of the best documents of each task; ``places`` turns a vector's terms into the block's."""
    shared = vectors.sparkSession.sparkContext.broadcast((block, places))
    n_docs, n_terms = mean

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, places = shared.value
        best = Best(block.n_items, settings.top)
        for part in parts:
            sizes = np.diff(part.column(2).offsets.to_numpy())
            # at most so many documents at once that their terms fit the tree
            cuts = np.searchsorted(np.cumsum(sizes), np.arange(settings.tree_terms, sizes.sum(), settings.tree_terms))
            for low, high in zip([0, *cuts], [*cuts, len(part)]):
                some = part.slice(low, high - low)
                terms = places[some.column(2).flatten().to_numpy()]
                owner = np.repeat(np.arange(len(some)), sizes[low:high])
                order = np.lexsort((terms, owner))
                m = 50 + 50 * some.column(1).to_numpy() * n_docs // n_terms
                Tree(block, some.column(0).to_numpy(), m, sizes[low:high], terms[order], some.column(3).flatten().to_numpy()[order]).search(best)
        rows = [(item, -doc_id, score) for item, kept in enumerate(best.kept) for score, doc_id in kept]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])

    return vectors.select("doc_id", "n", "terms", "tf").mapInArrow(batches, "item long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """(item_id, rank, doc_id, score) of the best documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Only scores above 0 count; rank starts at 1, and equal scores go by doc_id. A
    term occurs once in an item however often it is repeated, and rows with the
    same item_id are one item. Each row of ``docs`` is a document of its own.
    Rows without an id and texts without terms are neither found nor counted.
    """
    work = Workspace(docs, "ranked-search")
    names = F.xxhash64("item_id")
    items = items.where("item_id is not null").select("item_id", names.alias("item"), "text")
    every = work.write(_item_terms(items.select("item", "text")))
    blocks = 1 + every.count() // settings.block_terms
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    found = []
    for k in range(blocks):
        pairs = every.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k).toArrow()
        item, term = pairs["item"].to_numpy(), pairs["term"].to_numpy()
        if len(term) == 0:
            continue
        known = np.unique(term)
        vectors = work.write(_vectors(texts, known))
        n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = np.zeros(len(known), np.int64)
        for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            df[row["term"]] = row["count"]
        if n_docs == 0:
            continue
        rarest = np.argsort(df, kind="stable")
        places = np.empty(len(known), np.int32)
        places[rarest] = np.arange(len(known))
        names_, number = np.unique(item, return_inverse=True)
        place = places[np.searchsorted(known, term)]
        order = np.lexsort((number, place))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df[rarest].tolist()])
        starts = np.searchsorted(place[order], np.arange(len(known) + 1))
        block = Block(known[rarest], weights, starts, number[order], len(names_))
        some = docs.sparkSession.createDataFrame(pa.table({"item": pa.array(np.arange(len(names_))), "name": pa.array(names_)}))
        found.append(_search(vectors, block, places, (n_docs, n_terms), settings).join(F.broadcast(some), "item").select("name", "doc_id", "score"))
    if not found:
        return texts.limit(0).join(items.limit(0), "text").select("item_id", F.lit(1).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score"))
    rows = found[0]
    for more in found[1:]:
        rows = rows.union(more)
    rank = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("score"), "doc_id"))
    ranked = rows.withColumn("rank", rank).where(F.col("rank") <= settings.top)
    ids = items.select("item_id", F.col("item").alias("name")).distinct()
    return ranked.join(ids, "name").select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return best_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
