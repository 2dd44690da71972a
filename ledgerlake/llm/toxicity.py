"""Toxicity scores from subword embeddings.

Every word is a bag of the hashed character n-grams of length 3 to 5 in it,
its ends included. The embeddings of the n-grams in a window of words are
averaged and go into a linear softmax; both are trained jointly. Misspelt,
inflected or compound forms of a toxic word share most n-grams with it, so they
score alike without having been seen.

A text scores as its most toxic window does, so one insult counts the same in
a short comment and in a long article.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm import words
from ledgerlake.llm.columns import append_column
from ledgerlake.llm.sampling import labelled_sample

NGRAMS = (3, 4, 5)


@dataclass(frozen=True)
class Settings:
    """Size of the model and of its training.

    ``documents_per_class`` bounds the labelled texts that training reads.
    """

    buckets: int = 1 << 18
    dimensions: int = 8
    window: int = 24
    documents_per_class: int = 2000
    passes: int = 5
    rate: float = 0.4
    seed: int = 11


@dataclass(frozen=True)
class Model:
    """The toxic-minus-clean logit of each n-gram bucket, which is all that scoring needs, and the bias."""

    logits: np.ndarray
    bias: float
    window: int


def ngram_buckets(part: words.Slice, buckets: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: bucket of the n-gram at each byte, and whether one starts there.

    A separator or an end of the text may be an n-gram's first or last
    character only.
    """
    prefix = words.prefix_hash(part.data, words.byte_values(lower=True, spaces_equal=True))
    inverse = words._powers_to(len(prefix))[1]
    space = np.zeros(len(part.data) + 1, np.int32)
    np.cumsum(words.WORD_CLASSES[part.data] == 0, out=space[1:])
    row = np.zeros(len(part.data) + 1, np.int32)
    np.add.at(row, part.bounds[1:-1], 1)
    row = np.cumsum(row, dtype=np.int32)
    shift = np.uint64(64 - int(buckets).bit_length() + 1)
    out = []
    for n in NGRAMS:
        m = max(0, len(part.data) - n + 1)
        h = (prefix[n : n + m] - prefix[:m]) * inverse[:m]
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        inner = (space[n - 1 : n - 1 + m] == space[1 : 1 + m]) & (row[n - 1 : n - 1 + m] == row[:m])
        out.append(((h >> shift).astype(np.int32), inner))
    return out


def windows(part: words.Slice, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte spans of half-overlapping windows of ``size`` words, and the row of each; every row has one at least."""
    start, end, rows = words.runs(part)
    step = size // 2
    n = np.diff(rows)
    each = np.maximum(1, -(-(n - size) // step) + 1)
    row = np.repeat(np.arange(len(part)), each)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
    first = rows[row] + nth * step
    last = np.minimum(first + size, rows[row + 1]) - 1
    if len(start) == 0:
        return part.bounds[row], part.bounds[row], row
    some = n[row] > 0
    low = np.where(some, start[np.minimum(first, len(start) - 1)], part.bounds[row])
    high = np.where(some, end[last], low)
    # the separators around a window belong to the n-grams at its ends
    return np.maximum(low - 1, part.bounds[row]), np.where(some, high, low), row


def _bags(texts: pa.Array, settings: Settings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of some texts as bags of buckets: the buckets, where each bag starts, and the text of each bag."""
    ids, lengths, owners = array("i"), [], []  # grows in place, so the buckets are held only once
    for part in words.slices(texts):
        low, high, row = windows(part, settings.window)
        grams = ngram_buckets(part, settings.buckets)
        for a, b, r in zip(low, high, row):
            bag = np.concatenate([g[a:b][ok[a:b]] for g, ok in grams]) if b > a else np.zeros(0, np.int32)
            ids.frombytes(bag.tobytes())
            lengths.append(len(bag))
            owners.append(part.first + r)
    return np.frombuffer(ids, np.int32), np.concatenate([[0], np.cumsum(lengths)]), np.array(owners)


def train(texts: pa.Array, labels: np.ndarray, settings: Settings = Settings()) -> Model:
    """Fit embeddings and softmax to texts and their 0/1 labels.

    A fifth of the texts stays out of the fit and calibrates its scores. Without
    texts of both labels the model scores every text 0.
    """
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(settings.buckets, np.float32), -20.0, settings.window)
    apart = np.random.default_rng(settings.seed).random(len(labels)) < 0.2
    if len(set(labels[apart].tolist())) < 2 or len(set(labels[~apart].tolist())) < 2:
        return _fit(texts, labels, settings)
    model = _fit(texts.filter(pa.array(~apart)), labels[~apart], settings)
    return _calibrated(model, score_texts(texts.filter(pa.array(apart)), model), labels[apart])


def _calibrated(model: Model, scores: np.ndarray, labels: np.ndarray) -> Model:
    """Scale and shift the model's logits so that scores of new texts are right at both labels alike.

    A text scores as its worst window, so the fit alone says little about where
    new texts of either label lie. Both labels weigh the same here, however rare
    toxic texts are.
    """
    logit = np.log(np.clip(scores, 1e-13, 1) / np.clip(1 - scores, 1e-13, 1))
    x = np.stack([logit, np.ones(len(logit))], 1)
    weight = (len(labels) / 2 / np.bincount(labels, minlength=2))[labels]
    # the prior of a scale near 1 keeps labels that are cleanly apart from asking for an endless one
    prior, pull = np.array([1.0, 0.0]), np.diag([1.0, 1e-3])
    change = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ change, -30, 30)))
        slope = x.T @ (weight * (labels - p)) - pull @ (change - prior)
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + pull, slope)
        change = change + np.clip(step, -1, 1)
    scale, shift = max(0.05, float(change[0])), float(change[1])
    return Model((model.logits * scale).astype(np.float32), model.bias * scale + shift, model.window)


def _fit(texts: pa.Array, labels: np.ndarray, settings: Settings) -> Model:
    """In the first passes each window has its text's label; then only the window that scores highest in each text stands for it."""
    ids, bounds, owner = _bags(texts, settings)
    rng = np.random.default_rng(settings.seed)
    d = settings.dimensions
    emb = rng.normal(0, 0.1, (settings.buckets, d)).astype(np.float32)
    out = rng.normal(0, 0.5, d).astype(np.float32)
    bias, y = 0.0, labels[owner].astype(np.float32)
    size = np.maximum(1, np.diff(bounds))
    pulled = np.full((settings.buckets, 1), 1e-3, np.float32)

    def bags_of(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = size_of[chosen]
        at = np.repeat(bounds[chosen] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return ids[at], np.repeat(np.arange(len(chosen)), n)

    size_of = np.diff(bounds)
    for turn in range(settings.passes):
        if turn < 2:
            chosen = np.flatnonzero(size_of > 0)
            # as many windows of either label, some ten of each text
            counts = np.bincount(y[chosen].astype(int), minlength=2)
            keep = np.minimum(counts.min(), 5 * len(texts)) / counts
            chosen = chosen[rng.random(len(chosen)) < keep[y[chosen].astype(int)]]
        else:
            logit = _window_logits(emb @ out, ids, bounds, size) + bias
            order = np.lexsort((-logit, owner))
            chosen = order[np.r_[True, owner[order][1:] != owner[order][:-1]]]
            chosen = np.repeat(chosen[size_of[chosen] > 0], 3)
        rng.shuffle(chosen)
        for k in range(0, len(chosen), 256):
            batch = chosen[k : k + 256]
            grams, which = bags_of(batch)
            weight = (1.0 / size[batch]).astype(np.float32)
            mean = np.stack([np.bincount(which, emb[grams, j], len(batch)) for j in range(d)], 1) * weight[:, None]
            p = 1 / (1 + np.exp(-np.clip(mean @ out + bias, -30, 30)))
            error = (y[batch] - p).astype(np.float32)
            used, slot = np.unique(grams, return_inverse=True)
            pull = np.bincount(slot, (error * weight)[which], len(used)).astype(np.float32)
            grad = pull[:, None] * out[None, :]
            pulled[used, 0] += (grad**2).sum(1)
            emb[used] += settings.rate * grad / np.sqrt(pulled[used])
            out += (0.5 * error @ mean / len(batch)).astype(np.float32)
            bias += 0.5 * float(error.mean())
    return Model((emb @ out).astype(np.float32), bias, settings.window)


def _window_logits(logits: np.ndarray, ids: np.ndarray, bounds: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Mean logit of each window's buckets, for some thousand windows at a time."""
    out = np.zeros(len(size))
    for k in range(0, len(size), 4096):
        edges = bounds[k : k + 4097]
        total = np.concatenate([[0.0], np.cumsum(logits[ids[edges[0] : edges[-1]]], dtype=np.float64)])
        out[k : k + 4096] = np.diff(total[edges - edges[0]])
    return out / size


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """Toxicity of each text, 0 to 1."""
    scores = np.zeros(len(texts))
    for part in words.slices(texts):
        total = np.zeros(len(part.data) + 1)
        count = np.zeros(len(part.data) + 1)
        for bucket, there in ngram_buckets(part, len(model.logits)):
            total[1 : len(bucket) + 1] += model.logits[bucket] * there
            count[1 : len(bucket) + 1] += there
        total, count = np.cumsum(total), np.cumsum(count)
        low, high, row = windows(part, model.window)
        mean = (total[high] - total[low]) / np.maximum(1, count[high] - count[low]) + model.bias
        best = np.full(len(part), -np.inf)
        np.maximum.at(best, row, mean)
        scores[part.first : part.first + len(part)] = 1 / (1 + np.exp(-np.clip(best, -30, 30)))
    return scores


def score(docs: DataFrame, model: Model, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add the toxicity of each whole text; NULL and empty texts score as the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return append_column(docs, text, into, T.DoubleType(), lambda column: pa.array(score_texts(column, shared.value)))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside a held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    settings = Settings()
    texts, known = labelled_sample(docs, labels.where(~held_out), settings.documents_per_class)
    scored = score(docs, train(texts, known, settings), into="score")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
