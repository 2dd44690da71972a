"""Text quality scores from pooled word vectors.

Random indexing gives each token a vector: the sum of the fixed sparse random
vectors of the tokens around it in the training texts. A text is described by
the mean of its tokens' vectors and by how much neighbouring tokens differ. A
two-layer network turns that into a score, and a temperature fitted on texts
kept out of its training makes the score a probability.

Tokens are runs of letters, of digits or of punctuation, with their case kept,
so symbol noise, shouting, table remains and endless repetition leave traces
in the vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm import words
from ledgerlake.llm.columns import append_column
from ledgerlake.llm.sampling import labelled_sample

_TOKEN_CLASSES = np.full(256, 3, np.uint8)
_TOKEN_CLASSES[list(words.SPACES)] = 0
_TOKEN_CLASSES[[b for b in range(256) if b >= 128 or chr(b).isalpha()]] = 1
_TOKEN_CLASSES[[*b"0123456789"]] = 2


@dataclass(frozen=True)
class Settings:
    """Size of the model and of its training; ``documents_per_class`` bounds the labelled texts it reads."""

    buckets: int = 1 << 16
    dimensions: int = 16
    around: int = 2
    least_seen: int = 5
    hidden: int = 24
    documents_per_class: int = 3000
    steps: int = 600
    seed: int = 3


@dataclass(frozen=True)
class Model:
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float


def _tokens(part: words.Slice, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    start, end, rows = words.runs(part, _TOKEN_CLASSES)
    prefix = words.prefix_hash(part.data, words.byte_values(lower=False))
    return (words.span_hash(prefix, start, end) % np.uint64(buckets)).astype(np.int32), rows


def word_vectors(texts: pa.Array, settings: Settings) -> np.ndarray:
    """Random-indexing vectors of unit length by token bucket.

    A bucket with fewer than ``least_seen`` tokens has a zero vector, so texts
    used in training look like new ones, whose rare words were never seen.
    """
    rng = np.random.default_rng(settings.seed)
    shape = (settings.buckets, settings.dimensions)
    index = rng.choice(np.array([-1, 0, 0, 0, 1], np.float32), shape)
    sums, seen = np.zeros(shape), np.zeros(settings.buckets, np.int64)
    for part in words.slices(texts):
        token, rows = _tokens(part, settings.buckets)
        seen += np.bincount(token, minlength=settings.buckets)
        row = np.repeat(np.arange(len(part)), np.diff(rows))
        for gap in range(1, settings.around + 1):
            a, b = token[:-gap], token[gap:]
            same = row[:-gap] == row[gap:]
            a, b = a[same], b[same]
            for j in range(settings.dimensions):
                sums[:, j] += np.bincount(a, index[b, j], settings.buckets) + np.bincount(b, index[a, j], settings.buckets)
    sums[seen < settings.least_seen] = 0
    return (sums / np.maximum(1e-9, np.linalg.norm(sums, axis=1, keepdims=True))).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Each whole text as the mean of its tokens' vectors and the mean absolute step between neighbours."""
    d = vectors.shape[1]
    out = np.zeros((len(texts), 2 * d), np.float32)
    for part in words.slices(texts):
        token, rows = _tokens(part, len(vectors))
        if len(token) == 0:
            continue
        here = vectors[token]
        step = np.abs(np.diff(here, axis=0, append=here[-1:]))
        n = np.diff(rows)
        step[rows[1:][n > 0] - 1] = 0  # the last token of a text has no next one
        some = np.flatnonzero(n > 0)
        for k, values in enumerate((here, step)):
            sums = np.add.reduceat(values, rows[:-1][some], axis=0)
            out[part.first + some, k * d : (k + 1) * d] = sums / n[some, None]
    return out


def _logit(x: np.ndarray, layers: tuple) -> np.ndarray:
    w, b, v, c = layers
    return np.tanh(x @ w + b) @ v + c


def train(texts: pa.Array, labels: np.ndarray, settings: Settings = Settings()) -> Model:
    """Fit vectors, network and temperature to texts and their 0/1 labels.

    Both labels weigh the same. Texts of one label alone give a model that
    scores every text 0.5.
    """
    vectors = word_vectors(texts, settings)
    x = pooled(texts, vectors)
    centre, scale = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    x = (x - centre) / scale
    rng = np.random.default_rng(settings.seed)
    params = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], settings.hidden)), np.zeros(settings.hidden), np.zeros(settings.hidden), np.zeros(1)]
    counts = np.bincount(labels, minlength=2)
    if counts.min() == 0:
        return Model(vectors, centre, scale, (*params[:3], 0.0), 1.0)
    weight = (len(labels) / 2 / counts)[labels]
    kept_out = rng.random(len(labels)) < 0.2
    fit = np.flatnonzero(~kept_out)
    params[2] = rng.normal(0, settings.hidden**-0.5, settings.hidden)
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, settings.steps + 1):
        batch = rng.choice(fit, min(512, len(fit)), replace=False)
        h = np.tanh(x[batch] @ params[0] + params[1])
        error = (_sigmoid(h @ params[2] + params[3]) - labels[batch]) * weight[batch] / len(batch)
        back = error[:, None] * params[2] * (1 - h**2)
        grads = [x[batch].T @ back + 1e-4 * params[0], back.sum(0), h.T @ error + 1e-4 * params[2], error.sum(keepdims=True)]
        for k, g in enumerate(grads):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            params[k] = params[k] - 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    layers = (*params[:3], float(params[3][0]))
    check = kept_out if len(set(labels[kept_out])) == 2 else ~kept_out
    raw = _logit(x[check], layers)
    loss = lambda t: -(weight[check] * np.log(np.clip(np.where(labels[check] == 1, _sigmoid(raw / t), _sigmoid(-raw / t)), 1e-12, 1))).sum()
    return Model(vectors, centre, scale, layers, float(min(np.geomspace(0.3, 10, 40), key=loss)))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability that each text is of good quality."""
    x = (pooled(texts, model.vectors) - model.centre) / model.scale
    return _sigmoid(_logit(x, model.layers) / model.temperature).astype(np.float64)


def score(docs: DataFrame, model: Model, text: str = "text", into: str = "quality") -> DataFrame:
    """Add the quality of each whole text; NULL and empty texts get the score of a text without tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return append_column(docs, text, into, T.DoubleType(), lambda column: pa.array(score_texts(column, shared.value)))


def fit_on_labels(spark: SparkSession, sf_dir: str, docs: DataFrame, settings: Settings = Settings()) -> Model:
    """Train on the labelled documents outside the quarter that is held out for testing."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    texts, known = labelled_sample(docs, labels.where(~held_out()), settings.documents_per_class)
    return train(texts, known, settings)


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones outside a held-out quarter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = score(docs, fit_on_labels(spark, sf_dir, docs), into="score")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
