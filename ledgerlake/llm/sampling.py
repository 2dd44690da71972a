"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> tuple[pa.Array, np.ndarray]:
    """Whole texts and 0/1 labels of about ``per_class`` documents of each label at most.

    Documents are chosen by a hash of their id, so a repeated run takes the
    same ones. Rows with a NULL id or label are left out. The chosen ids are few
    enough to be broadcast, so the texts aren't shuffled.
    """
    labels = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", "label")
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for label, n in counts.items():
        share = F.when(F.col("label") == label, F.lit(min(1.0, per_class / n))).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) / 1_000_000
    chosen = labels.where(place < share)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").toArrow()
    found = found.sort_by("doc_id")
    return found["text"].combine_chunks(), found["label"].to_numpy().astype(np.int64)
