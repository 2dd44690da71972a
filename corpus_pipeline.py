"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents. All but the last keep
the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import decontamination, line_dedup, near_duplicates, packing, text_quality
from ledgerlake.llm.tables import Workspace

LEAST_QUALITY = 0.5

#: Shorter lines, such as headings, brackets and answers, recur in good documents and stay in them.
LEAST_LINE_WORDS = 5


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely poor text than good; those without any text go too."""
    model = text_quality.fit_on_labels(spark, sf_dir, docs)
    scored = text_quality.score(docs, model, into="_quality")
    return scored.where(f"trim(text) <> '' and _quality >= {LEAST_QUALITY}").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document or line has already."""
    return line_dedup.remove_lines(docs, line_dedup.repeated_lines(docs), LEAST_LINE_WORDS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs, near_duplicates.Settings(percent=80, collections=14))
    return docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' pieces out in training sequences."""
    return packing.piece_places(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    work = Workspace(docs, "pipeline")
    for _, stage in STAGES:
        docs = work.write(stage(spark, docs, sf_dir))
    return docs
