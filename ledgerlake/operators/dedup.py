"""Keep one row per key.

``keep_latest`` ranks rows inside each key by an explicit total order and
keeps the first. The ``row_number() == 1`` filter lets Spark insert a
map-side group limit before the shuffle, so a hot key is cut to one row per
input partition before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_first(updated: str, *tiebreak: str) -> list[Column]:
    """Greatest ``updated`` first with NULL last, then greatest tiebreak columns."""
    return [F.col(updated).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in tiebreak]]


def keep_latest(df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column]) -> DataFrame:
    """One row per key (NULL keys form one group): the first row in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def ranked(df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column]) -> DataFrame:
    """All rows with ``_rank`` (1 = kept) inside each key, for reports on losers."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w))
