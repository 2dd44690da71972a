"""Surrogate keys.

Keys are unique, not dense: ``start + monotonically_increasing_id()`` after a
sort inside each partition, so a task that is run again numbers its rows the
same way. The numbering is partition-local (no single-partition window), and
``start`` is the previous table's greatest key plus one, so keys never repeat
across batches. Tables whose keys are read by more than one later step are
written before use, which pins the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assign_keys(
    df: DataFrame, key: str, order_by: Sequence[Column | str], start: Column | int = 1
) -> DataFrame:
    """Add a unique bigint ``key`` column, the first column of the result."""
    start_col = start if isinstance(start, Column) else F.lit(start)
    ordered = df.sortWithinPartitions(*order_by)
    keyed = ordered.withColumn(key, (start_col + F.monotonically_increasing_id()).cast("bigint"))
    return keyed.select(key, *[c for c in df.columns if c != key])


def next_key(table: DataFrame | None, key: str) -> int:
    """Greatest existing key plus one (1 for an empty or missing table)."""
    if table is None:
        return 1
    top = table.agg(F.max(key)).first()[0]
    return int(top or 0) + 1
