"""Type-2 history maintenance.

One batch of source rows moves a dimension to its next state:

1. expire: every current row whose natural key occurs in the source with a
   different fingerprint gets ``effective_end_date = as_of - 1`` and
   ``is_current = false``;
2. insert: every source row whose key has no current row left opens a new
   version starting ``as_of``.

Unchanged keys, keys absent from the batch and history rows are carried over
as they are. NULL keys never match, so a NULL-key source row opens a version
on every batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.keys import assign_keys

START = "effective_start_date"
END = "effective_end_date"
CURRENT = "is_current"
HASH = "record_hash"


def open_versions(rows: DataFrame, as_of: dt.date) -> DataFrame:
    return rows.withColumns(
        {
            START: F.lit(as_of),
            END: F.lit(None).cast("date"),
            CURRENT: F.lit(True),
        }
    )


def scd2_merge(
    dim: DataFrame | None,
    source: DataFrame,
    key: str,
    surrogate: str,
    as_of: dt.date,
    key_start: int = 1,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Next state of ``dim`` after ``source``: (dimension, expired rows, inserted rows).

    ``source`` carries the dimension's attribute columns and ``record_hash``
    but no surrogate key or effective dates.
    """
    if dim is None:
        inserted = assign_keys(open_versions(source, as_of), surrogate, [key, HASH], key_start)
        empty = inserted.limit(0)
        return inserted, empty, inserted

    cols = dim.columns
    current = dim.where(F.col(CURRENT))
    history = dim.where(~F.col(CURRENT))
    src = source.select(F.col(key).alias("_src_key"), F.col(HASH).alias("_src_hash"))
    changed = current.join(
        src, (current[key] == src["_src_key"]) & (current[HASH] != src["_src_hash"]), "left_semi"
    )
    kept = current.join(changed.select(surrogate), surrogate, "left_anti")
    expired = changed.withColumns(
        {END: F.date_sub(F.lit(as_of), 1), CURRENT: F.lit(False)}
    ).select(*cols)
    opened = source.join(kept.select(key), key, "left_anti")
    inserted = assign_keys(open_versions(opened, as_of), surrogate, [key, HASH], key_start).select(*cols)
    return history.unionByName(kept).unionByName(expired).unionByName(inserted), expired, inserted
