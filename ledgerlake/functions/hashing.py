"""Change fingerprints (MD5, lower-case hex) used by each layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp text inside silver fingerprints.
SILVER_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def strict_hash(*parts: Column, sep: str = "") -> Column:
    """MD5 of the parts joined by ``sep``; NULL as soon as one part is NULL."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i and sep:
            pieces.append(F.lit(sep))
        pieces.append(p.cast("string"))
    return F.md5(F.concat(*pieces))


def lenient_hash(*parts: Column, sep: str = "|") -> Column:
    """MD5 of the parts joined by ``sep`` with NULL read as empty text."""
    return F.md5(F.concat_ws(sep, *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))


def ts_text(c: Column) -> Column:
    return F.date_format(c, SILVER_TS_FORMAT)
