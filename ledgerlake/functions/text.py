"""Text clean-up and rule predicates over string columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that mean "no value" in landed text, after trimming.
NULL_TOKENS = ("", "NULL", "null")


def clean_field(c: Column) -> Column:
    """Trim spaces and turn the no-value tokens into NULL."""
    t = F.trim(c)
    return F.when(t.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)


def upper_trim(c: Column) -> Column:
    return F.upper(F.trim(c))


def lower_trim(c: Column) -> Column:
    return F.lower(F.trim(c))


def map_domain(c: Column, allowed: Iterable[str], fallback: str) -> Column:
    """Trim and upper-case; anything outside ``allowed`` (NULL too) becomes ``fallback``."""
    u = upper_trim(c)
    return F.when(u.isin(*allowed), u).otherwise(F.lit(fallback))


def clean_phone(c: Column, digits: int = 10) -> Column:
    """Keep only digits, then the first ``digits`` of them."""
    return F.substring(F.regexp_replace(c, "[^0-9]", ""), 1, digits)


def blank_to_null(c: Column) -> Column:
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def is_present(c: Column) -> Column:
    """TRUE when the value is neither NULL nor blank; never NULL."""
    return c.isNotNull() & (F.trim(c) != "")


def full_match(c: Column, pattern: str) -> Column:
    """Whole-string regular expression match; NULL in gives NULL out.

    ``pattern`` is written with ``^``/``$`` anchors; they are replaced by
    ``\\A``/``\\z`` so a trailing line break cannot slip through ``$``.
    """
    body = pattern
    if body.startswith("^"):
        body = body[1:]
    if body.endswith("$"):
        body = body[:-1]
    return c.rlike(r"\A(?:" + body + r")\z")


def positive(*cols: Column) -> Column:
    """All values present and above zero; FALSE when any is NULL."""
    cond = None
    for c in cols:
        term = F.coalesce(c > 0, F.lit(False))
        cond = term if cond is None else cond & term
    return cond
