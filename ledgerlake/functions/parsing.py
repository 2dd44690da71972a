"""Typed parsing of landed text, tolerant of junk.

Timestamps are ``M/d/yyyy H:mm`` with one- or two-digit month, day and hour;
dates are ``M/d/yyyy``; numbers are plain decimals rounded half-up to the
column's scale. A value that does not convert gives NULL, so a parse error is
``cleaned text is not NULL and parsed value is NULL``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.sources.feeds import DATE, STRING, TIMESTAMP, FeedSpec

_TS_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_ISO_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})$"


def _rewrite_then_cast(c: Column, pattern: str, iso_template: str, type_name: str) -> Column:
    """Rewrite text matching ``pattern`` as ISO text and cast it; NULL otherwise.

    The ``|^.*$`` branch turns any non-matching text into an empty template
    (such as ``"-- :"``) that never casts, so one regex pass both checks and
    rewrites. The cast builds the value from its parts, so the result does not
    depend on the session time zone, and impossible dates give NULL.
    """
    body = pattern[1:-1]
    return F.regexp_replace(c, f"^{body}$|^.*$", iso_template).try_cast(type_name)


def parse_timestamp(c: Column) -> Column:
    """``M/d/yyyy H:mm`` text to TIMESTAMP_NTZ, NULL when it does not parse."""
    return _rewrite_then_cast(c, _TS_PATTERN, "$3-$1-$2 $4:$5", "timestamp_ntz")


def parse_date(c: Column, iso: bool = False) -> Column:
    """``M/d/yyyy`` text to DATE (optionally also ``yyyy-MM-dd``); NULL if invalid."""
    us = _rewrite_then_cast(c, _DATE_PATTERN, "$3-$1-$2", "date")
    if iso:
        return F.coalesce(us, _rewrite_then_cast(c, _ISO_DATE_PATTERN, "$1-$2-$3", "date"))
    return us


def parse_decimal(c: Column, type_name: str) -> Column:
    """Plain decimal text to ``type_name``, rounded half-up; NULL if invalid."""
    return c.try_cast(type_name)


def parse_value(c: Column, type_name: str, iso: bool = False) -> Column:
    if type_name == STRING:
        return c
    if type_name == TIMESTAMP:
        return parse_timestamp(c)
    if type_name == DATE:
        return parse_date(c, iso)
    return parse_decimal(c, type_name)


def parsed_columns(spec: FeedSpec, text: dict[str, Column]) -> dict[str, Column]:
    """Typed value of every feed column, from its cleaned text."""
    return {
        name: parse_value(text[name], type_name, name in spec.iso_dates)
        for name, type_name in spec.columns
    }


def parse_error(spec: FeedSpec, text: dict[str, Column], typed: dict[str, Column]) -> Column:
    """TRUE when some strict, non-string field has text that did not convert."""
    cond = F.lit(False)
    for name, type_name in spec.columns:
        if type_name == STRING or name in spec.lenient:
            continue
        cond = cond | (text[name].isNotNull() & typed[name].isNull())
    return cond
