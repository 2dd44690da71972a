"""Landed-text parsing: formats, junk, rounding and time-zone independence."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions.parsing import parse_date, parse_decimal, parse_timestamp
from ledgerlake.functions.text import clean_field


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(clean_field(F.col("s")))).collect()]


def test_timestamps_padded_unpadded_and_junk(spark):
    got = _one(
        spark,
        ["1/5/2024 9:05", " 01/05/2024 09:05 ", "2024-01-05 09:05", "TBD", "13/5/2024 9:05",
         "2/30/2024 1:00", "NULL", "null", "", "1/5/2024 9:5"],
        parse_timestamp,
    )
    t = dt.datetime(2024, 1, 5, 9, 5)
    assert got == [t, t, None, None, None, None, None, None, None, None]


def test_timestamp_does_not_depend_on_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 2:30 on this day does not exist in New York; the landed text still means 2:30.
        assert _one(spark, ["3/10/2024 2:30"], parse_timestamp) == [dt.datetime(2024, 3, 10, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_dates_with_optional_iso(spark):
    vals = ["1/5/2024", "01/05/2024", "2024-01-05", "2/29/2023", "Q9"]
    d = dt.date(2024, 1, 5)
    assert _one(spark, vals, parse_date) == [d, d, None, None, None]
    assert _one(spark, vals, lambda c: parse_date(c, iso=True)) == [d, d, d, None, None]


def test_decimals_round_half_up_and_reject_junk(spark):
    got = _one(
        spark,
        ["1.00005", "-0.00005", "12..5", "1,000", "$50", "ten", "7", " 2.5 "],
        lambda c: parse_decimal(c, "decimal(18,4)"),
    )
    assert got == [Decimal("1.0001"), Decimal("-0.0001"), None, None, None, None, Decimal("7"), Decimal("2.5")]
