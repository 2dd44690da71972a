"""What a gold round reads, landed paths, and exact decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions.money import percentage, share_of
from ledgerlake.sources.landing import relative_path


def test_paths_are_relative_and_decoded(spark):
    df = spark.createDataFrame([("file:///land/Trades/a%201+b.csv", "file:/land/Trades/a 1+b.csv")], "uri string, path string")
    uri = relative_path(F.col("uri"), "/land/", encoded=True)
    row = df.select(uri.alias("a"), relative_path(F.col("path"), "file:/land").alias("b")).first()
    assert tuple(row) == ("Trades/a 1+b.csv", "Trades/a 1+b.csv")


def test_shares_and_percentages_are_exact(spark):
    kind = "decimal(18,4)"
    rows = [("3.0000", "7.0000", "100.0000"), ("-2.5000", "3.0000", "99999999999.9999"), ("1.0000", "0.0000", "5.0000")]
    df = spark.createDataFrame([tuple(map(Decimal, r)) for r in rows], f"part {kind}, whole {kind}, amount {kind}")
    got = df.select(share_of(F.col("part"), F.col("whole"), F.col("amount")).alias("s"), percentage(F.col("part"), F.col("whole")).alias("p")).collect()
    for (part, whole, amount), row in zip(rows[:2], got):
        assert abs(row.s - Decimal(part) * Decimal(amount) / Decimal(whole)) < Decimal("1e-15")
    assert [r.p for r in got] == [Decimal("42.8571"), Decimal("-83.3333"), None]
