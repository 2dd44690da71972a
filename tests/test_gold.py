"""Type-2 maintenance, fact arithmetic and the position snapshot."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerlake.operators.scd2 import scd2_merge
from ledgerlake.operators.valuation import trade_amounts

D1 = dt.date(2024, 7, 1)
D2 = dt.date(2025, 2, 1)


def test_scd2_expires_changed_and_opens_new(spark):
    src1 = spark.createDataFrame(
        [("a", "x", "h1"), ("b", "y", "h1"), ("c", "z", "h1"), (None, "n", "h0")], "id string, v string, record_hash string"
    )
    dim1, _, _ = scd2_merge(None, src1, "id", "sk", D1)
    # Pin the first state's keys, as a stored table would.
    dim1 = spark.createDataFrame(dim1.collect(), dim1.schema)
    src2 = spark.createDataFrame(
        [("a", "x2", "h2"), ("b", "y2", "h1"), ("d", "w", "h1"), (None, "n", "h0")], "id string, v string, record_hash string"
    )
    dim2, expired, inserted = scd2_merge(dim1, src2, "id", "sk", D2, key_start=100)
    rows = {(r["id"], r["v"]): r for r in dim2.collect()}
    assert rows[("a", "x")]["is_current"] is False and rows[("a", "x")]["effective_end_date"] == dt.date(2025, 1, 31)
    assert rows[("a", "x2")]["is_current"] and rows[("a", "x2")]["effective_start_date"] == D2
    # Same fingerprint: the untracked change is discarded.
    assert ("b", "y2") not in rows and rows[("b", "y")]["is_current"]
    # Absent keys stay current; new keys open versions; NULL keys open one every batch.
    assert rows[("c", "z")]["is_current"] and rows[("d", "w")]["is_current"]
    assert len([r for r in dim2.collect() if r["id"] is None]) == 2
    sks = [r["sk"] for r in dim2.collect()]
    assert len(sks) == len(set(sks))


def test_trade_amounts_are_exact_then_rounded_once(spark):
    df = spark.createDataFrame(
        [("BUY", Decimal("1"), Decimal("0.000050"), Decimal("0.999000"), Decimal("0"), Decimal("0"))],
        "trade_type string, quantity decimal(18,4), trade_price decimal(18,6), brokerage_rate decimal(10,6), "
        "tax_rate decimal(10,6), exchange_fee decimal(18,4)",
    )
    r = trade_amounts(df).first()
    # 1 x 0.00005 x 0.999 = 0.00004995 rounds to 0.0000, not 0.0001.
    assert r["brokerage_amount"] == Decimal("0.0000")
    assert r["gross_trade_amount"] == Decimal("0.0001")


def test_trade_amounts_match_decimal_arithmetic(spark):
    import random

    rng = random.Random(3)
    rows = []
    for _ in range(200):
        rows.append((
            rng.choice(["BUY", "SELL", "UNKNOWN"]),
            Decimal(rng.randint(1, 10**8)) / Decimal(10**4),
            Decimal(rng.randint(1, 10**9)) / Decimal(10**6),
            Decimal(rng.randint(0, 10**5)) / Decimal(10**6),
            Decimal(rng.randint(0, 10**5)) / Decimal(10**6),
            Decimal(rng.randint(0, 10**6)) / Decimal(10**4),
        ))
    df = spark.createDataFrame(
        rows,
        "trade_type string, quantity decimal(18,4), trade_price decimal(18,6), brokerage_rate decimal(10,6), "
        "tax_rate decimal(10,6), exchange_fee decimal(18,4)",
    )
    q4 = Decimal("0.0001")
    for r in trade_amounts(df).collect():
        gross = r["quantity"] * r["trade_price"]
        brk = gross * r["brokerage_rate"]
        tax = gross * r["tax_rate"]
        sign = {"BUY": 1, "SELL": -1}.get(r["trade_type"], 0)
        net = gross + sign * (brk + tax + r["exchange_fee"]) if sign > 0 else (gross - brk - tax - r["exchange_fee"] if sign < 0 else Decimal(0))
        assert r["gross_trade_amount"] == gross.quantize(q4, ROUND_HALF_UP)
        assert r["brokerage_amount"] == brk.quantize(q4, ROUND_HALF_UP)
        assert r["tax_amount"] == tax.quantize(q4, ROUND_HALF_UP)
        assert r["net_trade_amount"] == net.quantize(q4, ROUND_HALF_UP)
        assert r["signed_quantity"] == sign * r["quantity"]
