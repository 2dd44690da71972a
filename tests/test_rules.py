"""Silver rules: each passes, fails or is unknown as specified, in priority order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators.quality import REASON
from ledgerlake.plans.silver import SILVER_SPECS, evaluate, rejected_rows, valid_rows
from ledgerlake.sources.feeds import FEEDS

T0 = dt.datetime(2024, 1, 1, 9, 0)


def _bronze(spark, feed, rows):
    spec = FEEDS[feed]
    schema = spec.typed_schema()
    schema = schema.add("source_file_name", "string").add("file_row_number", "long").add("record_hash", "string")
    full = []
    for i, r in enumerate(rows):
        base = {c: None for c in spec.column_names}
        base.update({"created_at": T0, "updated_at": T0})
        base.update(r)
        full.append(tuple(base[c] for c in spec.column_names) + (f"f{i}.csv", i + 1, None))
    return spark.createDataFrame(full, schema)


def _reasons(spark, feed, rows, key):
    ev = evaluate(_bronze(spark, feed, rows), SILVER_SPECS[feed])
    return {r[key]: (r["dq_status"], r[REASON]) for r in ev.collect()}


def test_trade_rules_in_priority_order(spark):
    ok = dict(account_id="A", security_id="S", trade_date=T0, settlement_date=dt.date(2024, 1, 3),
              trade_type="buy", quantity=Decimal("1"), trade_price=Decimal("2"), trade_currency="usd",
              trade_status="Completed")
    rows = [
        dict(ok, trade_id="t_ok"),
        dict(ok, trade_id="t_type", trade_type="hold", quantity=Decimal("-1")),
        dict(ok, trade_id="t_qty", quantity=None),
        dict(ok, trade_id="t_price", trade_price=Decimal("0")),
        dict(ok, trade_id="t_settle_before", settlement_date=dt.date(2023, 12, 31)),
        dict(ok, trade_id="t_settle_missing", settlement_date=None),
        dict(ok, trade_id="t_ccy", trade_currency="US"),
        dict(ok, trade_id="t_ccy_null", trade_currency=None),
        dict(ok, trade_id="t_acct", account_id="  "),
        dict(ok, trade_id="t_sec", security_id=None),
        dict(ok, trade_id="t_status", trade_status="weird"),
        dict(ok, trade_id="t_null_then_false", trade_currency=None, trade_status="weird"),
        dict(ok, trade_id="t_no_trade_date", trade_date=None),
    ]
    got = _reasons(spark, "trades", rows, "trade_id")
    assert got["t_ok"] == ("VALID", None)
    assert got["t_type"] == ("REJECTED", "INVALID_TRADE_TYPE")
    assert got["t_qty"] == ("REJECTED", "INVALID_QUANTITY")
    assert got["t_price"] == ("REJECTED", "INVALID_TRADE_PRICE")
    assert got["t_settle_before"] == ("REJECTED", "INVALID_SETTLEMENT_DATE")
    assert got["t_settle_missing"] == ("REJECTED", "INVALID_SETTLEMENT_DATE")
    assert got["t_ccy"] == ("REJECTED", "INVALID_TRADE_CURRENCY")
    # A NULL rule rejects without a reason of its own.
    assert got["t_ccy_null"] == ("REJECTED", None)
    assert got["t_acct"] == ("REJECTED", "MISSING_ACCOUNT_ID")
    assert got["t_sec"] == ("REJECTED", "MISSING_SECURITY_ID")
    assert got["t_status"] == ("REJECTED", "INVALID_TRADE_STATUS")
    assert got["t_null_then_false"] == ("REJECTED", "INVALID_TRADE_STATUS")
    assert got["t_no_trade_date"] == ("REJECTED", None)


def test_customer_rules_and_standardisation(spark):
    # Made-up customers for the test.
    rows = [
        dict(customer_id="c1", customer_type="INDIVIDUAL", email=" Ada@Example.COM ", phone_number="(555) 010-0001",
             tax_identifier="000-11-0001", risk_profile="low"),
        dict(customer_id="c2", customer_type="INDIVIDUAL", email="not-an-email", phone_number="5550100002",
             tax_identifier="000-11-0002"),
        dict(customer_id="c3", customer_type="ORGANIZATION", email="ops@example.com", phone_number="12345",
             tax_identifier="000-11-0003", risk_profile="bold"),
        dict(customer_id="c4", customer_type="INDIVIDUAL", email="x@example.com", phone_number="5550100004",
             tax_identifier="000110004"),
        dict(customer_id="c5", customer_type="INDIVIDUAL", email=None, phone_number="5550100005",
             tax_identifier="000-11-0005"),
    ]
    got = _reasons(spark, "customers", rows, "customer_id")
    assert got == {
        "c1": ("VALID", None),
        "c2": ("REJECTED", "INVALID_EMAIL"),
        "c3": ("REJECTED", "INVALID_PHONE"),
        "c4": ("REJECTED", "INVALID_TAX_ID"),
        "c5": ("REJECTED", None),
    }
    spec = SILVER_SPECS["customers"]
    v = valid_rows(evaluate(_bronze(spark, "customers", rows), spec), spec).first()
    assert (v["email"], v["phone_number"], v["risk_profile"], v["first_name"]) == (
        "ada@example.com", "5550100001", "LOW", "UNKNOWN"
    )


def test_dedup_keeps_latest_and_drops_losers(spark):
    ok = dict(customer_type="INDIVIDUAL", phone_number="5550100001", email="a@b.co")
    rows = [
        dict(ok, customer_id="old", tax_identifier="111-11-1111", updated_at=dt.datetime(2024, 1, 1)),
        dict(ok, customer_id="new", tax_identifier="111-11-1111", updated_at=dt.datetime(2024, 2, 1)),
        dict(ok, customer_id="nulltime", tax_identifier="111-11-1111", updated_at=None),
    ]
    spec = SILVER_SPECS["customers"]
    ev = evaluate(_bronze(spark, "customers", rows), spec)
    assert [r["customer_id"] for r in ev.collect()] == ["new"]


def test_account_and_price_rules(spark):
    acc = dict(account_number="N1", base_currency="usd", opened_date=dt.date(2024, 1, 1))
    got = _reasons(spark, "accounts", [
        dict(acc, account_id="a_ok"),
        dict(acc, account_id="a_closed_before", account_number="N2", closed_date=dt.date(2023, 1, 1)),
        dict(acc, account_id="a_no_open", account_number="N3", opened_date=None, closed_date=dt.date(2024, 5, 1)),
        dict(acc, account_id="a_no_number", account_number=None),
    ], "account_id")
    assert got == {
        "a_ok": ("VALID", None),
        "a_closed_before": ("REJECTED", "INVALID_CLOSED_DATE"),
        "a_no_open": ("REJECTED", None),
        "a_no_number": ("REJECTED", "MISSING_ACCOUNT_NUMBER"),
    }
    p = dict(security_id="S", price_currency="eur", open_price=Decimal(1), high_price=Decimal(2),
             low_price=Decimal(1), close_price=Decimal(1), fx_rate_to_base=Decimal(1))
    got = _reasons(spark, "market_prices", [
        dict(p, price_id="p_ok", price_date=dt.date(2024, 1, 2)),
        dict(p, price_id="p_hl", price_date=dt.date(2024, 1, 3), high_price=Decimal("0.5")),
        dict(p, price_id="p_zero", price_date=dt.date(2024, 1, 4), close_price=Decimal(0)),
        dict(p, price_id="p_fx", price_date=dt.date(2024, 1, 5), fx_rate_to_base=Decimal(0)),
        dict(p, price_id="p_nodate", price_date=None),
    ], "price_id")
    assert got == {
        "p_ok": ("VALID", None),
        "p_hl": ("REJECTED", "HIGH_PRICE_LESS_THAN_LOW_PRICE"),
        "p_zero": ("REJECTED", "INVALID_PRICE_VALUE"),
        "p_fx": ("REJECTED", "INVALID_FX_RATE"),
        "p_nodate": ("REJECTED", "MISSING_PRICE_DATE"),
    }


def test_every_reason_occurs_on_landed_data(spark, landing):
    from ledgerlake.plans.bronze import bronze_table

    for feed, spec in SILVER_SPECS.items():
        rej = rejected_rows(evaluate(bronze_table(spark, landing, feed), spec), spec)
        seen = {r[0] for r in rej.select(REASON).distinct().collect()}
        codes = {r.code for r in spec.rules()}
        assert seen - {None} <= codes
        if feed == "trades":
            assert seen - {None} == codes
