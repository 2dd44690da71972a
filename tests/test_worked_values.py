"""Small built tables with worked values for what each layer adds: lineage, silver rows, dimensions, facts, positions and load reports."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal as D

from ledgerlake.plans import gold, monitoring
from ledgerlake.plans.bronze import parse_landed, pick_per_key
from ledgerlake.plans.silver import SILVER_SPECS, evaluate, rejected_rows, valid_rows
from ledgerlake.sources.feeds import FEEDS

DAY = dt.date(2024, 5, 6)
NOON = dt.datetime(2024, 5, 6, 12, 0)


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def table(spark, schema, rows):
    """Rows given as dicts; missing columns are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def silver_table(spark, feed, rows):
    return table(spark, FEEDS[feed].typed_schema(), rows)


def bronze_table(spark, feed, rows):
    schema = FEEDS[feed].typed_schema().add("source_file_name", "string").add("file_row_number", "long").add("record_hash", "string")
    return table(spark, schema, [{"source_file_name": "f", "file_row_number": k} | r for k, r in enumerate(rows)])


def test_bronze_keeps_one_row_per_key_with_its_place_and_fingerprint(spark):
    spec = FEEDS["accounts"]
    columns = [*spec.column_names, "source_file", "file_row"]
    base = {"created_at": "1/2/2024 8:00", "updated_at": "1/3/2024 9:30"}
    rows = [
        base | {"account_id": " A1 ", "source_file": "a", "file_row": 1},
        base | {"account_id": "A1", "source_file": "b", "file_row": 1},
        base | {"account_id": "A1", "source_file": "b", "file_row": 2},
        base | {"account_id": "A1", "source_file": "c", "file_row": 9, "opened_date": "soon"},
        base | {"account_id": "A2", "source_file": "a", "file_row": 4, "updated_at": None},
        base | {"account_id": "A3", "source_file": "a", "file_row": 5, "opened_date": "soon"},
    ]
    landed = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} {'long' if c == 'file_row' else 'string'}" for c in columns))
    got = {r.account_id: r for r in pick_per_key(parse_landed(landed, spec), spec).collect()}
    assert {k: (r.source_file_name, r.file_row_number) for k, r in got.items()} == {"A1": ("b", 2), "A2": ("a", 4)}
    assert got["A1"].updated_at == dt.datetime(2024, 1, 3, 9, 30)
    assert got["A1"].record_hash == md5("A11/2/2024 8:001/3/2024 9:30") and got["A2"].record_hash is None


def test_silver_securities(spark):
    good = {"security_name": "One", "isin_code": " us012345678", "security_type": "stock", "asset_class": "Equity", "exchange_code": "X",
            "currency": "usd", "face_value": D(1), "created_at": NOON, "updated_at": NOON}
    rows = [
        good | {"security_id": "old", "updated_at": dt.datetime(2024, 1, 1)},
        good | {"security_id": "S1"},
        good | {"security_id": "bond", "isin_code": "US000000001", "security_type": "BOND"},
        good | {"security_id": "free", "isin_code": "US000000002", "face_value": D(0)},
        good | {"security_id": "short", "isin_code": "US1"},
        good | {"security_id": "place", "isin_code": "US000000003", "exchange_code": " "},
        good | {"security_id": "name", "isin_code": "US000000004", "security_name": None},
        good | {"security_id": "odd", "isin_code": "US000000005", "security_type": "coin", "coupon_rate": D(2)},
    ]
    spec = SILVER_SPECS["securities"]
    done = evaluate(bronze_table(spark, "securities", rows), spec)
    kept = {r.security_id: (r.isin_code, r.security_type, r.asset_class, r.currency, r.coupon_rate) for r in valid_rows(done, spec).collect()}
    assert kept == {"S1": ("US012345678", "STOCK", "EQUITY", "USD", D(0)), "odd": ("US000000005", "UNKNOWN", "EQUITY", "USD", D(2))}
    assert {r.security_id: r.rejection_reason for r in rejected_rows(done, spec).collect()} == {
        "bond": "MISSING_MATURITY_DATE_FOR_BOND", "free": "INVALID_FACE_VALUE", "short": "INVALID_ISIN_CODE",
        "place": "MISSING_EXCHANGE_CODE", "name": "MISSING_SECURITY_NAME",
    }


def test_silver_cash_transactions(spark):
    good = {"amount": D(5), "currency": " eur", "transaction_type": "deposit", "transaction_status": "success", "created_at": NOON, "updated_at": NOON}
    rows = [
        good | {"cash_transaction_id": "C1", "reference_number": "R1"},
        good | {"cash_transaction_id": "C2", "reference_number": "R2", "transaction_type": "gift", "fee_amount": D(1)},
        good | {"cash_transaction_id": "none", "reference_number": "R3", "amount": D(0)},
        good | {"cash_transaction_id": "state", "reference_number": "R4", "transaction_status": "lost"},
        good | {"cash_transaction_id": "ref", "reference_number": None},
        good | {"cash_transaction_id": "money", "reference_number": "R5", "currency": "euro"},
    ]
    spec = SILVER_SPECS["cash_transactions"]
    done = evaluate(bronze_table(spark, "cash_transactions", rows), spec)
    kept = {r.cash_transaction_id: r for r in valid_rows(done, spec).collect()}
    assert {k: (r.transaction_type, r.transaction_status, r.currency, r.fee_amount) for k, r in kept.items()} == {
        "C1": ("DEPOSIT", "SUCCESS", "EUR", D(0)), "C2": ("UNKNOWN", "SUCCESS", "EUR", D(1)),
    }
    assert kept["C1"].record_hash == md5("C1|2024-05-06 12:00:00.000|2024-05-06 12:00:00.000")
    assert {r.cash_transaction_id: r.rejection_reason for r in rejected_rows(done, spec).collect()} == {
        "none": "INVALID_AMOUNT", "state": "INVALID_TRANSACTION_STATUS", "ref": "MISSING_REFERENCE_NUMBER", "money": "INVALID_CURRENCY",
    }


def test_customer_dimension(spark):
    # Made-up customers for the test.
    silver = silver_table(spark, "customers", [
        {"customer_id": "C1", "customer_type": "INDIVIDUAL", "first_name": "Ada", "email": "ada@example.com", "risk_profile": "HIGH"},
        {"customer_id": "C2", "customer_type": "ORGANIZATION", "organization_name": "Mill", "first_name": "Not", "last_name": "Used"},
        {"customer_id": "C3"},
    ])
    rows, expired, inserted = gold.load_dimension(None, silver, gold.DIM_CUSTOMER, DAY)
    got = {r.customer_id: r for r in rows.collect()}
    assert {k: r.customer_display_name for k, r in got.items()} == {"C1": "Ada ", "C2": "Mill", "C3": "UNKNOWN"}
    last = got["C3"]
    assert (last.customer_type, last.email, last.phone_number, last.tax_identifier, last.risk_profile, last.kyc_status) == ("UNKNOWN", "NA", "NA", "NA", "LOW", "PENDING")
    assert {k: r.record_hash for k, r in got.items()} == {"C1": md5("C1|ada@example.com"), "C2": md5("C2|"), "C3": md5("C3|")}
    assert all(r.is_current and r.effective_start_date == DAY for r in got.values()) and expired.count() == 0 and inserted.count() == 3


def test_account_and_security_dimensions(spark):
    account = gold.load_dimension(None, silver_table(spark, "accounts", [{"account_id": "A1", "opened_date": DAY}]), gold.DIM_ACCOUNT, DAY)[0].first()
    assert (account.customer_id, account.account_number, account.account_type, account.account_status) == ("UNKNOWN", "UNKNOWN", "UNKNOWN", "ACTIVE")
    assert (account.base_currency, account.opened_date, account.closed_date, account.advisor_code) == ("USD", DAY, None, "NA")
    assert account.record_hash == md5("A1||||")
    rows = [{"security_id": "S1", "isin_code": "I", "exchange_code": "X", "face_value": D("2.5")}]
    security = gold.load_dimension(None, silver_table(spark, "securities", rows), gold.DIM_SECURITY, DAY)[0].first()
    assert (security.security_name, security.isin_code, security.currency, security.face_value, security.coupon_rate) == ("UNKNOWN", "I", "USD", D("2.5"), D(0))
    assert security.record_hash == md5("S1|I|X")


def stored_dimensions(spark):
    """A1 belongs to C1 and has an expired version; A2 has two current versions; A3's customer is unknown."""
    accounts = spark.createDataFrame(
        [(10, "A1", False, "C9"), (11, "A1", True, "C1"), (20, "A2", True, "C1"), (21, "A2", True, "C2"), (30, "A3", True, "C7")],
        "account_sk long, account_id string, is_current boolean, customer_id string",
    )
    customers = spark.createDataFrame([(1, "C1", True), (2, "C2", True), (9, "C9", False)], "customer_sk long, customer_id string, is_current boolean")
    securities = spark.createDataFrame([(5, "S1", True), (6, "S2", False)], "security_sk long, security_id string, is_current boolean")
    return accounts, customers, securities


def test_trade_facts(spark):
    accounts, customers, securities = stored_dimensions(spark)
    trade = {"trade_type": "SELL", "quantity": D(3), "trade_price": D("2.5"), "brokerage_rate": D("0.1"), "tax_rate": D("0.02"), "exchange_fee": D(1), "trade_date": NOON}
    silver = silver_table(spark, "trades", [
        trade | {"trade_id": "T1", "account_id": "A1", "security_id": "S1"},
        trade | {"trade_id": "T2", "account_id": "A2", "security_id": "S2", "trade_type": "BUY"},
        trade | {"trade_id": "T3", "account_id": "A3", "security_id": None},
        trade | {"trade_id": "T4", "account_id": "nobody"},
        trade | {"trade_id": "loaded", "account_id": "A1"},
        {"trade_id": None},
    ])
    loaded = spark.createDataFrame([("loaded",), (None,)], "trade_id string")
    rows = gold.load_fact_trade(loaded, silver, accounts, customers, securities, 100).collect()
    keys = sorted((r.trade_id or "", r.account_sk, r.customer_sk, r.security_sk) for r in rows)
    assert keys == [("", -1, -1, -1), ("T1", 11, 1, 5), ("T2", 20, 1, -1), ("T2", 21, 2, -1), ("T3", 30, -1, -1), ("T4", -1, -1, -1)]
    assert len({r.trade_sk for r in rows}) == 6 and min(r.trade_sk for r in rows) >= 100
    amounts = {r.trade_id: (r.gross_trade_amount, r.brokerage_amount, r.tax_amount, r.net_trade_amount, r.signed_quantity) for r in rows}
    assert amounts["T1"] == (D("7.5"), D("0.75"), D("0.15"), D("5.6"), D(-3))
    assert amounts["T2"] == (D("7.5"), D("0.75"), D("0.15"), D("9.4"), D(3))
    empty = next(r for r in rows if r.trade_id is None)
    assert (empty.trade_type, empty.trade_currency, empty.trade_status, empty.net_trade_amount) == ("UNKNOWN", "USD", "PENDING", D(0))


def test_cash_facts(spark):
    accounts, customers, _ = stored_dimensions(spark)
    kinds = {"DEPOSIT": 10, "DIVIDEND": 10, "WITHDRAWAL": -10, "FEE": -10, "OTHER": 0}
    rows = [{"cash_transaction_id": kind, "account_id": "A1", "transaction_type": kind, "amount": D(10), "fee_amount": D("0.5"), "transaction_date": NOON} for kind in kinds]
    silver = silver_table(spark, "cash_transactions", [*rows, {"account_id": "A3"}, rows[0] | {"cash_transaction_id": "loaded"}])
    got = {r.cash_transaction_id: r for r in gold.load_fact_cash(spark.createDataFrame([("loaded",)], "cash_transaction_id string"), silver, accounts, customers).collect()}
    empty = got.pop("UNKNOWN")
    assert (empty.account_sk, empty.customer_sk, empty.net_cash_amount, empty.currency) == (30, -1, D(0), "USD")
    assert {k: r.signed_cash_flow for k, r in got.items()} == kinds
    assert all((r.account_sk, r.customer_sk, r.net_cash_amount, r.transaction_date) == (11, 1, D("9.5"), DAY) for r in got.values())


def test_positions(spark):
    _, _, securities = stored_dimensions(spark)
    trades = spark.createDataFrame(
        [(11, 1, 5, "BUY", D(4), D(40), D(4)), (11, 1, 5, "BUY", D(6), D(90), D(6)), (11, 1, 5, "SELL", D(5), D(80), D(-5)), (11, 1, 6, "BUY", D(1), D(7), D(1)), (20, 1, 5, "SELL", D(2), D(30), D(-2))],
        "account_sk long, customer_sk long, security_sk long, trade_type string, quantity decimal(18,4), gross_trade_amount decimal(18,4), signed_quantity decimal(18,4)",
    )
    prices = silver_table(spark, "market_prices", [
        {"security_id": "S1", "price_date": DAY, "adjusted_close_price": D(20), "price_currency": "EUR", "fx_rate_to_base": D("1.5")},
        {"security_id": "S1", "price_date": dt.date(2024, 1, 1), "adjusted_close_price": D(99), "price_currency": "EUR", "fx_rate_to_base": D(1)},
        {"security_id": "S2", "price_date": DAY, "adjusted_close_price": D(99), "price_currency": "EUR", "fx_rate_to_base": D(1)},
    ])
    rows = gold.position_rows(trades, securities, prices, DAY)
    got = {(r.account_sk, r.security_sk): r for r in rows.collect()}
    held = got[11, 5]
    # 10 units bought for 130, 5 of them left, worth 20 x 1.5 each
    assert (held.total_buy_quantity, held.total_sell_quantity, held.net_quantity, held.average_buy_price, held.cost_basis_amount) == (10, 5, 5, 13, 65)
    assert (held.market_price, held.market_value, held.unrealized_gain_loss, held.unrealized_gain_loss_pct) == (20, 150, 85, D("130.7692"))
    assert (held.portfolio_weight_pct, held.base_currency, held.position_date) == (100, "EUR", DAY)
    # the current rows don't hold the second security, so it has no price
    assert (got[11, 6].market_value, got[11, 6].unrealized_gain_loss, got[11, 6].portfolio_weight_pct, got[11, 6].base_currency) == (0, -7, 0, None)
    short = got[20, 5]
    assert (short.net_quantity, short.market_value, short.average_buy_price, short.cost_basis_amount, short.unrealized_gain_loss) == (-2, -60, None, None, None)
    stored = rows.where("account_sk = 11 and security_sk = 5")
    assert gold.load_positions(stored, rows).count() == 2


def test_load_history_reports(spark, tmp_path):
    at = lambda day: dt.datetime(2024, 1, day)
    files = "file_path string, feed_name string, modified_at timestamp_ntz"
    landed = [("Trades/a.csv", "TRADES", at(1)), ("Trades/b.csv", "TRADES", at(6)), ("Trades/c.csv", "TRADES", at(7)), ("Trades/b.csv", "TRADES", at(8)), ("Accounts/d.csv", "ACCOUNTS", at(1))]
    loaded = [("Trades/a.csv", at(1)), ("Trades/b.csv", at(6))]
    audit = [
        ("1", "bronze.trades", at(2), at(3), "SUCCESS", None), ("2", "bronze.trades", at(4), at(5), "SUCCESS", None), ("3", "bronze.trades", at(6), None, "RUNNING", None),
        ("4", "bronze.trades", at(1), at(2), "FAILED", "early"), ("5", "bronze.accounts", at(2), at(3), "FAILED", "late"),
    ]
    spark.createDataFrame(landed, files).write.parquet(f"{tmp_path}/landed_files.parquet")
    spark.createDataFrame(loaded, "file_path string, modified_at timestamp_ntz").write.parquet(f"{tmp_path}/loaded_files.parquet")
    schema = "job_id string, target_object string, start_time timestamp_ntz, end_time timestamp_ntz, job_status string, error_message string"
    spark.createDataFrame(audit, schema).write.parquet(f"{tmp_path}/load_audit.parquet")

    marks = {tuple(r) for r in monitoring.last_success_marks(spark, str(tmp_path)).collect()}
    assert marks == {("bronze.trades", at(5), 2, 1, 1), ("bronze.accounts", dt.datetime(1900, 1, 1), 0, 1, 0)}
    new = {(r.file_path, r.modified_at) for r in monitoring.new_files(spark, str(tmp_path)).collect()}
    # b was loaded once but has changed since
    assert new == {("Trades/b.csv", at(8)), ("Trades/c.csv", at(7)), ("Accounts/d.csv", at(1))}
    summary = {r.feed_name: (r.pending_files, r.file_names, r.loaded_names) for r in monitoring.pending_file_summary(spark, str(tmp_path)).collect()}
    assert summary == {"TRADES": (2, ["b.csv", "c.csv"], 2), "ACCOUNTS": (1, ["d.csv"], 0)}
    assert {r.job_id for r in monitoring.unfinished_runs(spark, str(tmp_path)).collect()} == {"3", "5"}


def test_duplicate_keys_count_payloads_without_shuffling_them(spark, tmp_path):
    for feed, spec in FEEDS.items():
        columns = [*spec.column_names, "source_file", "file_row"]
        rows = []
        if feed == "accounts":
            rows = [
                {"account_id": "A1", "customer_id": "C", "account_number": None},
                {"account_id": "A1", "customer_id": "C", "account_number": None},  # the same payload again
                {"account_id": "A1", "customer_id": None, "account_number": "C"},
                {"account_id": "A1", "customer_id": "C", "account_number": ""},
                {"account_id": "A1", "customer_id": "C-", "account_number": None, "updated_at": "u"},
                {"account_id": "A2"},
            ]
        rows = [{"source_file": f"f{k % 2}", "file_row": k} | r for k, r in enumerate(rows)]
        schema = ", ".join(f"{c} {'long' if c == 'file_row' else 'string'}" for c in columns)
        spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema).write.parquet(f"{tmp_path}/{spec.raw_table}.parquet")
    report = monitoring.duplicate_key_report(spark, str(tmp_path))
    assert [tuple(r) for r in report.collect()] == [("accounts", "A1", 5, 2, 4, 1)]
    assert "struct" not in report._jdf.queryExecution().optimizedPlan().toString()
