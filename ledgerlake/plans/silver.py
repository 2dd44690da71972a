"""Silver: cleaned, standardised, deduplicated and validated feeds.

Every silver job runs the same steps over one bronze change set:
standardise, fingerprint, deduplicate (greatest ``updated_at``, NULL last,
then greatest file name and line number; the losers are dropped), evaluate
the feed's rules in priority order, classify, and split into the valid rows
(the new silver table) and the rejected rows (appended to the quarantine).

Feeds, domains and rules are declared as data in ``SILVER_SPECS``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.hashing import strict_hash, ts_text
from ledgerlake.functions.text import (
    blank_to_null,
    clean_phone,
    full_match,
    is_present,
    lower_trim,
    map_domain,
    positive,
    upper_trim,
)
from ledgerlake.operators.dedup import keep_latest, latest_first
from ledgerlake.operators.keys import assign_keys
from ledgerlake.operators.quality import (
    DQ_STATUS,
    REASON,
    Rule,
    classify,
    drop_flags,
    rule_flag,
    split_valid,
    with_rule_flags,
)
from ledgerlake.plans.bronze import FILE_ROW_NUMBER, SOURCE_FILE_NAME
from ledgerlake.sources.feeds import FEEDS, FeedSpec

# Allowed values of each coded column and what anything else becomes.
RISK_PROFILES = ("LOW", "MEDIUM", "HIGH")
ACCOUNT_TYPES = ("SAVINGS", "CURRENT", "INVESTMENT", "RETIREMENT", "LOAN")
ACCOUNT_STATUSES = ("ACTIVE", "INACTIVE", "CLOSED", "SUSPENDED")
SECURITY_TYPES = ("STOCK", "BOND", "ETF", "MUTUAL FUND", "OPTION", "FUTURE")
ASSET_CLASSES = ("EQUITY", "FIXED INCOME", "COMMODITY", "FOREX", "DERIVATIVE")
TRADE_TYPES = ("BUY", "SELL")
TRADE_STATUSES = ("COMPLETED", "PENDING", "FAILED", "CANCELLED")
TRANSACTION_TYPES = ("DEPOSIT", "WITHDRAWAL", "DIVIDEND", "FEE")
TRANSACTION_STATUSES = ("SUCCESS", "FAILED", "PENDING", "CANCELLED")


@dataclass(frozen=True)
class Domain:
    feed: str
    column: str
    allowed: tuple[str, ...]
    fallback: str


# The nine coded columns of the silver jobs.
DOMAINS = (
    Domain("customers", "risk_profile", RISK_PROFILES, "UNKNOWN"),
    Domain("accounts", "account_type", ACCOUNT_TYPES, "UNKNOWN"),
    Domain("accounts", "account_status", ACCOUNT_STATUSES, "UNKNOWN"),
    Domain("securities", "security_type", SECURITY_TYPES, "UNKNOWN"),
    Domain("securities", "asset_class", ASSET_CLASSES, "UNKNOWN"),
    Domain("trades", "trade_type", TRADE_TYPES, "UNKNOWN"),
    Domain("trades", "trade_status", TRADE_STATUSES, "INVALID"),
    Domain("cash_transactions", "transaction_type", TRANSACTION_TYPES, "UNKNOWN"),
    Domain("cash_transactions", "transaction_status", TRANSACTION_STATUSES, "INVALID"),
)

# Format checks used by the rules.
EMAIL_PATTERN = r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.+-]+$"
TAX_ID_PATTERN = r"^\d{3}-\d{2}-\d{4}$"
CURRENCY_PATTERN = r"^[A-Z]{3}$"
# Two letters and nine letters or digits: eleven characters in all.
ISIN_PATTERN = r"^[A-Z]{2}[A-Z0-9]{9}$"


def _domain(feed: str, column: str) -> Column:
    d = next(x for x in DOMAINS if x.feed == feed and x.column == column)
    return map_domain(F.col(column), d.allowed, d.fallback)


def mapped_value(d: Domain, raw: Column) -> Column:
    return map_domain(raw, d.allowed, d.fallback)


@dataclass(frozen=True)
class SilverSpec:
    feed: FeedSpec
    standardise: Callable[[], dict[str, Column]]
    dedup_keys: Callable[[], list[Column]]
    rules: Callable[[], list[Rule]]
    reject_columns: tuple[str, ...]
    surrogate_key: str | None = None
    dedup_key_names: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.feed.name

    def silver_columns(self) -> list[str]:
        cols = [*self.feed.column_names, "record_hash", DQ_STATUS]
        return [self.surrogate_key, *cols] if self.surrogate_key else cols


def _customers_std() -> dict[str, Column]:
    individual = F.col("customer_type") == "INDIVIDUAL"
    organisation = F.col("customer_type") == "ORGANIZATION"
    return {
        "email": lower_trim(F.col("email")),
        "phone_number": clean_phone(F.col("phone_number")),
        "risk_profile": _domain("customers", "risk_profile"),
        "first_name": F.when(individual & F.col("first_name").isNull(), F.lit("UNKNOWN")).otherwise(
            F.col("first_name")
        ),
        "last_name": F.when(individual & F.col("last_name").isNull(), F.lit("UNKNOWN")).otherwise(
            F.col("last_name")
        ),
        "organization_name": F.when(
            organisation & F.col("organization_name").isNull(), F.lit("UNKNOWN_ORG")
        ).otherwise(F.col("organization_name")),
    }


def _customers_rules() -> list[Rule]:
    return [
        Rule(1, "INVALID_EMAIL", full_match(F.col("email"), EMAIL_PATTERN)),
        Rule(2, "INVALID_PHONE", F.length("phone_number") == 10),
        Rule(3, "INVALID_TAX_ID", full_match(F.col("tax_identifier"), TAX_ID_PATTERN)),
    ]


def _accounts_std() -> dict[str, Column]:
    return {
        "account_type": _domain("accounts", "account_type"),
        "account_status": _domain("accounts", "account_status"),
        "base_currency": upper_trim(F.col("base_currency")),
        "advisor_code": F.coalesce(blank_to_null(F.col("advisor_code")), F.lit("UNASSIGNED")),
    }


def _accounts_rules() -> list[Rule]:
    return [
        Rule(1, "INVALID_BASE_CURRENCY", full_match(F.col("base_currency"), CURRENCY_PATTERN)),
        Rule(
            2,
            "INVALID_CLOSED_DATE",
            F.when(F.col("closed_date").isNull(), F.lit(True)).otherwise(
                F.col("closed_date") >= F.col("opened_date")
            ),
        ),
        Rule(3, "MISSING_ACCOUNT_NUMBER", is_present(F.col("account_number"))),
    ]


def _securities_std() -> dict[str, Column]:
    sec_type = _domain("securities", "security_type")
    return {
        "security_symbol": upper_trim(F.col("security_symbol")),
        "isin_code": upper_trim(F.col("isin_code")),
        "currency": upper_trim(F.col("currency")),
        "security_type": sec_type,
        "asset_class": _domain("securities", "asset_class"),
        "coupon_rate": F.when(
            F.col("coupon_rate").isNull() & (sec_type != "BOND"), F.lit(0).cast("decimal(10,4)")
        ).otherwise(F.col("coupon_rate")),
    }


def _securities_rules() -> list[Rule]:
    return [
        Rule(1, "INVALID_ISIN_CODE", full_match(F.col("isin_code"), ISIN_PATTERN)),
        Rule(2, "INVALID_CURRENCY", full_match(F.col("currency"), CURRENCY_PATTERN)),
        Rule(
            3,
            "MISSING_MATURITY_DATE_FOR_BOND",
            (F.col("security_type") != "BOND") | F.col("maturity_date").isNotNull(),
        ),
        Rule(4, "INVALID_FACE_VALUE", positive(F.col("face_value"))),
        Rule(5, "MISSING_EXCHANGE_CODE", is_present(F.col("exchange_code"))),
        Rule(6, "MISSING_SECURITY_NAME", is_present(F.col("security_name"))),
    ]


def _trades_std() -> dict[str, Column]:
    return {
        "trade_type": _domain("trades", "trade_type"),
        "trade_status": _domain("trades", "trade_status"),
        "trade_currency": upper_trim(F.col("trade_currency")),
        "brokerage_rate": F.coalesce("brokerage_rate", F.lit(0).cast("decimal(10,6)")),
        "tax_rate": F.coalesce("tax_rate", F.lit(0).cast("decimal(10,6)")),
        "exchange_fee": F.coalesce("exchange_fee", F.lit(0).cast("decimal(18,4)")),
    }


def _trades_rules() -> list[Rule]:
    settle = F.col("settlement_date")
    return [
        Rule(1, "INVALID_TRADE_TYPE", F.col("trade_type") != "UNKNOWN"),
        Rule(2, "INVALID_QUANTITY", positive(F.col("quantity"))),
        Rule(3, "INVALID_TRADE_PRICE", positive(F.col("trade_price"))),
        Rule(
            4,
            "INVALID_SETTLEMENT_DATE",
            F.when(settle.isNull(), F.lit(False)).otherwise(settle >= F.to_date("trade_date")),
        ),
        Rule(5, "INVALID_TRADE_CURRENCY", full_match(F.col("trade_currency"), CURRENCY_PATTERN)),
        Rule(6, "MISSING_ACCOUNT_ID", is_present(F.col("account_id"))),
        Rule(7, "MISSING_SECURITY_ID", is_present(F.col("security_id"))),
        Rule(8, "INVALID_TRADE_STATUS", F.col("trade_status") != "INVALID"),
    ]


def _cash_std() -> dict[str, Column]:
    return {
        "transaction_type": _domain("cash_transactions", "transaction_type"),
        "transaction_status": _domain("cash_transactions", "transaction_status"),
        "currency": upper_trim(F.col("currency")),
        "fee_amount": F.coalesce("fee_amount", F.lit(0).cast("decimal(18,4)")),
    }


def _cash_rules() -> list[Rule]:
    return [
        Rule(1, "INVALID_CURRENCY", full_match(F.col("currency"), CURRENCY_PATTERN)),
        Rule(2, "INVALID_AMOUNT", positive(F.col("amount"))),
        Rule(3, "INVALID_TRANSACTION_STATUS", F.col("transaction_status") != "INVALID"),
        Rule(4, "MISSING_REFERENCE_NUMBER", is_present(F.col("reference_number"))),
    ]


def _prices_std() -> dict[str, Column]:
    return {
        "price_currency": upper_trim(F.col("price_currency")),
        "adjusted_close_price": F.coalesce("adjusted_close_price", "close_price"),
    }


def _prices_rules() -> list[Rule]:
    return [
        Rule(1, "INVALID_PRICE_CURRENCY", full_match(F.col("price_currency"), CURRENCY_PATTERN)),
        Rule(
            2,
            "HIGH_PRICE_LESS_THAN_LOW_PRICE",
            F.coalesce(F.col("high_price") >= F.col("low_price"), F.lit(False)),
        ),
        Rule(
            3,
            "INVALID_PRICE_VALUE",
            positive(
                F.col("open_price"),
                F.col("high_price"),
                F.col("low_price"),
                F.col("close_price"),
                F.col("adjusted_close_price"),
            ),
        ),
        Rule(4, "INVALID_FX_RATE", positive(F.col("fx_rate_to_base"))),
        Rule(5, "MISSING_SECURITY_ID", is_present(F.col("security_id"))),
        Rule(6, "MISSING_PRICE_DATE", F.col("price_date").isNotNull()),
    ]


def _without(spec: FeedSpec, *drop: str) -> tuple[str, ...]:
    return tuple(c for c in spec.column_names if c not in drop)


SILVER_SPECS: dict[str, SilverSpec] = {
    "customers": SilverSpec(
        FEEDS["customers"],
        _customers_std,
        lambda: [F.coalesce("tax_identifier", "email")],
        _customers_rules,
        ("customer_id", "email", "phone_number", "tax_identifier"),
        surrogate_key="customer_sk",
    ),
    "accounts": SilverSpec(
        FEEDS["accounts"],
        _accounts_std,
        lambda: [F.col("account_number")],
        _accounts_rules,
        _without(FEEDS["accounts"], "created_at", "updated_at"),
    ),
    "securities": SilverSpec(
        FEEDS["securities"],
        _securities_std,
        lambda: [F.col("isin_code")],
        _securities_rules,
        tuple(FEEDS["securities"].column_names),
    ),
    "trades": SilverSpec(
        FEEDS["trades"],
        _trades_std,
        lambda: [F.col("trade_id")],
        _trades_rules,
        tuple(FEEDS["trades"].column_names),
    ),
    "cash_transactions": SilverSpec(
        FEEDS["cash_transactions"],
        _cash_std,
        lambda: [F.col("reference_number")],
        _cash_rules,
        tuple(FEEDS["cash_transactions"].column_names),
    ),
    "market_prices": SilverSpec(
        FEEDS["market_prices"],
        _prices_std,
        lambda: [F.col("security_id"), F.col("price_date")],
        _prices_rules,
        tuple(FEEDS["market_prices"].column_names),
    ),
}


def standardise(changes: DataFrame, spec: SilverSpec) -> DataFrame:
    """Standardised values plus the silver fingerprint of id and timestamps."""
    feed = spec.feed
    std = changes.withColumns(spec.standardise())
    return std.withColumn(
        "record_hash",
        strict_hash(
            F.col(feed.key), ts_text(F.col("created_at")), ts_text(F.col("updated_at")), sep="|"
        ),
    )


def deduplicate(std: DataFrame, spec: SilverSpec, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per dedup key (per ``within`` group): the latest, file name and line as tiebreak."""
    return keep_latest(
        std,
        [*within, *spec.dedup_keys()],
        latest_first("updated_at", SOURCE_FILE_NAME, FILE_ROW_NUMBER),
    )


def evaluate(
    changes: DataFrame, spec: SilverSpec, keep_flags: bool = False, within: tuple[str, ...] = ()
) -> DataFrame:
    """Standardised, deduplicated rows with ``dq_status`` and ``rejection_reason``.

    ``within`` names columns that separate independent batches, so many
    batches are cleaned in one pass exactly as each would be alone.
    """
    rules = spec.rules()
    deduped = deduplicate(standardise(changes, spec), spec, within)
    staged = classify(with_rule_flags(deduped, rules), rules)
    return staged if keep_flags else drop_flags(staged, rules)


def valid_rows(evaluated: DataFrame, spec: SilverSpec, key_start: Column | int = 1) -> DataFrame:
    """The silver table: valid rows, in the silver column order."""
    valid, _ = split_valid(evaluated)
    if spec.surrogate_key:
        order = [spec.feed.key, SOURCE_FILE_NAME, FILE_ROW_NUMBER]
        valid = assign_keys(valid, spec.surrogate_key, order, key_start)
    return valid.select(*spec.silver_columns())


def rejected_rows(evaluated: DataFrame, spec: SilverSpec) -> DataFrame:
    """Quarantined rows: the feed's reject columns and the reason code."""
    _, rejected = split_valid(evaluated)
    return rejected.select(*spec.reject_columns, REASON)


def silver_split(changes: DataFrame, spec: SilverSpec) -> tuple[DataFrame, DataFrame]:
    ev = evaluate(changes, spec)
    return valid_rows(ev, spec), rejected_rows(ev, spec)


def rule_outcomes(changes: DataFrame, spec: SilverSpec) -> DataFrame:
    """Per rule: rows passed, failed and unknown, and rows it is the reason for."""
    rules = spec.rules()
    ev = evaluate(changes, spec, keep_flags=True)
    aggs = []
    for r in rules:
        f = F.col(rule_flag(r))
        aggs += [
            F.count_if(f).alias(f"p{r.number}"),
            F.count_if(~f).alias(f"f{r.number}"),
            F.count_if(f.isNull()).alias(f"u{r.number}"),
            F.count_if(F.col(REASON) == r.code).alias(f"r{r.number}"),
        ]
    wide = ev.agg(*aggs)
    stack = ", ".join(
        f"{r.number}, '{r.code}', p{r.number}, f{r.number}, u{r.number}, r{r.number}" for r in rules
    )
    return wide.selectExpr(
        f"'{spec.name}' as feed",
        f"stack({len(rules)}, {stack}) as (rule_no, reason_code, passed, failed, unknown, first_failure)",
    ).select(
        "feed",
        F.col("rule_no").cast("int"),
        "reason_code",
        *[F.col(c).cast("bigint") for c in ("passed", "failed", "unknown", "first_failure")],
    )


def silver_table(spark, landing_dir: str, feed: str) -> DataFrame:
    """Silver rows of a one-batch load: every bronze row taken as new."""
    from ledgerlake.plans.bronze import bronze_table

    spec = SILVER_SPECS[feed]
    return valid_rows(evaluate(bronze_table(spark, landing_dir, feed), spec), spec)


def rejects_table(spark, landing_dir: str, feed: str) -> DataFrame:
    """Quarantined rows of a one-batch load, with the first failing rule's code."""
    from ledgerlake.plans.bronze import bronze_table

    spec = SILVER_SPECS[feed]
    return rejected_rows(evaluate(bronze_table(spark, landing_dir, feed), spec), spec)


def silver_customers(spark, landing_dir: str) -> DataFrame:
    """Valid customers, deduplicated on tax id (else email), with a surrogate key."""
    return silver_table(spark, landing_dir, "customers")


def silver_accounts(spark, landing_dir: str) -> DataFrame:
    """Valid accounts, deduplicated on account number."""
    return silver_table(spark, landing_dir, "accounts")


def silver_securities(spark, landing_dir: str) -> DataFrame:
    """Valid securities, deduplicated on the upper-cased ISIN."""
    return silver_table(spark, landing_dir, "securities")


def silver_trades(spark, landing_dir: str) -> DataFrame:
    """Valid trades, deduplicated on trade id."""
    return silver_table(spark, landing_dir, "trades")


def silver_cash_transactions(spark, landing_dir: str) -> DataFrame:
    """Valid cash transactions, deduplicated on reference number."""
    return silver_table(spark, landing_dir, "cash_transactions")


def silver_market_prices(spark, landing_dir: str) -> DataFrame:
    """Valid prices, one per security and price date."""
    return silver_table(spark, landing_dir, "market_prices")


def rejects_customers(spark, landing_dir: str) -> DataFrame:
    """Customers failing email, phone or tax-id checks."""
    return rejects_table(spark, landing_dir, "customers")


def rejects_accounts(spark, landing_dir: str) -> DataFrame:
    """Accounts failing currency, closing-date or account-number checks."""
    return rejects_table(spark, landing_dir, "accounts")


def rejects_securities(spark, landing_dir: str) -> DataFrame:
    """Securities failing ISIN, currency, maturity, face-value, exchange or name checks."""
    return rejects_table(spark, landing_dir, "securities")


def rejects_trades(spark, landing_dir: str) -> DataFrame:
    """Trades failing type, quantity, price, settlement, currency, id or status checks."""
    return rejects_table(spark, landing_dir, "trades")


def rejects_cash_transactions(spark, landing_dir: str) -> DataFrame:
    """Cash transactions failing currency, amount, status or reference checks."""
    return rejects_table(spark, landing_dir, "cash_transactions")


def rejects_market_prices(spark, landing_dir: str) -> DataFrame:
    """Prices failing currency, range, value, FX-rate, id or date checks."""
    return rejects_table(spark, landing_dir, "market_prices")
