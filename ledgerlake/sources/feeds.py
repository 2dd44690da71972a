"""Declarative definitions of the six landed feeds.

Each feed is a comma-separated file with a header line whose fields bind by
position. The spec lists the typed columns in file order; the first column is
the business key used by the bronze upsert.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STRING = "string"
TIMESTAMP = "timestamp_ntz"
DATE = "date"


@dataclass(frozen=True)
class FeedSpec:
    """One landed feed.

    ``columns`` holds ``(name, type)`` pairs in file order, where the type is a
    Spark SQL type string. ``lenient`` names columns whose unparsable values
    become NULL instead of failing the row; ``iso_dates`` names date columns
    that also accept ``yyyy-MM-dd``.
    """

    name: str
    feed_name: str
    folder: str
    columns: tuple[tuple[str, str], ...]
    lenient: frozenset[str] = field(default_factory=frozenset)
    iso_dates: frozenset[str] = field(default_factory=frozenset)

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def bronze_target(self) -> str:
        return f"bronze.{self.name}"

    @property
    def job_name(self) -> str:
        return f"LOAD_BRONZE_{self.feed_name}"

    def text_schema(self) -> T.StructType:
        """All-string schema used to read the landed text positionally."""
        return T.StructType([T.StructField(c, T.StringType()) for c in self.column_names])

    def typed_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, T._parse_datatype_string(t)) for c, t in self.columns]
        )


CUSTOMERS = FeedSpec(
    name="customers",
    feed_name="CUSTOMERS",
    folder="Customers",
    columns=(
        ("customer_id", STRING),
        ("customer_type", STRING),
        ("first_name", STRING),
        ("last_name", STRING),
        ("organization_name", STRING),
        ("email", STRING),
        ("phone_number", STRING),
        ("tax_identifier", STRING),
        ("risk_profile", STRING),
        ("kyc_status", STRING),
        ("created_at", TIMESTAMP),
        ("updated_at", TIMESTAMP),
    ),
)

ACCOUNTS = FeedSpec(
    name="accounts",
    feed_name="ACCOUNTS",
    folder="Accounts",
    columns=(
        ("account_id", STRING),
        ("customer_id", STRING),
        ("account_number", STRING),
        ("account_type", STRING),
        ("account_status", STRING),
        ("base_currency", STRING),
        ("opened_date", DATE),
        ("closed_date", DATE),
        ("advisor_code", STRING),
        ("created_at", TIMESTAMP),
        ("updated_at", TIMESTAMP),
    ),
)

SECURITIES = FeedSpec(
    name="securities",
    feed_name="SECURITIES",
    folder="Securities",
    columns=(
        ("security_id", STRING),
        ("security_symbol", STRING),
        ("security_name", STRING),
        ("isin_code", STRING),
        ("security_type", STRING),
        ("asset_class", STRING),
        ("exchange_code", STRING),
        ("currency", STRING),
        ("face_value", "decimal(18,4)"),
        ("coupon_rate", "decimal(10,4)"),
        ("maturity_date", DATE),
        ("created_at", TIMESTAMP),
        ("updated_at", TIMESTAMP),
    ),
    lenient=frozenset({"maturity_date"}),
)

TRADES = FeedSpec(
    name="trades",
    feed_name="TRADES",
    folder="Trades",
    columns=(
        ("trade_id", STRING),
        ("account_id", STRING),
        ("security_id", STRING),
        ("trade_date", TIMESTAMP),
        ("settlement_date", DATE),
        ("trade_type", STRING),
        ("quantity", "decimal(18,4)"),
        ("trade_price", "decimal(18,6)"),
        ("brokerage_rate", "decimal(10,6)"),
        ("tax_rate", "decimal(10,6)"),
        ("exchange_fee", "decimal(18,4)"),
        ("trade_currency", STRING),
        ("trade_status", STRING),
        ("created_at", TIMESTAMP),
        ("updated_at", TIMESTAMP),
    ),
)

CASH_TRANSACTIONS = FeedSpec(
    name="cash_transactions",
    feed_name="CASH_TRANSACTIONS",
    folder="CashTransactions",
    columns=(
        ("cash_transaction_id", STRING),
        ("account_id", STRING),
        ("transaction_date", TIMESTAMP),
        ("transaction_type", STRING),
        ("amount", "decimal(18,4)"),
        ("currency", STRING),
        ("reference_number", STRING),
        ("transaction_status", STRING),
        ("fee_amount", "decimal(18,4)"),
        ("created_at", TIMESTAMP),
        ("updated_at", TIMESTAMP),
    ),
)

MARKET_PRICES = FeedSpec(
    name="market_prices",
    feed_name="MARKET_PRICES",
    folder="MarketPrices",
    columns=(
        ("price_id", STRING),
        ("security_id", STRING),
        ("price_date", DATE),
        ("open_price", "decimal(18,6)"),
        ("high_price", "decimal(18,6)"),
        ("low_price", "decimal(18,6)"),
        ("close_price", "decimal(18,6)"),
        ("adjusted_close_price", "decimal(18,6)"),
        ("price_currency", STRING),
        ("fx_rate_to_base", "decimal(18,8)"),
        ("created_at", TIMESTAMP),
        ("updated_at", TIMESTAMP),
    ),
    iso_dates=frozenset({"price_date"}),
)

FEEDS: dict[str, FeedSpec] = {
    f.name: f for f in (CUSTOMERS, ACCOUNTS, SECURITIES, TRADES, CASH_TRANSACTIONS, MARKET_PRICES)
}

FEEDS_BY_FEED_NAME: dict[str, FeedSpec] = {f.feed_name: f for f in FEEDS.values()}

# Lineage columns every landed row carries: the landed file and the 1-based
# line number after the header.
SOURCE_FILE = "source_file"
FILE_ROW = "file_row"
