"""Gold: type-2 dimensions, transaction facts and the daily position snapshot.

Each loader takes the previous state (``None`` for an empty table) and the
silver batch, and returns the next state together with the rows it added, so
callers can write and count them. Fact lookups use only **current**
dimension rows; a miss gives key -1, and facts are insert-only.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.hashing import lenient_hash
from ledgerlake.functions.money import AMOUNT, PRICE, QUANTITY
from ledgerlake.operators.keys import assign_keys
from ledgerlake.operators.scd2 import CURRENT, scd2_merge
from ledgerlake.operators.valuation import (
    attach_prices,
    cash_amounts,
    latest_price,
    portfolio_weights,
    position_totals,
    stored_positions,
    trade_amounts,
    value_positions,
)

UNKNOWN_KEY = -1

DIM_START = "effective_start_date"


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    natural_key: str
    surrogate: str
    columns: tuple[str, ...]
    tracked: tuple[str, ...]
    silver_feed: str


DIM_CUSTOMER = DimensionSpec(
    "dim_customer",
    "customer_id",
    "customer_sk",
    (
        "customer_id",
        "customer_type",
        "customer_display_name",
        "email",
        "phone_number",
        "tax_identifier",
        "risk_profile",
        "kyc_status",
    ),
    ("customer_id", "email"),
    "customers",
)

DIM_ACCOUNT = DimensionSpec(
    "dim_account",
    "account_id",
    "account_sk",
    (
        "account_id",
        "customer_id",
        "account_number",
        "account_type",
        "account_status",
        "base_currency",
        "opened_date",
        "closed_date",
        "advisor_code",
    ),
    ("account_id", "customer_id", "account_number", "account_status", "base_currency"),
    "accounts",
)

DIM_SECURITY = DimensionSpec(
    "dim_security",
    "security_id",
    "security_sk",
    (
        "security_id",
        "security_symbol",
        "security_name",
        "isin_code",
        "security_type",
        "asset_class",
        "exchange_code",
        "currency",
        "face_value",
        "coupon_rate",
        "maturity_date",
    ),
    ("security_id", "isin_code", "exchange_code"),
    "securities",
)

DIMENSIONS = {d.name: d for d in (DIM_CUSTOMER, DIM_ACCOUNT, DIM_SECURITY)}

SCD2_COLUMNS = ("effective_start_date", "effective_end_date", "is_current", "record_hash")


def dim_columns(spec: DimensionSpec) -> list[str]:
    return [spec.surrogate, *spec.columns, *SCD2_COLUMNS]


def _default(c: str, value) -> Column:
    return F.coalesce(F.col(c), F.lit(value))


def display_name() -> Column:
    """Individuals: first and last name (NULL as empty); others: organisation or UNKNOWN."""
    person = F.concat(
        F.coalesce(F.col("first_name"), F.lit("")), F.lit(" "), F.coalesce(F.col("last_name"), F.lit(""))
    )
    return F.when(F.col("customer_type") == "INDIVIDUAL", person).otherwise(
        F.coalesce(F.col("organization_name"), F.lit("UNKNOWN"))
    )


def dimension_source(silver: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Attributes, defaults and fingerprint of each silver row (hash taken before defaults)."""
    fingerprint = lenient_hash(*[F.col(c) for c in spec.tracked])
    if spec is DIM_CUSTOMER:
        values = {
            "customer_id": F.col("customer_id"),
            "customer_type": _default("customer_type", "UNKNOWN"),
            "customer_display_name": display_name(),
            "email": _default("email", "NA"),
            "phone_number": _default("phone_number", "NA"),
            "tax_identifier": _default("tax_identifier", "NA"),
            "risk_profile": _default("risk_profile", "LOW"),
            "kyc_status": _default("kyc_status", "PENDING"),
        }
    elif spec is DIM_ACCOUNT:
        values = {
            "account_id": _default("account_id", "UNKNOWN"),
            "customer_id": _default("customer_id", "UNKNOWN"),
            "account_number": _default("account_number", "UNKNOWN"),
            "account_type": _default("account_type", "UNKNOWN"),
            "account_status": _default("account_status", "ACTIVE"),
            "base_currency": _default("base_currency", "USD"),
            "opened_date": F.col("opened_date"),
            "closed_date": F.col("closed_date"),
            "advisor_code": _default("advisor_code", "NA"),
        }
    else:
        text_cols = ("security_id", "security_symbol", "security_name", "isin_code",
                     "security_type", "asset_class", "exchange_code")
        values = {c: _default(c, "UNKNOWN") for c in text_cols}
        values.update(
            {
                "currency": _default("currency", "USD"),
                "face_value": F.coalesce("face_value", F.lit(0).cast("decimal(18,4)")),
                "coupon_rate": F.coalesce("coupon_rate", F.lit(0).cast("decimal(10,4)")),
                "maturity_date": F.col("maturity_date"),
            }
        )
    return silver.select(*[v.alias(k) for k, v in values.items()], fingerprint.alias("record_hash"))


def load_dimension(
    dim: DataFrame | None, silver: DataFrame, spec: DimensionSpec, as_of: dt.date, key_start: int = 1
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Next state of a type-2 dimension: (dimension, expired rows, inserted rows)."""
    source = dimension_source(silver, spec)
    new_dim, expired, inserted = scd2_merge(
        dim, source, spec.natural_key, spec.surrogate, as_of, key_start
    )
    cols = dim_columns(spec)
    return new_dim.select(*cols), expired.select(*cols), inserted.select(*cols)


def current_rows(dim: DataFrame) -> DataFrame:
    return dim.where(F.col(CURRENT))


FACT_TRADE_COLUMNS = (
    "trade_sk",
    "trade_id",
    "account_sk",
    "customer_sk",
    "security_sk",
    "trade_date",
    "settlement_date",
    "trade_type",
    "quantity",
    "trade_price",
    "gross_trade_amount",
    "brokerage_amount",
    "tax_amount",
    "exchange_fee",
    "net_trade_amount",
    "signed_quantity",
    "trade_currency",
    "trade_status",
)

FACT_CASH_COLUMNS = (
    "cash_transaction_sk",
    "cash_transaction_id",
    "account_sk",
    "customer_sk",
    "transaction_date",
    "transaction_type",
    "amount",
    "fee_amount",
    "net_cash_amount",
    "signed_cash_flow",
    "currency",
    "transaction_status",
)


def _account_lookup(dim_account: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Current account rows with the key of their current customer (or -1)."""
    acc = current_rows(dim_account).select(
        F.col("account_id").alias("_acc_id"),
        "account_sk",
        F.col("customer_id").alias("_acc_customer"),
    )
    cus = current_rows(dim_customer).select(F.col("customer_id").alias("_cus_id"), "customer_sk")
    return acc.join(cus, acc["_acc_customer"] == cus["_cus_id"], "left").drop("_acc_customer", "_cus_id")


def _resolve_accounts(rows: DataFrame, dim_account: DataFrame, dim_customer: DataFrame) -> DataFrame:
    lookup = _account_lookup(dim_account, dim_customer)
    joined = rows.join(lookup, rows["account_id"] == lookup["_acc_id"], "left").drop("_acc_id")
    return joined.withColumns(
        {
            "account_sk": F.coalesce("account_sk", F.lit(UNKNOWN_KEY).cast("bigint")),
            "customer_sk": F.coalesce("customer_sk", F.lit(UNKNOWN_KEY).cast("bigint")),
        }
    )


def _append_new(
    fact: DataFrame | None, rows: DataFrame, id_col: str, surrogate: str, key_start: int
) -> DataFrame:
    """Rows whose id is absent from the fact (a NULL id never matches), with keys."""
    if fact is not None:
        rows = rows.join(fact.select(id_col).where(F.col(id_col).isNotNull()), id_col, "left_anti")
    return assign_keys(rows, surrogate, [id_col, "account_sk"], key_start)


def trade_fact_rows(
    silver_trades: DataFrame,
    dim_account: DataFrame,
    dim_customer: DataFrame,
    dim_security: DataFrame,
) -> DataFrame:
    """Trade fact rows for a silver batch, without the surrogate key."""
    t = silver_trades.select(
        "trade_id",
        "account_id",
        "security_id",
        F.to_date("trade_date").alias("trade_date"),
        "settlement_date",
        F.coalesce("trade_type", F.lit("UNKNOWN")).alias("trade_type"),
        F.coalesce("quantity", F.lit(0).cast(QUANTITY)).alias("quantity"),
        F.coalesce("trade_price", F.lit(0).cast(PRICE)).alias("trade_price"),
        F.coalesce("brokerage_rate", F.lit(0).cast("decimal(10,6)")).alias("brokerage_rate"),
        F.coalesce("tax_rate", F.lit(0).cast("decimal(10,6)")).alias("tax_rate"),
        F.coalesce("exchange_fee", F.lit(0).cast(AMOUNT)).alias("exchange_fee"),
        F.coalesce("trade_currency", F.lit("USD")).alias("trade_currency"),
        F.coalesce("trade_status", F.lit("PENDING")).alias("trade_status"),
    )
    t = _resolve_accounts(t, dim_account, dim_customer)
    sec = current_rows(dim_security).select(F.col("security_id").alias("_sec_id"), "security_sk")
    t = t.join(sec, t["security_id"] == sec["_sec_id"], "left").withColumn(
        "security_sk", F.coalesce("security_sk", F.lit(UNKNOWN_KEY).cast("bigint"))
    )
    return trade_amounts(t).select(*FACT_TRADE_COLUMNS[1:])


def load_fact_trade(
    fact: DataFrame | None,
    silver_trades: DataFrame,
    dim_account: DataFrame,
    dim_customer: DataFrame,
    dim_security: DataFrame,
    key_start: int = 1,
) -> DataFrame:
    """New trade fact rows: trade ids not yet in the fact; loaded trades are never revised."""
    rows = trade_fact_rows(silver_trades, dim_account, dim_customer, dim_security)
    return _append_new(fact, rows, "trade_id", "trade_sk", key_start).select(*FACT_TRADE_COLUMNS)


def cash_fact_rows(silver_cash: DataFrame, dim_account: DataFrame, dim_customer: DataFrame) -> DataFrame:
    c = silver_cash.select(
        F.coalesce("cash_transaction_id", F.lit("UNKNOWN")).alias("cash_transaction_id"),
        "account_id",
        F.to_date("transaction_date").alias("transaction_date"),
        F.coalesce("transaction_type", F.lit("UNKNOWN")).alias("transaction_type"),
        F.coalesce("amount", F.lit(0).cast(AMOUNT)).alias("amount"),
        F.coalesce("fee_amount", F.lit(0).cast(AMOUNT)).alias("fee_amount"),
        F.coalesce("currency", F.lit("USD")).alias("currency"),
        F.coalesce("transaction_status", F.lit("UNKNOWN")).alias("transaction_status"),
    )
    c = _resolve_accounts(c, dim_account, dim_customer)
    return cash_amounts(c).select(*FACT_CASH_COLUMNS[1:])


def load_fact_cash(
    fact: DataFrame | None,
    silver_cash: DataFrame,
    dim_account: DataFrame,
    dim_customer: DataFrame,
    key_start: int = 1,
) -> DataFrame:
    rows = cash_fact_rows(silver_cash, dim_account, dim_customer)
    return _append_new(fact, rows, "cash_transaction_id", "cash_transaction_sk", key_start).select(
        *FACT_CASH_COLUMNS
    )


POSITION_KEYS = ("account_sk", "customer_sk", "security_sk")
POSITION_COLUMNS = (*POSITION_KEYS, "position_date", "total_buy_quantity", "total_sell_quantity",
                    "net_quantity", "average_buy_price", "cost_basis_amount", "market_price",
                    "market_value", "unrealized_gain_loss", "unrealized_gain_loss_pct",
                    "portfolio_weight_pct", "base_currency")


def position_rows(
    fact_trade: DataFrame, dim_security: DataFrame, prices: DataFrame, as_of: dt.date
) -> DataFrame:
    """Value every holding of the trade fact at its security's latest price.

    The latest price belongs to the ``security_id`` of the holding's current
    security row; an expired or unknown security has no price (value 0).
    """
    totals = position_totals(fact_trade, POSITION_KEYS)
    sec = current_rows(dim_security).select(
        F.col("security_sk").alias("_sec_sk"), F.col("security_id").alias("_sec_id")
    )
    with_id = totals.join(sec, totals["security_sk"] == sec["_sec_sk"], "left").drop("_sec_sk")
    priced = attach_prices(with_id, latest_price(prices), "_sec_id")
    valued = portfolio_weights(value_positions(priced), "account_sk")
    return stored_positions(valued, POSITION_KEYS, [F.lit(as_of).alias("position_date")]).select(
        *POSITION_COLUMNS
    )


def load_positions(existing: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Snapshot rows not yet stored for their day; the day's first snapshot wins."""
    if existing is None:
        return rows
    guard = existing.select("account_sk", "security_sk", "position_date")
    return rows.join(guard, ["account_sk", "security_sk", "position_date"], "left_anti").select(
        *POSITION_COLUMNS
    )
