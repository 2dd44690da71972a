"""Gold tables of a one-batch load, and the portfolio reports built on them.

The dimension and fact builders run as one lazy plan each. Surrogate keys
are assigned per partition, so a dimension that a later plan reads through
two paths (the trade fact's key lookup and a report's join back to the
dimension) is first written to a run folder, which fixes the keys both
paths see; dimensions read once stay lazy.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.context import new_workspace
from ledgerlake.functions.money import TOTAL, store
from ledgerlake.plans import gold
from ledgerlake.plans.silver import silver_table
from ledgerlake.operators.valuation import (
    attach_prices,
    latest_price,
    portfolio_weights,
    position_totals,
    stored_positions,
    trade_amounts,
    value_positions,
)

# Run date of the one-batch load.
RUN_DATE = dt.date(2025, 2, 1)


def dimension(spark: SparkSession, landing_dir: str, spec: gold.DimensionSpec) -> DataFrame:
    dim, _, _ = gold.load_dimension(None, silver_table(spark, landing_dir, spec.silver_feed), spec, RUN_DATE)
    return dim


def dim_customer(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Type-2 customer dimension loaded from empty: display names, defaults, id/email hash."""
    return dimension(spark, landing_dir, gold.DIM_CUSTOMER)


def dim_account(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Type-2 account dimension loaded from empty."""
    return dimension(spark, landing_dir, gold.DIM_ACCOUNT)


def dim_security(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Type-2 security dimension loaded from empty."""
    return dimension(spark, landing_dir, gold.DIM_SECURITY)


def fact_trade(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trade fact: keys resolved against current dimension rows, amounts derived."""
    return gold.load_fact_trade(
        None,
        silver_table(spark, landing_dir, "trades"),
        dim_account(spark, landing_dir),
        dim_customer(spark, landing_dir),
        dim_security(spark, landing_dir),
    )


def fact_cash_transaction(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cash fact: account and customer keys resolved, net amount and signed flow."""
    return gold.load_fact_cash(
        None,
        silver_table(spark, landing_dir, "cash_transactions"),
        dim_account(spark, landing_dir),
        dim_customer(spark, landing_dir),
    )


@dataclass(frozen=True)
class GoldTables:
    dim_customer: DataFrame
    dim_account: DataFrame
    dim_security: DataFrame
    fact_trade: DataFrame
    prices: DataFrame

    def positions(self, as_of: dt.date = RUN_DATE) -> DataFrame:
        return gold.position_rows(self.fact_trade, self.dim_security, self.prices, as_of)


def written_gold(spark: SparkSession, landing_dir: str, pinned: tuple[str, ...] = ("dim_security",)) -> GoldTables:
    """Gold tables of a one-batch load, with the dimensions in ``pinned`` written first.

    A dimension read by two branches of a later plan (the trade fact's key
    lookup and a report's join back) is written and read back so both see
    the same surrogate keys; the others stay lazy and are read once.
    """
    root = new_workspace(spark, "gold")

    def pin(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    dims = {}
    for name, spec in gold.DIMENSIONS.items():
        dim = dimension(spark, landing_dir, spec)
        dims[name] = pin(name, dim) if name in pinned else dim
    ft = gold.load_fact_trade(
        None,
        silver_table(spark, landing_dir, "trades"),
        dims["dim_account"],
        dims["dim_customer"],
        dims["dim_security"],
    )
    return GoldTables(
        dims["dim_customer"], dims["dim_account"], dims["dim_security"], ft,
        silver_table(spark, landing_dir, "market_prices"),
    )


def fact_portfolio_position(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily position snapshot: every holding valued at its latest price and weighted."""
    return written_gold(spark, landing_dir).positions()


def _total(c) -> F.Column:
    return F.sum(c).cast(TOTAL)


def customer_portfolio_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per customer key: positions, total cost, market value and unrealised gain."""
    g = written_gold(spark, landing_dir, pinned=("dim_security", "dim_customer"))
    pos = g.positions()
    cus = g.dim_customer.select("customer_sk", "customer_id")
    return (
        pos.groupBy("customer_sk")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            _total("cost_basis_amount").alias("cost_basis"),
            _total("market_value").alias("market_value"),
            _total("unrealized_gain_loss").alias("gain"),
        )
        .join(cus, "customer_sk", "left")
        .select("customer_sk", "customer_id", "positions", "cost_basis", "market_value", "gain")
    )


def asset_class_exposure(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Market value, long and short value and security count per asset class and type."""
    g = written_gold(spark, landing_dir)
    sec = g.dim_security.select("security_sk", "asset_class", "security_type")
    mv = F.col("market_value")
    return (
        g.positions()
        .join(sec, "security_sk", "left")
        .groupBy("asset_class", "security_type")
        .agg(
            F.countDistinct("security_sk").alias("securities"),
            _total(mv).alias("market_value"),
            _total(F.when(mv > 0, mv).otherwise(F.lit(0))).alias("long_value"),
            _total(F.when(mv < 0, mv).otherwise(F.lit(0))).alias("short_value"),
        )
    )


def currency_exposure(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per price currency: positions, converted value and value before the exchange rate."""
    pos = written_gold(spark, landing_dir).positions()
    local = F.col("net_quantity") * F.col("market_price")
    return pos.groupBy("base_currency").agg(
        F.count(F.lit(1)).alias("positions"),
        _total("market_value").alias("market_value"),
        store(F.sum(local), TOTAL).alias("local_value"),
    )


def unpriced_positions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Non-flat holdings valued at zero: no latest price or no current security row."""
    pos = written_gold(spark, landing_dir).positions()
    return pos.where((F.col("market_price") == 0) & (F.col("net_quantity") != 0)).select(
        "account_sk", "customer_sk", "security_sk", "net_quantity", "cost_basis_amount"
    )


def account_cash_balance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per account key: transaction count, sums per type, net flow and charges."""
    cash = fact_cash_transaction(spark, landing_dir)
    kind = F.col("transaction_type")

    def of(t: str):
        return _total(F.when(kind == t, F.col("amount")).otherwise(F.lit(0)))

    return cash.groupBy("account_sk").agg(
        F.count(F.lit(1)).alias("transactions"),
        of("DEPOSIT").alias("deposits"),
        of("WITHDRAWAL").alias("withdrawals"),
        of("DIVIDEND").alias("dividends"),
        of("FEE").alias("fees"),
        _total("signed_cash_flow").alias("net_flow"),
        _total("fee_amount").alias("charges"),
    )


def daily_trade_volume(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per trade date and security key: trades, bought and sold quantity, amounts, accounts."""
    ft = fact_trade(spark, landing_dir)
    kind = F.col("trade_type")
    return ft.groupBy("trade_date", "security_sk").agg(
        F.count(F.lit(1)).alias("trades"),
        _total(F.when(kind == "BUY", F.col("quantity")).otherwise(F.lit(0))).alias("buy_quantity"),
        _total(F.when(kind == "SELL", F.col("quantity")).otherwise(F.lit(0))).alias("sell_quantity"),
        _total("gross_trade_amount").alias("gross"),
        _total("net_trade_amount").alias("net"),
        F.countDistinct("account_sk").alias("accounts"),
    )


def monthly_trading_costs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Completed trades per account key and month: gross, charges and cost in basis points."""
    ft = fact_trade(spark, landing_dir).where(F.col("trade_status") == "COMPLETED")
    agg = ft.groupBy("account_sk", F.trunc("trade_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("trades"),
        _total("gross_trade_amount").alias("gross"),
        _total("brokerage_amount").alias("brokerage"),
        _total("tax_amount").alias("tax"),
        _total("exchange_fee").alias("exchange_fee"),
    )
    charges = F.col("brokerage") + F.col("tax") + F.col("exchange_fee")
    return agg.withColumn(
        "cost_bps",
        F.when(F.col("gross") != 0, (charges * 10000).cast("double") / F.col("gross").cast("double")),
    )


def latest_prices(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Latest valid price per security: date, adjusted and plain close, currency, FX rate."""
    return latest_price(silver_table(spark, landing_dir, "market_prices"))


def holdings_valuation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Holdings per account and security on natural ids, valued at the latest price.

    Needs no stored dimension state: silver trades are aggregated per
    (account, security) and priced by security id.
    """
    trades = trade_amounts(silver_table(spark, landing_dir, "trades"))
    keys = ("account_id", "security_id")
    totals = position_totals(trades, keys).withColumn("_price_key", F.col("security_id"))
    priced = attach_prices(totals, latest_price(silver_table(spark, landing_dir, "market_prices")), "_price_key")
    valued = portfolio_weights(value_positions(priced), "account_id")
    return stored_positions(valued, keys)


def duplicate_current_versions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Natural ids with more than one current version in any dimension."""
    out = None
    for name, spec in gold.DIMENSIONS.items():
        d = (
            gold.current_rows(dimension(spark, landing_dir, spec))
            .groupBy(F.col(spec.natural_key).alias("natural_id"))
            .agg(F.count(F.lit(1)).alias("current_rows"))
            .where("current_rows > 1")
            .select(F.lit(name).alias("dimension"), "natural_id", "current_rows")
        )
        out = d if out is None else out.unionByName(d)
    return out
