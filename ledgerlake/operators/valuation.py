"""Trade, cash and position arithmetic.

* trade amounts: gross = quantity x price; brokerage and tax = gross x rate;
  net adds the three charges to a BUY and subtracts them from a SELL;
  signed quantity is +quantity for a BUY and -quantity for a SELL;
* cash amounts: net = amount - fee; signed flow is +amount for deposits,
  dividends and interest and -amount for withdrawals and fees;
* positions: bought, sold and net quantity and the bought gross per holding,
  valued at the holding's latest price and weighted within its account.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import (
    AMOUNT,
    PERCENT,
    PRICE,
    QUANTITY,
    exact_gross,
    exact_term,
    TOTAL,
    percentage,
    share_of,
    store,
)
from ledgerlake.operators.dedup import keep_latest

# Cash transaction types that add to and take from an account.
INFLOW_TYPES = ("DEPOSIT", "DIVIDEND", "INTEREST")
OUTFLOW_TYPES = ("WITHDRAWAL", "FEE")


def trade_amounts(df: DataFrame) -> DataFrame:
    """Add gross, brokerage, tax and net amounts and the signed quantity."""
    gross = exact_gross(F.col("quantity"), F.col("trade_price"))
    brokerage = exact_term(gross, F.col("brokerage_rate"))
    tax = exact_term(gross, F.col("tax_rate"))
    fee = F.col("exchange_fee")
    kind = F.upper(F.trim(F.col("trade_type")))
    net = (
        F.when(kind == "BUY", gross + brokerage + tax + fee)
        .when(kind == "SELL", gross - brokerage - tax - fee)
        .otherwise(F.lit(0))
    )
    signed = (
        F.when(kind == "BUY", F.col("quantity"))
        .when(kind == "SELL", -F.col("quantity"))
        .otherwise(F.lit(0))
    )
    return df.withColumns(
        {
            "gross_trade_amount": store(gross, AMOUNT),
            "brokerage_amount": store(brokerage, AMOUNT),
            "tax_amount": store(tax, AMOUNT),
            "net_trade_amount": store(net, AMOUNT),
            "signed_quantity": store(signed, QUANTITY),
        }
    )


def cash_amounts(df: DataFrame) -> DataFrame:
    """Add the net cash amount and the signed cash flow."""
    amount = F.col("amount")
    flow = (
        F.when(F.col("transaction_type").isin(*INFLOW_TYPES), amount)
        .when(F.col("transaction_type").isin(*OUTFLOW_TYPES), -amount)
        .otherwise(F.lit(0))
    )
    return df.withColumns(
        {
            "net_cash_amount": store(amount - F.col("fee_amount"), AMOUNT),
            "signed_cash_flow": store(flow, AMOUNT),
        }
    )


def position_totals(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bought, sold and net quantity and bought gross per holding, all statuses counted.

    A plain grouped sum: Spark combines partial sums map-side, so a busy
    account or security is pre-aggregated before the shuffle.
    """
    buy = F.col("trade_type") == "BUY"
    sell = F.col("trade_type") == "SELL"
    return trades.groupBy(*keys).agg(
        F.sum(F.when(buy, F.col("quantity")).otherwise(F.lit(0))).alias("total_buy_quantity"),
        F.sum(F.when(sell, F.col("quantity")).otherwise(F.lit(0))).alias("total_sell_quantity"),
        F.sum("signed_quantity").alias("net_quantity"),
        F.sum(F.when(buy, F.col("gross_trade_amount"))).alias("buy_gross"),
        F.count_if(buy).alias("_buys"),
    )


def latest_price(prices: DataFrame, key: str = "security_id") -> DataFrame:
    """Per security, the price row with the greatest price date."""
    return keep_latest(prices, [key], [F.col("price_date").desc_nulls_last()]).select(
        key,
        "price_date",
        "adjusted_close_price",
        "close_price",
        "price_currency",
        "fx_rate_to_base",
    )


def value_positions(totals: DataFrame) -> DataFrame:
    """Average cost, cost basis, market value and unrealised gain of priced totals.

    Expects ``adjusted_close_price``, ``fx_rate_to_base`` and
    ``price_currency`` (NULL when unpriced) next to the totals.
    """
    net = F.col("net_quantity").cast(QUANTITY)
    bought, gross = F.col("total_buy_quantity").cast(QUANTITY), F.col("buy_gross").cast(TOTAL)
    avg = F.when(F.col("_buys") > 0, F.try_divide(gross, bought))
    cost = F.when(F.col("_buys") > 0, share_of(net, bought, gross))
    price = F.coalesce(F.col("adjusted_close_price"), F.lit(0).cast(PRICE))
    fx = F.coalesce(F.col("fx_rate_to_base"), F.lit(1).cast("decimal(18,8)"))
    value = (net * price).cast("decimal(26,10)") * fx
    gain = value - cost
    return totals.select(
        "*",
        store(avg, PRICE).alias("average_buy_price"),
        store(cost, AMOUNT).alias("cost_basis_amount"),
        store(price, PRICE).alias("market_price"),
        store(value, AMOUNT).alias("market_value"),
        store(gain, AMOUNT).alias("unrealized_gain_loss"),
        percentage(gain, cost).alias("unrealized_gain_loss_pct"),
        F.col("price_currency").alias("base_currency"),
        value.alias("_exact_value"),
    )


def portfolio_weights(valued: DataFrame, account: str) -> DataFrame:
    """Market value as a percentage of the account's total; NULL when the total is 0.

    ``valued`` holds one row per holding, so an account's window has at most
    one row per security however many trades the account made. The total is
    a sum over that window: one shuffle by account, and the plan that built
    the holdings runs once (a grouped total joined back would run it twice).
    """
    total = F.sum("_exact_value").over(Window.partitionBy(account))
    return valued.withColumn("_account_value", total).withColumn(
        "portfolio_weight_pct",
        percentage(F.col("_exact_value"), F.col("_account_value")),
    )


POSITION_MEASURES = (
    "total_buy_quantity",
    "total_sell_quantity",
    "net_quantity",
    "average_buy_price",
    "cost_basis_amount",
    "market_price",
    "market_value",
    "unrealized_gain_loss",
    "unrealized_gain_loss_pct",
    "portfolio_weight_pct",
    "base_currency",
)


def stored_positions(df: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Project valued positions to the stored column types."""
    return df.select(
        *keys,
        *extra,
        store(F.col("total_buy_quantity"), QUANTITY).alias("total_buy_quantity"),
        store(F.col("total_sell_quantity"), QUANTITY).alias("total_sell_quantity"),
        store(F.col("net_quantity"), QUANTITY).alias("net_quantity"),
        *POSITION_MEASURES[3:],
    )


def attach_prices(totals: DataFrame, latest: DataFrame, price_key: str) -> DataFrame:
    """Left join each holding to the latest price of ``price_key``.

    Holdings are aggregated before this join, which is equivalent to pricing
    every trade because a security has at most one latest price.
    """
    lp = latest.withColumnRenamed("security_id", "_price_key").drop("price_date", "close_price")
    return totals.join(lp, totals[price_key] == lp["_price_key"], "left").drop("_price_key")
