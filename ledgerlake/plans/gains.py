"""Realised gains: which purchase each sale closes, first in, first out.

Each trade of a holding covers a range of the units bought or sold so far. The
n-th unit bought belongs to the n-th unit sold, so a purchase and a sale share the
units where their ranges overlap. All ranges are laid along one line by where they
begin. Between two neighbouring beginnings exactly one purchase and one sale are
open, and both are carried forward from the last row of either side. That takes
one shuffle by holding and no join of ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import AMOUNT, QUANTITY, store
from ledgerlake.plans.silver import silver_table

HOLDING = ("account_id", "security_id")


def matched_trades(trades: DataFrame) -> DataFrame:
    """One row per purchase and sale that share units of a holding.

    ``trades`` has completed trades with silver's columns; those without a
    positive quantity share none. A sale beyond the units held opens a short
    position, which later purchases close. ``gain`` is NULL if the two trades
    have different currencies.
    """
    buy, sell = F.col("trade_type") == "BUY", F.col("trade_type") == "SELL"
    ordered = Window.partitionBy(*HOLDING).orderBy(F.col("trade_date").asc_nulls_last(), F.col("trade_id").asc_nulls_last())
    upto, whole = ordered.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy(*HOLDING)
    traded = lambda side: F.coalesce(F.sum(F.when(side, F.col("quantity"))).over(upto), F.lit(0))
    placed = (
        trades.where((buy | sell) & (F.col("quantity") > 0))
        .withColumns({"nth": F.row_number().over(ordered), "bought": traded(buy), "sold": traded(sell)})
        .withColumns({
            "begin": F.when(buy, F.col("bought")).otherwise(F.col("sold")) - F.col("quantity"),
            "limit": F.least(F.max("bought").over(whole), F.max("sold").over(whole)),
            "trade": F.struct("trade_id", "nth", F.to_date("trade_date").alias("day"), "trade_price", "trade_currency"),
        })
    )
    line = Window.partitionBy(*HOLDING).orderBy("begin", "nth")
    last = lambda side: F.last(F.when(side, F.col("trade")), ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, 0))
    end = F.least(F.coalesce(F.lead("begin").over(line), F.col("limit")), F.col("limit"))
    shared = placed.select(*HOLDING, (end - F.col("begin")).cast(QUANTITY).alias("units"), last(buy).alias("b"), last(sell).alias("s")).where("units > 0")

    exact = lambda side: F.col("units") * F.col(f"{side}.trade_price")
    long = F.col("b.nth") < F.col("s.nth")
    pick = lambda first, a, b: F.when(first, F.col(a)).otherwise(F.col(b))
    gain: Column = F.when(F.col("b.trade_currency") == F.col("s.trade_currency"), exact("s") - exact("b"))
    return shared.select(
        *HOLDING,
        F.col("b.trade_id").alias("buy_trade_id"),
        F.col("s.trade_id").alias("sell_trade_id"),
        F.when(long, "LONG").otherwise("SHORT").alias("side"),
        pick(long, "b.day", "s.day").alias("opened_on"),
        pick(long, "s.day", "b.day").alias("closed_on"),
        F.col("units").alias("matched_quantity"),
        store(exact("b"), AMOUNT).alias("cost"),
        store(exact("s"), AMOUNT).alias("proceeds"),
        store(gain, AMOUNT).alias("gain"),
    )


def realized_gains_fifo(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cost, proceeds and gain of every closed part of a holding, for tax statements."""
    return matched_trades(silver_table(spark, landing_dir, "trades").where("trade_status = 'COMPLETED'"))
