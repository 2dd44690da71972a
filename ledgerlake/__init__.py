"""ledgerlake: a brokerage data platform on Spark.

Six landed feeds (customers, accounts, securities, trades, cash transactions
and market prices) move through three layers:

* bronze: typed, lineage-stamped copies of the landed text, one row per
  business key, maintained by upsert;
* silver: cleaned, standardised, deduplicated and validated rows, with the
  failures quarantined next to a reason code;
* gold: type-2 dimensions, trade and cash facts and a daily portfolio
  valuation.

Every operator is a DataFrame-to-DataFrame function built from Spark
built-in expressions, so Catalyst plans the whole flow and the work is
partitioned and shuffled by Spark.
"""

__version__ = "0.1.0"
