"""Bronze: typed, lineage-stamped landed rows, one per business key.

A bronze batch

1. cleans every landed field (trim, no-value tokens to NULL),
2. parses the typed columns; a row with an unconvertible strict field is a
   parse error, skipped and counted per file,
3. fingerprints the raw key and timestamps (``record_hash``),
4. keeps one row per business key: greatest ``updated_at`` (NULL last), then
   greatest file name, then greatest line number,
5. stamps file name, line number, batch id, job id and load time.

Loading a batch into an existing table is an upsert (see
``ledgerlake.operators.upsert``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.context import RunContext
from ledgerlake.functions.hashing import strict_hash
from ledgerlake.functions.parsing import parse_error, parsed_columns
from ledgerlake.functions.text import clean_field
from ledgerlake.operators.dedup import keep_latest, latest_first
from ledgerlake.sources.feeds import FILE_ROW, SOURCE_FILE, FeedSpec

SOURCE_FILE_NAME = "source_file_name"
FILE_ROW_NUMBER = "file_row_number"
RECORD_HASH = "record_hash"
PARSE_ERROR = "_parse_error"

LINEAGE = ("load_batch_id", "audit_job_id", "load_timestamp")


def bronze_columns(spec: FeedSpec) -> list[str]:
    """Columns of a bronze row, without the run stamps."""
    return [*spec.column_names, SOURCE_FILE_NAME, FILE_ROW_NUMBER, RECORD_HASH]


@cache
def _parsed_fields(spec: FeedSpec) -> tuple[Column, ...]:
    """The columns of ``parse_landed``; a stream needs the same ones for every batch, and each has a cost to build."""
    text: dict[str, Column] = {c: clean_field(F.col(c)) for c in spec.column_names}
    typed = parsed_columns(spec, text)
    return (
        *[typed[c].alias(c) for c in spec.column_names],
        F.col(SOURCE_FILE).alias(SOURCE_FILE_NAME),
        F.col(FILE_ROW).cast("bigint").alias(FILE_ROW_NUMBER),
        strict_hash(text[spec.key], text["created_at"], text["updated_at"]).alias(RECORD_HASH),
        parse_error(spec, text, typed).alias(PARSE_ERROR),
    )


def parse_landed(landed: DataFrame, spec: FeedSpec, carry: Sequence[str] = ()) -> DataFrame:
    """Typed feed columns, lineage, fingerprint and a parse-error flag per landed row.

    ``carry`` names extra columns (such as a batch tag) passed through as they are.
    """
    return landed.select(*_parsed_fields(spec), *carry)


def pick_per_key(parsed: DataFrame, spec: FeedSpec, within: Sequence[str] = ()) -> DataFrame:
    """Parsed rows without errors, one per business key (per ``within`` group, if given).

    Rows with parse errors rank last inside their key and are dropped after
    the ranking: a key whose first row is an error has no valid row at all.
    Filtering after the window keeps the optimizer from evaluating the whole
    parse a second time inside a pushed-down filter.
    """
    order = [F.col(PARSE_ERROR).asc(), *latest_first("updated_at", SOURCE_FILE_NAME, FILE_ROW_NUMBER)]
    return keep_latest(parsed, [*within, spec.key], order).where(~F.col(PARSE_ERROR)).drop(PARSE_ERROR)


def bronze_batch(landed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows one bronze load of ``landed`` writes: one per business key."""
    return pick_per_key(parse_landed(landed, spec), spec).select(*bronze_columns(spec))


def stamp(df: DataFrame, ctx: RunContext, job_id: str) -> DataFrame:
    """Add batch id, job id and load time."""
    return df.withColumns(
        {
            "load_batch_id": F.lit(ctx.batch_id),
            "audit_job_id": F.lit(job_id),
            "load_timestamp": F.lit(ctx.now).cast("timestamp_ntz"),
        }
    )


def file_load_stats(parsed: DataFrame) -> DataFrame:
    """Per landed file: rows read, rows failed and the first failing line."""
    err = F.col(PARSE_ERROR)
    return parsed.groupBy(F.col(SOURCE_FILE_NAME).alias("file_path")).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(err).alias("rows_failed"),
        F.min(F.when(err, F.col(FILE_ROW_NUMBER))).alias("first_failed_row"),
    )


def bronze_table(spark, landing_dir: str, feed: str) -> DataFrame:
    """The bronze table one load of every landed row of ``feed`` builds from empty."""
    from ledgerlake.sources.feeds import FEEDS
    from ledgerlake.sources.landing import read_landed_text

    spec = FEEDS[feed]
    return bronze_batch(read_landed_text(spark, landing_dir, spec), spec)


def bronze_customers(spark, landing_dir: str) -> DataFrame:
    """Bronze customers: one typed, lineage-stamped row per customer id."""
    return bronze_table(spark, landing_dir, "customers")


def bronze_accounts(spark, landing_dir: str) -> DataFrame:
    """Bronze accounts: one typed, lineage-stamped row per account id."""
    return bronze_table(spark, landing_dir, "accounts")


def bronze_securities(spark, landing_dir: str) -> DataFrame:
    """Bronze securities: one row per security id; a bad maturity date becomes NULL."""
    return bronze_table(spark, landing_dir, "securities")


def bronze_trades(spark, landing_dir: str) -> DataFrame:
    """Bronze trades: one typed, lineage-stamped row per trade id."""
    return bronze_table(spark, landing_dir, "trades")


def bronze_cash_transactions(spark, landing_dir: str) -> DataFrame:
    """Bronze cash transactions: one row per cash transaction id."""
    return bronze_table(spark, landing_dir, "cash_transactions")


def bronze_market_prices(spark, landing_dir: str) -> DataFrame:
    """Bronze market prices: one row per price id; ISO price dates accepted."""
    return bronze_table(spark, landing_dir, "market_prices")
