"""Landing, load-history and data-quality reports.

These jobs watch the platform rather than build it: which files a load must
still read, how earlier loads went, how fresh and how clean the landed
feeds are, and where keys collide or references dangle. Each is one lazy
plan over the landing store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import NULL_TOKENS, clean_field
from ledgerlake.operators.quality import REASON
from ledgerlake.plans.bronze import (
    FILE_ROW_NUMBER,
    PARSE_ERROR,
    SOURCE_FILE_NAME,
    bronze_table,
    file_load_stats,
    parse_landed,
)
from ledgerlake.plans.silver import (
    DOMAINS,
    SILVER_SPECS,
    evaluate,
    mapped_value,
    rule_outcomes,
    standardise,
)
from ledgerlake.sources.feeds import FEEDS, FILE_ROW, SOURCE_FILE
from ledgerlake.sources.landing import read_landed_text, read_table

# High-water mark of a target that never loaded successfully.
NO_MARK = dt.datetime(1900, 1, 1)
SUCCESS = "SUCCESS"
# Message of a successful load that found nothing to read.
NO_NEW_FILES = "NO NEW FILES FOUND"


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def success_marks(audit: DataFrame) -> DataFrame:
    """Per target: end of its latest successful load (else 1900-01-01) and run counts."""
    status = F.col("job_status")
    return audit.groupBy("target_object").agg(
        F.coalesce(
            F.max(F.when(status == SUCCESS, F.col("end_time"))), F.lit(NO_MARK).cast("timestamp_ntz")
        ).alias("last_success_end"),
        F.count_if(status == SUCCESS).alias("success_runs"),
        F.count_if(status == "FAILED").alias("failed_runs"),
        F.count_if(status == "RUNNING").alias("open_runs"),
    )


def last_success_marks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """High-water mark and run counts of every bronze target in the load history."""
    return success_marks(read_table(spark, landing_dir, "load_audit"))


def pending_files(landed: DataFrame, loaded: DataFrame, audit: DataFrame) -> DataFrame:
    """Landed files newer than their feed's mark whose (path, modification time) is unloaded."""
    marks = success_marks(audit).select("target_object", "last_success_end")
    target = F.concat(F.lit("bronze."), F.lower("feed_name"))
    files = landed.withColumn("target_object", target).join(marks, "target_object", "left")
    mark = F.coalesce("last_success_end", F.lit(NO_MARK).cast("timestamp_ntz"))
    newer = files.where(F.col("modified_at") > mark)
    return newer.join(
        loaded.select("file_path", "modified_at").distinct(), ["file_path", "modified_at"], "left_anti"
    ).select("file_path", "feed_name", "modified_at")


def new_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Files a bronze load must still read: newer than the mark and not yet loaded."""
    return pending_files(
        read_table(spark, landing_dir, "landed_files"),
        read_table(spark, landing_dir, "loaded_files"),
        read_table(spark, landing_dir, "load_audit"),
    )


def pending_file_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per feed with pending files: their count and sorted base names, and loaded paths."""
    landed = read_table(spark, landing_dir, "landed_files")
    loaded = read_table(spark, landing_dir, "loaded_files")
    pending = new_files(spark, landing_dir)
    base = F.element_at(F.split("file_path", "/"), -1)
    summary = pending.groupBy("feed_name").agg(
        F.count(F.lit(1)).alias("pending_files"),
        F.array_sort(F.collect_set(base)).alias("file_names"),
    )
    # One row per (feed, folder): bounded by the number of feeds and folders.
    folders = landed.select("feed_name", F.split_part("file_path", F.lit("/"), F.lit(1)).alias("folder")).distinct()
    paths = loaded.select("file_path").distinct()
    # "Starts with the folder" as an equi-join on the first character plus the
    # exact prefix test, so the join is hashed rather than nested.
    prefix_match = (F.substring(paths["file_path"], 1, 1) == F.substring(folders["folder"], 1, 1)) & paths[
        "file_path"
    ].startswith(folders["folder"])
    loaded_counts = (
        paths.join(F.broadcast(folders), prefix_match, "inner")
        .groupBy("feed_name")
        .agg(F.countDistinct("file_path").alias("loaded_names"))
    )
    return summary.join(loaded_counts, "feed_name", "left").select(
        "feed_name",
        "pending_files",
        "file_names",
        F.coalesce("loaded_names", F.lit(0)).cast("bigint").alias("loaded_names"),
    )


def unfinished_runs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Running or failed loads that started after their target's last success."""
    audit = read_table(spark, landing_dir, "load_audit")
    marks = success_marks(audit).select("target_object", "last_success_end")
    return (
        audit.where(F.col("job_status").isin("RUNNING", "FAILED"))
        .join(marks, "target_object")
        .where(F.col("start_time") > F.col("last_success_end"))
        .select("job_id", "target_object", "start_time", "job_status", "error_message")
    )


def _seconds_between(start: str, end: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / F.lit(1_000_000.0)


def load_run_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Run history per target and month: outcomes, rows and mean run time."""
    audit = read_table(spark, landing_dir, "load_audit")
    status = F.col("job_status")
    return audit.groupBy("target_object", F.trunc("start_time", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(status == SUCCESS).alias("succeeded"),
        F.count_if(status == "FAILED").alias("failed"),
        F.count_if(status == "RUNNING").alias("open"),
        F.count_if((status == SUCCESS) & (F.col("error_message") == NO_NEW_FILES)).alias("empty_runs"),
        F.sum("rows_processed").cast("bigint").alias("rows_processed"),
        F.sum("rows_failed").cast("bigint").alias("rows_failed"),
        F.avg(F.when(F.col("end_time").isNotNull(), _seconds_between("start_time", "end_time"))).alias(
            "avg_seconds"
        ),
    )


def _parsed(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    spec = FEEDS[feed]
    return parse_landed(read_landed_text(spark, landing_dir, spec), spec)


def load_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landed file: rows read, parsed and failed, and the first failing line."""
    landed = read_table(spark, landing_dir, "landed_files").select("file_path", "feed_name")
    stats = _union([file_load_stats(_parsed(spark, landing_dir, f)) for f in FEEDS])
    zero = F.lit(0).cast("bigint")
    return landed.join(stats, "file_path", "left").select(
        "file_path",
        "feed_name",
        F.coalesce("rows_read", zero).alias("rows_read"),
        (F.coalesce("rows_read", zero) - F.coalesce("rows_failed", zero)).alias("rows_parsed"),
        F.coalesce("rows_failed", zero).alias("rows_failed"),
        "first_failed_row",
    )


def feed_freshness(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per feed and landing day: files, rows and delay from record update to file arrival."""
    landed = read_table(spark, landing_dir, "landed_files").select(
        F.col("file_path").alias(SOURCE_FILE_NAME), "feed_name", "modified_at"
    )
    rows = _union(
        [
            _parsed(spark, landing_dir, f)
            .where(~F.col(PARSE_ERROR) & F.col("updated_at").isNotNull())
            .select(SOURCE_FILE_NAME, "updated_at")
            for f in FEEDS
        ]
    )
    delay = _seconds_between("updated_at", "modified_at") / F.lit(3600.0)
    return (
        rows.join(landed, SOURCE_FILE_NAME)
        .withColumn("_delay", delay)
        .groupBy("feed_name", F.to_date("modified_at").alias("landing_day"))
        .agg(
            F.countDistinct(SOURCE_FILE_NAME).alias("files"),
            F.count(F.lit(1)).alias("rows"),
            F.max("_delay").alias("max_delay_hours"),
            F.count_if(F.col("_delay") > 24).alias("late_rows"),
        )
    )


# Relative standard error asked of the distinct-count sketch. 2.5% gives
# 2,048 registers (an actual error of about 2.3%), which keeps the estimate
# within 5% of the exact count at 95% confidence.
PROFILE_RSD = 0.025


def feed_profile_approx(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per feed column: rows, empty rows, approximate distinct texts and longest text.

    One aggregation pass per feed computes every column's measures at once;
    distinct counts use a mergeable sketch, so the pass is map-side combined.
    """
    frames = []
    for feed, spec in FEEDS.items():
        raw = read_landed_text(spark, landing_dir, spec)
        aggs = []
        for i, c in enumerate(spec.column_names):
            col = F.col(c)
            empty = col.isNull() | F.trim(col).isin(*NULL_TOKENS)
            aggs += [
                F.count_if(empty).alias(f"n{i}"),
                F.approx_count_distinct(col, PROFILE_RSD).alias(f"d{i}"),
                F.max(F.length(col)).alias(f"l{i}"),
            ]
        wide = raw.agg(F.count(F.lit(1)).alias("rows"), *aggs)
        stack = ", ".join(f"'{c}', n{i}, d{i}, l{i}" for i, c in enumerate(spec.column_names))
        frames.append(
            wide.selectExpr(
                f"'{feed}' as feed",
                "rows",
                f"stack({len(spec.column_names)}, {stack}) as (column_name, null_rows, approx_distinct, max_length)",
            ).select(
                "feed",
                "column_name",
                F.col("rows").cast("bigint"),
                F.col("null_rows").cast("bigint"),
                F.col("approx_distinct").cast("bigint"),
                F.col("max_length").cast("int"),
            )
        )
    return _union(frames)


def domain_value_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed value of each coded column, what silver maps it to, and how often."""
    frames = []
    for d in DOMAINS:
        raw = read_landed_text(spark, landing_dir, FEEDS[d.feed])
        frames.append(
            raw.groupBy(F.col(d.column).alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(d.feed).alias("feed"),
                F.lit(d.column).alias("column_name"),
                "raw_value",
                mapped_value(d, F.col("raw_value")).alias("mapped_value"),
                "rows",
            )
        )
    return _union(frames)


def rule_outcome_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Passed, failed and unknown rows of each validation rule, and first-failure counts."""
    return _union(
        [rule_outcomes(bronze_table(spark, landing_dir, f), SILVER_SPECS[f]) for f in FEEDS]
    )


def silver_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per feed: rows read, parse errors, bronze rows, dropped duplicates, valid and rejected."""
    metrics = ("rows_read", "parse_errors", "bronze_rows", "deduped", "valid", "rejected")
    frames = []
    for feed in FEEDS:
        zero = {m: F.lit(0).cast("bigint") for m in metrics}
        parsed = _parsed(spark, landing_dir, feed)
        frames.append(
            parsed.agg(
                F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col(PARSE_ERROR)).alias("parse_errors")
            ).select(F.lit(feed).alias("feed"), *[zero[m].alias(m) for m in metrics[2:]], "rows_read", "parse_errors")
        )
        bronze = bronze_table(spark, landing_dir, feed)
        frames.append(
            bronze.agg(F.count(F.lit(1)).alias("bronze_rows")).select(
                F.lit(feed).alias("feed"), "bronze_rows", *[zero[m].alias(m) for m in metrics if m != "bronze_rows"]
            )
        )
        ev = evaluate(bronze, SILVER_SPECS[feed])
        frames.append(
            ev.agg(
                F.count(F.lit(1)).alias("deduped"),
                F.count_if(F.col("dq_status") == "VALID").alias("valid"),
                F.count_if(F.col("dq_status") == "REJECTED").alias("rejected"),
            ).select(
                F.lit(feed).alias("feed"), "deduped", "valid", "rejected",
                *[zero[m].alias(m) for m in ("rows_read", "parse_errors", "bronze_rows")],
            )
        )
    totals = _union(frames).groupBy("feed").agg(*[F.sum(m).cast("bigint").alias(m) for m in metrics])
    return totals.select(
        "feed",
        "rows_read",
        "parse_errors",
        "bronze_rows",
        (F.col("bronze_rows") - F.col("deduped")).alias("duplicates_dropped"),
        "valid",
        "rejected",
    )


def reject_reason_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Quarantined rows per feed and reason (NULL reason its own group), with shares."""
    from ledgerlake.plans.silver import rejects_table

    counts = _union(
        [
            rejects_table(spark, landing_dir, f)
            .groupBy(REASON)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(f).alias("feed"), REASON, "rows")
            for f in FEEDS
        ]
    )
    total = F.sum("rows").over(Window.partitionBy("feed"))
    return counts.withColumn("share", F.col("rows") / total)


def duplicate_key_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Business keys landed more than once: versions, files and distinct payloads."""
    frames = []
    for feed, spec in FEEDS.items():
        raw = read_landed_text(spark, landing_dir, spec)
        # Each value is preceded by its length, so different payloads never give the same text; its digest is short to shuffle.
        values = [F.coalesce(F.concat(F.length(c), F.lit(":"), c), F.lit("-")) for c in spec.column_names]
        payload = F.unhex(F.sha2(F.concat(*values), 256))
        frames.append(
            raw.groupBy(clean_field(F.col(spec.key)).alias("business_key"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.countDistinct(SOURCE_FILE).alias("files"),
                F.countDistinct(payload).alias("distinct_payloads"),
                F.countDistinct("updated_at").alias("distinct_updated_at"),
            )
            .where(F.col("rows") > 1)
            .select(F.lit(feed).alias("feed"), "business_key", "rows", "files", "distinct_payloads", "distinct_updated_at")
        )
    return _union(frames)


def late_arrivals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trade rows that landed after a newer version of the same trade.

    Per trade, rows are ordered by landing time; the greatest ``updated_at``
    among rows landed strictly earlier is a running maximum over a range
    frame, so each trade's versions are scanned once.
    """
    landed = read_table(spark, landing_dir, "landed_files").select(
        F.col("file_path").alias(SOURCE_FILE_NAME), F.col("modified_at").alias("_landed")
    )
    rows = (
        _parsed(spark, landing_dir, "trades")
        .where(~F.col(PARSE_ERROR) & F.col("trade_id").isNotNull() & F.col("updated_at").isNotNull())
        .select("trade_id", SOURCE_FILE_NAME, FILE_ROW_NUMBER, "updated_at")
        .join(landed, SOURCE_FILE_NAME)
    )
    landed_micros = F.expr("unix_micros(cast(_landed as timestamp))")
    w = Window.partitionBy("trade_id").orderBy(landed_micros).rangeBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("newest_updated_at", F.max("updated_at").over(w))
        .where(F.col("newest_updated_at") > F.col("updated_at"))
        .select(
            "trade_id",
            F.col(SOURCE_FILE_NAME).alias(SOURCE_FILE),
            F.col(FILE_ROW_NUMBER).alias(FILE_ROW),
            "updated_at",
            "newest_updated_at",
        )
    )


# (relation, referencing feed, referencing column, referenced feed)
REFERENCES = (
    ("trade_account", "trades", "account_id", "accounts"),
    ("trade_security", "trades", "security_id", "securities"),
    ("cash_account", "cash_transactions", "account_id", "accounts"),
    ("account_customer", "accounts", "customer_id", "customers"),
)


def orphan_references(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ids that name nothing in the referenced feed, with how many raw rows use them."""
    frames = []
    for relation, feed, column, target in REFERENCES:
        spec = FEEDS[target]
        known = read_landed_text(spark, landing_dir, spec).select(F.trim(F.col(spec.key)).alias("_id")).distinct()
        # Counted per id first, so a busy account joins as one row.
        refs = (
            read_landed_text(spark, landing_dir, FEEDS[feed])
            .select(F.trim(F.col(column)).alias("referenced_id"))
            .where(F.col("referenced_id") != "")
            .groupBy("referenced_id")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        frames.append(
            refs.join(known, refs["referenced_id"] == known["_id"], "left_anti")
            .select(F.lit(relation).alias("relation"), "referenced_id", "rows")
        )
    return _union(frames)


def customer_identity_collisions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Tax ids or emails shared by several customer ids, and the id silver dedup keeps."""
    std = standardise(bronze_table(spark, landing_dir, "customers"), SILVER_SPECS["customers"])
    order = F.struct(
        F.col("updated_at").isNotNull(), F.col("updated_at"), F.col(SOURCE_FILE_NAME), F.col(FILE_ROW_NUMBER)
    )
    return (
        std.withColumn("identity", F.coalesce("tax_identifier", "email"))
        .where(F.col("identity").isNotNull())
        .groupBy("identity")
        .agg(
            F.countDistinct("customer_id").alias("_ids"),
            F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
            F.max_by("customer_id", order).alias("kept_id"),
        )
        .where(F.col("_ids") > 1)
        .select("identity", "customer_ids", "kept_id")
    )


def isin_collisions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """ISINs carried by several security ids, with the bronze rows involved."""
    sec = bronze_table(spark, landing_dir, "securities").withColumn("isin_code", F.upper(F.trim("isin_code")))
    return (
        sec.where(F.col("isin_code").isNotNull())
        .groupBy("isin_code")
        .agg(
            F.countDistinct("security_id").alias("_ids"),
            F.array_sort(F.collect_set("security_id")).alias("security_ids"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("_ids") > 1)
        .select("isin_code", "security_ids", "rows")
    )
