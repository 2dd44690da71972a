"""Readers for landed feeds, file listings and stored tables.

Landed feeds are available in two forms:

* a table of the landed text (every feed column a string, plus
  ``source_file`` and ``file_row``), as written by the landing process;
* the landing folders themselves, one headed CSV file per delivery.

Both readers produce the same columns, so every job downstream is
indifferent to the form.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.sources.feeds import FILE_ROW, SOURCE_FILE, FeedSpec


def table_path(root: str, name: str) -> str:
    """Location of a stored Parquet table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_landed_text(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    """The landed text of one feed, as stored in the landing table."""
    return read_table(spark, root, spec.raw_table).select(*spec.column_names, SOURCE_FILE, FILE_ROW)


def relative_path(path: Column, root: str, encoded: bool = False) -> Column:
    """A file's path below ``root``, whatever scheme either is written with.

    ``encoded`` tells that the path is a URI, in which blanks and other special
    characters are percent-encoded.
    """
    scheme = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    if encoded:
        path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    plain = F.regexp_replace(path, scheme, "")
    prefix = re.sub(scheme, "", root).rstrip("/") + "/"
    return F.when(plain.startswith(prefix), F.substr(plain, F.lit(len(prefix) + 1))).otherwise(plain)


def with_file_rows(df: DataFrame, path_col: str, relative_to: str | None = None) -> DataFrame:
    """Add ``source_file`` and the 1-based ``file_row`` to a CSV scan.

    CSV scans expose no row index, so rows are numbered per file by the split
    offset and a scan-order id taken before any filter. A window per file is
    bounded by the size of one delivered file.
    """
    src = relative_path(F.col(path_col), relative_to, encoded=True) if relative_to else F.col(path_col)
    scan = df.withColumn("_scan_id", F.monotonically_increasing_id()).withColumn(SOURCE_FILE, src)
    w = Window.partitionBy(SOURCE_FILE).orderBy("_block_start", "_scan_id")
    return scan.withColumn(FILE_ROW, F.row_number().over(w).cast("bigint")).drop(
        "_scan_id", "_block_start", path_col
    )


def read_landed_csv(
    spark: SparkSession, folder: str, spec: FeedSpec, landing_root: str | None = None
) -> DataFrame:
    """Read one feed's landing folder of headed CSV files, positionally.

    The schema is fixed (never inferred) and all-string; short and long rows
    are tolerated. ``source_file`` is the path relative to ``landing_root``
    when given, so it matches the file listing.
    """
    raw = (
        spark.read.schema(spec.text_schema())
        .option("header", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(folder)
        .select(
            "*",
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block_start"),
        )
    )
    return with_file_rows(raw, "_path", landing_root).select(
        *spec.column_names, SOURCE_FILE, FILE_ROW
    )


def list_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """Listing of the landing area: relative path, feed folder, modification time, size.

    Uses the binary-file source with its content column pruned, so only file
    metadata is read.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(landing_root)
        .select("path", "modificationTime", "length")
    )
    rel = relative_path(F.col("path"), landing_root)
    return listing.select(
        rel.alias("file_path"),
        F.split_part(rel, F.lit("/"), F.lit(1)).alias("folder"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length").alias("size_bytes"),
    )
