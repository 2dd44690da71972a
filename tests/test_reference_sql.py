"""Each report with reference SQL returns exactly the rows that SQL states."""

from __future__ import annotations

import pytest

from ledgerlake.plans import bronze, monitoring, silver
from ledgerlake.plans.sql import oracle_queries
from tests.compare import assert_same_rows, duck

REPORTS = {
    "bronze_trades": bronze.bronze_trades,
    "silver_trades": silver.silver_trades,
    "rejects_trades": silver.rejects_trades,
    "last_success_marks": monitoring.last_success_marks,
    "new_files": monitoring.new_files,
    "unfinished_runs": monitoring.unfinished_runs,
    "load_run_summary": monitoring.load_run_summary,
    "pending_file_summary": monitoring.pending_file_summary,
    "domain_value_counts": monitoring.domain_value_counts,
    "orphan_references": monitoring.orphan_references,
    "duplicate_key_report": monitoring.duplicate_key_report,
    "late_arrivals": monitoring.late_arrivals,
    "load_stats": monitoring.load_stats,
    "feed_freshness": monitoring.feed_freshness,
    "isin_collisions": monitoring.isin_collisions,
}


def test_every_sql_file_has_a_report():
    assert set(oracle_queries()) <= set(REPORTS)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_report_matches_reference_sql(spark, landing, name):
    con = duck(landing)
    assert_same_rows(REPORTS[name](spark, landing), con, oracle_queries()[name])


def test_isin_collisions_on_built_rows(spark, tmp_path):
    """Securities sharing an ISIN, with case and padding differences, repeats and NULLs."""
    import duckdb
    import pyarrow as pa
    import pyarrow.parquet as pq

    cols = [
        "security_id", "security_symbol", "security_name", "isin_code", "security_type", "asset_class",
        "exchange_code", "currency", "face_value", "coupon_rate", "maturity_date", "created_at", "updated_at",
    ]

    def row(sid, isin, updated, file, line, face="1.00"):
        vals = [sid, "SYM", "Name", isin, "STOCK", "EQUITY", "XNA", "USD", face, None, None, "1/1/2024 0:00", updated]
        return dict(zip(cols, vals), source_file=file, file_row=line)

    rows = [
        row("S1", "US0000000001", "1/2/2024 0:00", "Securities/a.csv", 1),
        row("S2", " us0000000001 ", "1/2/2024 0:00", "Securities/a.csv", 2),
        row("S3", "US0000000001", "1/3/2024 0:00", "Securities/b.csv", 1),
        # S3's newer version moves it to another ISIN, so only the latest row counts.
        row("S3", "GB0000000002", "1/4/2024 0:00", "Securities/b.csv", 2),
        row("S4", "GB0000000002", "1/1/2024 0:00", "Securities/a.csv", 3),
        row("S5", "NULL", "1/1/2024 0:00", "Securities/a.csv", 4),
        row("S6", None, "1/1/2024 0:00", "Securities/a.csv", 5),
        row(None, "US0000000001", "1/1/2024 0:00", "Securities/a.csv", 6),
        # A row whose face value does not parse is skipped by bronze.
        row("S7", "US0000000001", "1/1/2024 0:00", "Securities/a.csv", 7, face="abc"),
        row("S8", "FR0000000003", "1/1/2024 0:00", "Securities/a.csv", 8),
    ]
    pq.write_table(pa.Table.from_pylist(rows), str(tmp_path / "raw_securities.parquet"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_securities AS SELECT * FROM read_parquet('{tmp_path}/raw_securities.parquet')")
    got = monitoring.isin_collisions(spark, str(tmp_path))
    assert_same_rows(got, con, oracle_queries()["isin_collisions"])
    assert sorted((r.isin_code, list(r.security_ids), r.rows) for r in got.collect()) == [
        ("GB0000000002", ["S3", "S4"], 2),
        ("US0000000001", ["S1", "S2"], 3),
    ]
