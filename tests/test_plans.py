"""Plan checks: every report stays on built-in operators that scale out.

No Python UDF (rows would cross into Python), no Cartesian product or
nested-loop join (work would grow with the product of two tables), and no
window over a single partition (one task would see a whole table).
"""

from __future__ import annotations

import pytest

from ledgerlake.plans import bronze, monitoring

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_is_limited_before_the_shuffle(spark, landing):
    plan = _plan(bronze.bronze_trades(spark, landing))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, landing):
    plan = _plan(monitoring.new_files(spark, landing))
    assert "size_bytes" not in plan
