"""Validation rules, classification and the valid / rejected split.

A rule is a boolean column that may be TRUE, FALSE or NULL. A row is VALID
only when every rule is TRUE; a NULL rule rejects the row without naming a
reason. The rejection reason is the code of the first rule, in priority
order, that is FALSE (NULL when none is).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DQ_STATUS = "dq_status"
REASON = "rejection_reason"
VALID = "VALID"
REJECTED = "REJECTED"


@dataclass(frozen=True)
class Rule:
    number: int
    code: str
    passes: Column


def rule_flag(rule: Rule) -> str:
    return f"_rule_{rule.number}"


def with_rule_flags(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate every rule once, as ``_rule_<n>`` columns."""
    return df.withColumns({rule_flag(r): r.passes for r in rules})


def classify(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``dq_status`` and ``rejection_reason`` from pre-evaluated rule flags."""
    flags = [F.col(rule_flag(r)) for r in rules]
    all_true = F.lit(True)
    for f in flags:
        all_true = all_true & F.coalesce(f, F.lit(False))
    reason = F.lit(None).cast("string")
    for r in reversed(rules):
        reason = F.when(~F.coalesce(F.col(rule_flag(r)), F.lit(True)), F.lit(r.code)).otherwise(reason)
    return df.withColumns(
        {
            DQ_STATUS: F.when(all_true, F.lit(VALID)).otherwise(F.lit(REJECTED)),
            REASON: F.when(all_true, F.lit(None).cast("string")).otherwise(reason),
        }
    )


def drop_flags(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return df.drop(*[rule_flag(r) for r in rules])


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Route classified rows into (valid, rejected)."""
    return df.where(F.col(DQ_STATUS) == VALID), df.where(F.col(DQ_STATUS) == REJECTED)
