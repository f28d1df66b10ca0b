"""Row-rule evaluation and quarantine split.

A rule set is a list of :class:`RuleCheck` values. Each produces an error message Column that is
NULL when the row passes. Evaluation keeps every rule's outcome, so the same annotated rows serve
the joined error reason, the valid/rejected split and per-rule failure counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RuleCheck:
    """One row rule: the column it tests, the kind of check and its message (NULL = pass)."""

    column: str
    check: str
    message: Column


def join_messages(messages: Sequence[Column], sep: str = "; ") -> Column:
    """Join the non-NULL messages in order; NULL when every message is NULL.

    The array filter is a higher-order function, which Spark evaluates outside whole-stage code
    generation: a projection holding dozens of rule messages then compiles into small split
    methods instead of one huge fused method that the JIT would refuse to compile.
    """
    joined = F.array_join(F.filter(F.array(*messages), lambda m: m.isNotNull()), sep)
    return F.nullif(joined, F.lit(""))


def failed_checks(checks: Sequence[RuleCheck]) -> Column:
    """``array<struct<column, check>>`` of the checks that failed on the row, in rule order."""
    tagged = F.array(
        *[
            F.when(c.message.isNotNull(), F.struct(F.lit(c.column).alias("column"), F.lit(c.check).alias("check")))
            for c in checks
        ]
    )
    return F.filter(tagged, lambda t: t.isNotNull())


def validation_counts(annotated: DataFrame, valid_col: str = "is_valid") -> DataFrame:
    """One row: total, valid and rejected counts and the reject percentage (2 places)."""
    from tunestack.functions.keys import percent_of

    counted = annotated.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(valid_col)).alias("valid_rows"),
    )
    return counted.select(
        "total_rows",
        "valid_rows",
        (F.col("total_rows") - F.col("valid_rows")).alias("rejected_rows"),
        percent_of(F.col("total_rows") - F.col("valid_rows"), F.col("total_rows"), 2, "decimal(5,2)").alias("reject_pct"),
    )
