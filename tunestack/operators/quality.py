"""Table-level quality checks and the stop-on-first-failure gate.

Every check is a count with an expected value. Counting checks over one table are fused into a
single aggregation; duplicate-key checks need one extra grouped count each. Only the handful of
resulting numbers reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class QualityGateError(ValueError):
    """Raised when a gate check does not meet its expectation; ``check`` is its name."""

    def __init__(self, message: str, check: str):
        super().__init__(message)
        self.check = check


@dataclass(frozen=True)
class Check:
    """A named count with its expectation and the description used in the failure message.

    Exactly one of ``count_if`` (rows matching a predicate), ``duplicate_keys`` (keys on two or
    more rows; NULL is one key value) or ``row_count`` (all rows) is set.
    """

    name: str
    description: str
    expected: int = 0
    count_if: Column | None = None
    duplicate_keys: Sequence[str] | None = None
    row_count: bool = False


def duplicate_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: keys occurring on two or more rows (``actual``) and the rows beyond the first."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
    return per_key.agg(
        F.count(F.lit(1)).alias("actual"),
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )


def measure_checks(df: DataFrame, checks: Sequence[Check]) -> dict[str, int]:
    """Evaluate every check; returns ``{name: actual}``.

    All predicate and row-count checks share one aggregation job; each duplicate-key check is
    one grouped count.
    """
    fused = [c for c in checks if c.duplicate_keys is None]
    results: dict[str, int] = {}
    if fused:
        aggs = [
            (F.count(F.lit(1)) if c.row_count else F.count_if(c.count_if)).alias(f"c{i}")
            for i, c in enumerate(fused)
        ]
        row = df.agg(*aggs).collect()[0]
        for i, c in enumerate(fused):
            results[c.name] = int(row[f"c{i}"])
    for c in checks:
        if c.duplicate_keys is not None:
            results[c.name] = int(duplicate_key_counts(df, c.duplicate_keys).collect()[0]["actual"])
    return results


def measure_checks_by(df: DataFrame, by: str, checks: Sequence[Check]) -> dict[str, dict[str, int]]:
    """:func:`measure_checks` for each value of ``by`` that has rows, in as many jobs as for one table."""
    fused = [c for c in checks if c.duplicate_keys is None]
    aggs = [(F.count(F.lit(1)) if c.row_count else F.count_if(c.count_if)).alias(f"c{i}") for i, c in enumerate(fused)]
    results = {r[by]: {c.name: 0 for c in checks} | {c.name: r[f"c{i}"] for i, c in enumerate(fused)}
               for r in df.groupBy(by).agg(F.count(F.lit(1)), *aggs).collect()}
    for c in checks:
        if c.duplicate_keys is not None:
            repeated = df.groupBy(by, *c.duplicate_keys).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
            for r in repeated.groupBy(by).count().collect():
                results[r[by]][c.name] = r["count"]
    return results


REPORT_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType(), False),
    T.StructField("check_name", T.StringType(), False),
    T.StructField("actual", T.LongType(), False),
    T.StructField("expected", T.LongType(), False),
    T.StructField("passed", T.BooleanType(), False),
])


def gate_report(spark: SparkSession, checks: Sequence[Check], actuals: dict[str, int]) -> DataFrame:
    """Report rows for every check up to and including the first failure."""
    rows = []
    for i, c in enumerate(checks, start=1):
        actual = actuals[c.name]
        rows.append((i, c.name, actual, c.expected, actual == c.expected))
        if actual != c.expected:
            break
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def first_failure(checks: Sequence[Check], actuals: dict[str, int]) -> Check | None:
    for c in checks:
        if actuals[c.name] != c.expected:
            return c
    return None


def enforce(checks: Sequence[Check], actuals: dict[str, int]) -> None:
    """Raise :class:`QualityGateError` for the first failing check, in order."""
    failed = first_failure(checks, actuals)
    if failed is not None:
        raise QualityGateError(f"DQ FAILED [{failed.name}]: {failed.description} — got {actuals[failed.name]}", failed.name)


def single_check_row(spark: SparkSession, name: str, actual: int, expected: int) -> DataFrame:
    schema = "check_name string, actual bigint, expected bigint, passed boolean"
    return spark.createDataFrame([(name, actual, expected, actual == expected)], schema)
