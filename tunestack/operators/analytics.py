"""Ranking, share, period-over-period and top-k operators.

All windows run on already-aggregated rows (one per group), so a window partition holds at
most one row per member of the partition (artists of a date, months of a genre, ...), never the
raw rows of a hot key.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestack.functions.keys import fraction, growth_percent


def rank_within(df: DataFrame, partition: Sequence[str], measure: str, out: str) -> DataFrame:
    """Rank rows within ``partition`` by ``measure`` descending (NULL first); ties share a rank with gaps."""
    w = Window.partitionBy(*partition).orderBy(F.col(measure).desc_nulls_first())
    return df.withColumn(out, F.rank().over(w).cast("bigint"))


def share_of_total(df: DataFrame, partition: Sequence[str], measure: str, out: str) -> DataFrame:
    """``measure`` over its partition's total as a double; NULL when that total is 0 or NULL."""
    total = F.sum(F.col(measure)).over(Window.partitionBy(*partition))
    return df.withColumn(out, fraction(F.col(measure), total))


def previous_period(df: DataFrame, partition: Sequence[str], order: str, measure: str, out: str) -> DataFrame:
    """The measure of the previous row present in the partition (gaps skipped; NULL periods last)."""
    w = Window.partitionBy(*partition).orderBy(F.col(order).asc_nulls_last())
    return df.withColumn(out, F.lag(F.col(measure)).over(w))


def period_growth(df: DataFrame, current: str, previous: str, out: str) -> DataFrame:
    """``(current - previous) * 100 / previous`` to two places; NULL when previous is NULL or 0."""
    return df.withColumn(out, growth_percent(F.col(current), F.col(previous)))


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``position``.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps k rows); the
    position is then numbered over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(position), *df.columns)


def fill_calendar_months(df: DataFrame, partition: str, month: str, measure: str) -> DataFrame:
    """Every calendar month between each partition's first and last month, missing months as 0."""
    bounds = df.groupBy(partition).agg(F.min(month).alias("__lo"), F.max(month).alias("__hi"))
    months = bounds.select(
        partition, F.explode(F.sequence("__lo", "__hi", F.expr("interval 1 month"))).alias(month)
    )
    filled = months.join(df, [partition, month], "left")
    return filled.withColumn(measure, F.coalesce(F.col(measure), F.lit(0).cast(df.schema[measure].dataType)))
