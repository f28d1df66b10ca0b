"""Rank correlation per group, from counts of distinct values instead of sorted groups."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.operators.sequences import running_sum


def centred_ranks(pairs: DataFrame, keys: Sequence[str], value: str, totals: DataFrame, out: str) -> DataFrame:
    """For each distinct integer ``value`` of a group its count ``k`` and twice its mean rank less the middle one."""
    counts = pairs.groupBy(*keys, value).agg(F.sum("n").alias("k"))
    ranked = running_sum(counts, keys, value, "k", "before", inclusive=False).join(totals, list(keys))
    return ranked.select(*keys, value, "k", (2 * F.col("before") + F.col("k") - F.col("total")).cast("double").alias(out))


def rank_correlation(rows: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Spearman's coefficient of the integer columns ``x`` and ``y`` (no nulls) for each group.

    Equal values share the mean of their ranks. Returns the keys, ``n`` and ``rank_correlation``, which is
    null when a column has a single value. No task holds a group: ranks are running sums over blocks of
    values, and rows are summed up by ``x`` before they meet its ranks.
    """
    keys = list(keys)
    pairs = rows.groupBy(*keys, x, y).agg(F.count(F.lit(1)).alias("n"))
    totals = pairs.groupBy(*keys).agg(F.sum("n").alias("total"))
    of_x, of_y = centred_ranks(pairs, keys, x, totals, "rx"), centred_ranks(pairs, keys, y, totals, "ry")
    by_x = pairs.join(of_y.drop("k"), [*keys, y]).groupBy(*keys, x).agg(F.sum(F.col("n") * F.col("ry")).alias("ry"))
    both = by_x.join(of_x, [*keys, x]).groupBy(*keys).agg(
        F.sum(F.col("rx") * F.col("ry")).alias("xy"), F.sum(F.col("k") * F.col("rx") ** 2).alias("xx"))
    alone = of_y.groupBy(*keys).agg(F.sum(F.col("k") * F.col("ry") ** 2).alias("yy"))
    spread = F.sqrt("xx") * F.sqrt("yy")
    return totals.join(both, keys).join(alone, keys).select(
        *keys, F.col("total").alias("n"), F.when(spread > 0, F.col("xy") / spread).alias("rank_correlation"))
