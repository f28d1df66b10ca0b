"""Joins of a large table to a small one by key, where a few keys hold much of the large table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_keys(df: DataFrame, key: str, parts: int) -> DataFrame:
    """Keys on more than ``1 / parts`` of all rows that have one: fewer than ``parts``, however large the table."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col(key).isNotNull())
    total = df.select(F.count(key)).first()[0]
    return counts.filter(F.col("n") * parts > total).select(key)


def join_spreading_heavy(large: DataFrame, small: DataFrame, key: str, parts: int = 64) -> DataFrame:
    """Inner join of ``large`` to ``small``, which has one or a few rows for each ``key``.

    The rows of a heavy key (see :func:`heavy_keys`) are dealt to ``parts`` groups by a hash of their
    other columns, and the key's rows in ``small`` are repeated for each group, so no task gets them
    all. Other keys are joined as they are. ``key`` comes first in the result, then the other columns of
    both tables. Rows that are equal in all columns stay together.
    """
    # Fewer than ``parts`` keys, so they can be sent to every task.
    heavy = F.broadcast(heavy_keys(large, key, parts).withColumn("__heavy", F.lit(True)))
    others = [c for c in large.columns if c != key]
    group = F.when(F.col("__heavy"), F.pmod(F.xxhash64(*others), F.lit(parts))).otherwise(0).cast("int")
    groups = F.when(F.col("__heavy"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    dealt = large.join(heavy, key, "left").withColumn("__group", group).drop("__heavy")
    repeated = small.join(heavy, key, "left").withColumn("__group", F.explode(groups)).drop("__heavy")
    return dealt.join(repeated, [key, "__group"]).drop("__group")
