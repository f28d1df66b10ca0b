"""Order-dependent operators that stay bounded per task: blocked running sums and maxima."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, partition: Sequence[str], order: str, value: str, out: str,
                block_rows: int = 1 << 16, inclusive: bool = True, largest: bool = False) -> DataFrame:
    """Running sum of ``value`` along integer ``order`` within ``partition``.

    With ``largest``, the largest value so far instead (0 where there is none).

    A plain window over ``partition`` would put a whole partition (say, one huge file) into one
    task. Instead rows are cut into blocks of ``block_rows`` consecutive ``order`` values: block
    totals (a tiny table) get a prefix sum of their own, and each block computes its local
    running sum, so no task ever holds more than one block.
    """
    keys = list(partition)
    fold = F.max if largest else F.sum
    blocked = df.withColumn("__block", F.floor(F.col(order) / F.lit(block_rows)))
    totals = blocked.groupBy(*keys, "__block").agg(fold(value).alias("__block_total"))
    offsets = totals.withColumn(
        "__offset",
        F.coalesce(fold("__block_total").over(
            Window.partitionBy(*keys).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("__block_total")
    frame = Window.partitionBy(*keys, "__block").orderBy(order)
    frame = frame.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    local = blocked.withColumn("__local", F.coalesce(fold(value).over(frame), F.lit(0)))
    both = F.greatest("__offset", "__local") if largest else F.col("__offset") + F.col("__local")
    return local.join(offsets, [*keys, "__block"]).withColumn(out, both) \
        .drop("__block", "__offset", "__local")
