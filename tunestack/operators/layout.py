"""Interleaved sort keys: one number that keeps rows close together in several columns at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_number(column: Column, kind: str) -> Column:
    """A number that orders as the column does; strings by their first seven bytes, so equal beginnings tie."""
    if kind == "string":
        return F.conv(F.rpad(F.hex(F.substring(column.cast("binary"), 1, 7)), 14, "0"), 16, 10).cast("double")
    if kind == "date":
        return F.unix_date(column).cast("double")
    if kind.startswith("timestamp"):
        return F.unix_micros(column.cast("timestamp")).cast("double")
    return column.cast("double")


def interleaved(df: DataFrame, columns: Sequence[str], bits: int = 4) -> Column:
    """The cell of each row on a curve through all columns: every column is cut into ``2**bits`` ranges with about as many rows each.

    The cuts come from one pass over these columns alone. A null counts as smaller than any value.
    """
    kinds = dict(df.dtypes)
    numbers = {c: order_number(F.col(c), kinds[c]) for c in columns}
    shares = [i / 2 ** bits for i in range(1, 2 ** bits)]
    cuts = df.agg(*[F.percentile_approx(n, shares).alias(c) for c, n in numbers.items()]).first()
    cell = F.lit(0)
    for place, c in enumerate(columns):
        below = F.filter(F.array(*[F.lit(x) for x in sorted(set(cuts[c] or []))]).cast("array<double>"), lambda cut: cut < numbers[c])
        rank = F.size(below)
        for bit in range(bits):
            cell = cell + F.shiftleft(F.shiftright(rank, bit).bitwiseAND(1), bit * len(columns) + place)
    # Numbered by Gray code, neighbouring cells differ in one column only, so a file across two stays narrow in the others.
    step = 1
    while step < bits * len(columns):
        cell = cell.bitwiseXOR(F.shiftright(cell, step))
        step *= 2
    return cell
