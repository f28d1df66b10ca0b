"""Dimensional-modelling operators: distinct members, one row per key, key lookups."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_key(col: Column, nulls_last: bool = True) -> list[Column]:
    """Struct fields that make ``min`` over a struct follow an ascending ORDER BY item.

    ``min(struct(...))`` compares fields left to right, so a leading NULL flag puts NULLs last
    (or first). For a descending numeric key pass the negated column.
    """
    flag = col.isNull() if nulls_last else col.isNotNull()
    return [flag, col]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], carry: Sequence[str]) -> DataFrame:
    """One row per key: the ``carry`` values of the row that sorts first by ``order``.

    Implemented as ``groupBy(keys).agg(min(struct(order..., carry...)))`` so Spark combines
    partial minima map-side: a hot key never lands whole in one task, unlike a ranked window.
    ``order`` is a list of struct fields (see :func:`sort_key`); when two rows tie on every
    order field the smaller carried values win, so the choice is deterministic.
    """
    fields = [o.alias(f"__o{i}") for i, o in enumerate(order)] + [F.col(c).alias(c) for c in carry]
    best = F.min(F.struct(*fields)).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in carry])


def last_per_key(df: DataFrame, keys: Sequence[str], version: Sequence[Column], carry: Sequence[str]) -> DataFrame:
    """One row per key: the ``carry`` values of the row with the greatest ``version`` tuple."""
    fields = [v.alias(f"__v{i}") for i, v in enumerate(version)] + [F.col(c).alias(c) for c in carry]
    best = F.max(F.struct(*fields)).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in carry])


def lookup(df: DataFrame, dim: DataFrame, on: Sequence[str], take: Sequence[str], how: str = "left") -> DataFrame:
    """Fetch ``take`` columns from ``dim`` by equality on ``on`` (NULL never matches)."""
    return df.join(dim.select(*on, *take), list(on), how)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL key is one value), keeping one copy of the keys."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = part if cond is None else cond & part
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])
