"""Deterministic surrogate keys and exact decimal arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that stands for a NULL part inside a hashed key, and the separator between parts.
# Both must stay fixed so keys stay stable across runs and tools.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"
KEY_SEPARATOR = "-"


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the parts cast to text, NULL parts replaced, joined with ``-``.

    Note: the scheme is ambiguous when parts contain the separator ((``a-b``, ``c``) and
    (``a``, ``b-c``) hash alike); ``album_key_collisions`` reports such cases.
    """
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def exact_sum(col: Column, precision: int = 20) -> Column:
    """Sum as ``decimal(precision, 0)``: summing decimals never overflows silently or throws."""
    return F.sum(col.cast(f"decimal({min(precision + 10, 38)},0)")).cast(f"decimal({precision},0)")


def exact_mean(col: Column, out_type: str) -> Column:
    """Exact mean of non-NULL values rounded half away from zero into ``out_type`` (a decimal type).

    The input is widened to 14 fractional digits first so that averaging keeps 18 digits and the
    final rounding happens once, not twice.
    """
    scale = int(out_type.split(",")[1].rstrip(")"))
    return F.round(F.avg(col.cast("decimal(22,14)")), scale).cast(out_type)


def percent_of(num: Column, den: Column, scale: int, out_type: str) -> Column:
    """``num * 100 / den`` rounded half away from zero; NULL when ``den`` is 0 or NULL."""
    # A narrow numerator keeps 16 exact fractional digits in the quotient before the one rounding.
    n = (num.cast("decimal(20,0)") * F.lit(100)).cast("decimal(23,0)")
    return F.when(den != F.lit(0), F.round(n / den.cast("decimal(20,0)"), scale).cast(out_type))


def growth_percent(current: Column, previous: Column) -> Column:
    """``(current - previous) * 100 / previous`` as decimal(28,2); NULL when previous is NULL or 0."""
    diff = ((current.cast("decimal(20,0)") - previous.cast("decimal(20,0)")) * F.lit(100)).cast("decimal(24,0)")
    return F.when(previous != F.lit(0), F.round(diff / previous.cast("decimal(20,0)"), 2).cast("decimal(28,2)"))


def fraction(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    return F.when(den != F.lit(0), num.cast("double") / den.cast("double"))
