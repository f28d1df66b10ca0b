"""Multi-layout date parsing and UTC-safe date helpers."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateLayout:
    """One accepted layout: a display name, a full-match shape pattern and the Spark date pattern."""

    name: str
    pattern: str
    spark_format: str


# The five accepted release-date layouts, tried in this order; the first that yields a real
# calendar date wins. Y is four digits, m and d one or two digits.
RELEASE_DATE_LAYOUTS = (
    DateLayout("Y-m-d", r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    DateLayout("d/m/Y", r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}$", "d/M/yyyy"),
    DateLayout("m/d/Y", r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}$", "M/d/yyyy"),
    DateLayout("d-m-Y", r"^[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}$", "d-M-yyyy"),
    DateLayout("Y/m/d", r"^(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
)


def _layout_candidate(raw: Column, layout: DateLayout) -> Column:
    # The pattern fixes the digit counts (Spark's parser alone would also take "2023-001-05" or
    # a five-digit year, and year 0000); the parser then rejects dates that do not exist.
    return F.when(raw.rlike(layout.pattern), F.try_to_date(raw, layout.spark_format))


def parse_date_layouts(raw: Column, layouts=RELEASE_DATE_LAYOUTS) -> Column:
    """Parse ``raw`` (already stripped) with the first matching layout; NULL when none matches."""
    return F.coalesce(*[_layout_candidate(raw, lay) for lay in layouts])


def matched_layout_name(raw: Column, layouts=RELEASE_DATE_LAYOUTS, unmatched: str = "unrecognized") -> Column:
    """Name of the first layout that parses ``raw`` into a real date, else ``unmatched``."""
    expr = F.lit(unmatched)
    for lay in reversed(layouts):
        expr = F.when(_layout_candidate(raw, lay).isNotNull(), F.lit(lay.name)).otherwise(expr)
    return expr


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_date_of(value: _dt.datetime) -> _dt.date:
    """UTC calendar date of an aware Python datetime."""
    return value.astimezone(_dt.timezone.utc).date()


def timestamp_lit(value: _dt.datetime) -> Column:
    """A timestamp literal for an aware datetime (an instant, whatever the session zone)."""
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))
