"""The track feed's row rules, written as Column expressions.

Rules, in message order:

1. track_id, track_name, artist_name must not be blank.
2. release_date must parse with one of five layouts, not lie after the run date and not
   before 1900.
3. Ten numeric columns must parse as numbers and meet their range or domain rule.
4. explicit must be one of six tokens.

Only when all of these pass, a type-fit check makes sure every numeric value fits its staged
column type (so the typed load can never fail on a row the rules accepted).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestack.functions import dates, numbers, text
from tunestack.operators.validation import RuleCheck


@dataclass(frozen=True)
class NumericRule:
    """A numeric column's failure test (on the parsed double) and message stem."""

    column: str
    stem: str
    fails: Callable[[Column], Column]


def _outside(lo: float, hi: float) -> Callable[[Column], Column]:
    # Closed interval; NaN sorts above every number in Spark, so it fails the upper bound.
    return lambda v: ~((v >= F.lit(lo)) & (v <= F.lit(hi)))


def _truncated_outside(lo: int, hi: int) -> Callable[[Column], Column]:
    # Integer part toward zero within [lo, hi]  <=>  lo - 1 < v < hi + 1.
    return lambda v: ~((v > F.lit(lo - 1)) & (v < F.lit(hi + 1)))


# Numeric rules in message order, with the exact message stems.
NUMERIC_RULES = (
    NumericRule("duration_ms", "must be > 0", lambda v: v <= F.lit(0.0)),
    NumericRule("popularity", "out of range (0-100)", _outside(0, 100)),
    NumericRule("danceability", "out of range (0-1)", _outside(0, 1)),
    NumericRule("energy", "out of range (0-1)", _outside(0, 1)),
    NumericRule("instrumentalness", "out of range (0-1)", _outside(0, 1)),
    NumericRule("loudness", "out of range (-60 to 0 dBFS)", _outside(-60, 0)),
    NumericRule("tempo", "must be > 0", lambda v: v <= F.lit(0.0)),
    NumericRule("key", "must be 0-11", _truncated_outside(0, 11)),
    NumericRule("mode", "must be 0 or 1", _truncated_outside(0, 1)),
    NumericRule("stream_count", "must be >= 0", lambda v: v < F.lit(0.0)),
)

NUMERIC_COLUMNS = tuple(r.column for r in NUMERIC_RULES)

# Accepted explicit-flag tokens (case-sensitive) and those that mean "explicit".
EXPLICIT_TOKENS = ("0", "1", "true", "false", "True", "False")
EXPLICIT_TRUE_TOKENS = ("1", "true", "True")

# Type-fit order and the staged type each numeric column must fit.
TYPE_FIT_ORDER = (
    ("duration_ms", "bigint"),
    ("stream_count", "bigint"),
    ("popularity", "smallint"),
    ("key", "smallint"),
    ("mode", "smallint"),
    ("danceability", "decimal(5,3)"),
    ("energy", "decimal(5,3)"),
    ("loudness", "decimal(6,2)"),
    ("instrumentalness", "decimal(7,4)"),
    ("tempo", "decimal(7,2)"),
)

MIN_RELEASE_YEAR = 1900

_COLUMN_CACHE: dict = {}


def cached_columns(key, build):
    """Build a rule expression once per Spark context and reuse it.

    Rule Columns are plain expression trees over column names, so they can be shared by every
    DataFrame of a session; building them costs thousands of calls into the JVM.
    """
    from pyspark import SparkContext

    k = (id(SparkContext._active_spark_context), key)
    if k not in _COLUMN_CACHE:
        _COLUMN_CACHE[k] = build()
    return _COLUMN_CACHE[k]

# Helper column names added by :func:`prepare`.
def s(c: str) -> str:
    return f"__s_{c}"


def lit_(c: str) -> str:
    return f"__lit_{c}"


def val(c: str) -> str:
    return f"__v_{c}"


REPRS_COL = "__reprs"


DATE_COL = "__date"


def _prepare_columns():
    stripped = [text.stripped_or_empty(F.col(c)).alias(s(c)) for c in
                ("track_id", "track_name", "artist_name", "release_date", "explicit") + NUMERIC_COLUMNS]
    literals = [numbers.float_literal_text(F.col(s(c))).alias(lit_(c)) for c in NUMERIC_COLUMNS]
    date = dates.parse_date_layouts(F.col(s("release_date"))).alias(DATE_COL)
    values = [numbers.float_value(F.col(lit_(c))).alias(val(c)) for c in NUMERIC_COLUMNS]
    fails = [(F.col(lit_(r.column)).isNotNull() & r.fails(F.col(val(r.column)))).alias(f"__x_{r.column}")
             for r in NUMERIC_RULES]
    items = [(r.column, F.col(lit_(r.column)), F.col(val(r.column)), F.col(f"__x_{r.column}")) for r in NUMERIC_RULES]
    reprs = numbers.float_reprs(items).alias(REPRS_COL)
    return stripped, literals, date, values, fails, reprs


def prepare(df: DataFrame) -> DataFrame:
    """Add stripped text, parsed numbers, the parsed date and failure renderings as helper columns."""
    stripped, literals, date, values, fails, reprs = cached_columns("prepare", _prepare_columns)
    step1 = df.select("*", *stripped)
    step2 = step1.select("*", *literals, date)
    step3 = step2.select("*", *values).select("*", *fails)
    return step3.select("*", reprs)


def required_checks() -> list[RuleCheck]:
    return [
        RuleCheck(c, "blank", F.when(F.col(s(c)) == F.lit(""), F.lit(f"{c} is null or empty")))
        for c in ("track_id", "track_name", "artist_name")
    ]


def date_checks(today: _dt.date) -> list[RuleCheck]:
    raw = F.col(s("release_date"))
    d = F.col(DATE_COL)
    return [
        RuleCheck("release_date", "format",
                  F.when(d.isNull(), F.concat(F.lit("release_date unrecognized format: "), raw))),
        RuleCheck("release_date", "future",
                  F.when(d > F.lit(today), F.concat(F.lit("release_date is in the future: "), raw))),
        RuleCheck("release_date", "unrealistic",
                  F.when(F.year(d) < F.lit(MIN_RELEASE_YEAR), F.concat(F.lit("release_date unrealistic: "), raw))),
    ]


def numeric_checks() -> list[RuleCheck]:
    out = []
    for r in NUMERIC_RULES:
        lit_c = F.col(lit_(r.column))
        shown = F.element_at(F.col(REPRS_COL), F.lit(r.column))
        out.append(RuleCheck(r.column, "not_numeric", F.when(lit_c.isNull(), F.lit(f"{r.column} is not numeric"))))
        out.append(RuleCheck(r.column, "range",
                             F.when(F.col(f"__x_{r.column}"), F.concat(F.lit(f"{r.column} {r.stem}: "), shown))))
    return out


def explicit_checks() -> list[RuleCheck]:
    raw = F.col(s("explicit"))
    return [RuleCheck("explicit", "token",
                      F.when(~raw.isin(*EXPLICIT_TOKENS), F.concat(F.lit("explicit must be 0 or 1: "), raw)))]


def base_checks(today: _dt.date) -> list[RuleCheck]:
    """All rules except type fit, in message order."""
    return required_checks() + date_checks(today) + numeric_checks() + explicit_checks()


def type_fit_checks() -> list[RuleCheck]:
    out = []
    for c, t in TYPE_FIT_ORDER:
        raw = F.col(s(c))
        fits = numbers.fits_integer(raw, t) if t in ("bigint", "smallint") else numbers.fits_decimal(raw, t)
        out.append(RuleCheck(c, "type_fit", F.when(~fits, F.concat(F.lit(f"{c} does not fit {t}: "), raw))))
    return out


def explicit_flag(col: Column) -> Column:
    """Boolean value of an accepted explicit token; NULL when the token is not accepted."""
    raw = text.stripped_or_empty(col)
    return F.when(raw.isin(*EXPLICIT_TRUE_TOKENS), F.lit(True)).when(raw.isin(*EXPLICIT_TOKENS), F.lit(False))


def passes(today: _dt.date) -> Column:
    """True when every rule (type fit included) passes, written as plain conditions.

    Equivalent to "no message", but small: a filter on it can be pushed below the message
    projections without copying them, and valid rows never build a message.
    """
    ok = [F.col(s(c)) != F.lit("") for c in REQUIRED_COLUMNS_CHECKED]
    d = F.col(DATE_COL)
    ok.append(d.isNotNull() & (d <= F.lit(today)) & (F.year(d) >= F.lit(MIN_RELEASE_YEAR)))
    for r in NUMERIC_RULES:
        # A non-numeric value has a NULL double, so the rule outcome is NULL and counts as failed.
        ok.append(F.coalesce(~r.fails(F.col(val(r.column))), F.lit(False)))
    ok.append(F.col(s("explicit")).isin(*EXPLICIT_TOKENS))
    for c, t in TYPE_FIT_ORDER:
        raw = F.col(s(c))
        ok.append(numbers.fits_integer(raw, t) if t in ("bigint", "smallint") else numbers.fits_decimal(raw, t))
    out = ok[0]
    for o in ok[1:]:
        out = out & o
    return out


REQUIRED_COLUMNS_CHECKED = ("track_id", "track_name", "artist_name")


def typed_numbers() -> tuple[list[Column], list[Column]]:
    """Typed staging values of the numeric columns, NULL where the text doesn't fit the type, and the doubles of the decimals.

    Text that fits is a plain ASCII number, so no other literal has to be read to judge a record. Only
    text that isn't one as it stands is stripped.
    """
    values, doubles = [], []
    for c, t in TYPE_FIT_ORDER:
        whole = t in ("bigint", "smallint")
        pattern = (numbers.ASCII_INTEGER if whole else numbers.ASCII_DECIMAL).removesuffix("$") + r"\z"
        plain = F.when(F.col(c).rlike(pattern), F.col(c)).otherwise(F.regexp_extract(text.strip_ws(F.col(c)), pattern, 0))
        values.append(plain.try_cast(t).alias(val(c)))
        if not whole:
            doubles.append(plain.try_cast("double").alias(f"__d_{c}"))
    return values, doubles


def typed_date_and_flag() -> list[Column]:
    """The parsed release date and the stripped explicit token; only text that isn't plain as it stands is stripped."""
    date, flag = F.col("release_date"), F.col("explicit")
    return [dates.parse_date_layouts(F.when(date.rlike(r"^[0-9/-]+\z"), date).otherwise(text.strip_ws(date))).alias(DATE_COL),
            F.when(flag.isin(*EXPLICIT_TOKENS), flag).otherwise(text.strip_ws(flag)).alias(s("explicit"))]


def passes_typed(today: _dt.date) -> Column:
    """The verdict of :func:`passes` on the columns of :func:`typed_numbers` and :func:`typed_date_and_flag`."""
    d, staged = F.col(DATE_COL), dict(TYPE_FIT_ORDER)
    ok = [F.col(c).rlike(text.NOT_BLANK) for c in REQUIRED_COLUMNS_CHECKED]
    ok += [d <= F.lit(today), F.year(d) >= F.lit(MIN_RELEASE_YEAR), F.col(s("explicit")).isin(*EXPLICIT_TOKENS)]
    for r in NUMERIC_RULES:
        # The rules hold for the number as sent, before it is rounded to the scale of a decimal.
        sent = F.col(f"__d_{r.column}" if staged[r.column].startswith("decimal") else val(r.column))
        ok += [F.col(val(r.column)).isNotNull(), ~r.fails(sent)]
    # Outside whole-stage code generation, whose fused method would exceed what the JVM compiles.
    return F.coalesce(F.forall(F.array(*ok), lambda x: x), F.lit(False))
