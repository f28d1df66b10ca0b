"""Validation, quarantine and typed staging of the raw track feed.

Input rows carry the 19 feed columns as text (plus any lineage columns such as ``drop_file``
and ``line_no``, which pass through). All work is per-row Column expressions: no shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tunestack.functions import dates, text
from tunestack.functions.dates import timestamp_lit
from tunestack.operators.validation import failed_checks, join_messages
from tunestack.plans import rules
from tunestack.plans.schema import FEED_COLUMNS, STAGED_TYPES
from tunestack.session import materialize

FAILED_COL = "failed_checks"
FAILED_TYPE = "array<struct<column:string,check:string>>"


def validate(df: DataFrame, run_ts: _dt.datetime, with_failed_checks: bool = False) -> DataFrame:
    """Annotate every row with ``release_date_iso``, ``error_reason`` (NULL = valid) and ``is_valid``.

    The result is a projection; filter or aggregate it through :func:`validate_materialized`.

    ``release_date_iso`` is the normalized ``yyyy-MM-dd`` text when the date parsed, else the
    value as sent. With ``with_failed_checks`` an ``array<struct<column, check>>`` of failing
    rules is added as well.
    """
    today = dates.utc_date_of(run_ts)
    is_valid, iso, reason, failed = rules.cached_columns(("validate", today, with_failed_checks),
                                                          lambda: _validation_columns(today, with_failed_checks))
    prepared = rules.prepare(df).select("*", is_valid)
    return prepared.select(*df.columns, iso, reason, "is_valid", *failed)


def _validation_columns(today: _dt.date, with_failed_checks: bool):
    base = rules.base_checks(today)
    fit = rules.type_fit_checks()
    valid = F.col("is_valid")
    # Messages are built only for rejected rows; type fit is reported only when no other rule failed.
    reason = F.when(~valid, F.coalesce(join_messages([c.message for c in base]), join_messages([c.message for c in fit])))
    failed = []
    if with_failed_checks:
        no_base = join_messages([c.message for c in base]).isNull()
        named = list(base) + [rules.RuleCheck(c.column, c.check, F.when(no_base, c.message)) for c in fit]
        failed = [F.when(~valid, failed_checks(named)).otherwise(F.array().cast(FAILED_TYPE)).alias(FAILED_COL)]
    iso = F.coalesce(F.date_format(F.col(rules.DATE_COL), "yyyy-MM-dd"), F.col("release_date")).alias("release_date_iso")
    return rules.passes(today).alias("is_valid"), iso, reason.alias("error_reason"), failed


def validate_materialized(df: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """:func:`validate` (with the failure list), written to the shared checkpoint folder.

    Validated rows feed several outputs (valid side, rejected side, counts). Materializing them
    once evaluates the rules once per row, and keeps Catalyst from inlining the whole rule set
    into each downstream filter or aggregate (which would evaluate the rules again and exceed
    the generated-code size limits).
    """
    # Stored split by validity: each side of the quarantine reads only its own files.
    return materialize(validate(df, run_ts, True), "validated", ("is_valid",))


def validate_apart(df: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """The rows of :func:`validate`, written to the shared checkpoint folder; messages are built for rejected records alone.

    All records are judged on their typed values, as in :func:`valid_typed_rows`. Only those that fail are
    read again for what the messages need, which costs several times as much for each record.
    """
    values, doubles, date_and_flag, is_valid, _ = _cached_typed_columns(dates.utc_date_of(run_ts))
    parsed = df.select("*", *values, *doubles, *date_and_flag)
    iso = F.date_format(F.col(rules.DATE_COL), "yyyy-MM-dd").alias("release_date_iso")
    judged = materialize(parsed.select(*df.columns, iso, is_valid), "judged", ("is_valid",))
    valid = judged.filter("is_valid").select(*df.columns, "release_date_iso", F.lit(None).cast("string").alias("error_reason"), "is_valid")
    failed = judged.filter("not is_valid").select(*df.columns)
    return valid.unionByName(materialize(validate(failed, run_ts), "rejected", ("is_valid",)))


def invalid_rows(df: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """The rejected records of :func:`validate`; nothing is written, and messages are built for these records alone."""
    today = dates.utc_date_of(run_ts)
    is_valid, iso, reason, _ = rules.cached_columns(("validate", today, False), lambda: _validation_columns(today, False))
    # Observing the verdicts keeps the filter from repeating the rules' expressions.
    judged = rules.prepare(df).select("*", is_valid).observe(Observation(), F.count_if("is_valid").alias("valid_rows"))
    return judged.filter(~F.col("is_valid")).select(*df.columns, iso, reason, "is_valid")


def with_iso_release_date(annotated: DataFrame) -> DataFrame:
    """Replace ``release_date`` by its ISO form (when it parsed)."""
    return annotated.withColumn("release_date", F.col("release_date_iso"))


def cleansed(annotated: DataFrame, lineage: tuple[str, ...] = ()) -> DataFrame:
    """Valid rows: lineage columns and the 19 feed fields as sent, release_date as ISO text."""
    valid = annotated.filter(F.col("is_valid"))
    return with_iso_release_date(valid).select(*lineage, *FEED_COLUMNS)


def rejected(annotated: DataFrame, run_ts: _dt.datetime, lineage: tuple[str, ...] = ()) -> DataFrame:
    """Rejected rows with their reason and the run's single ingestion timestamp."""
    bad = annotated.filter(~F.col("is_valid"))
    return with_iso_release_date(bad).select(
        *lineage, *FEED_COLUMNS, "error_reason", timestamp_lit(run_ts).alias("ingestion_timestamp")
    )


def typed_value(col_name: str):
    """Typed staging value of one cleansed text column."""
    t = STAGED_TYPES[col_name]
    raw = F.col(col_name)
    if t == "string":
        return text.empty_to_null(raw).alias(col_name)
    stripped = text.strip_ws(raw)
    if t == "date":
        return dates.parse_date_layouts(stripped).alias(col_name)
    if t == "boolean":
        return text.stripped_or_empty(raw).isin(*rules.EXPLICIT_TRUE_TOKENS).alias(col_name)
    return stripped.try_cast(t).alias(col_name)


def stage(clean: DataFrame, run_ts: _dt.datetime, lineage: tuple[str, ...] = ()) -> DataFrame:
    """Typed staging rows from cleansed text rows, stamped with ``_loaded_at`` = run time."""
    return clean.select(*lineage, *[typed_value(c) for c in FEED_COLUMNS], timestamp_lit(run_ts).alias("_loaded_at"))


def layout_mix(df: DataFrame, by: str = "drop_file") -> DataFrame:
    """Rows per (``by``, first matching date layout) and their share of the group's rows."""
    from pyspark.sql import Window

    tagged = df.select(by, dates.matched_layout_name(text.stripped_or_empty(F.col("release_date"))).alias("layout"))
    counts = tagged.groupBy(by, "layout").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(by))
    return counts.select(by, "layout", "rows", (F.col("rows") / total).cast("double").alias("share"))


def reason_counts(annotated: DataFrame, by: str = "drop_file") -> DataFrame:
    """Failing records per (``by``, column, check), with the group's total record count.

    Expects rows annotated by :func:`validate` with ``with_failed_checks=True``. Totals and
    failures are aggregated in one pass; only rows with failures are exploded.
    """
    exploded = annotated.select(by, F.explode(FAILED_COL).alias("f")).select(by, "f.column", "f.check")
    failures = exploded.groupBy(by, "column", "check").agg(F.count(F.lit(1)).alias("failed_rows"))
    totals = annotated.groupBy(by).agg(F.count(F.lit(1)).alias("total_rows"))
    return failures.join(totals, by, "inner").select(by, "column", "check", "failed_rows", "total_rows")


FILE_LINEAGE = ("drop_file", "line_no", "landed_at")


def valid_typed_rows(feed_rows: DataFrame, run_ts: _dt.datetime, lineage: tuple[str, ...] = FILE_LINEAGE,
                     counts: Observation | None = None) -> DataFrame:
    """Valid feed records, typed as in staging, keeping their lineage columns.

    The rules run once for each record and build no message. ``counts`` gets the numbers of records
    and of valid ones (``total_rows``, ``valid_rows``) while the result is written; observing them also keeps the
    filter from repeating the rules' expressions.
    """
    values, doubles, date_and_flag, is_valid, typed = _cached_typed_columns(dates.utc_date_of(run_ts))
    parsed = feed_rows.select(*lineage, *FEED_COLUMNS, *values, *doubles, *date_and_flag)
    judged = parsed.select(*lineage, *typed, is_valid)
    seen = judged.observe(counts or Observation(), F.count(F.lit(1)).alias("total_rows"), F.count_if("is_valid").alias("valid_rows"))
    return seen.filter("is_valid").select(*lineage, *FEED_COLUMNS)


def _cached_typed_columns(today: _dt.date):
    return rules.cached_columns(("typed", today), lambda: _typed_columns(today))


def _typed_columns(today: _dt.date):
    """Columns of :func:`valid_typed_rows`: what is parsed from a record, its verdict and its typed fields."""
    parsed = {"release_date": F.col(rules.DATE_COL), "explicit": F.col(rules.s("explicit")).isin(*rules.EXPLICIT_TRUE_TOKENS)}
    parsed |= {c: F.col(rules.val(c)) for c in rules.NUMERIC_COLUMNS}
    typed = [parsed[c].alias(c) if c in parsed else typed_value(c) for c in FEED_COLUMNS]
    return *rules.typed_numbers(), rules.typed_date_and_flag(), rules.passes_typed(today).alias("is_valid"), typed
