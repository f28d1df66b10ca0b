"""Raw CSV files: header check, record parsing, and their way through the daily run."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.plans.daily import Batch, DailyRun, LandedFile, finished_runs, store_validated
from tunestack.plans.schema import FEED_COLUMNS, UNCHECKED_COLUMNS
from tunestack.session import materialize
from tunestack.sources import csv_lines
from tunestack.sources.landing import read_landed


def check_headers(heads: DataFrame) -> DataFrame:
    """Each file's header against the 19 expected columns: BOM, missing, unexpected, order, usability."""
    expected = F.array(*[F.lit(c) for c in FEED_COLUMNS])
    unchecked = F.array(*[F.lit(c) for c in UNCHECKED_COLUMNS])
    missing = F.filter(expected, lambda c: ~F.array_contains("header", c))
    unexpected = F.filter("header", lambda c: ~F.array_contains(expected, c))
    known_in_order = F.filter("header", lambda c: F.array_contains(expected, c))
    return heads.select(
        "file_name", "has_bom",
        missing.alias("missing"),
        unexpected.alias("unexpected"),
        ((F.size(missing) == 0) & (known_in_order != expected)).alias("reordered"),
        (F.size(F.array_except(missing, unchecked)) == 0).alias("usable"),
    )


def run_csv_files(run: DailyRun, files: Iterable[LandedFile], run_id: str = "csv") -> None:
    """Take raw CSV files in the landing area through the daily run, in the order of their names.

    A file whose header lacks a checked column is refused: nothing but the log entry is written for
    it. Records that don't fit their header join the file's rejects as they stand in the file. As in
    :meth:`DailyRun.run_files`, a repeated ``run_id`` leaves out finished files.
    """
    done = {r[0] for r in finished_runs(run.spark, run.areas).filter(F.col("run_id") == run_id).select("drop_file").collect()}
    todo = sorted((f for f in files if f.drop_file not in done), key=lambda f: f.drop_file)
    if not todo:
        return
    raw = read_landed(run.spark, run.areas.landing, run.areas.archive, {f.drop_file: f.run_date for f in todo},
                      "value string, drop_file string", "text", lineSep="\n")
    lines = csv_lines.number_lines(raw.select(F.col("drop_file").alias("file_name"), F.col("value").alias("text")))
    cleaned = materialize(csv_lines.clean_lines(lines), "raw-lines")
    heads = csv_lines.headers(cleaned)
    usable = check_headers(heads).filter("usable").select("file_name")
    names = {r["file_name"] for r in usable.collect()}  # one for each file of this run
    records = csv_lines.records(cleaned.join(usable, "file_name", "left_semi"))
    bound = materialize(csv_lines.bind_by_header(records, heads, FEED_COLUMNS, optional_last="label"), "raw-records")
    validated = store_validated(bound.filter("accepted").select(F.col("file_name").alias("drop_file"), "line_no", *FEED_COLUMNS), run.run_ts)
    malformed = bound.filter(~F.col("accepted")).select(
        F.col("file_name").alias("drop_file"), "line_no", F.col("record").alias("raw_record"), F.lit("malformed row").alias("error_reason"))
    run.run_batch(todo, run_id, Batch([f for f in todo if f.drop_file in names], validated, malformed))
