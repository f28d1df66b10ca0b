"""Jobs over raw exported feed files, stored as physical lines in ``feed_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.plans.raw_files import check_headers
from tunestack.plans.schema import FEED_COLUMNS
from tunestack.session import materialize
from tunestack.sources import csv_lines
from tunestack.sources.tables import read_table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = csv_lines.clean_lines(read_table(spark, tables_dir, "feed_lines"))
    recs = csv_lines.records(cleaned)
    # Both outputs (accepted and malformed) read the bound records; materialize them once.
    return materialize(csv_lines.bind_by_header(recs, csv_lines.headers(cleaned), FEED_COLUMNS, optional_last="label"))


def feed_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each raw file bound to its header by name, every field as text."""
    bound = _parsed(spark, tables_dir)
    return bound.filter("accepted").select("file_name", "record_no", *FEED_COLUMNS)


def malformed_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose field count does not fit their file's header, with the raw record text."""
    bound = _parsed(spark, tables_dir)
    return bound.filter(~F.col("accepted")).select(
        "file_name", "record_no", F.col("record").alias("raw_record"), "field_count", "expected_count",
        F.lit("malformed row").alias("reason"))


def feed_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's header against the 19 expected columns: BOM, missing, unexpected, order, usability."""
    heads = csv_lines.headers(csv_lines.clean_lines(read_table(spark, tables_dir, "feed_lines")))
    return check_headers(heads)
