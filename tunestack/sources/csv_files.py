"""Header CSV files written and read back without losing quotes, commas, newlines or whitespace."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_header_csv(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write ``columns`` of ``df`` as header CSV files (RFC 4180 quoting, no trimming), replacing those of an earlier run."""
    df.select(*columns).write.mode("overwrite").options(**_OPTIONS).option("quoteAll", "false").csv(path)


def read_header_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read header CSV files with every field as text, columns bound by header name.

    ``multiLine`` lets quoted fields hold newlines (each file is then read by one task, so
    write many moderate files rather than one huge file).
    """
    df = spark.read.options(**_OPTIONS).option("multiLine", "true").option("inferSchema", "false") \
        .option("mode", "PERMISSIVE").csv(path)
    return df.select(*columns)
