"""The staging quality gate of the track pipeline and related diagnostics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestack.operators.quality import Check, duplicate_key_counts


def staging_checks(expected_rows: int, unique_key: Sequence[str] = ("track_id",)) -> list[Check]:
    """The six gate checks in evaluation order, with their failure descriptions.

    ``unique_key`` names the columns that no two staged rows may share; a feed with one row per
    track and country needs ``("track_id", "country")``.
    """
    d, p = F.col("danceability"), F.col("popularity")
    return [
        Check("null_track_ids", "Found NULL track_id values", count_if=F.col("track_id").isNull()),
        Check("duplicate_track_ids", "Found duplicate track_ids", duplicate_keys=list(unique_key)),
        Check("invalid_duration", "Found rows with duration_ms <= 0", count_if=F.col("duration_ms") <= 0),
        Check("invalid_popularity", "Found rows with popularity outside 0–100", count_if=(p < 0) | (p > 100)),
        Check("invalid_danceability", "Found rows with danceability outside 0–1", count_if=(d < 0) | (d > 1)),
        row_count_check(expected_rows),
    ]


def row_count_check(expected_rows: int) -> Check:
    """The staging table holds as many rows as were loaded."""
    return Check("row_count_match", f"Row count mismatch (expected {expected_rows})", expected=expected_rows, row_count=True)


def check_predicates() -> dict[str, Column]:
    """Row predicates of the counting checks, by check name."""
    return {c.name: c.count_if for c in staging_checks(0) if c.count_if is not None}


def duplicate_track_report(staged: DataFrame) -> DataFrame:
    """Track ids on two or more rows, with row, country and exact-copy counts.

    Exact copies are counted by first collapsing identical rows (one grouped count over all
    columns), so no track's rows are ever gathered in one place.
    """
    cols = staged.columns
    copies = staged.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    per_track = copies.groupBy("track_id").agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.count_distinct("country").cast("bigint").alias("countries"),
        F.count(F.lit(1)).alias("__distinct_rows"),
    )
    return per_track.filter(F.col("rows") > 1).select(
        "track_id", "rows", "countries", (F.col("rows") - F.col("__distinct_rows")).cast("bigint").alias("exact_copies"))


def _null_failures(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.count_if(F.col(column).isNull()).alias("failures"))


def _duplicate_failures(df: DataFrame, columns: list[str]) -> DataFrame:
    """Values on two or more rows; a null counts as a value in combinations only."""
    rows = df.dropna(subset=columns) if len(columns) == 1 else df
    return duplicate_key_counts(rows, columns).select(F.col("actual").alias("failures"))


def _orphan_failures(df: DataFrame, column: str, target: DataFrame) -> DataFrame:
    """Rows whose value is missing from ``target``, counted by value before the join."""
    values = df.dropna(subset=[column]).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return values.join(target.select(column), column, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))


def star_schema_tests(built: dict[str, DataFrame]) -> DataFrame:
    """One row per test of the built tables: keys present and unique, references resolved, grain of the marts."""
    keys = [("dim_artist", "artist_id"), ("dim_artist", "artist_name"), ("dim_album", "album_id"), ("fact_streams", "stream_id")]
    references = [("fact_streams", "artist_id", "dim_artist"), ("dim_album", "artist_id", "dim_artist"),
                  ("fact_streams", "album_id", "dim_album")]
    grains = [("daily_top_artists", ["release_date", "artist_id"]), ("monthly_genre_trends", ["release_month", "genre"])]
    tests = [(t, c, "not_null", _null_failures(built[t], c)) for t, c in keys]
    tests += [(t, c, "unique", _duplicate_failures(built[t], [c])) for t, c in keys]
    tests += [(t, ", ".join(cs), "unique", _duplicate_failures(built[t], cs)) for t, cs in grains]
    tests += [(t, c, "relationship", _orphan_failures(built[t], c, built[target])) for t, c, target in references]
    rows = [found.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(test).alias("test"),
                         F.col("failures").cast("long").alias("failures"), (F.col("failures") == 0).alias("passed"))
            for t, c, test, found in tests]
    return reduce(DataFrame.unionByName, rows)
