"""Quality-gate jobs over the typed staging table (``staged_tracks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.operators import quality
from tunestack.plans import checks, feed, pipeline, star
from tunestack.session import materialize, resolve_run_ts
from tunestack.sources.tables import read_table


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_tracks")


def _count_check(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    predicate = checks.check_predicates()[name]
    actual = F.count_if(predicate).cast("bigint")
    return _staged(spark, tables_dir).agg(actual.alias("actual")).select(
        F.lit(name).alias("check_name"), "actual", F.lit(0).cast("bigint").alias("expected"),
        (F.col("actual") == F.lit(0)).alias("passed"))


def check_null_track_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows without a track id (expected 0)."""
    return _count_check(spark, tables_dir, "null_track_ids")


def check_invalid_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with duration_ms <= 0 (expected 0)."""
    return _count_check(spark, tables_dir, "invalid_duration")


def check_invalid_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with popularity outside 0-100 (expected 0)."""
    return _count_check(spark, tables_dir, "invalid_popularity")


def check_invalid_danceability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with danceability outside 0-1 (expected 0)."""
    return _count_check(spark, tables_dir, "invalid_danceability")


def check_duplicate_track_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track ids occurring on two or more staged rows (keys, not surplus rows; expected 0)."""
    counted = quality.duplicate_key_counts(_staged(spark, tables_dir), ["track_id"])
    return counted.select(F.lit("duplicate_track_ids").alias("check_name"), F.col("actual").cast("bigint").alias("actual"),
                          F.lit(0).cast("bigint").alias("expected"), (F.col("actual") == 0).alias("passed"))


def check_duplicate_stream_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(track, country) pairs on two or more staged rows, and the surplus rows (expected 0)."""
    counted = quality.duplicate_key_counts(_staged(spark, tables_dir), ["track_id", "country"])
    return counted.select(F.lit("duplicate_stream_keys").alias("check_name"), F.col("actual").cast("bigint").alias("actual"),
                          "surplus_rows", F.lit(0).cast("bigint").alias("expected"), (F.col("actual") == 0).alias("passed"))


def check_row_count_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged row count against the number of feed rows validation accepts."""
    staged_rows = _staged(spark, tables_dir).count()
    annotated = feed.validate(read_table(spark, tables_dir, "track_feed"), resolve_run_ts(spark))
    valid_rows = int(annotated.agg(F.count_if("is_valid")).collect()[0][0])
    return quality.single_check_row(spark, "row_count_match", staged_rows, valid_rows)


def quality_gate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six gate checks in order, up to and including the first failure.

    The expected row count is the staged table's own row count. The report is returned rather
    than raised so it can be inspected; loads run the same checks and stop at the first failure.
    """
    staged = _staged(spark, tables_dir)
    gate = checks.staging_checks(staged.count())
    actuals = quality.measure_checks(staged, gate)
    return quality.gate_report(spark, gate, actuals)


def duplicate_track_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track ids that break uniqueness, with rows, countries and exact copies."""
    return checks.duplicate_track_report(_staged(spark, tables_dir))


def star_schema_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tests of the star schema and marts built from the staged rows."""
    built = pipeline.build_star(star.typed_view(_staged(spark, tables_dir)), resolve_run_ts(spark))
    return checks.star_schema_tests({name: materialize(df, name) for name, df in built.items()})
