"""Jobs that write: staging load, CSV round trip, clustered fact, layer publishing, full refresh,
dead letters by run date.

Each job writes under a fresh folder inside the session's checkpoint folder and returns what
it reads back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tunestack.functions.dates import timestamp_lit
from tunestack.plans import checks, feed, pipeline, star
from tunestack.plans.schema import FEED_COLUMNS, FACT_COLUMNS
from tunestack.session import new_work_dir, resolve_run_ts
from tunestack.sources import csv_files, sinks
from tunestack.sources.tables import read_table


def _warehouse(spark: SparkSession, tag: str) -> sinks.Warehouse:
    run = uuid.uuid4().hex[:10]
    return sinks.Warehouse(spark, f"silver_{tag}_{run}", f"gold_{tag}_{run}", new_work_dir(spark, "warehouse")).ensure()


def staging_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid feed records loaded into the typed staging table, read back from the table."""
    run_ts = resolve_run_ts(spark)
    valid = feed.valid_typed_rows(read_table(spark, tables_dir, "track_feed"), run_ts, ())
    wh = _warehouse(spark, "staging")
    return wh.replace_table(valid.withColumn("_loaded_at", timestamp_lit(run_ts)), wh.silver, pipeline.STAGING_TABLE)


def cleansed_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records written as header CSV for the bulk load and read back by header name."""
    annotated = feed.validate_materialized(read_table(spark, tables_dir, "track_feed"), resolve_run_ts(spark))
    path = new_work_dir(spark, "cleansed_csv") + "/tracks"
    csv_files.write_header_csv(feed.cleansed(annotated), path, FEED_COLUMNS)
    return csv_files.read_header_csv(spark, path, FEED_COLUMNS)


def clustered_fact_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream fact written partitioned by release year, clustered by date, artist and album."""
    fact = star.fact_streams(star.typed_view(read_table(spark, tables_dir, "staged_tracks")), resolve_run_ts(spark))
    path = new_work_dir(spark, "fact_streams") + "/fact"
    out = sinks.clustered_write(fact, path, "release_year", ["release_date", "artist_id", "album_id"],
                                bloom_columns=["stream_id", "artist_id", "album_id"])
    return out.select(*FACT_COLUMNS)


def publish_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish typed view, dimensions, fact (silver) and marts (gold) as catalog objects."""
    wh = _warehouse(spark, "layers")
    staged = read_table(spark, tables_dir, "staged_tracks")
    # The rows come from a staging table that was checked when it was loaded; only the copy is checked here.
    return pipeline.publish(wh, staged, resolve_run_ts(spark), [checks.row_count_check(staged.count())])


def full_refresh_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build star and marts twice over the same input; counts and contents must not change."""
    run_ts = resolve_run_ts(spark)
    wh = _warehouse(spark, "refresh")
    staged = read_table(spark, tables_dir, "staged_tracks")
    wh.replace_table(staged, wh.silver, pipeline.STAGING_TABLE)
    first, second = (pipeline.publish_star(wh, run_ts) for _ in range(2))
    rows = []
    for name in first:
        one, two = (built[name].drop("updated_at", "loaded_at") for built in (first, second))
        same = one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()
        rows.append((name, one.count(), two.count(), same))
    return spark.createDataFrame(rows, "table_name string, rows_first bigint, rows_second bigint, same_content boolean")


def replay_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows and the corrected rejects that now pass validation, loaded together and read back."""
    staged, corrected = (read_table(spark, tables_dir, t) for t in ("staged_tracks", "fixed_rejects"))
    return pipeline.replay(_warehouse(spark, "replay"), staged, corrected, resolve_run_ts(spark))[0]


def _drops_feed(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "landing_drops"), read_table(spark, tables_dir, "track_feed")


def rejects_by_run_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file's rejects kept under its run date; the dead-letter area read back."""
    run_ts = resolve_run_ts(spark)
    drops, feed_rows = _drops_feed(spark, tables_dir)
    annotated = feed.validate_materialized(feed_rows, run_ts)
    bad = feed.rejected(annotated, run_ts, ("drop_file", "line_no")).join(drops.select("drop_file", "run_date"), "drop_file")
    path = new_work_dir(spark, "dead_letters") + "/rejected"
    sinks.write_partitions_by_file(bad, path, ["run_date", "drop_file"], drops)
    back = sinks.read_partitions_by_file(spark, path, bad.schema)
    return back.select("run_date", "drop_file", "line_no", "track_id", "error_reason", "ingestion_timestamp")
