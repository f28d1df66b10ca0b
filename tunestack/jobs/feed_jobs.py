"""Jobs over the landed feed files: merges across files, change tracking and name diagnostics.

Inputs: ``track_feed`` (every record of every landed file) and ``landing_drops`` (one row per
file). Merged tables keep one partition of changes per file under the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestack.functions import text
from tunestack.operators.graph import bipartite_components
from tunestack.plans import charts, feed, incremental
from tunestack.session import materialize, new_work_dir, resolve_run_ts
from tunestack.sources.tables import read_table


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.valid_typed_rows(read_table(spark, tables_dir, "track_feed"), resolve_run_ts(spark))


def _merged(spark: SparkSession, tables_dir: str, name: str, changes: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """Changes of every landed file, written as partitions of a persistent table and read back."""
    path = new_work_dir(spark, name)
    incremental.store_changes(changes(_valid(spark, tables_dir)), path, read_table(spark, tables_dir, "track_feed").select("drop_file"))
    return incremental.read_changes(spark, path, schema)


def fact_streams_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream fact keyed by (track_id, country), the latest file's values winning."""
    changes = _merged(spark, tables_dir, "stream_changes", incremental.stream_changes, incremental.STREAM_CHANGES)
    return incremental.stream_fact_view(incremental.current_streams(changes))


def dim_artist_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist dimension merged across files, with first and last arrival of each artist."""
    return incremental.current_artists(_merged(spark, tables_dir, "artist_changes", incremental.artist_changes, incremental.ARTIST_CHANGES))


def dim_album_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Album dimension merged across files from each album's earliest-released record."""
    return incremental.current_albums(_merged(spark, tables_dir, "album_changes", incremental.album_changes, incremental.ALBUM_CHANGES))


def stream_count_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in cumulative streams per (track, country) between consecutive files."""
    return incremental.stream_count_deltas(_valid(spark, tables_dir))


def stream_count_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose cumulative stream count went down from one file to the next."""
    return stream_count_deltas(spark, tables_dir).filter(F.col("delta") < 0)


def new_tracks_per_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: tracks, tracks no earlier file carried, and returning tracks."""
    return incremental.new_tracks_per_file(_valid(spark, tables_dir), read_table(spark, tables_dir, "landing_drops"))


def late_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed after their run date and how many later-dated files overtook them."""
    return incremental.late_files(read_table(spark, tables_dir, "landing_drops"))


def artist_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist names that differ only in case or surrounding whitespace."""
    valid = _valid(spark, tables_dir).filter(F.col("artist_name").isNotNull())
    per_name = valid.groupBy("artist_name").agg(F.count(F.lit(1)).alias("rows")) \
        .withColumn("normalized", F.lower(text.strip_ws(F.col("artist_name"))))
    with_variants = per_name.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("normalized")))
    return with_variants.filter(F.col("variants") >= 2).select(
        "normalized", "artist_name", "rows", F.col("variants").cast("bigint"))


def artist_alias_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist spellings linked through shared track ids, grouped transitively."""
    valid = _valid(spark, tables_dir).filter(F.col("artist_name").isNotNull())
    comps = bipartite_components(valid.select("artist_name", "track_id"), "artist_name", "track_id")
    return comps.select("artist_name", F.col("component").alias("group_name"), F.col("size").cast("bigint").alias("group_size"))


def track_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names, genre and label of each track and country by period of run dates."""
    typed = feed.valid_typed_rows(read_table(spark, tables_dir, "track_feed"), resolve_run_ts(spark),
                                  ("drop_id", *feed.FILE_LINEAGE))
    return incremental.track_history(typed, read_table(spark, tables_dir, "landing_drops"))


def weekly_country_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's 100 tracks with the most streams gained in a week, with movement and weeks on the chart."""
    typed = feed.valid_typed_rows(read_table(spark, tables_dir, "track_feed"), resolve_run_ts(spark),
                                  ("drop_id", *feed.FILE_LINEAGE))
    return charts.weekly_country_chart(typed, read_table(spark, tables_dir, "landing_drops"))


def feed_record_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fate of every landed record, so that any figure of the stream fact or any loss can be traced."""
    judged = feed.validate(read_table(spark, tables_dir, "track_feed"), resolve_run_ts(spark))
    keys = [feed.typed_value(c) for c in incremental.STREAM_KEY]
    return incremental.record_lineage(materialize(judged.select(*feed.FILE_LINEAGE, *keys, "error_reason"), "judged"))
