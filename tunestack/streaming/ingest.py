"""Consume landed feed files exactly once with Structured Streaming.

Each landed file leaves one manifest row (drop_file, run_date, landed_at) under ``<manifests>/``. The
stream reads the manifests; its checkpoint remembers which of them were handled, so a stopped job
goes on where it was and a file that lands later is picked up once. A micro-batch holds the files that
have landed since the last one, and handlers take them in the order in which they landed.

A batch that was interrupted is handled again under the same id. Handlers therefore write by file or
by batch and replace what an earlier try left; :func:`daily_run_handler` leaves out files whose run
had finished.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.functions.keys import surrogate_key
from tunestack.operators.dimensional import join_null_safe
from tunestack.plans import feed, incremental, marts
from tunestack.plans.daily import FILE_SCHEMA, DailyRun, LandedFile
from tunestack.plans.schema import FEED_COLUMNS
from tunestack.session import materialize
from tunestack.sources.landing import path_exists
from tunestack.sources.sinks import write_partitions_by_file

BatchHandler = Callable[[DataFrame, int], None]

#: Columns of a landed file's records that the handlers read.
LANDED_SCHEMA = ", ".join(["drop_file string", "line_no long", "landed_at timestamp", *[f"{c} string" for c in FEED_COLUMNS]])


def run_available(spark: SparkSession, manifest_dir: str, checkpoint: str, handler: BatchHandler,
                  files_per_batch: int | None = None) -> int:
    """Handle every file that has landed so far, then stop; returns the number of micro-batches."""
    source = spark.readStream.schema(FILE_SCHEMA)
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    query = (source.json(manifest_dir).writeStream
             .foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return len([p for p in query.recentProgress if p.get("numInputRows", 0) > 0])


def file_records(spark: SparkSession, data_dir: str, manifests: DataFrame) -> DataFrame:
    """Records of the files in ``manifests``; only their partitions are read."""
    if not path_exists(spark, data_dir):  # no landed file has had a record yet
        return spark.createDataFrame([], LANDED_SCHEMA)
    names = [r["drop_file"] for r in manifests.select("drop_file").collect()]  # the files of one micro-batch
    return spark.read.schema(LANDED_SCHEMA).parquet(data_dir).filter(F.col("drop_file").isin(names))


def daily_run_handler(run: DailyRun) -> BatchHandler:
    """Take each landed file through the daily run, one after another."""
    def handle(manifests: DataFrame, batch_id: int) -> None:
        files = [LandedFile(**r.asDict()) for r in manifests.select("drop_file", "run_date", "landed_at").collect()]
        run.run_files(files, f"stream-{batch_id}")
    return handle


def validation_handler(spark: SparkSession, data_dir: str, valid_dir: str, rejected_dir: str,
                       run_ts: _dt.datetime) -> BatchHandler:
    """Validate each landed file; valid and rejected rows replace that file's partition of each output."""
    def handle(manifests: DataFrame, batch_id: int) -> None:
        annotated = materialize(feed.validate(file_records(spark, data_dir, manifests), run_ts), "validated", ("is_valid",))
        out = annotated.select("drop_file", "line_no", "track_id", "error_reason", *FEED_COLUMNS[1:], "is_valid")
        landed = manifests.select("drop_file")
        write_partitions_by_file(out.filter("is_valid").drop("is_valid"), valid_dir, ["drop_file"], landed)
        write_partitions_by_file(out.filter("not is_valid").drop("is_valid"), rejected_dir, ["drop_file"], landed)
    return handle


def stream_changes_handler(spark: SparkSession, data_dir: str, changes_dir: str, run_ts: _dt.datetime) -> BatchHandler:
    """Add each landed file's changes to the stream fact; read it with :func:`current_fact`."""
    def handle(manifests: DataFrame, batch_id: int) -> None:
        typed = feed.valid_typed_rows(file_records(spark, data_dir, manifests), run_ts)
        incremental.store_changes(incremental.stream_changes(typed), changes_dir, manifests)
    return handle


def current_fact(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The stream fact merged from all files handled so far."""
    return incremental.current_streams(incremental.read_changes(spark, changes_dir, incremental.STREAM_CHANGES))


def groups_handler(spark: SparkSession, changes_dir: str, groups_dir: str, group: str,
                   summarize: Callable[[DataFrame], DataFrame]) -> BatchHandler:
    """After :func:`stream_changes_handler`, work out the groups of the fact that a batch's files may have changed.

    ``summarize`` turns fact rows into rows with the column ``group``. A file changes the groups of its own
    rows and those that its tracks belonged to by any other file. This doesn't depend on whether the
    fact already has the batch's changes, so a repeated batch gives the same result. The groups of
    each batch are a partition of their own; :func:`current_groups` reads the latest of each group.
    """
    def handle(manifests: DataFrame, batch_id: int) -> None:
        changes = incremental.read_changes(spark, changes_dir, incremental.STREAM_CHANGES)
        tracks = changes.join(manifests.select("drop_file"), "drop_file", "left_semi").select("track_id").distinct()
        touched = changes.join(tracks, "track_id", "left_semi").select(group).distinct()
        # Merging all changes once costs less than finding those that can matter to a touched group.
        found = summarize(incremental.current_streams(changes)).withColumn("present", F.lit(True))
        # A group that is gone keeps a row without content.
        out = join_null_safe(touched, found, [group], "left").withColumn("batch", F.lit(batch_id).cast("long"))
        write_partitions_by_file(out, groups_dir, ["batch"])
    return handle


def current_groups(spark: SparkSession, groups_dir: str, group: str) -> DataFrame:
    """Rows of each group as its latest batch left them, see :func:`groups_handler`."""
    rows = spark.read.parquet(groups_dir)
    latest = rows.groupBy(group).agg(F.max("batch").alias("batch"))
    return join_null_safe(rows, latest, [group, "batch"], "left_semi").filter("present").drop("present", "batch")


def artist_totals(merged: DataFrame) -> DataFrame:
    """Current streams per artist over the merged fact (each key counted once, at its latest value)."""
    return merged.groupBy("artist_name").agg(
        F.sum(F.col("stream_count").cast("decimal(30,0)")).cast("decimal(20,0)").alias("total_streams"),
        F.count(F.lit(1)).alias("keys"),
        F.count_distinct("track_id").alias("tracks"),
    )


def daily_ranking(merged: DataFrame) -> DataFrame:
    """The daily artist ranking mart over merged fact rows with a non-empty artist."""
    rows = merged.filter(F.col("artist_name").isNotNull() & (F.col("artist_name") != F.lit(""))) \
        .withColumn("artist_id", surrogate_key(F.col("artist_name")))
    artists = rows.select("artist_id", "artist_name").distinct()
    return marts.daily_top_artists(rows, artists)
