"""Loads that stop at a failed check, replays of corrected rejects, reruns of clean files and the newer reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tunestack.jobs import  quality_jobs
from tunestack.operators.quality import QualityGateError
from tunestack.plans import checks, pipeline
from tunestack.session import DEFAULT_RUN_TS, new_work_dir
from tunestack.sources.sinks import Warehouse, read_partitions_by_file, write_partitions_by_file


def _warehouse(spark, name):
    return Warehouse(spark, f"silver_{name}", f"gold_{name}", new_work_dir(spark, name)).ensure()


def test_failed_gate_leaves_built_tables(spark, data_root):
    sound = "track_id is not null and duration_ms > 0 and popularity between 0 and 100 and danceability between 0 and 1"
    staged = spark.read.parquet(f"{data_root}/sf0.001/staged_tracks.parquet").filter(sound).dropDuplicates(["track_id", "country"])
    n, wh = staged.count(), _warehouse(spark, "gate")
    pipeline.publish(wh, staged, DEFAULT_RUN_TS, checks.staging_checks(n, ("track_id", "country")))
    with pytest.raises(QualityGateError, match=rf"DQ FAILED \[row_count_match\]: Row count mismatch \(expected {n}\) — got {n - 5}"):
        pipeline.publish(wh, staged.limit(n - 5), DEFAULT_RUN_TS, checks.staging_checks(n, ("track_id", "country")))
    assert spark.table("silver_gate.fact_streams").count() == n
    with pytest.raises(QualityGateError, match="duplicate_track_ids"):
        pipeline.publish(wh, staged, DEFAULT_RUN_TS)


def test_clean_rerun_clears_old_rows(spark):
    path, schema = new_work_dir(spark, "areas"), "day string, line_no long"
    files = spark.createDataFrame([("a",), ("b",)], "day string")
    write_partitions_by_file(spark.createDataFrame([("a", 1), ("b", 2)], schema), path, ["day"], files)
    write_partitions_by_file(spark.createDataFrame([], schema), path, ["day"], files.filter("day = 'a'"))
    assert [tuple(r) for r in read_partitions_by_file(spark, path, schema).select("day", "line_no").collect()] == [("b", 2)]
    nothing = new_work_dir(spark, "areas")
    write_partitions_by_file(spark.createDataFrame([], schema), nothing, ["day"], files)
    assert read_partitions_by_file(spark, nothing, schema).isEmpty()


def test_star_schema_tests_find_faults(spark, data_root):
    report = quality_jobs.star_schema_tests(spark, f"{data_root}/sf0.001").collect()
    assert len(report) == 13 and all(r["passed"] == (r["failures"] == 0) for r in report)
    day = dt.date(2024, 1, 1)
    built = {
        "dim_artist": spark.createDataFrame([("a", "A"), ("a", "B"), (None, None)], "artist_id string, artist_name string"),
        "dim_album": spark.createDataFrame([("x", "a"), ("y", "gone")], "album_id string, artist_id string"),
        "fact_streams": spark.createDataFrame([("1", "a", "x"), ("1", "b", None), ("1", "b", "z")],
                                              "stream_id string, artist_id string, album_id string"),
        "daily_top_artists": spark.createDataFrame([(day, None), (day, None)], "release_date date, artist_id string"),
        "monthly_genre_trends": spark.createDataFrame([(day, "Pop")], "release_month date, genre string"),
    }
    failures = {(r["table_name"], r["column_name"], r["test"]): r["failures"]
                for r in checks.star_schema_tests(built).filter(F.col("failures") > 0).collect()}
    assert failures == {
        ("dim_artist", "artist_id", "not_null"): 1, ("dim_artist", "artist_name", "not_null"): 1,
        ("dim_artist", "artist_id", "unique"): 1, ("fact_streams", "stream_id", "unique"): 1,
        ("daily_top_artists", "release_date, artist_id", "unique"): 1, ("fact_streams", "artist_id", "relationship"): 2,
        ("dim_album", "artist_id", "relationship"): 1, ("fact_streams", "album_id", "relationship"): 1}
