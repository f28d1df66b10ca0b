"""The daily run of landed files: gate, archive, log, and what an interrupted run leaves behind."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.landing import land, new_run
from tunestack.plans.daily import RECORD_SCHEMA, DailyRun, LandedFile, finished_runs
from tunestack.plans.raw_files import run_csv_files
from tunestack.plans.schema import FEED_COLUMNS
from tunestack.sources.landing import path_exists, read_archive
from tunestack.sources.sinks import Release, read_partitions_by_file

GOOD = [dict(track_id="t1"), dict(track_id="t2", artist_name="B")]
REJECTS = "run_date date, drop_file string, line_no bigint, raw_record string, error_reason string"


def _landed(spark, run):
    landing = run.areas.landing
    rows = spark.read.schema("drop_file string, line_no bigint").parquet(landing) if path_exists(spark, landing) else None
    return sorted(r[0] for r in rows.select("drop_file").distinct().collect()) if rows else []


def _archived(spark, run):
    columns = ["drop_file", "line_no", "track_id", "run_date"]
    return sorted(tuple(r) for r in read_archive(spark, run.areas.archive, RECORD_SCHEMA + ", run_date date, attempt int", columns).collect())


def _state(spark, run):
    """Everything a run has written, apart from the log's count of runs."""
    tables = {name: sorted(map(str, run.warehouse.table(db, name).collect())) for db, names in (
        (run.warehouse.silver, ("stg_tracks", "dim_artist", "dim_album", "fact_streams")),
        (run.warehouse.gold, ("daily_top_artists", "monthly_genre_trends"))) for name in names}
    rejects = sorted(map(str, read_partitions_by_file(spark, run.areas.rejected, REJECTS).collect()))
    return tables, rejects, _archived(spark, run), spark.read.parquet(run.areas.cleansed).filter("line_no is not null").count()


def test_gate_archive_and_log(spark):
    run = new_run(spark)
    files = [land(spark, run.areas.landing, "good.csv", 0, GOOD),
             land(spark, run.areas.landing, "bad.csv", 1, [dict(track_id="t3"), dict(track_id="t3"), dict(track_id=None)]),
             land(spark, run.areas.landing, "empty.csv", 2, [])]
    run.run_files(reversed(files[:2]))
    # The failed file changed nothing that was built, and it stays in landing.
    assert run.warehouse.table(run.warehouse.silver, "fact_streams").count() == 2
    assert _landed(spark, run) == ["bad.csv"]
    run.run_files(files[2:], "later")
    log = {r["drop_file"]: r for r in finished_runs(spark, run.areas).collect()}
    assert [(log[f]["status"], log[f]["total_rows"], log[f]["valid_rows"], log[f]["rejected_rows"], log[f]["first_failed_check"])
            for f in ("good.csv", "bad.csv", "empty.csv")] == [
        ("built", 2, 2, 0, None), ("failed", 3, 2, 1, "duplicate_track_ids"), ("built", 0, 0, 0, None)]
    assert (log["bad.csv"]["artists"], log["bad.csv"]["fact_rows"], log["empty.csv"]["fact_rows"]) == (2, 2, 0)
    assert _archived(spark, run) == [("good.csv", i + 2, f"t{i + 1}", dt.date(2025, 7, 1)) for i in range(2)]


@pytest.mark.parametrize("step", ["quarantine", "load_staging", "build", "archive"])
def test_replay_after_a_stop_at_any_step(spark, monkeypatch, step):
    def landed():
        run = new_run(spark)
        return run, [land(spark, run.areas.landing, "a.csv", 0, GOOD),
                     land(spark, run.areas.landing, "b.csv", 1, [*GOOD, dict(track_id="t4", popularity="101")])]

    straight, files = landed()
    straight.run_files(files)
    stopped, files = landed()
    whole = getattr(DailyRun, step)

    def then_stop(self, file_or_rows=None, *args):
        result = whole(self, *(() if step == "build" else (file_or_rows, *args)))
        if step in ("build", "load_staging") or file_or_rows.drop_file == "a.csv":
            raise RuntimeError("made-up crash")
        return result

    with monkeypatch.context() as patch:
        patch.setattr(DailyRun, step, then_stop)
        with pytest.raises(RuntimeError, match="made-up crash"):
            stopped.run_files(files)
    assert finished_runs(spark, stopped.areas).isEmpty()
    stopped.run_files(files)
    assert _state(spark, stopped) == _state(spark, straight)
    assert _landed(spark, stopped) == []
    # The same call once more finds both files finished.
    stopped.run_files(files)
    assert finished_runs(spark, stopped.areas).count() == 2


def test_file_processed_twice_shows_two_runs(spark):
    run = new_run(spark)
    file = land(spark, run.areas.landing, "a.csv", 0, GOOD)
    run.run_files([file], "first")
    land(spark, run.areas.landing, "a.csv", 0, [dict(track_id="t9")])
    run.run_files([file], "second")
    assert finished_runs(spark, run.areas).count() == 2
    assert [r[:3] for r in _archived(spark, run)] == [("a.csv", 2, "t9")]


def test_tables_change_together(spark, monkeypatch):
    run = new_run(spark)
    run.run_files([land(spark, run.areas.landing, "a.csv", 0, GOOD)])
    before = _state(spark, run)[0]
    write, written = Release.write, []

    def fail_at_third(self, df, db, name):
        written.append(name)
        if name == "fact_streams":
            raise RuntimeError("made-up crash")
        return write(self, df, db, name)

    later = land(spark, run.areas.landing, "b.csv", 1, [dict(track_id="t7", artist_name="New")])
    monkeypatch.setattr(Release, "write", fail_at_third)
    with pytest.raises(RuntimeError, match="made-up crash"):
        run.run_files([later], "second")
    assert written == ["stg_tracks", "dim_artist", "dim_album", "fact_streams"]
    after = _state(spark, run)[0]
    assert after.pop("stg_tracks") != before.pop("stg_tracks") and after == before


def test_failed_switch_goes_back(spark, monkeypatch):
    run = new_run(spark)
    wh, point = run.warehouse, Release._point
    one = spark.createDataFrame([(1,)], "x int")
    for name in ("a", "b"):
        wh.replace_table(one, wh.silver, name)
    release = Release(wh)
    for name in ("a", "b"):
        release.write(spark.createDataFrame([("two",)], "x string"), wh.silver, name)

    def fail_at_b(self, db, name, path, schema):
        if name == "b":
            raise RuntimeError("made-up crash")
        return point(self, db, name, path, schema)

    monkeypatch.setattr(Release, "_point", fail_at_b)
    with pytest.raises(RuntimeError, match="made-up crash"):
        release.publish()
    assert [wh.table(wh.silver, n).collect()[0][0] for n in ("a", "b")] == [1, 1]


def test_raw_csv_files(spark, tmp_path):
    # Made-up raw files: a sound one with a malformed record and a reject, one without tempo, one with repeated tracks.
    def record(track, **values):
        row = {c: "1" for c in FEED_COLUMNS} | dict(track_id=track, release_date="2020-01-10", danceability="0.5", loudness="-7",
                                                    energy="0.6", instrumentalness="0.1", track_name='"a, ""b""\nc"') | values
        return ",".join(row[c] for c in FEED_COLUMNS)

    run = new_run(spark)
    head = ",".join(FEED_COLUMNS)
    contents = {
        "a.csv": ["﻿" + head + "\r", record("t1"), "only,three,fields", record("t2", mode="7"), record("t3", artist_name="2")],
        "b.csv": [head.replace("tempo", "pace"), record("t1")],
        "c.csv": [head, record("t1"), record("t1")],
        "d.csv": [head],
    }
    rows = [(name, i, text) for name, lines in contents.items() for i, text in enumerate(lines)]
    spark.createDataFrame(rows, "drop_file string, i int, text string").repartition(1).sortWithinPartitions("drop_file", "i").drop(
        "i").write.partitionBy("drop_file").text(run.areas.landing)
    files = [LandedFile(name, dt.date(2025, 7, 1), None) for name in reversed(contents)]
    run_csv_files(run, files)
    log = {r["drop_file"]: r for r in finished_runs(spark, run.areas).collect()}
    columns = ("status", "total_rows", "malformed_rows", "valid_rows", "rejected_rows", "first_failed_check", "artists", "fact_rows")
    assert {f: tuple(r[c] for c in columns) for f, r in log.items()} == {
        "a.csv": ("built", 4, 1, 2, 1, None, 2, 2), "b.csv": ("refused", None, None, None, None, None, 2, 2),
        "c.csv": ("failed", 2, 0, 2, 0, "duplicate_track_ids", 2, 2), "d.csv": ("built", 0, 0, 0, 0, None, 0, 0)}
    rejects = read_partitions_by_file(spark, run.areas.rejected, REJECTS).orderBy("line_no").collect()
    assert [(r["drop_file"], r["line_no"], r["raw_record"], r["error_reason"]) for r in rejects] == [
        ("a.csv", 4, "only,three,fields", "malformed row"), ("a.csv", 5, None, "mode must be 0 or 1: 7.0")]
    left = spark.read.text(run.areas.landing).select("drop_file").distinct().collect()
    assert sorted(r[0] for r in left) == ["b.csv", "c.csv"]
    run_csv_files(run, files)
    assert finished_runs(spark, run.areas).count() == 4


def _jobs(spark, work) -> int:
    """Number of Spark jobs that ``work`` starts."""
    group = f"jobs-{id(work)}"
    spark.sparkContext.setJobGroup(group, "counted")
    work()
    spark.sparkContext.setJobGroup("other", "not counted")
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_files_together_as_one_after_another(spark):
    # Every second file passes; each of them gets a star of its own.
    contents = [[dict(track_id=f"t{i}"), dict(track_id=f"t{i % 2 and i}", artist_name=f"B{i}"), dict(track_id=f"u{i}", artist_name="B")]
                for i in range(1, 7)]
    contents[3][1]["track_id"] = "t4"

    def run(n, one_by_one=False):
        run = new_run(spark)
        files = [land(spark, run.areas.landing, f"{i}.csv", i, rows) for i, rows in enumerate(contents[:n])]
        jobs = _jobs(spark, lambda: [run.run_files([f]) for f in files] if one_by_one else run.run_files(files))
        log = sorted((r.drop_file, r.status, r.first_failed_check or "", r.valid_rows, r.artists, r.albums, r.fact_rows)
                     for r in finished_runs(spark, run.areas).collect())
        return jobs, log, _state(spark, run)

    few, together, straight = run(2), run(6), run(6, one_by_one=True)
    assert together[1:] == straight[1:]
    assert {status for _, status, *_ in together[1]} == {"built", "failed"}
    assert together[0] <= few[0] + 5 < straight[0]
