"""Streams over landed files: nothing skipped or processed twice, and the same state after a stop between two writes."""

from __future__ import annotations

import pytest

from tests.landing import land, new_run
from tunestack.plans.daily import finished_runs
from tunestack.session import DEFAULT_RUN_TS, new_work_dir
from tunestack.streaming import ingest


def test_restart_processes_each_file_once(spark):
    run, root = new_run(spark), new_work_dir(spark, "stream_test")
    manifests, ckpt = f"{root}/manifests", f"{root}/ckpt"
    # The file that landed first gets its manifest last; it still runs first.
    land(spark, run.areas.landing, "f2.csv", 1, [dict(track_id="a", stream_count="25")], manifests)
    land(spark, run.areas.landing, "f1.csv", 0, [dict(track_id="a"), dict(track_id="b")], manifests)
    handler = ingest.daily_run_handler(run)
    assert ingest.run_available(spark, manifests, ckpt, handler) == 1
    assert [r["track_id"] for r in run.warehouse.table(run.warehouse.silver, "fact_streams").collect()] == ["a"]
    assert ingest.run_available(spark, manifests, ckpt, handler) == 0
    land(spark, run.areas.landing, "f3.csv", 2, [dict(track_id="a", stream_count="30")], manifests)
    land(spark, run.areas.landing, "f4.csv", 3, [], manifests)
    assert ingest.run_available(spark, manifests, ckpt, handler, files_per_batch=1) == 2
    log = sorted((r["drop_file"], r["total_rows"]) for r in finished_runs(spark, run.areas).collect())
    assert log == [("f1.csv", 2), ("f2.csv", 1), ("f3.csv", 1), ("f4.csv", 0)]


@pytest.mark.parametrize("group, summarize", [("artist_name", ingest.artist_totals), ("release_date", ingest.daily_ranking)])
def test_stop_between_fact_and_groups(spark, group, summarize):
    root = new_work_dir(spark, "groups_test")
    data, manifests, changes, groups = (f"{root}/{n}" for n in ("data", "manifests", "changes", "groups"))
    fact = ingest.stream_changes_handler(spark, data, changes, DEFAULT_RUN_TS)
    totals = ingest.groups_handler(spark, changes, groups, group, summarize)
    crash = [False]

    def handler(batch, batch_id):
        fact(batch, batch_id)
        if crash[0]:
            raise RuntimeError("made-up crash")
        totals(batch, batch_id)

    land(spark, data, "f1.csv", 0, [dict(track_id="a"), dict(track_id="b", artist_name="Gone"), dict(track_id="c", country="DE")], manifests)
    ingest.run_available(spark, manifests, f"{root}/ckpt", handler)
    # Track b moves to another artist and date; the job dies after the fact and before the totals.
    land(spark, data, "f2.csv", 1, [dict(track_id="b", release_date="2021-02-03", stream_count="7"), dict(track_id="a", stream_count="1")], manifests)
    crash[0] = True
    with pytest.raises(Exception, match="made-up crash"):
        ingest.run_available(spark, manifests, f"{root}/ckpt", handler)
    crash[0] = False
    ingest.run_available(spark, manifests, f"{root}/ckpt", handler)
    got = ingest.current_groups(spark, groups, group)
    expected = summarize(ingest.current_fact(spark, changes)).select(*got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    assert got.count() == (1 if group == "artist_name" else 2)


@pytest.mark.parametrize("group, summarize", [("artist_name", ingest.artist_totals), ("release_date", ingest.daily_ranking)])
def test_groups_of_a_batch_are_worked_out_once(spark, group, summarize):
    root = new_work_dir(spark, "groups_once_test")
    data, manifests, changes, groups = (f"{root}/{n}" for n in ("data", "manifests", "changes", "groups"))
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    fact = ingest.stream_changes_handler(spark, data, changes, DEFAULT_RUN_TS)
    totals = ingest.groups_handler(spark, changes, groups, group, lambda rows: summarize(rows.mapInArrow(counted, rows.schema)))
    land(spark, data, "f1.csv", 0, [dict(track_id="a"), dict(track_id="b"), dict(track_id="c", artist_name="B")], manifests)
    ingest.run_available(spark, manifests, f"{root}/ckpt", lambda batch, n: [h(batch, n) for h in (fact, totals)])
    assert ingest.current_groups(spark, groups, group).count() == 2
    # The ranking reads the fact twice: for its rows and for the artists' names.
    assert read.value == (3 if group == "artist_name" else 6)


def test_groups_of_a_batch_need_one_merge_of_the_changes(spark):
    root = new_work_dir(spark, "groups_merge_test")
    data, manifests, changes, groups = (f"{root}/{n}" for n in ("data", "manifests", "changes", "groups"))
    fact = ingest.stream_changes_handler(spark, data, changes, DEFAULT_RUN_TS)
    plans = []

    def summarize(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return ingest.artist_totals(rows)

    totals = ingest.groups_handler(spark, changes, groups, "artist_name", summarize)
    for day, artist in enumerate(["A", "B"]):
        land(spark, data, f"f{day}.csv", day, [dict(track_id="a", artist_name=artist), dict(track_id=f"b{day}")], manifests)
        ingest.run_available(spark, manifests, f"{root}/ckpt", lambda batch, n: [h(batch, n) for h in (fact, totals)])
    assert len(plans) == 2 and all("Join" not in p for p in plans)
    got = {r["artist_name"]: (int(r["total_streams"]), r["keys"]) for r in ingest.current_groups(spark, groups, "artist_name").collect()}
    assert got == {"A": (200, 2), "B": (100, 1)}
