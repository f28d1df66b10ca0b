"""Merges, change tracking and name diagnostics against brute-force pandas versions of the same input."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tunestack.jobs import feed_jobs
from tunestack.plans import feed, incremental
from tunestack.session import DEFAULT_RUN_TS, new_work_dir
from tunestack.sources.tables import read_table


def _valid_pdf(spark, tables):
    typed = feed.valid_typed_rows(read_table(spark, tables, "track_feed"), DEFAULT_RUN_TS)
    return typed, typed.toPandas()


def _ts(v):
    t = pd.Timestamp(v)
    return t.tz_convert(None) if t.tzinfo is not None else t


def _key(v):
    return "\0NULL" if v is None or (isinstance(v, float) and pd.isna(v)) else v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_fact_merge_is_last_version_per_key(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    typed, pdf = _valid_pdf(spark, tables)
    pdf["k"] = list(zip(pdf.track_id, pdf.country.map(_key)))
    expected = {}
    for k, g in pdf.groupby("k", sort=False):
        last = g.sort_values(["landed_at", "drop_file", "line_no"]).iloc[-1]
        expected[k] = (last.stream_count if pd.notna(last.stream_count) else None, last.drop_file, g.landed_at.min())
    got = incremental.current_streams(incremental.stream_changes(typed)).collect()
    assert len(got) == len(expected)
    for r in got:
        sc, df_, first = expected[(r["track_id"], _key(r["country"]))]
        assert (r["stream_count"], r["drop_file"]) == (sc, df_)
        assert _ts(r["first_landed_at"]) == _ts(first)


def test_files_in_any_order_or_twice_give_the_same_table(spark, data_root):
    typed, _ = _valid_pdf(spark, f"{data_root}/sf0.001")
    names = [r[0] for r in typed.select("drop_file").distinct().collect()]
    once, late = (new_work_dir(spark, "stream_changes") for _ in range(2))
    changes = incremental.stream_changes(typed)
    incremental.store_changes(changes, once, typed)
    for name in [*reversed(names), names[0]]:
        incremental.store_changes(changes.filter(F.col("drop_file") == name), late, typed.filter(F.col("drop_file") == name))
    one, two = (incremental.current_streams(incremental.read_changes(spark, p, incremental.STREAM_CHANGES)) for p in (once, late))
    assert one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty() and not one.isEmpty()


def test_changes_of_files_are_merged_only_when_read(spark, data_root):
    typed, _ = _valid_pdf(spark, f"{data_root}/sf0.001")
    changes = incremental.stream_changes(typed)
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan
    assert changes.count() == typed.count()


def test_valid_rows_are_filtered_in_one_pass(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/track_feed.parquet")
    counts = Observation()
    typed = feed.valid_typed_rows(rows, DEFAULT_RUN_TS, (), counts)
    plan = typed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" not in plan and "must be" not in plan
    assert typed.count() == counts.get["valid_rows"] and counts.get["total_rows"] == rows.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dimension_upserts(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, pdf = _valid_pdf(spark, tables)
    artists = {r["artist_name"]: r for r in feed_jobs.dim_artist_upsert(spark, tables).collect()}
    named = pdf[pdf.artist_name.notna()]
    assert set(artists) == set(named.artist_name)
    for name, g in named.groupby("artist_name"):
        assert _ts(artists[name]["first_seen_at"]) == _ts(g.landed_at.min())
        assert _ts(artists[name]["updated_at"]) == _ts(g.landed_at.max())
    albums = {(r["album_name"], r["artist_name"]): r for r in feed_jobs.dim_album_upsert(spark, tables).collect()}
    rows = pdf[pdf.album_name.notna() & pdf.artist_name.notna()]
    assert set(albums) == set(zip(rows.album_name, rows.artist_name))
    for k, g in rows.groupby(["album_name", "artist_name"]):
        g = g.assign(d0=g.release_date.isna(), l0=g.label.isna(), g0=g.genre.isna())
        best = g.sort_values(["d0", "release_date", "l0", "label", "g0", "genre"], na_position="last").iloc[0]
        got = albums[k]
        assert got["release_date"] == best.release_date and got["label"] == (best.label if pd.notna(best.label) else None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_deltas_and_new_tracks(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, pdf = _valid_pdf(spark, tables)
    pdf["ck"] = pdf.country.map(_key)
    last = pdf.sort_values("line_no").groupby(["track_id", "ck", "drop_file"], as_index=False).last()
    last = last.sort_values(["landed_at", "drop_file"])
    last["prev"] = last.groupby(["track_id", "ck"]).stream_count.shift()
    expected = {(r.track_id, r.ck, r.drop_file): (None if pd.isna(r.prev) else int(r.prev)) for r in last.itertuples()}
    got = {(r["track_id"], _key(r["country"]), r["drop_file"]): r["prev_stream_count"]
           for r in feed_jobs.stream_count_deltas(spark, tables).collect()}
    assert got == expected
    drops = read_table(spark, tables, "landing_drops").toPandas().sort_values(["landed_at", "drop_file"])
    seen, expected_new = set(), {}
    for d in drops.itertuples():
        tracks = set(pdf[pdf.drop_file == d.drop_file].track_id)
        expected_new[d.drop_file] = (len(tracks), len(tracks - seen))
        seen |= tracks
    got_new = {r["drop_file"]: (r["tracks"], r["new_tracks"]) for r in feed_jobs.new_tracks_per_drop(spark, tables).collect()}
    assert got_new == expected_new


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alias_groups_match_union_find(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, pdf = _valid_pdf(spark, tables)
    parent = {n: n for n in pdf.artist_name.dropna()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, g in pdf.dropna(subset=["artist_name"]).groupby("track_id"):
        names = list(g.artist_name.unique())
        for other in names[1:]:
            a, b = find(names[0]), find(other)
            if a != b:
                parent[max(a, b, key=lambda s: s.encode())] = min(a, b, key=lambda s: s.encode())
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    expected = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode())
        for m in members:
            expected[m] = (smallest, len(members))
    got = {r["artist_name"]: (r["group_name"], r["group_size"]) for r in feed_jobs.artist_alias_groups(spark, tables).collect()}
    assert got == expected


def test_late_drops_on_made_up_landings(spark, tmp_path):
    # Made-up landing log: b lands two days late after c and d (later run dates) landed.
    t = lambda d, h: dt.datetime(2025, 7, d, h, tzinfo=dt.timezone.utc)
    rows = [("a", dt.date(2025, 7, 1), t(1, 1)), ("b", dt.date(2025, 7, 2), t(4, 5)),
            ("c", dt.date(2025, 7, 3), t(3, 1)), ("d", dt.date(2025, 7, 4), t(4, 1)),
            ("e", dt.date(2025, 7, 5), t(5, 1)), ("f", dt.date(2025, 7, 1), t(1, 2))]
    drops = spark.createDataFrame(rows, "drop_file string, run_date date, landed_at timestamp")
    got = {r["drop_file"]: (r["days_late"], r["overtaken_by"]) for r in incremental.late_files(drops).collect()}
    assert got == {"b": (2, 2)}
