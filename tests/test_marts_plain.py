"""Marts over the sample staging table against sums made row by row in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from tunestack.jobs import star_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def staged(request, spark, data_root):
    tables = f"{data_root}/{request.param}"
    return tables, spark.read.parquet(f"{tables}/staged_tracks.parquet").collect()


def test_daily_top_artists(spark, staged):
    tables, rows = staged
    streams = defaultdict(int)
    for r in rows:
        if r["release_date"] is not None and r["artist_name"] is not None:
            streams[r["release_date"], r["artist_name"]] += r["stream_count"] or 0
    got = {(r["release_date"], r["artist_name"]): r for r in star_jobs.daily_top_artists(spark, tables).collect()
           if r["release_date"] is not None}
    assert {k: int(r["total_streams"] or 0) for k, r in got.items()} == dict(streams)


def test_fact_keeps_every_staged_row(spark, staged):
    tables, rows = staged
    fact = star_jobs.fact_streams(spark, tables)
    assert fact.count() == len(rows)
    assert fact.filter("artist_id is null").count() == sum(r["artist_name"] is None for r in rows)


def test_artist_keys_resolve(spark, staged):
    tables, _ = staged
    fact, artists = star_jobs.fact_streams(spark, tables), star_jobs.dim_artist(spark, tables)
    assert fact.filter("artist_id is not null").join(artists, "artist_id", "left_anti").isEmpty()
    assert artists.count() == artists.select("artist_id").distinct().count()


def _album_order(row):
    """Earliest release first, then the smallest label and genre; nulls come last."""
    return (row["release_date"] or dt.date.max, *[x for c in ("label", "genre") for x in (row[c] is None, row[c] or "")])


def test_dimensions(spark, staged):
    tables, rows = staged
    names = sorted({r["artist_name"] for r in rows} - {None})
    assert sorted(r["artist_name"] for r in star_jobs.dim_artist(spark, tables).collect()) == names
    albums = {}
    for r in sorted(rows, key=_album_order):
        if r["album_name"] is not None:
            albums.setdefault((r["album_name"], r["artist_name"]), (r["label"], r["genre"], r["release_date"]))
    got = star_jobs.dim_album(spark, tables).collect()
    assert len(got) == len(albums)
    assert {(r["album_name"], r["artist_name"]): (r["label"], r["genre"], r["release_date"]) for r in got} == albums


def test_tracks_without_album(spark, staged):
    tables, rows = staged
    found = defaultdict(lambda: [0, 0])
    for r in rows:
        if r["album_name"] is None or r["artist_name"] is None:
            found[r["artist_name"]][0] += 1
            found[r["artist_name"]][1] += r["stream_count"] or 0
    got = {r["artist_name"]: [r["rows"], int(r["streams"])] for r in star_jobs.tracks_without_album(spark, tables).collect()}
    assert got == dict(found)


def test_yearly_genres_and_top_tracks(spark, staged):
    tables, rows = staged
    streams = defaultdict(int)
    for r in rows:
        if r["genre"] is not None:
            streams[r["release_date"] and r["release_date"].year, r["genre"]] += r["stream_count"] or 0
    got = {(r["release_year"], r["genre"]): int(r["total_streams"] or 0) for r in star_jobs.yearly_genre_summary(spark, tables).collect()}
    assert {k: v for k, v in got.items() if k[0]} == {k: v for k, v in streams.items() if k[0]}
    whole = star_jobs.star_join_tracks(spark, tables).collect()
    order = sorted(whole, key=lambda r: (r["stream_count"] is not None, -(r["stream_count"] or 0), r["stream_id"], r["artist_name"]))
    top = star_jobs.top_tracks(spark, tables).orderBy("position").collect()
    assert [(r["position"], r["stream_count"], r["stream_id"]) for r in top] == [
        (i, r["stream_count"], r["stream_id"]) for i, r in enumerate(order[:10], 1)]
