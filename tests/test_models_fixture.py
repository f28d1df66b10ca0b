"""Hand-worked seven-row example for the marts (ties, NULL album, NULL genre, zero totals, gaps)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tunestack.plans import marts, star
from tunestack.session import DEFAULT_RUN_TS

# Made-up staged rows: (track_id, artist, album, release_date, genre, country, streams, popularity, label).
ROWS = [
    ("t1", "A", "X", "2020-01-10", "Pop", "TH", 100, 50, "L1"),
    ("t2", "A", "X", "2020-01-10", "Rock", "US", 200, 51, "L2"),
    ("t3", "B", None, "2020-01-10", "Pop", None, 300, 70, "L1"),
    ("t4", "C", "X", "2020-01-10", None, "US", 50, 10, "L3"),
    ("t5", "A", "X", "2020-03-05", "Pop", "TH", 900, 80, "L9"),
    ("t6", "B", "Y", "2020-02-01", "Rock", "US", 0, 0, "L1"),
    ("t7", "B", "Y", "2020-03-05", "Rock", "US", 300, 20, "L1"),
]


def _staged(spark):
    recs = [(t, "Song", a, al, dt.date.fromisoformat(d), g, 210300, p, Decimal("0.500"), Decimal("0.600"), 5,
             Decimal("-7.25"), 1, Decimal("0.0100"), Decimal("110.00"), s, c, False, lab, DEFAULT_RUN_TS)
            for t, a, al, d, g, c, s, p, lab in ROWS]
    schema = ("track_id string, track_name string, artist_name string, album_name string, release_date date, "
              "genre string, duration_ms bigint, popularity smallint, danceability decimal(5,3), energy decimal(5,3), "
              "key smallint, loudness decimal(6,2), mode smallint, instrumentalness decimal(7,4), tempo decimal(7,2), "
              "stream_count bigint, country string, explicit boolean, label string, _loaded_at timestamp")
    return spark.createDataFrame(recs, schema)


def test_daily_top_artists(spark):
    typed = star.typed_view(_staged(spark))
    artists, fact = star.dim_artist(typed, DEFAULT_RUN_TS), star.fact_streams(typed, DEFAULT_RUN_TS)
    got = {(str(r["release_date"]), r["artist_name"]): (int(r["total_streams"]), str(r["avg_popularity"]), r["track_count"],
                                                        r["country_reach"], r["rank_by_streams"])
           for r in marts.daily_top_artists(fact, artists).collect()}
    assert got == {
        ("2020-01-10", "A"): (300, "50.50", 2, 2, 1),
        ("2020-01-10", "B"): (300, "70.00", 1, 0, 1),
        ("2020-01-10", "C"): (50, "10.00", 1, 1, 3),
        ("2020-02-01", "B"): (0, "0.00", 1, 1, 1),
        ("2020-03-05", "A"): (900, "80.00", 1, 1, 1),
        ("2020-03-05", "B"): (300, "20.00", 1, 1, 2),
    }
    assert {r["duration_min"] for r in typed.collect()} == {Decimal("3.51")}


def test_monthly_genre_trends_and_album_choice(spark):
    typed = star.typed_view(_staged(spark))
    fact = star.fact_streams(typed, DEFAULT_RUN_TS)
    got = {(str(r["release_month"]), r["genre"]): (int(r["total_streams"]),
                                                   None if r["genre_share_pct"] is None else round(r["genre_share_pct"], 6),
                                                   None if r["prev_month_streams"] is None else int(r["prev_month_streams"]),
                                                   None if r["mom_growth_pct"] is None else str(r["mom_growth_pct"]))
           for r in marts.monthly_genre_trends(fact).collect()}
    assert got == {
        ("2020-01-01", "Pop"): (400, 0.666667, None, None),
        ("2020-01-01", "Rock"): (200, 0.333333, None, None),
        ("2020-02-01", "Rock"): (0, None, 200, "-100.00"),
        ("2020-03-01", "Pop"): (900, 0.75, 400, "125.00"),
        ("2020-03-01", "Rock"): (300, 0.25, 0, None),
    }
    albums = {(r["album_name"], r["artist_name"]): (r["label"], r["genre"]) for r in star.dim_album(typed, DEFAULT_RUN_TS).collect()}
    assert albums[("X", "A")] == ("L1", "Pop") and len(albums) == 3
    star_rows = star.star_join(fact, star.dim_artist(typed, DEFAULT_RUN_TS), star.dim_album(typed, DEFAULT_RUN_TS))
    assert star_rows.count() == 6
