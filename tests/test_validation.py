"""Row validation against a plain-Python restatement of the rules, on whole sample tables and made-up rows."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tests import rowrules
from tunestack.plans import feed
from tunestack.plans.schema import FEED_COLUMNS
from tunestack.session import DEFAULT_RUN_TS

TODAY = DEFAULT_RUN_TS.date()

BASE = dict(track_id="t1", track_name="Song", artist_name="A", album_name="X", release_date="2020-01-10",
            genre="Pop", duration_ms="210300", popularity="50", danceability="0.500", energy="0.600", key="5",
            loudness="-7.25", mode="1", instrumentalness="0.0100", tempo="110.00", stream_count="100",
            country="TH", explicit="0", label="L1")

# Changes to the baseline row and the reason expected for each (made-up records).
CASES = [
    ({}, None),
    ({"track_id": ""}, "track_id is null or empty"),
    ({"release_date": "2099-12-31"}, "release_date is in the future: 2099-12-31"),
    ({"duration_ms": "0"}, "duration_ms must be > 0: 0.0"),
    ({"popularity": "150"}, "popularity out of range (0-100): 150.0"),
    ({"danceability": "1.500"}, "danceability out of range (0-1): 1.5"),
    ({"stream_count": "-100"}, "stream_count must be >= 0: -100.0"),
    ({"explicit": "yes"}, "explicit must be 0 or 1: yes"),
    ({"track_name": "", "loudness": "5.00"}, "track_name is null or empty; loudness out of range (-60 to 0 dBFS): 5.0"),
    ({"release_date": "03/04/2020"}, None),
    ({"release_date": "12/25/2020"}, None),
    ({"release_date": "2023-1-5"}, None),
    ({"release_date": "2023-02-30"}, "release_date unrecognized format: 2023-02-30"),
    ({"release_date": "1/2/23"}, "release_date unrecognized format: 1/2/23"),
    ({"release_date": "2023-001-05"}, "release_date unrecognized format: 2023-001-05"),
    ({"release_date": "0000-01-01"}, "release_date unrecognized format: 0000-01-01"),
    ({"release_date": None}, "release_date unrecognized format: "),
    ({"release_date": "1899-12-31"}, "release_date unrealistic: 1899-12-31"),
    ({"release_date": "31/12/2099"}, "release_date is in the future: 31/12/2099"),
    ({"artist_name": "\t"}, "artist_name is null or empty"),
    ({"artist_name": "　 "}, "artist_name is null or empty"),
    ({"tempo": "n/a"}, "tempo is not numeric"),
    ({"tempo": "1d"}, "tempo is not numeric"),
    ({"tempo": ""}, "tempo is not numeric"),
    ({"popularity": "nan"}, "popularity out of range (0-100): nan"),
    ({"popularity": "-NaN"}, "popularity out of range (0-100): nan"),
    ({"stream_count": "-10000000"}, "stream_count must be >= 0: -10000000.0"),
    ({"stream_count": "-1e-05"}, "stream_count must be >= 0: -1e-05"),
    ({"duration_ms": "-1e16"}, "duration_ms must be > 0: -1e+16"),
    ({"danceability": "123456789012345678"}, "danceability out of range (0-1): 1.2345678901234568e+17"),
    ({"danceability": "0.00001"}, None),
    ({"danceability": "-0.0001"}, "danceability out of range (0-1): -0.0001"),
    ({"key": "12"}, "key must be 0-11: 12.0"),
    ({"key": "inf"}, "key must be 0-11: inf"),
    ({"key": "-0.5"}, "key does not fit smallint: -0.5"),
    ({"explicit": "TRUE"}, "explicit must be 0 or 1: TRUE"),
    ({"danceability": "0.7505"}, None),
    ({"duration_ms": "210000.0"}, "duration_ms does not fit bigint: 210000.0"),
    ({"key": "11.9"}, "key does not fit smallint: 11.9"),
    ({"tempo": "nan"}, "tempo does not fit decimal(7,2): nan"),
    ({"tempo": "100000"}, "tempo does not fit decimal(7,2): 100000"),
    ({"stream_count": "1_000"}, "stream_count does not fit bigint: 1_000"),
    ({"stream_count": "٣"}, "stream_count does not fit bigint: ٣"),
    ({"popularity": "５０"}, "popularity does not fit smallint: ５０"),
    ({"popularity": " 50 "}, None),
    ({"track_name": 'a, "quoted"\nname'}, None),
]


def _frame(spark, rows):
    recs = []
    for i, (change, _) in enumerate(rows):
        r = dict(BASE, **change)
        recs.append(("made_up.csv", i + 2, *[r[c] for c in FEED_COLUMNS]))
    schema = "drop_file string, line_no long, " + ", ".join(f"{c} string" for c in FEED_COLUMNS)
    return spark.createDataFrame(recs, schema)


def test_made_up_cases(spark):
    df = feed.validate(_frame(spark, CASES), DEFAULT_RUN_TS)
    got = {r["line_no"]: r["error_reason"] for r in df.collect()}
    for i, (change, expected) in enumerate(CASES):
        assert got[i + 2] == expected, (change, got[i + 2])
        ref, _ = rowrules.validate(dict(BASE, **change), TODAY)
        assert ref == expected, (change, ref)


def test_staged_values_of_made_up_rows(spark):
    annotated = feed.validate_materialized(_frame(spark, CASES), DEFAULT_RUN_TS)
    clean = feed.cleansed(annotated, ("line_no",))
    staged = {r["line_no"] - 2: r for r in feed.stage(clean, DEFAULT_RUN_TS, ("line_no",)).collect()}
    valid_cases = {i for i, (_, expected) in enumerate(CASES) if expected is None}
    assert set(staged) == valid_cases
    base = staged[0]
    assert str(base["danceability"]) == "0.500" and base["duration_ms"] == 210300 and base["explicit"] is False
    assert base["_loaded_at"].isoformat().startswith("2026-01-01")
    by_change = {tuple(CASES[i][0].items()): r for i, r in staged.items()}
    assert str(by_change[(("danceability", "0.7505"),)]["danceability"]) == "0.751"
    assert by_change[(("release_date", "03/04/2020"),)]["release_date"] == dt.date(2020, 4, 3)
    assert by_change[(("release_date", "12/25/2020"),)]["release_date"] == dt.date(2020, 12, 25)
    assert by_change[(("popularity", " 50 "),)]["popularity"] == 50
    assert by_change[(("track_name", 'a, "quoted"\nname'),)]["track_name"] == 'a, "quoted"\nname'
