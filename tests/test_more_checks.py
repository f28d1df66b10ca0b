"""Collision detection, approximate month/genre reach and validation counts on whole tables."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from tunestack.jobs import star_jobs


def test_album_key_collision_is_found(spark, tmp_path):
    # Made-up staged rows whose (album, artist) pairs hash alike because the key joins parts with '-'.
    rows = [("t1", "a-b", "c"), ("t2", "a", "b-c"), ("t3", "solo", None), ("t4", "solo", "x")]
    df = spark.createDataFrame(rows, "track_id string, album_name string, artist_name string")
    df.write.parquet(str(tmp_path / "staged_tracks.parquet"))
    got = star_jobs.album_key_collisions(spark, str(tmp_path)).collect()
    assert len(got) == 1 and got[0]["pairs"] == 2 and got[0]["names"] == ["a-b|c", "a|b-c"]
