"""Star schema, marts, reports and quality checks against their SQL statements (DuckDB)."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck, sql_text
from tunestack.jobs import quality_jobs, star_jobs

STAR_QUERIES = [
    "stg_tracks_typed",
    "explicit_share_by_genre",
    "album_most_streamed_version",
    "album_attribute_conflicts",
    "album_key_collisions",
]
CHECK_QUERIES = [
    "check_null_track_ids", "check_duplicate_track_ids", "check_duplicate_stream_keys",
    "check_invalid_duration", "check_invalid_popularity", "check_invalid_danceability",
    "duplicate_track_report", "quality_gate_report",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", STAR_QUERIES)
def test_star_job_matches_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    df = getattr(star_jobs, name)(spark, tables)
    assert_same(df, duck(tables), sql_text(name), name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECK_QUERIES)
def test_check_job_matches_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    df = getattr(quality_jobs, name)(spark, tables)
    assert_same(df, duck(tables), sql_text(name), name)


FEED_QUERIES = [
    
    ("feed_jobs", "late_drops"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", FEED_QUERIES)
def test_feed_job_matches_sql(spark, data_root, folder, module, name):
    import importlib

    tables = f"{data_root}/{folder}"
    df = getattr(importlib.import_module(f"tunestack.jobs.{module}"), name)(spark, tables)
    assert_same(df, duck(tables), sql_text(name), name)
