"""Writing jobs: staging load, CSV round trip, clustered layout, publishing, refresh, dead letters."""

from __future__ import annotations

from pyspark.sql import functions as F

from tunestack.jobs import pipeline_jobs, star_jobs


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_clustered_fact_prunes_partitions(spark, data_root):
    tables = f"{data_root}/sf0.001"
    back = pipeline_jobs.clustered_fact_write(spark, tables)
    assert _same(back, star_jobs.fact_streams(spark, tables))
    year = back.filter(F.col("release_year").isNotNull()).select("release_year").first()[0]
    one_year = back.filter(F.col("release_year") == year)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(release_year" in plan and f"(release_year#" in plan
    assert one_year.count() == back.filter(F.col("release_year") == year).count()


def test_publish_and_refresh_keep_counts(spark, data_root):
    tables = f"{data_root}/sf0.001"
    counts = {r["table_name"]: r["rows"] for r in star_jobs.layer_row_counts(spark, tables).collect()}
    published = {r["name"]: (r["layer"], r["kind"], r["rows"]) for r in pipeline_jobs.publish_layers(spark, tables).collect()}
    assert published["stg_tracks_typed"] == ("silver", "view", counts["staging"])
    for name in ("dim_artist", "dim_album", "fact_streams"):
        assert published[name] == ("silver", "table", counts[name])
    for name in ("daily_top_artists", "monthly_genre_trends"):
        assert published[name] == ("gold", "table", counts[name])
    for r in pipeline_jobs.full_refresh_rebuild(spark, tables).collect():
        assert r["same_content"] and r["rows_first"] == r["rows_second"] == counts[r["table_name"]]
