"""Loads of the track pipeline: the star schema from the staging table, and the replay of corrected rejects."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.functions.dates import timestamp_lit
from tunestack.operators import quality
from tunestack.plans import checks, feed, marts, star
from tunestack.plans.schema import FEED_COLUMNS, TYPED_VIEW_COLUMNS
from tunestack.sources.sinks import Release, Warehouse

STAGING_TABLE = "stg_tracks"


def typed_view_sql(db: str) -> str:
    """SQL text of the typed view over the staging table (same columns as :func:`star.typed_view`)."""
    cols = []
    for c in TYPED_VIEW_COLUMNS:
        if c == "duration_min":
            cols.append("CAST(round(CAST(duration_ms AS DECIMAL(20,0)) / 60000, 2) AS DECIMAL(18,2)) AS duration_min")
        elif c == "release_month":
            cols.append("trunc(release_date, 'MM') AS release_month")
        elif c == "release_year":
            cols.append("year(release_date) AS release_year")
        else:
            cols.append(f"`{c}`")
    return f"SELECT {', '.join(cols)} FROM `{db}`.`{STAGING_TABLE}`"


SILVER_TABLES = ("dim_artist", "dim_album", "fact_streams")
GOLD_TABLES = ("daily_top_artists", "monthly_genre_trends")


def build_star(typed: DataFrame, run_ts: _dt.datetime) -> dict[str, DataFrame]:
    """Dimensions, fact and marts from typed rows, by name, not written anywhere."""
    artists, fact = star.dim_artist(typed, run_ts), star.fact_streams(typed, run_ts)
    return {"dim_artist": artists, "dim_album": star.dim_album(typed, run_ts), "fact_streams": fact,
            "daily_top_artists": marts.daily_top_artists(fact, artists), "monthly_genre_trends": marts.monthly_genre_trends(fact)}


def publish_star(wh: Warehouse, run_ts: _dt.datetime, staged: DataFrame | None = None, load: str | None = None,
                 shown: str | None = None) -> dict[str, DataFrame]:
    """Build dimensions, fact and marts from the staging table; readers get to see all of them or none.

    The marts are computed from the fact as written. Returns the written tables by name; they keep this
    content when a later build takes their place.

    With ``staged``, rows of several loads told apart by the column ``load``, each load gets a star of its
    own. The returned tables hold all of them with that column, the published ones that of the load ``shown``.
    """
    typed, within = wh.replace_view(wh.silver, "stg_tracks_typed", typed_view_sql(wh.silver)), ()
    if staged is not None:
        typed, within = star.typed_view(staged, (load,)), (load,)
    release = Release(wh, load, shown)
    artists = release.write(star.dim_artist(typed, run_ts, within), wh.silver, "dim_artist")
    release.write(star.dim_album(typed, run_ts, within), wh.silver, "dim_album")
    fact = release.write(star.fact_streams(typed, run_ts, within), wh.silver, "fact_streams")
    release.write(marts.daily_top_artists(fact, artists, within), wh.gold, "daily_top_artists")
    release.write(marts.monthly_genre_trends(fact, within), wh.gold, "monthly_genre_trends")
    release.publish()
    return {name: df for (_, name), df in release.written.items()}


def publish(wh: Warehouse, staged: DataFrame, run_ts: _dt.datetime, gate: Sequence[quality.Check] | None = None) -> DataFrame:
    """Load staging, publish the typed view, rebuild star and marts; report each object's row count.

    The staging table, as read back, has to pass ``gate`` (by default all staging checks) before
    anything is built from it; otherwise :class:`quality.QualityGateError` is raised.
    """
    wh.ensure()
    gate = checks.staging_checks(staged.count()) if gate is None else gate
    loaded = wh.replace_table(staged, wh.silver, STAGING_TABLE)
    quality.enforce(gate, quality.measure_checks(loaded, gate))
    publish_star(wh, run_ts)
    published = [("silver", wh.silver, "stg_tracks_typed", "view"), *[("silver", wh.silver, t, "table") for t in SILVER_TABLES],
                 *[("gold", wh.gold, t, "table") for t in GOLD_TABLES]]
    report = [(layer, name, kind, wh.table(db, name).count()) for layer, db, name, kind in published]
    return wh.spark.createDataFrame(report, "layer string, name string, kind string, rows bigint")


REJECTS_TABLE = "rejected_tracks"
REPLAY_COLUMN = "_replay"


def _content_id(df: DataFrame) -> str:
    """A name for the rows of a table, whatever their order."""
    row = df.select(F.xxhash64(*df.columns).cast("decimal(20,0)").alias("h")).agg(F.count("h"), F.sum("h")).first()
    return f"{row[0]}:{row[1]}"


def replay(wh: Warehouse, staged: DataFrame, corrected: DataFrame, run_ts: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Load corrected rejects together with the rows already staged; returns staging and rejects as read back.

    Accepted rows join the staging table and leave the rejects; the others stay there with their new
    reason. Staged rows keep all values but ``_loaded_at``. Both inputs may be the tables replaced here.

    Accepted rows carry the id of their replay in ``_replay``. When a replay stopped after the staging
    table and before the rejects, the next one finds its own rows by that id and only does the rest.
    """
    replay_id = _content_id(corrected)
    annotated = feed.validate_materialized(corrected.select(*FEED_COLUMNS), run_ts)
    accepted = feed.stage(feed.cleansed(annotated), run_ts)
    columns = accepted.columns
    if REPLAY_COLUMN not in staged.columns:
        staged = staged.withColumn(REPLAY_COLUMN, F.lit(None).cast("string"))
    if staged.filter(F.col(REPLAY_COLUMN) == replay_id).isEmpty():
        both = staged.withColumn("_loaded_at", timestamp_lit(run_ts)).select(*columns, REPLAY_COLUMN).unionByName(
            accepted.withColumn(REPLAY_COLUMN, F.lit(replay_id)))
        staged = wh.replace_table(both, wh.silver, STAGING_TABLE)
    return staged.select(*columns), wh.replace_table(feed.rejected(annotated, run_ts), wh.silver, REJECTS_TABLE)
