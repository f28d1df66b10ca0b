"""Typed view, dimensions, fact and the star join of the track pipeline.

Both dimensions are derived from the same typed rows as the fact, and their keys are hashes of
the natural key. The fact therefore gets its dimension keys by hashing the same columns instead
of joining: for rows built in the same run the lookup join is an identity (every natural key in
the fact has exactly one dimension row), and skipping it avoids two fact-sized shuffles.

``within`` names columns that tell apart loads with a star of their own; results begin with them.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.functions.dates import timestamp_lit
from tunestack.functions.keys import surrogate_key
from tunestack.operators.dimensional import first_per_key, sort_key
from tunestack.operators.skew import join_spreading_heavy
from tunestack.plans.schema import FACT_COLUMNS, TYPED_VIEW_COLUMNS


def duration_minutes(ms):
    """Milliseconds to minutes, rounded half away from zero to two places."""
    return F.round(ms.cast("decimal(20,0)") / F.lit(60000), 2).cast("decimal(18,2)")


def typed_view(staged: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Staging rows with duration in minutes, release month and release year (no ``_loaded_at``)."""
    return staged.select(
        *within, *[F.col(c) for c in TYPED_VIEW_COLUMNS[:7]],
        duration_minutes(F.col("duration_ms")).alias("duration_min"),
        *[F.col(c) for c in TYPED_VIEW_COLUMNS[8:20]],
        F.trunc("release_date", "month").alias("release_month"),
        F.year("release_date").alias("release_year"),
    )


def artist_key(name_col="artist_name"):
    return surrogate_key(F.col(name_col))


def album_key(album_col="album_name", artist_col="artist_name"):
    return surrogate_key(F.col(album_col), F.col(artist_col))


def dim_artist(typed: DataFrame, run_ts: _dt.datetime, within: Sequence[str] = ()) -> DataFrame:
    """One row per distinct non-NULL artist name (compared exactly), keyed by its hash."""
    names = typed.select(*within, "artist_name").filter(F.col("artist_name").isNotNull()).distinct()
    return names.select(*within, artist_key().alias("artist_id"), "artist_name", timestamp_lit(run_ts).alias("updated_at"))


def dim_album(typed: DataFrame, run_ts: _dt.datetime, within: Sequence[str] = ()) -> DataFrame:
    """One row per (album_name, artist_name): attributes of the album's earliest-released row.

    Ties on the date go to the smallest label, then the smallest genre, NULLs last.
    """
    rows = typed.filter(F.col("album_name").isNotNull())
    order = sort_key(F.col("release_date")) + sort_key(F.col("label")) + sort_key(F.col("genre"))
    chosen = first_per_key(rows, [*within, "album_name", "artist_name"], order, ["label", "genre", "release_date"])
    return chosen.select(
        *within,
        album_key().alias("album_id"),
        artist_key().alias("artist_id"),
        "album_name", "artist_name", "label", "genre", "release_date",
        F.year("release_date").alias("release_year"),
        timestamp_lit(run_ts).alias("updated_at"),
    )


def fact_streams(typed: DataFrame, run_ts: _dt.datetime, within: Sequence[str] = ()) -> DataFrame:
    """Every typed row with its stream key and both dimension keys; nothing dropped or merged."""
    artist_id = F.when(F.col("artist_name").isNotNull(), artist_key())
    album_id = F.when(F.col("album_name").isNotNull() & F.col("artist_name").isNotNull(), album_key())
    derived = {
        "stream_id": surrogate_key(F.col("track_id"), F.col("country")),
        "artist_id": artist_id,
        "album_id": album_id,
        "loaded_at": timestamp_lit(run_ts),
    }
    return typed.select(*within, *[derived[c].alias(c) if c in derived else F.col(c) for c in FACT_COLUMNS])


def star_join(fact: DataFrame, artists: DataFrame, albums: DataFrame) -> DataFrame:
    """Fact rows joined to their artist and album; genre and year come from the album.

    A star artist may hold much of the fact; the rows of such keys are spread over many tasks.
    """
    a = artists.select("artist_id", "artist_name")
    b = albums.select("album_id", "album_name", F.col("genre").alias("album_genre"), F.col("release_year").alias("album_year"))
    rows = fact.select("stream_id", "artist_id", "album_id", "country", "stream_count", "popularity", "duration_ms")
    joined = join_spreading_heavy(join_spreading_heavy(rows.dropna(subset=["artist_id", "album_id"]), a, "artist_id"), b, "album_id")
    return joined.select(
        "stream_id", "artist_name", "album_name",
        F.col("album_genre").alias("genre"), F.col("album_year").alias("release_year"),
        "country", "stream_count", "popularity",
        duration_minutes(F.col("duration_ms")).alias("duration_min"),
    )
