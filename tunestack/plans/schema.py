"""Column lists and types of the track feed and the tables built from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 feed columns in file order.
FEED_COLUMNS = (
    "track_id", "track_name", "artist_name", "album_name", "release_date", "genre",
    "duration_ms", "popularity", "danceability", "energy", "key", "loudness", "mode",
    "instrumentalness", "tempo", "stream_count", "country", "explicit", "label",
)

# Columns whose value is required (not blank).
REQUIRED_COLUMNS = ("track_id", "track_name", "artist_name")

# Columns that are never checked and may be missing or NULL.
UNCHECKED_COLUMNS = ("album_name", "genre", "country", "label")

# Staged (typed) column types.
STAGED_TYPES = {
    "track_id": "string",
    "track_name": "string",
    "artist_name": "string",
    "album_name": "string",
    "release_date": "date",
    "genre": "string",
    "duration_ms": "bigint",
    "popularity": "smallint",
    "danceability": "decimal(5,3)",
    "energy": "decimal(5,3)",
    "key": "smallint",
    "loudness": "decimal(6,2)",
    "mode": "smallint",
    "instrumentalness": "decimal(7,4)",
    "tempo": "decimal(7,2)",
    "stream_count": "bigint",
    "country": "string",
    "explicit": "boolean",
    "label": "string",
}

TEXT_COLUMNS = tuple(c for c, t in STAGED_TYPES.items() if t == "string")

FEED_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS])

TYPED_VIEW_COLUMNS = (
    "track_id", "track_name", "artist_name", "album_name", "release_date", "genre",
    "duration_ms", "duration_min", "popularity", "danceability", "energy", "key", "loudness",
    "mode", "instrumentalness", "tempo", "stream_count", "country", "explicit", "label",
    "release_month", "release_year",
)

FACT_COLUMNS = (
    "stream_id", "track_id", "artist_id", "album_id", "track_name", "country", "genre",
    "explicit", "danceability", "energy", "key", "loudness", "mode", "instrumentalness",
    "tempo", "duration_ms", "duration_min", "popularity", "stream_count", "release_date",
    "release_month", "release_year", "loaded_at",
)
