"""Jobs building the star schema and marts from the typed staging table (``staged_tracks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.functions.keys import NULL_KEY_PART, exact_sum, surrogate_key
from tunestack.operators.dimensional import first_per_key, join_null_safe, sort_key
from tunestack.plans import marts, star
from tunestack.session import resolve_run_ts
from tunestack.sources.tables import read_table


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_tracks")


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.typed_view(_staged(spark, tables_dir))


def _star(spark: SparkSession, tables_dir: str):
    run_ts = resolve_run_ts(spark)
    typed = _typed(spark, tables_dir)
    return typed, star.dim_artist(typed, run_ts), star.dim_album(typed, run_ts), star.fact_streams(typed, run_ts)


def stg_tracks_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed view: the staged columns plus duration in minutes, release month and year."""
    return _typed(spark, tables_dir)


def dim_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist dimension: one row per distinct artist name with its hashed key."""
    return _star(spark, tables_dir)[1]


def dim_album(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Album dimension: attributes from each album's earliest-released row."""
    return _star(spark, tables_dir)[2]


def fact_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream fact: every typed row with stream, artist and album keys."""
    return _star(spark, tables_dir)[3]


def star_join_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows joined to artist and album; genre and year from the album."""
    _, artists, albums, fact = _star(spark, tables_dir)
    return star.star_join(fact, artists, albums)


def daily_top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release date and artist: streams, popularity, reach and rank within the date."""
    _, artists, _, fact = _star(spark, tables_dir)
    return marts.daily_top_artists(fact, artists)


def monthly_genre_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release month and genre: totals, means, reach, share and growth over the previous month."""
    return marts.monthly_genre_trends(_star(spark, tables_dir)[3])


def genre_calendar_mom_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre growth against the true previous calendar month (missing months are 0)."""
    return marts.genre_calendar_growth(_star(spark, tables_dir)[3])


def yearly_genre_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release year and genre: streams, tracks, artists and share of the year."""
    return marts.yearly_genre_summary(_star(spark, tables_dir)[3])


def country_top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten artists by streams within each country."""
    _, artists, _, fact = _star(spark, tables_dir)
    return marts.country_top_artists(fact, artists)


def label_stream_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each album label's share of streams per album release year."""
    _, _, albums, fact = _star(spark, tables_dir)
    return marts.label_stream_share(fact, albums)


def artist_catalog_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per artist for catalog review."""
    _, artists, _, fact = _star(spark, tables_dir)
    return marts.artist_catalog_summary(fact, artists)


def top_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most-streamed rows of the star join."""
    _, artists, albums, fact = _star(spark, tables_dir)
    return marts.top_tracks(star.star_join(marts.most_streamed(fact, 10), artists, albums), 10)


def top_artists_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five artists of the most recent release dates (first 25 lines)."""
    return marts.top_artists_report(daily_top_artists(spark, tables_dir))


def genre_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 20 lines of the monthly genre report."""
    return marts.genre_trend_report(monthly_genre_trends(spark, tables_dir))


def fact_null_id_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows and how many carry each dimension key."""
    fact = _star(spark, tables_dir)[3]
    return fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count("artist_id").alias("with_artist_id"),
        F.count("album_id").alias("with_album_id"),
        F.count("country").alias("with_country"),
        F.count_distinct("stream_id").alias("distinct_stream_ids"),
    )


def tracks_without_album(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist name, fact rows without an album key and their streams."""
    typed = _typed(spark, tables_dir)
    no_album = typed.filter(F.col("album_name").isNull() | F.col("artist_name").isNull())
    return no_album.groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(exact_sum(F.col("stream_count")), F.lit(0).cast("decimal(20,0)")).alias("streams"),
    )


def artist_fk_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of fact rows whose artist key finds a dimension row (expected 100)."""
    from tunestack.functions.keys import percent_of

    _, artists, _, fact = _star(spark, tables_dir)
    per_key = fact.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n"))
    matched = per_key.join(artists.select("artist_id", F.lit(True).alias("hit")), "artist_id", "left")
    totals = matched.agg(
        F.sum("n").cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum(F.when(F.col("hit"), F.col("n"))), F.lit(0)).cast("bigint").alias("matched_artist"),
    )
    return totals.select(
        F.coalesce(F.col("fact_rows"), F.lit(0).cast("bigint")).alias("fact_rows"),
        "matched_artist",
        percent_of(F.col("matched_artist"), F.col("fact_rows"), 2, "decimal(5,2)").alias("match_pct"),
    )


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of staging and every built table."""
    staged = _staged(spark, tables_dir)
    _, artists, albums, fact = _star(spark, tables_dir)
    tables = [
        ("staging", staged),
        ("dim_artist", artists),
        ("dim_album", albums),
        ("fact_streams", fact),
        ("daily_top_artists", marts.daily_top_artists(fact, artists)),
        ("monthly_genre_trends", marts.monthly_genre_trends(fact)),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def explicit_share_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of staged rows flagged explicit per genre."""
    return marts.explicit_share_by_genre(_staged(spark, tables_dir))


def album_most_streamed_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Album variant with attributes from each album's most-streamed row."""
    rows = _staged(spark, tables_dir).filter(F.col("album_name").isNotNull())
    order = (sort_key(-F.col("stream_count")) + sort_key(F.col("release_date"))
             + sort_key(F.col("label")) + sort_key(F.col("genre")))
    chosen = first_per_key(rows, ["album_name", "artist_name"], order, ["label", "genre", "release_date", "stream_count"])
    return chosen.select(star.album_key().alias("album_id"), "album_name", "artist_name", "label", "genre",
                         "release_date", "stream_count")


def album_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Albums whose rows disagree on label, genre or release date.

    Rows are first collapsed to distinct versions per album (a grouped count), so counting
    distinct values never gathers an album's raw rows in one place. NULL counts as a value.
    """
    rows = _staged(spark, tables_dir).filter(F.col("album_name").isNotNull())
    keys = ["album_name", "artist_name"]
    versions = rows.groupBy(*keys, "label", "genre", "release_date").agg(F.count(F.lit(1)).alias("n"))

    def distinct_with_null(c: str):
        return (F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).cast("bigint")

    per = versions.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("rows"),
        distinct_with_null("label").alias("labels"),
        distinct_with_null("genre").alias("genres"),
        distinct_with_null("release_date").alias("dates"),
        F.min("release_date").alias("__first"),
    )
    conflicts = per.filter((F.col("labels") > 1) | (F.col("genres") > 1) | (F.col("dates") > 1))
    earliest = join_null_safe(versions, conflicts.select(*keys, "__first"), keys) \
        .filter(F.col("release_date") == F.col("__first")) \
        .groupBy(*keys).agg(F.count_distinct(F.struct("label", "genre")).alias("__variants"))
    return join_null_safe(conflicts, earliest, keys, "left").select(
        *keys, "rows", "labels", "genres", "dates",
        F.coalesce(F.col("__variants") > 1, F.lit(False)).alias("tied_earliest"),
    )


def album_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Album keys shared by two or more distinct (album, artist) pairs."""
    pairs = _staged(spark, tables_dir).filter(F.col("album_name").isNotNull()).select("album_name", "artist_name").distinct()
    keyed = pairs.select(
        surrogate_key(F.col("album_name"), F.col("artist_name")).alias("album_id"),
        F.concat_ws("|", F.col("album_name"), F.coalesce(F.col("artist_name"), F.lit(NULL_KEY_PART))).alias("name"),
    )
    # Only ids hit by two or more pairs are gathered; colliding groups are tiny by nature.
    counts = keyed.groupBy("album_id").agg(F.count(F.lit(1)).alias("pairs")).filter(F.col("pairs") > 1)
    return keyed.join(counts, "album_id", "left_semi").groupBy("album_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.sort_array(F.collect_list("name")).alias("names"))



def artist_release_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist: number of distinct release dates, first/last release and median gap in days."""
    _, artists, _, fact = _star(spark, tables_dir)
    return marts.artist_release_cadence(fact, artists)
