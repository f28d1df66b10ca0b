"""Gold marts and analyst reports over the star schema.

Aggregations run before any join: facts are grouped on ids first and only the aggregated rows
meet the dimension, so the fact is shuffled once (on its grouping key, with map-side partial
aggregation) and never on a join key.

``within`` names columns that tell apart loads with a mart of their own; results begin with them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.functions.keys import exact_mean, exact_sum, fraction
from tunestack.operators import analytics
from tunestack.operators.analytics import top_k


def daily_top_artists(fact: DataFrame, artists: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Per (release_date, artist): streams, mean popularity, track and country reach, rank in the date."""
    per_artist = fact.groupBy(*within, "release_date", "artist_id").agg(
        exact_sum(F.col("stream_count")).alias("total_streams"),
        exact_mean(F.col("popularity"), "decimal(5,2)").alias("avg_popularity"),
        F.count_distinct("track_id").alias("track_count"),
        F.count_distinct("country").alias("country_reach"),
    )
    named = per_artist.join(artists.select(*within, "artist_id", "artist_name"), [*within, "artist_id"])
    ranked = analytics.rank_within(named, [*within, "release_date"], "total_streams", "rank_by_streams")
    return ranked.select(
        *within, "release_date", "artist_name", "artist_id", "total_streams", "avg_popularity",
        F.col("track_count").cast("bigint"), F.col("country_reach").cast("bigint"), "rank_by_streams",
    )


def monthly_genre_trends(fact: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Per (release_month, genre): totals, means, reach, share of the month and growth over the previous month."""
    monthly = fact.filter(F.col("genre").isNotNull()).groupBy(*within, "release_month", "release_year", "genre").agg(
        exact_sum(F.col("stream_count")).alias("total_streams"),
        exact_mean(F.col("popularity"), "decimal(5,2)").alias("avg_popularity"),
        exact_mean(F.col("danceability"), "decimal(5,3)").alias("avg_danceability"),
        exact_mean(F.col("energy"), "decimal(5,3)").alias("avg_energy"),
        exact_mean(F.col("tempo"), "decimal(7,2)").alias("avg_tempo"),
        F.count_distinct("track_id").cast("bigint").alias("unique_tracks"),
        F.count_distinct("artist_id").cast("bigint").alias("unique_artists"),
        F.count_distinct("country").cast("bigint").alias("market_reach"),
    )
    shared = analytics.share_of_total(monthly, [*within, "release_month"], "total_streams", "genre_share_pct")
    prev = analytics.previous_period(shared, [*within, "genre"], "release_month", "total_streams", "prev_month_streams")
    grown = analytics.period_growth(prev, "total_streams", "prev_month_streams", "mom_growth_pct")
    return grown.select(
        *within, "release_month", "release_year", "genre", "total_streams", "avg_popularity", "avg_danceability",
        "avg_energy", "avg_tempo", "unique_tracks", "unique_artists", "market_reach", "genre_share_pct",
        "prev_month_streams", "mom_growth_pct",
    )


def genre_calendar_growth(fact: DataFrame) -> DataFrame:
    """Growth per genre against the true previous calendar month; missing months count as 0."""
    totals = fact.filter(F.col("genre").isNotNull() & F.col("release_month").isNotNull()) \
        .groupBy("genre", "release_month").agg(exact_sum(F.col("stream_count")).alias("total_streams"))
    filled = analytics.fill_calendar_months(totals, "genre", "release_month", "total_streams")
    prev = analytics.previous_period(filled, ["genre"], "release_month", "total_streams", "prev_streams")
    grown = analytics.period_growth(prev, "total_streams", "prev_streams", "growth_pct")
    return grown.select("release_month", "genre", "total_streams", "prev_streams", "growth_pct")


def yearly_genre_summary(fact: DataFrame) -> DataFrame:
    """Per (release_year, genre): streams, distinct tracks and artists, share of the year's streams."""
    yearly = fact.filter(F.col("genre").isNotNull() & F.col("release_year").isNotNull()) \
        .groupBy("release_year", "genre").agg(
            exact_sum(F.col("stream_count")).alias("total_streams"),
            F.count_distinct("track_id").cast("bigint").alias("unique_tracks"),
            F.count_distinct("artist_id").cast("bigint").alias("unique_artists"),
        )
    return analytics.share_of_total(yearly, ["release_year"], "total_streams", "year_share")


def country_top_artists(fact: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` artists by streams within each country (ties at the cut kept)."""
    per = fact.filter(F.col("country").isNotNull()).groupBy("country", "artist_id").agg(
        exact_sum(F.col("stream_count")).alias("total_streams"),
        F.count_distinct("track_id").cast("bigint").alias("track_count"),
    )
    named = per.join(artists.select("artist_id", "artist_name"), "artist_id")
    ranked = analytics.rank_within(named, ["country"], "total_streams", "rank")
    return ranked.filter(F.col("rank") <= k).select("country", "artist_name", "total_streams", "track_count", "rank")


def label_stream_share(fact: DataFrame, albums: DataFrame) -> DataFrame:
    """Each album label's share of streams per album release year."""
    per_album = fact.filter(F.col("album_id").isNotNull()).groupBy("album_id").agg(
        exact_sum(F.col("stream_count")).alias("album_streams"))
    joined = per_album.join(albums.select("album_id", "release_year", "label"), "album_id")
    per_label = joined.groupBy("release_year", "label").agg(
        exact_sum(F.col("album_streams")).alias("total_streams"),
        F.count_distinct("album_id").cast("bigint").alias("albums"),
    )
    return analytics.share_of_total(per_label, ["release_year"], "total_streams", "share") \
        .select("release_year", "label", "total_streams", "albums", "share")


def artist_catalog_summary(fact: DataFrame, artists: DataFrame) -> DataFrame:
    """One line per artist: tracks, albums, markets, first/last release and total streams."""
    per = fact.filter(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count_distinct("track_id").cast("bigint").alias("tracks"),
        F.count_distinct("album_id").cast("bigint").alias("albums"),
        F.count_distinct("country").cast("bigint").alias("countries"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
        exact_sum(F.col("stream_count")).alias("total_streams"),
    )
    return per.join(artists.select("artist_id", "artist_name"), "artist_id", "left").select(
        "artist_id", "artist_name", "tracks", "albums", "countries", "first_release", "last_release", "total_streams")


def explicit_share_by_genre(staged: DataFrame) -> DataFrame:
    """Share of rows flagged explicit within each genre."""
    per = staged.filter(F.col("genre").isNotNull()).groupBy("genre").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("explicit")).alias("explicit_rows"))
    return per.withColumn("explicit_share", fraction(F.col("explicit_rows"), F.col("rows")))


def most_streamed(fact: DataFrame, k: int) -> DataFrame:
    """Fact rows with both keys that can be among the ``k`` most-streamed rows of the star join, ties included."""
    rows = fact.dropna(subset=["artist_id", "album_id"])
    head = rows.select("stream_count", "stream_id").orderBy(F.col("stream_count").desc_nulls_first(), "stream_id").limit(k).collect()
    if not head:
        return rows
    last, n = head[-1], F.col("stream_count")
    tied = n.eqNullSafe(F.lit(last["stream_count"])) & (F.col("stream_id") <= last["stream_id"])
    return rows.filter(tied if last["stream_count"] is None else tied | n.isNull() | (n > last["stream_count"]))


def top_tracks(star: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-streamed star rows."""
    order = [F.col("stream_count").desc_nulls_first()] + [
        F.col(c).asc_nulls_last() for c in ("stream_id", "artist_name", "album_name", "country", "popularity")]
    return top_k(star, order, k)


def top_artists_report(daily: DataFrame, max_rank: int = 5, k: int = 25) -> DataFrame:
    """Top ``max_rank`` artists of the most recent release dates, the first ``k`` lines."""
    top = daily.filter(F.col("rank_by_streams") <= max_rank).select(
        "release_date", F.col("rank_by_streams").alias("rank"), "artist_name", "total_streams", "track_count", "country_reach")
    order = [F.col("release_date").desc_nulls_first(), F.col("rank").asc_nulls_last(), F.col("artist_name").asc_nulls_last()]
    return top_k(top, order, k)


def genre_trend_report(monthly: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` lines of the monthly genre report with month label and share in percent."""
    rows = monthly.select(
        "release_month",
        F.date_format("release_month", "yyyy-MM").alias("month"),
        "genre", "total_streams",
        F.round((F.col("genre_share_pct") * F.lit(100.0)).cast("decimal(38,18)"), 2).cast("decimal(10,2)").alias("share_pct"),
        "mom_growth_pct",
    )
    order = [F.col("release_month").desc_nulls_first(), F.col("total_streams").desc_nulls_first(), F.col("genre").asc_nulls_last()]
    return top_k(rows, order, k).drop("release_month")


def artist_release_cadence(fact: DataFrame, artists: DataFrame) -> DataFrame:
    """Per artist: distinct release dates, first and last, and the exact median gap in days.

    Gaps are taken between consecutive distinct release dates of the artist; the window runs
    over one row per (artist, date), and the median uses bucketed exact selection.
    """
    from pyspark.sql import Window

    from tunestack.operators.stats import exact_medians

    dates = fact.filter(F.col("artist_id").isNotNull() & F.col("release_date").isNotNull()) \
        .select("artist_id", "release_date").distinct()
    w = Window.partitionBy("artist_id").orderBy("release_date")
    gaps = dates.withColumn("gap", F.datediff("release_date", F.lag("release_date").over(w)))
    summary = dates.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("releases"), F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"))
    median_gap = exact_medians(gaps.filter(F.col("gap").isNotNull()), "artist_id", "gap", "median_gap_days")
    return summary.join(median_gap, "artist_id", "left").join(artists.select("artist_id", "artist_name"), "artist_id") \
        .select("artist_id", "artist_name", "releases", "first_release", "last_release", "median_gap_days")
