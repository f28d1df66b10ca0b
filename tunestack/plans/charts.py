"""Weekly charts per country, from stream counts that only ever arrive as running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestack.plans.incremental import STREAM_KEY, VERSION


def _between(first: Column, last: Column, days: Column, of: Column) -> Column:
    """``first`` plus ``days`` of ``of`` equal steps towards ``last``, rounded down, without leaving 64 bits."""
    change = last - first
    rest = F.pmod(change, of)  # only this small rest is multiplied before it is divided
    return first + F.call_function("div", change - rest, of) * days + F.call_function("div", rest * days, of)


def counts_on_sundays(typed: DataFrame, drops: DataFrame) -> DataFrame:
    """The running total of each (track_id, country) on every Sunday from its first run date on, with its names then.

    A run date's total is its last one to land. Between run dates it is interpolated by days; before the first
    and after the last total it stays as it is, so the Sunday after the last run date ends a key's rows.
    ``before`` is the total on the Sunday before.
    """
    keys = list(STREAM_KEY)
    names = ["track_name", "artist_name"]
    last_count = F.max(F.when(F.col("stream_count").isNotNull(), F.struct(*VERSION, "stream_count")))["stream_count"]
    daily = typed.join(drops.select("drop_id", "run_date"), "drop_id").groupBy(*keys, "run_date").agg(
        F.max(F.struct(*VERSION, *names)).alias("named"), last_count.alias("total"))
    known = daily.select(*keys, "run_date", *[F.col("named")[c].alias(c) for c in names],
                         F.when(F.col("total").isNotNull(), F.struct("run_date", "total")).alias("known"))
    by_date = Window.partitionBy(*keys).orderBy("run_date")
    so_far, whole = by_date.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy(*keys)
    following = F.expr(f"lead(known) IGNORE NULLS OVER (PARTITION BY {', '.join(keys)} ORDER BY run_date)")
    first = F.min("known").over(whole)["total"]
    spans = known.select(
        *keys, *names, F.last("known", ignorenulls=True).over(so_far).alias("a"), following.alias("b"), first.alias("first"),
        F.next_day(F.date_sub("run_date", 1), "Sunday").alias("sunday"), F.lead("run_date").over(by_date).alias("until"))
    last_sunday = F.coalesce(F.date_sub("until", 1), F.col("sunday"))
    weeks = spans.filter(F.col("sunday") <= last_sunday).withColumn(
        "sunday", F.explode(F.sequence("sunday", last_sunday, F.expr("interval 7 days"))))
    a, b = F.col("a"), F.col("b")
    total = F.when(a.isNull() | b.isNull(), F.coalesce(a["total"], b["total"])).otherwise(_between(
        a["total"], b["total"], F.datediff("sunday", a["run_date"]).cast("long"), F.datediff(b["run_date"], a["run_date"]).cast("long")))
    counted = weeks.select(*keys, *names, "sunday", "first", total.alias("total"))
    before = F.coalesce(F.lag("total").over(Window.partitionBy(*keys).orderBy("sunday")), F.col("first"))
    return counted.select(*keys, *names, "sunday", "total", before.alias("before"))


def weekly_country_chart(typed: DataFrame, drops: DataFrame, places: int = 100) -> DataFrame:
    """The tracks that gained most streams in each country and week (from Monday), with last week's place and weeks so far.

    ``typed`` rows carry drop_id, drop_file, line_no and landed_at; those without a country or a known file are left
    out. Equal gains share a position, so a week can have more rows than ``places``.
    """
    gains = counts_on_sundays(typed.filter(F.col("country").isNotNull()), drops).select(
        "country", F.date_sub("sunday", 6).alias("week_start"), "track_id", "track_name", "artist_name",
        (F.col("total") - F.col("before")).alias("streams")).filter("streams > 0")
    # Spark drops rows beyond the last place before the shuffle, so a week's tail never meets in one task.
    ranked = gains.withColumn("position", F.rank().over(
        Window.partitionBy("country", "week_start").orderBy(F.desc("streams")))).filter(F.col("position") <= places)
    charted = ranked.withColumn("week", F.dense_rank().over(Window.partitionBy("country").orderBy("week_start")))
    of_track = Window.partitionBy("country", "track_id").orderBy("week_start")
    previous = F.when(F.lag("week").over(of_track) == F.col("week") - 1, F.lag("position").over(of_track))
    return charted.select(
        "country", "week_start", F.col("position").cast("long"), "track_id", "track_name", "artist_name", "streams",
        previous.cast("long").alias("previous_position"), F.row_number().over(of_track).cast("long").alias("weeks_on_chart"))
