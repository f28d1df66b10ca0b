"""Tables merged from landed feed files, and change tracking across these.

A merged table is kept as changes: each landed file writes its own contribution as one partition and
never touches another's; the current state is merged from all of them when it is read. Every merge
is a max or min over a version (landed_at, drop_file, line_no), so files may come in any order, late or
twice, and a repeated file replaces its own contribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestack.functions.keys import surrogate_key
from tunestack.functions.dates import utc_date
from tunestack.operators.dimensional import last_per_key
from tunestack.sources.sinks import read_partitions_by_file, write_partitions_by_file

STREAM_KEY = ("track_id", "country")
FACT_VALUES = ("artist_name", "album_name", "genre", "release_date", "popularity", "stream_count")
VERSION = ("landed_at", "drop_file", "line_no")

STREAM_FACT_COLUMNS = ("stream_id", "track_id", "country", *FACT_VALUES, "drop_file", "landed_at", "first_landed_at")


def store_changes(changes: DataFrame, path: str, files: DataFrame) -> None:
    """Write each file's changes as its partition; a file of ``files`` (drop_file) without changes loses earlier ones."""
    write_partitions_by_file(changes, path, ["drop_file"], files)


def read_changes(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The changes of all files, see :func:`store_changes`."""
    return read_partitions_by_file(spark, path, schema, "landed_at")


STREAM_CHANGES = ("track_id string, country string, landed_at timestamp, drop_file string, line_no bigint, artist_name string, "
                  "album_name string, genre string, release_date date, popularity smallint, stream_count bigint, "
                  "first_landed_at timestamp")


def stream_changes(typed: DataFrame) -> DataFrame:
    """Changes of the stream fact, from typed valid rows with their lineage.

    A file's rows with the same (track_id, country) all stay; they are merged with those of other files on reading.
    """
    return typed.select(*STREAM_KEY, *VERSION, *FACT_VALUES, F.col("landed_at").alias("first_landed_at"))


def current_streams(changes: DataFrame) -> DataFrame:
    """The merged stream fact: of each (track_id, country) the last row by (landed_at, drop_file, line_no).

    ``first_landed_at`` is the earliest arrival of the key.
    """
    merged = changes.groupBy(*STREAM_KEY).agg(
        F.max(F.struct(*VERSION, *FACT_VALUES)).alias("last"), F.min("first_landed_at").alias("first_landed_at"))
    return merged.select(*STREAM_KEY, "last.*", "first_landed_at")


def stream_fact_view(merged: DataFrame) -> DataFrame:
    """Published columns of the merged stream fact."""
    return merged.select(surrogate_key(F.col("track_id"), F.col("country")).alias("stream_id"), *STREAM_FACT_COLUMNS[1:])


ARTIST_CHANGES = "drop_file string, artist_name string, landed_at timestamp"


def artist_changes(typed: DataFrame) -> DataFrame:
    """The artists that each file carries."""
    return typed.filter(F.col("artist_name").isNotNull()).select("drop_file", "artist_name", "landed_at").distinct()


def current_artists(changes: DataFrame) -> DataFrame:
    """The artist dimension: first and last arrival of each exact name."""
    seen = changes.groupBy("artist_name").agg(F.min("landed_at").alias("first_seen_at"), F.max("landed_at").alias("updated_at"))
    return seen.select(surrogate_key(F.col("artist_name")).alias("artist_id"), "*")


ALBUM_CARRY = ("label", "genre", "release_date")
ALBUM_CHANGES = ("drop_file string, album_name string, artist_name string, label string, genre string, release_date date, "
                 "landed_at timestamp")


def _earliest_albums(rows: DataFrame, *by: str) -> DataFrame:
    """Attributes of each album's earliest-released row, ties by label and genre, nulls last; latest arrival."""
    order = [F.struct(F.col(c).isNull().alias(f"no_{c}"), F.col(c)) for c in ("release_date", "label", "genre")]
    first = F.min(F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], *ALBUM_CARRY))
    merged = rows.groupBy(*by, "album_name", "artist_name").agg(first.alias("first"), F.max("landed_at").alias("landed_at"))
    return merged.select(*by, "album_name", "artist_name", *[F.col("first")[c].alias(c) for c in ALBUM_CARRY], "landed_at")


def album_changes(typed: DataFrame) -> DataFrame:
    """Each file's earliest-released row of an album."""
    return _earliest_albums(typed.filter(F.col("album_name").isNotNull() & F.col("artist_name").isNotNull()), "drop_file")


def current_albums(changes: DataFrame) -> DataFrame:
    """The album dimension: attributes of the earliest-released row that any file carried."""
    return _earliest_albums(changes).select(
        surrogate_key(F.col("album_name"), F.col("artist_name")).alias("album_id"),
        surrogate_key(F.col("artist_name")).alias("artist_id"),
        "album_name", "artist_name", *ALBUM_CARRY, F.col("landed_at").alias("updated_at"))


def stream_count_deltas(typed: DataFrame) -> DataFrame:
    """Per (track, country) and file: the file's last value and the change since the previous file."""
    keys = list(STREAM_KEY)
    per_file = last_per_key(typed, [*keys, "drop_file"], [F.col("line_no")], ["stream_count", "landed_at"])
    w = Window.partitionBy(*keys).orderBy("landed_at", "drop_file")
    with_prev = per_file.withColumn("prev_stream_count", F.lag("stream_count").over(w))
    return with_prev.select(*keys, "drop_file", "landed_at", "stream_count", "prev_stream_count",
                            (F.col("stream_count") - F.col("prev_stream_count")).alias("delta"))


def new_tracks_per_file(typed: DataFrame, drops: DataFrame) -> DataFrame:
    """Per landed file: distinct tracks, how many no earlier file carried, and the rest."""
    carried = typed.select("track_id", "drop_file", "landed_at").distinct()
    first = Window.partitionBy("track_id")
    tagged = carried.withColumn(
        "is_new", F.struct("landed_at", "drop_file") == F.min(F.struct("landed_at", "drop_file")).over(first))
    per_file = tagged.groupBy("drop_file").agg(
        F.count(F.lit(1)).alias("tracks"), F.count_if("is_new").alias("new_tracks"))
    out = drops.select("drop_file", "landed_at").join(per_file, "drop_file", "left")
    return out.select(
        "drop_file", "landed_at",
        F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks"),
        F.coalesce("new_tracks", F.lit(0)).cast("bigint").alias("new_tracks"),
        (F.coalesce("tracks", F.lit(0)) - F.coalesce("new_tracks", F.lit(0))).cast("bigint").alias("returning_tracks"),
    )


def record_lineage(judged: DataFrame) -> DataFrame:
    """What became of every landed record: rejected, replaced by a later record of its key, or current in the stream fact.

    ``judged`` has drop_file, line_no, landed_at, track_id, country and error_reason (null: valid). Rows with equal
    drop_file and line_no are copies of one record. Valid records follow the order in which the merge prefers them.
    """
    carried = ["landed_at", *STREAM_KEY, "error_reason"]
    records = judged.groupBy("drop_file", "line_no").agg(F.count(F.lit(1)).alias("copies"), F.max(F.struct(*carried)).alias("r")) \
        .select("drop_file", "line_no", "copies", *[F.col("r")[c].alias(c) for c in carried])
    valid = F.col("error_reason").isNull()
    # A rejected record is a group of its own: many of them have the same blank key.
    alone = F.when(~valid, F.struct("drop_file", "line_no"))
    later = F.lead(F.struct("drop_file", "line_no")).over(Window.partitionBy(*STREAM_KEY, alone).orderBy(*VERSION))
    traced = records.withColumn("later", later)
    return traced.select(
        "drop_file", "line_no", "copies",
        F.when(~valid, "rejected").when(F.col("later").isNull(), "current").otherwise("replaced").alias("outcome"),
        "error_reason", F.when(valid, surrogate_key(F.col("track_id"), F.col("country"))).alias("stream_id"),
        F.col("later.drop_file").alias("replaced_by_file"), F.col("later.line_no").alias("replaced_by_line"))


HISTORY = ("track_name", "artist_name", "album_name", "genre", "label")


def track_history(typed: DataFrame, drops: DataFrame) -> DataFrame:
    """Periods of run dates in which a (track, country) kept the same names, genre and label.

    ``typed`` rows carry drop_id, drop_file, line_no and landed_at. The row that landed last speaks for
    its run date, so files may come late, in any order or twice. ``valid_to`` is exclusive and null
    for the current period.
    """
    keys = list(STREAM_KEY)
    dated = typed.join(drops.select("drop_id", "run_date"), "drop_id")
    daily = last_per_key(dated, [*keys, "run_date"], [F.col(c) for c in ("landed_at", "drop_file", "line_no")], HISTORY)
    by_date = Window.partitionBy(*keys).orderBy("run_date")
    version = F.struct(*HISTORY)
    changed = daily.withColumn("before", F.lag(version).over(by_date)).filter(~F.col("before").eqNullSafe(version))
    return changed.select(*keys, F.col("run_date").alias("valid_from"), F.lead("run_date").over(by_date).alias("valid_to"), *HISTORY)


def late_files(drops: DataFrame) -> DataFrame:
    """Files that landed after their run date, and how many later-dated files landed before them.

    A file g that lands on or after its own run date can only overtake a late file f if g's run
    date lies in (f.run_date, f's landing date]; each late file is matched only against files of
    the run dates inside its lateness window (an equi-join on run_date), never against every
    file. Files that landed before their run date (normally none) are checked with a direct
    range condition.
    """
    files = drops.select("drop_file", "run_date", "landed_at", utc_date(F.col("landed_at")).alias("landed_date"))
    late = files.filter(F.col("landed_date") > F.col("run_date")).withColumn(
        "days_late", F.datediff("landed_date", "run_date"))
    window_days = late.select(
        "drop_file", "landed_at",
        F.explode(F.sequence(F.date_add("run_date", 1), F.col("landed_date"))).alias("candidate_date"))
    on_time = files.filter(F.col("landed_date") >= F.col("run_date")).select(
        F.col("run_date").alias("candidate_date"), F.col("landed_at").alias("other_landed_at"))
    regular = window_days.join(on_time, "candidate_date").filter(F.col("other_landed_at") < F.col("landed_at")) \
        .select("drop_file")
    early = files.filter(F.col("landed_date") < F.col("run_date")).select(
        F.col("run_date").alias("e_run_date"), F.col("landed_at").alias("e_landed_at"))
    ahead = late.join(early, (F.col("e_run_date") > F.col("run_date")) & (F.col("e_landed_at") < F.col("landed_at"))) \
        .select("drop_file")
    overtaken = regular.unionByName(ahead).groupBy("drop_file").agg(F.count(F.lit(1)).alias("overtaken_by"))
    return late.join(overtaken, "drop_file", "left").select(
        "drop_file", "run_date", "landed_at", F.col("days_late").cast("int"),
        F.coalesce("overtaken_by", F.lit(0)).cast("bigint").alias("overtaken_by"))
