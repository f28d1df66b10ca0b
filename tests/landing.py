"""Made-up landed files for tests of the daily run and of streams."""

from __future__ import annotations

import datetime as dt
import uuid

from tunestack.plans.daily import FILE_SCHEMA, Areas, DailyRun, LandedFile
from tunestack.plans.schema import FEED_COLUMNS
from tunestack.session import DEFAULT_RUN_TS, new_work_dir
from tunestack.sources.sinks import Warehouse

BASE = dict(track_name="Song", artist_name="A", album_name="X", release_date="2020-01-10", genre="Pop",
            duration_ms="210300", popularity="50", danceability="0.5", energy="0.6", key="5", loudness="-7",
            mode="1", instrumentalness="0.01", tempo="110", stream_count="100", country="TH", explicit="0", label="L")
START = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def new_run(spark, **options) -> DailyRun:
    tag = uuid.uuid4().hex[:8]
    warehouse = Warehouse(spark, f"silver_{tag}", f"gold_{tag}", new_work_dir(spark, "warehouse")).ensure()
    return DailyRun(warehouse, Areas.below(new_work_dir(spark, "daily")), DEFAULT_RUN_TS, **options)


def land(spark, landing: str, name: str, day: int, records: list[dict], manifests: str | None = None) -> LandedFile:
    """Land a made-up file ``day`` days after the first one, with a manifest for streams."""
    file = LandedFile(name, (START + dt.timedelta(days=day)).date(), START + dt.timedelta(days=day))
    rows = [(name, i + 2, file.landed_at, *[dict(BASE, **r)[c] for c in FEED_COLUMNS]) for i, r in enumerate(records)]
    if rows:
        schema = "drop_file string, line_no long, landed_at timestamp, " + ", ".join(f"{c} string" for c in FEED_COLUMNS)
        spark.createDataFrame(rows, schema).write.mode("append").partitionBy("drop_file").parquet(landing)
    if manifests:
        spark.createDataFrame([(name, file.run_date, file.landed_at)], FILE_SCHEMA).coalesce(1).write.mode("append").json(manifests)
    return file
