"""Clustered files that lookups by any key can skip, and joins that spread heavy keys."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tunestack.operators.skew import heavy_keys, join_spreading_heavy
from tunestack.session import new_work_dir
from tunestack.sources.sinks import clustered_write


def test_lookups_by_each_key_skip_most_row_groups(spark):
    rows = spark.range(40_000).select(
        F.lit(2024).alias("year"), F.date_add(F.lit("2024-01-01").cast("date"), (F.xxhash64("id") % 180).cast("int")).alias("day"),
        F.md5((F.xxhash64("id", F.lit(1)) % 400).cast("string")).alias("artist"), F.md5(F.col("id").cast("string")).alias("album"))
    path = new_work_dir(spark, "clustered")
    back = clustered_write(rows, path, "year", ["day", "artist", "album"], files=128)
    assert back.exceptAll(rows).isEmpty() and back.count() == 40_000
    groups = []
    for name in glob.glob(f"{path}/year=2024/*.parquet"):
        file = pq.ParquetFile(name)
        places = {file.schema_arrow.names[i]: i for i in range(3)}
        groups += [{c: file.metadata.row_group(g).column(i).statistics for c, i in places.items()} for g in range(file.num_row_groups)]
        keys = file.read().to_pylist()
        assert keys == sorted(keys, key=lambda r: (r["day"], r["artist"], r["album"]))
    assert len(groups) >= 120
    for key in ("day", "artist", "album"):
        values = [r[0] for r in rows.select(key).limit(20).collect()]
        read = [sum(g[key].min <= v <= g[key].max for g in groups) for v in values]
        assert sum(read) / len(read) < len(groups) * 0.45, key


def test_heavy_key_is_spread_over_tasks(spark):
    facts = spark.range(40_000).select(F.when(F.col("id") % 2 == 0, "star").otherwise(F.col("id").cast("string")).alias("artist"), "id")
    names = facts.select("artist").distinct().withColumn("name", F.upper("artist"))
    assert [r[0] for r in heavy_keys(facts, "artist", 64).collect()] == ["star"]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = join_spreading_heavy(facts, names, "artist")
        sizes = sorted(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect())
        plain = facts.join(names, "artist").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert plain > 20_000 and sizes[-1] < 2 * sizes[len(sizes) // 2]
    assert joined.columns == ["artist", "id", "name"]
    plain_rows = facts.join(names, "artist")
    assert joined.exceptAll(plain_rows).isEmpty() and plain_rows.exceptAll(joined).isEmpty()
