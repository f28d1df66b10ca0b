"""What keeps jobs over large feeds within bounds: rules run once, small tasks, small sketches."""

from __future__ import annotations

from tests.landing import BASE, START
from tunestack.operators.graph import bipartite_components
from tunestack.plans import feed
from tunestack.plans.daily import store_validated
from tunestack.plans.schema import FEED_COLUMNS
from tunestack.session import DEFAULT_RUN_TS


def _feed(spark, folder, n=60):
    """A made-up feed of two files in which every third record is rejected."""
    rows = [(f"{i % 2}.csv", i, *[dict(BASE, track_id=f"t{i}", mode="7" if i % 3 == 0 else "1")[c] for c in FEED_COLUMNS]) for i in range(n)]
    schema = "drop_file string, line_no long, " + ", ".join(f"{c} string" for c in FEED_COLUMNS)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/track_feed.parquet")
    return str(folder)


def test_components_read_their_links_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    links = spark.createDataFrame([("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("d", None)], "name string, track string")
    got = bipartite_components(links.mapInPandas(counted, links.schema), "name", "track").collect()
    assert {r["name"]: (r["component"], r["size"]) for r in got} == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1)}
    assert read.value == 5


def test_records_are_judged_by_compiled_code(spark, tmp_path):
    records = spark.read.parquet(f"{_feed(spark, tmp_path)}/track_feed.parquet")
    typed = feed.valid_typed_rows(records, DEFAULT_RUN_TS, ("drop_file", "line_no"))
    methods = typed._jdf.queryExecution().debug().codegenToSeq()
    # The JVM interprets methods above 8000 bytes.
    assert 0 < max(methods.apply(i)._3().maxMethodCodeSize() for i in range(methods.size())) < 8000


def _odd_records(spark):
    """Made-up odd values, each in a record of its own."""
    odd = ["", " ", None, " ", "5", " 5\n", "+5", "-5", "٥", "1_0", "1e0", "0.", ".5", "0", "-0", "1", "1.0", "1.0004", "0.00004", "11", "12", "100",
           "101", "32768", "9223372036854775808", "1e400", "nan", "inf", "x", "5 5", "true ", "True", "2024-1-2", " 2/1/2024　", "1899-12-31",
           "2024-02-30", "2027-01-01", "-60.004", "-1"]
    rows = [dict(BASE, **{"track_id": "t", c: v}) for c in FEED_COLUMNS for v in odd]
    schema = "drop_file string, line_no long, landed_at timestamp, " + ", ".join(f"{c} string" for c in FEED_COLUMNS)
    return spark.createDataFrame([("a.csv", i, START, *[r[c] for c in FEED_COLUMNS]) for i, r in enumerate(rows)], schema)


def test_typed_rows_follow_the_rules_for_odd_text(spark):
    records = _odd_records(spark)
    judged = feed.validate_materialized(records, DEFAULT_RUN_TS)
    expected = feed.stage(feed.cleansed(judged, feed.FILE_LINEAGE), DEFAULT_RUN_TS, feed.FILE_LINEAGE).drop("_loaded_at")
    got = feed.valid_typed_rows(records, DEFAULT_RUN_TS)
    assert 0 < expected.count() < records.count()
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_landed_files_get_messages_for_rejected_records_alone(spark, monkeypatch):
    records, validate, read = _odd_records(spark), feed.validate, []
    expected = feed.validate_materialized(records, DEFAULT_RUN_TS).drop(feed.FAILED_COL)
    monkeypatch.setattr(feed, "validate", lambda df, *options: read.append(df.count()) or validate(df, *options))
    got = store_validated(records, DEFAULT_RUN_TS)
    assert read == [expected.filter("not is_valid").count()] and 0 < read[0] < records.count()
    assert sorted(map(str, got.select(*expected.columns).collect())) == sorted(map(str, expected.collect()))
