"""CSV parsing of files stored as lines, against Python's csv module on the reassembled files."""

from __future__ import annotations

import csv
import io
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tunestack.jobs import file_jobs
from tunestack.plans.schema import FEED_COLUMNS
from tunestack.sources import csv_lines


def _csv_module_parse(path: str):
    by_file = defaultdict(list)
    for r in pq.read_table(path).to_pylist():
        by_file[r["file_name"]].append((r["line_no"], r["text"]))
    accepted, malformed, heads = {}, {}, {}
    for name, lines in by_file.items():
        lines = sorted(set(lines))
        texts = [t[:-1] if t.endswith("\r") else t for _, t in lines]
        texts[0] = texts[0].lstrip("﻿")
        reader = csv.reader(io.StringIO("\n".join(texts) + "\n", newline=""))
        header = next(reader)
        heads[name] = header
        for i, fields in enumerate(reader, start=1):
            ok = len(fields) == len(header) or (len(fields) == len(header) - 1 and header[-1] == "label")
            if ok:
                row = dict(zip(header, fields))
                accepted[(name, i)] = tuple((row.get(c) or None) if row.get(c) != "" else None for c in FEED_COLUMNS)
            else:
                malformed[(name, i)] = (len(fields), len(header))
    return accepted, malformed, heads


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_scan_and_quarantine_match_csv_module(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    accepted, malformed, _ = _csv_module_parse(f"{tables}/feed_lines.parquet")
    got = {(r["file_name"], r["record_no"]): tuple(r[c] for c in FEED_COLUMNS)
           for r in file_jobs.feed_file_scan(spark, tables).collect()}
    bad = {(r["file_name"], r["record_no"]): (r["field_count"], r["expected_count"])
           for r in file_jobs.malformed_record_quarantine(spark, tables).collect()}
    # Quoted empty fields are '' in the scan and '' in the csv module; unquoted empties are NULL.
    # The csv module cannot tell them apart, so compare with '' read as NULL on both sides.
    norm = {k: tuple(None if v == "" else v for v in vals) for k, vals in got.items()}
    assert norm == accepted
    assert bad == malformed


def test_made_up_file_with_quotes_newlines_and_bom(spark):
    # A made-up three-column file: BOM, CRLF endings, a quoted comma, a doubled quote, an
    # embedded newline, a short row and a long row.
    text = ['﻿track_id,track_name,label\r', 'a,"x, y",L\r', 'b,"say ""hi""\r', 'there",L2',
            'c,z', 'd,e,f,g', 'e,,""']
    lines = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(text)], "file_name string, line_no long, text string")
    cleaned = csv_lines.clean_lines(lines)
    bound = csv_lines.bind_by_header(csv_lines.records(cleaned, block_lines=2), csv_lines.headers(cleaned),
                                     ["track_id", "track_name", "label"], optional_last="label")
    rows = {r["record_no"]: r for r in bound.collect()}
    assert rows[1]["track_name"] == "x, y" and rows[1]["accepted"]
    assert rows[2]["track_name"] == 'say "hi"\nthere' and rows[2]["label"] == "L2"
    assert rows[3]["accepted"] and rows[3]["label"] is None
    assert not rows[4]["accepted"] and rows[4]["field_count"] == 4
    assert rows[5]["track_name"] is None and rows[5]["label"] == ''
    heads = csv_lines.headers(cleaned).collect()[0]
    assert heads["has_bom"] and heads["header"] == ["track_id", "track_name", "label"]


def test_scan_csv_files_from_disk(spark, tmp_path):
    # Made-up feed files on disk: one with a BOM, CRLF endings and a quoted newline, one with swapped columns.
    (tmp_path / "a.csv").write_bytes('﻿track_id,track_name,label\r\nt1,"two\r\nlines",L1\r\nt2,plain,L2\r\n'.encode())
    (tmp_path / "b.csv").write_text("track_name,track_id,label\nname b,t3,L3\nshort\n")
    bound = csv_lines.scan_csv_files(spark, str(tmp_path), ["track_id", "track_name", "label"], optional_last="label")
    rows = {(r["file_name"].rsplit("/", 1)[-1], r["record_no"]): r for r in bound.collect()}
    assert rows[("a.csv", 1)]["track_name"] == "two\nlines" and rows[("a.csv", 1)]["accepted"]
    assert rows[("a.csv", 2)]["track_id"] == "t2"
    assert rows[("b.csv", 1)]["track_id"] == "t3" and rows[("b.csv", 1)]["track_name"] == "name b"
    assert not rows[("b.csv", 2)]["accepted"]


@pytest.mark.parametrize("record,fields", [
    (",x,L", [None, "x", "L"]), (",,", [None, None, None]), ('"",y,L', ["", "y", "L"]), ("", [None]),
    ('a,"b,""c""",', ["a", 'b,"c"', None]), ('"x",,"z"', ["x", None, "z"]),
])
def test_fields_of_a_record(spark, record, fields):
    row = spark.createDataFrame([(record,)], "record string").select(
        csv_lines.unquote_fields(csv_lines.split_fields(F.col("record"))).alias("fields")).first()
    assert row["fields"] == fields


def test_stray_quote_keeps_later_lines(spark):
    # Made-up records: a quote inside an unquoted field, a field over two lines, and one holding a comma and quotes.
    texts = ["a,b,c", '1,5" disc,x', ",x,L", '2,"two', 'lines",y', "3,plain,z", '4,12" mix,"q', '""r"", s"', ",,", '"",y,L']
    lines = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no long, text string")
    cleaned = csv_lines.clean_lines(lines)
    for block in (2, 1 << 16):
        bound = csv_lines.bind_by_header(csv_lines.records(cleaned, block), csv_lines.headers(cleaned), ["a", "b", "c"])
        got = [tuple(r) for r in bound.orderBy("record_no").select("a", "b", "c").collect()]
        assert got == [("1", '5" disc', "x"), (None, "x", "L"), ("2", "two\nlines", "y"), ("3", "plain", "z"),
                       ("4", '12" mix', 'q\n"r", s'), (None, None, None), ("", "y", "L")]


def test_steps_of_a_parse_are_not_planned_many_times(spark):
    lines = spark.createDataFrame([("f", 1, "a,b"), ("f", 2, "1,2")], "file_name string, line_no long, text string")
    plan = csv_lines.records(csv_lines.clean_lines(lines))._jdf.queryExecution().optimizedPlan().toString()
    # Record numbers take two windows, for records of one line and for those of several.
    assert plan.count("Window [") == 4
