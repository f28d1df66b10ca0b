"""Run a job and its SQL statement (DuckDB over the same Parquet tables) and compare the results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "tunestack" / "jobs" / "sql"
TABLES = ("track_feed", "landing_drops", "feed_lines", "staged_tracks", "fixed_rejects")


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def assert_same(spark_df, con, sql: str, name: str = "") -> None:
    cols, expected = rows_of_duck(con, sql)
    assert list(spark_df.columns) == list(cols), f"{name}: columns {spark_df.columns} != {cols}"
    got = rows_of_spark(spark_df)
    ce, cg = Counter(expected), Counter(got)
    missing = list((ce - cg).elements())[:5]
    extra = list((cg - ce).elements())[:5]
    assert not missing and not extra, f"{name}: {len(got)} vs {len(expected)} rows; missing {missing}; extra {extra}"
