"""Plan shape: no Python evaluation, no cartesian products, pruned scans, windows always partitioned."""

from __future__ import annotations

import re

import pytest

from tunestack.jobs import  star_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(star_jobs.explicit_share_by_genre(spark, f"{data_root}/sf0.001"))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(f.split(":")[0] for f in schema.split(",")) == {"genre", "explicit"}
