"""The corpus pipeline over a small folder of documents with odd rows and columns that operators use themselves."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import SHARED, prose
from tunestack.llm import jobs
from tunestack.llm.langid import has_letter


def test_stages_keep_columns_and_act(spark, rows, tmp_path):
    rng = random.Random(4)
    # Without the line that many documents share: line deduplication would leave it in one copy only and make the two differ.
    extra = [(20_000 + i, prose(rng, 200).replace(SHARED, ""), "xx", f"h{i % 3}", 7, None) for i in range(12)]
    extra += [(30_000, extra[0][1] + " more", "xx", "h0", 7, None), (30_001, "ta ri mo " * 60_000, "yy", None, 7, None)]
    table = spark.createDataFrame(rows + extra, "doc_id long, text string, lang string, source string, n_lines int, n_chars long")
    table = table.selectExpr("doc_id", "text", "lang", "source", "n_lines", "n_chars", "'k' as kept", "doc_id * 2 as `a.b`", "'r' as rest")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r["doc_id"]: r for r in docs.collect()}
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        for r in docs.collect():
            old = before[r["doc_id"]]
            assert (r["kept"], r["a.b"], r["rest"], r["n_lines"], r["lang"], r["source"]) == tuple(
                old[c] for c in ("kept", "a.b", "rest", "n_lines", "lang", "source")), name
        sizes.append(docs.count())
    kept = {r["doc_id"] for r in docs.collect()}
    assert {20_000 + i for i in range(12)} <= kept and 30_000 not in kept and 30_001 not in kept
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] == sizes[4]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == kept


def test_jobs_over_whole_tables(spark, data_root):
    tables = f"{data_root}/odd"
    n_docs = spark.read.parquet(f"{tables}/documents.parquet").count()
    for job in (jobs.repeated_lines, jobs.quality_rules, jobs.repeated_strings, jobs.near_duplicates, jobs.languages, jobs.toxicity):
        result = job(spark, tables)
        assert result.columns[0] == "doc_id" and result.count() == n_docs, job.__name__


def test_number_signs_are_no_letters():
    assert not any(map(has_letter, ("", "½ ²", "12 _ -", "٣"))) and all(map(has_letter, ("½ a", "漢", "é")))
