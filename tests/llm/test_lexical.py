"""Ranked search against plain scoring of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from tunestack.llm import lexical
from tunestack.llm.lexical import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if c < "\x7f" else c for c in text or ""))


def _expected(docs, items, k):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    counted = [(doc_id, counts) for doc_id, counts in counted if counts]
    n_docs, n_all = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, counts in counted for t in counts)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(_terms(text))
    rows = []
    for item, terms in queries.items():
        hits = []
        for doc_id, counts in counted:
            norm = 100 - 50 + 50 * sum(counts.values()) * n_docs // n_all
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (
                1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * norm)) for t in terms if t in counts)
            if score > 0:
                hits.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(hits)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("most_terms, tree_docs, leaf_docs", [(8192, 4096, 64), (300, 100, 2)])
def test_whole_tables_with_odd_rows(spark, data_root, monkeypatch, most_terms, tree_docs, leaf_docs):
    monkeypatch.setattr(lexical, "TREE_DOCS", tree_docs)
    monkeypatch.setattr(lexical, "LEAF_DOCS", leaf_docs)
    docs, items = (spark.read.parquet(f"{data_root}/odd/{t}.parquet") for t in ("documents", "benchmark"))
    got = search_documents(docs, items, most_terms=most_terms)
    rows = [[tuple(r) for r in t.collect()] for t in (docs.select("doc_id", "text"), items.select("item_id", "text"))]
    assert sorted(map(tuple, got.collect())) == _expected(*rows, 50)


def test_made_up_rows(spark):
    docs = [(1, "Red fox"), (2, "red FOX"), (3, None), (4, ""), (5, "--- !"), (6, "Éclair ÉCLAIR éclair"), (7, "fox " * 200_000), (2, "red FOX")]
    items = [(1, "fox, red"), (2, None), (3, "?"), (4, "Éclair"), (1, "unknown éclair"), (5, "nowhere")]
    tables = [spark.createDataFrame(rows, f"{key} long, text string").selectExpr("*", "1 as score", "2 as rank")
              for rows, key in ((docs, "doc_id"), (items, "item_id"))]
    assert sorted(map(tuple, search_documents(*tables, k=3).collect())) == _expected(docs, items, 3)
    assert search_documents(tables[0].limit(0), tables[1]).isEmpty() and search_documents(tables[0], tables[1].limit(0)).isEmpty()
