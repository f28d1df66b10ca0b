"""The documents that match each query text best by their terms, found with a tree of documents.

Every document is reduced to the terms that queries hold. A task lays its documents out as an FP-tree:
each document's terms in ascending order of how many documents hold them, so that documents with the same
rarest terms share a path. A node knows how often each term occurs at most in one document below it, and
the smallest length norm there; no document below can score higher than these two allow. Each query
descends depth-first into the best child and leaves out nodes that can't reach its worst kept hit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestack.llm.columns import whole_text
from tunestack.session import materialize

#: Bytes of terms: digits, letters (A-Z as a-z) and all of other alphabets; any other byte separates them.
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
LEAF_DOCS = 64
TREE_DOCS = 4096


def terms_of(text: str) -> list[bytes]:
    """The terms of a text with their repeats."""
    return text.encode().translate(TERM_BYTES).split()


@dataclass(frozen=True)
class Queries:
    """Query items by number: the distinct terms of each, as numbers in ``vocabulary``."""

    items: list
    terms: list[np.ndarray]
    vocabulary: dict[bytes, int]


def query_blocks(items: DataFrame, key: str, most_terms: int) -> Iterator[Queries]:
    """Queries in blocks with about ``most_terms`` distinct terms, read one after another from the table."""
    ids, terms, vocabulary = [], [], {}
    for row in items.select(key, whole_text(items).alias("text")).orderBy(key).toLocalIterator():
        if len(vocabulary) >= most_terms and row[0] != ids[-1]:
            yield Queries(ids, terms, vocabulary)
            ids, terms, vocabulary = [], [], {}
        found = {vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(row["text"])}
        if ids and row[0] == ids[-1]:  # rows of one item add up
            found |= set(terms.pop().tolist())
            ids.pop()
        ids.append(row[0])
        terms.append(np.array(sorted(found), np.int64))
    if ids:
        yield Queries(ids, terms, vocabulary)


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n_terms and how often each term of the vocabulary occurs (``terms``, ``counts``), for documents with a term.

    Each task adds one row without doc_id: over its documents, the number that hold each term.
    """
    def count(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(vocabulary), np.int64)
        for table in tables:
            rows = []
            for doc_id, text in zip(table["doc_id"], table["text"]):
                words = terms_of(text.as_py())
                if words:
                    known = np.array([i for i in map(vocabulary.get, words) if i is not None], np.int32)
                    terms, counts = np.unique(known, return_counts=True)
                    held[terms] += 1
                    rows.append((doc_id.as_py(), len(words), terms.tobytes(), counts.astype(np.int32).tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
        terms = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(
            (None, 0, terms.astype(np.int32).tobytes(), held[terms].tobytes()), types)], names)

    names, types = ["doc_id", "n_terms", "terms", "counts"], [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    return docs.select("doc_id", whole_text(docs).alias("text")).mapInArrow(count, "doc_id long, n_terms long, terms binary, counts binary")


def weight(n_docs: int, n_holding: int) -> int:
    """A term's weight: the rarer, the higher."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_holding + 1)))


def term_scores(weights: np.ndarray, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Scores of documents: ``counts`` has a row for each term and a column for each document, ``norms`` their length norms."""
    counts = counts.astype(np.int64)
    return (weights[:, None] * (1_000_000_000 * counts // (1000 * counts + 20 * norms))).sum(axis=0)


class DocumentTree:
    """An FP-tree over some documents, sorted so that each node is a range of them."""

    def __init__(self, doc_ids: np.ndarray, norms: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray], rarity: np.ndarray):
        paths = [np.sort(rarity[t]).astype(">i4").tobytes() for t in terms]
        order = sorted(range(len(paths)), key=paths.__getitem__)
        self.doc_ids, self.norms = doc_ids[order], norms[order]
        self.counts = np.zeros((len(rarity), len(order)), np.int32)  # by term and document
        for place, i in enumerate(order):
            self.counts[terms[i], place] = counts[i]
        self.ranges, self.children = [(0, len(order))], [[]]
        self._grow([paths[i] for i in order])
        starts = np.array([a for a, _ in self.ranges])
        self.least_norm = np.array([self.norms[a:b].min() for a, b in self.ranges])
        self.most_counts = np.empty((len(rarity), len(starts)), np.int32)
        for node in range(len(starts) - 1, -1, -1):  # children come after their parents
            a, b = self.ranges[node]
            below = self.children[node]
            part = self.most_counts[:, below] if below else self.counts[:, a:b]
            part.max(axis=1, out=self.most_counts[:, node])

    def _grow(self, paths: list[bytes]) -> None:
        """Split ranges of documents by the next term of their paths, down to ``LEAF_DOCS`` or equal ones."""
        waiting = [(0, 0)]
        while waiting:
            node, depth = waiting.pop()
            a, b = self.ranges[node]
            while b - a > LEAF_DOCS and depth < len(paths[b - 1]):
                steps = [p[depth:depth + 4] for p in paths[a:b]]
                cuts = [a, *(a + i for i in range(1, b - a) if steps[i] != steps[i - 1]), b]
                depth += 4
                if len(cuts) == 2:  # one path for all: go on along it
                    continue
                # Neighbours with few documents share a node, as their paths part right here.
                merged = [a]
                for cut, after in zip(cuts[1:], [*cuts[2:], None]):
                    if after is None or after - merged[-1] > LEAF_DOCS:
                        merged.append(cut)
                for start, end in zip(merged, merged[1:]):
                    self.children[node].append(len(self.ranges))
                    alone = start in cuts and cuts.index(start) + 1 == cuts.index(end)
                    if alone:
                        waiting.append((len(self.ranges), depth))
                    self.ranges.append((start, end))
                    self.children.append([])
                break

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """``best`` (negative score, doc_id; best first) with this tree's documents added, no more than ``k``."""
        waiting = [(0, None)]
        while waiting:
            node, bound = waiting.pop()
            if bound is not None and len(best) == k and bound < -best[-1][0]:
                continue
            below = self.children[node]
            if below:
                bounds = term_scores(weights, self.most_counts[np.ix_(terms, below)], self.least_norm[below])
                floor = max(1, -best[-1][0] if len(best) == k else 1)
                waiting += sorted(((below[i], int(bounds[i])) for i in np.flatnonzero(bounds >= floor)), key=lambda x: x[1])
                continue
            a, b = self.ranges[node]
            scores = term_scores(weights, self.counts[terms, a:b], self.norms[a:b])
            hits = np.flatnonzero(scores >= max(1, -best[-1][0] if len(best) == k else 1))
            if len(hits):
                best = sorted(best + list(zip((-scores[hits]).tolist(), self.doc_ids[a:b][hits].tolist())))[:k]
        return best


def _search_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame | None:
    """The ``k`` best documents of each task for each query, as (item, doc_id, score); None without documents."""
    found = materialize(term_counts(docs, queries.vocabulary), "query-terms")
    n_docs, n_terms = found.filter("doc_id is not null").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    if not n_docs:
        return None
    holding = np.zeros(len(queries.vocabulary), np.int64)

    def add_up(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(holding), np.int64)
        for table in tables:
            for terms, counts in zip(table["terms"].to_pylist(), table["counts"].to_pylist()):
                held[np.frombuffer(terms, np.int32)] += np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_pydict({"term": np.arange(len(held)), "held": held})

    partial = found.filter("doc_id is null").select("terms", "counts").mapInArrow(add_up, "term long, held long")
    for term, held in partial.groupBy("term").agg(F.sum("held")).collect():  # as many as the block has terms
        holding[term] = held
    weights = np.array([weight(n_docs, int(n)) for n in holding], np.int64)
    rarity = np.empty(len(holding), np.int64)
    rarity[np.argsort(holding, kind="stable")] = np.arange(len(holding))

    def search(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in queries.items]
        for table in tables:
            for start in range(0, len(table), TREE_DOCS):
                part = table.slice(start, TREE_DOCS)
                norms = 50 + 50 * part["n_terms"].to_numpy() * n_docs // n_terms
                terms, counts = ([np.frombuffer(x, np.int32) for x in part[c].to_pylist()] for c in ("terms", "counts"))
                tree = DocumentTree(part["doc_id"].to_numpy(), norms, terms, counts, rarity)
                for item, wanted in enumerate(queries.terms):
                    if len(wanted):
                        best[item] = tree.search(wanted, weights[wanted], best[item], k)
        rows = [(item, doc_id, -score) for item, hits in enumerate(best) for score, doc_id in hits]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["item", "doc_id", "score"])

    hits = found.filter("doc_id is not null").mapInArrow(search, "item long, doc_id long, score long")
    spark, kind = docs.sparkSession, "item long, item_id long"
    return hits.join(spark.createDataFrame(list(enumerate(queries.items)), kind), "item").drop("item")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50, key: str = "item_id", most_terms: int = 8192) -> DataFrame:
    """The ``k`` highest-scoring documents for each row of ``items`` (``key``, text) by the terms they share.

    Terms are runs of digits, letters and all characters beyond ASCII; case of A-Z doesn't count. Rare
    terms weigh more, repeats count less and less, and long documents need more of them. Every
    document is searched. Returns ``key``, rank (from 1), doc_id and score; equal scores rank by ascending
    doc_id. Queries are searched in blocks of about ``most_terms`` distinct terms.

    A text that is null or without a term matches nothing, on either side; items with the same key count as
    one with all their terms; repeated documents rank each; a null key is left out; other columns are not
    read.
    """
    empty = docs.sparkSession.createDataFrame([], f"{key} long, doc_id long, score long")
    found = empty
    for queries in query_blocks(items.filter(items[key].isNotNull()), key, most_terms):
        hits = _search_block(docs, queries, k) if queries.vocabulary else None
        if hits is not None:
            found = found.unionByName(materialize(hits.withColumnRenamed("item_id", key), "query-hits"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), "doc_id")))
    return ranked.filter(F.col("rank") <= k).select(key, "rank", "doc_id", "score")
