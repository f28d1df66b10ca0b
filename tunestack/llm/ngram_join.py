"""Groups of documents whose word 5-grams overlap, by a Jaccard similarity join over signature trees.

Documents with equal sets of 5-grams are one class and only its representative goes on. Each
representative has ``BANDS`` keys of ``ROWS`` min-hashes; documents that share a key meet in the
collection of the smallest doc_id with that key. Two documents of similarity 0.75 have no key in
common with a probability of (1 - 0.75**3)**60, about 5e-15, which is as likely as a clash of the
64-bit hashes that stand for the 5-grams.

A collection is joined with itself over a signature tree. Its leaves hold a few documents of similar
size and hash; each node has the OR of their token bitmaps and the range of their set sizes. Going
down pairs of nodes, a pair is dropped when the bits they share can't make up the overlap that the
smallest sets would need, or when all documents below are connected already. What is left is
compared exactly. Links form groups by connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.llm.buffers import U64, RangeHashes, gram_hashes, mix, text_bytes
from tunestack.llm.columns import WHITE, whole_text
from tunestack.operators.graph import connected_components
from tunestack.session import materialize

GRAM = 5
PERCENT = 75
BANDS, ROWS = 60, 3
FACTORS = np.random.default_rng(5).integers(0, 1 << 31, (BANDS * ROWS, 2), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
BITMAP_BITS = 2048
LEAF = 8
#: 5-grams that one collection may hold; a larger one is cut into parts, each pair of which is a collection.
COLLECTION_GRAMS = 4_000_000

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64) + U64(1)
_IS_WHITE = np.isin(_BYTES, np.frombuffer(WHITE.encode(), np.uint8))


def word_hashes(data: np.ndarray, offsets: np.ndarray, is_gap: np.ndarray = _IS_WHITE) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of concatenated texts, ignoring the case of A-Z, and the words' offsets by text.

    ``is_gap`` says of each of the 256 bytes whether it stands between words.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~is_gap[data]
    edge = np.zeros(len(data) + 1, bool)  # a text's first byte follows nothing
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    return RangeHashes(_LOWER[data])(starts, ends), np.searchsorted(starts, offsets)


def gram_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The distinct word 5-grams of each text as sorted hashes; fewer words are one gram, no words none."""
    words, ends = word_hashes(data, offsets)
    grams = gram_hashes(words, GRAM)
    out = []
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if b - a >= GRAM:
            out.append(np.unique(grams[a:b - GRAM + 1]))
        else:
            out.append(mix(gram_hashes(words[a:b], b - a) + U64(b - a)) if b > a else words[:0])
    return out


def text_sets(table: pa.RecordBatch, most_bytes: int = 1 << 19) -> Iterator[tuple[int, list[np.ndarray]]]:
    """First row and 5-gram sets of consecutive rows, half a megabyte of text at a time."""
    data, offsets = text_bytes(table["text"])
    first = 0
    while first < len(table):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1)
        yield first, gram_sets(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """``BANDS`` keys for each non-empty set (sets x bands)."""
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    tokens = np.concatenate(sets)
    low, high = tokens.astype(np.uint32), (tokens >> U64(32)).astype(np.uint32)
    keys = np.empty((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(sets), band, np.uint64)
        for a, b in FACTORS[band * ROWS:(band + 1) * ROWS]:
            key = mix(key * U64(0x9E3779B97F4A7C15) + np.minimum.reduceat(low * a ^ high * b, starts))
        keys[:, band] = key
    return keys


class SignatureTree:
    """A balanced tree over documents ordered by set size and smallest hash."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets])
        self.order = np.lexsort(([int(s[0]) for s in sets], self.sizes))
        self.group = np.arange(len(sets))
        bits = np.zeros((len(sets), BITMAP_BITS), bool)
        for i, s in enumerate(sets):
            bits[i, (s & U64(BITMAP_BITS - 1)).astype(np.int64)] = True
        self.bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        self.hidden = self.sizes - bits.sum(axis=1)  # 5-grams that share the bit of another one
        self.nodes: dict[tuple[int, int], tuple] = {}

    def node(self, a: int, b: int) -> tuple[np.ndarray, int, int, int]:
        """OR of the bitmaps, smallest and largest size and most hidden 5-grams of the documents from a to b."""
        if (a, b) not in self.nodes:
            at = self.order[a:b]
            self.nodes[a, b] = (np.bitwise_or.reduce(self.bitmaps[at]), int(self.sizes[at].min()),
                                int(self.sizes[at].max()), int(self.hidden[at].max()))
        return self.nodes[a, b]

    def may_link(self, x: tuple[int, int], y: tuple[int, int]) -> bool:
        bits, least, most, hidden = self.node(*x)
        other_bits, other_least, other_most, other_hidden = self.node(*y)
        if 100 * min(most, other_most) < PERCENT * max(least, other_least):
            return False
        overlap = int(np.bitwise_count(bits & other_bits).sum()) + min(hidden, other_hidden)
        return (100 + PERCENT) * min(overlap, most, other_most) >= PERCENT * (least + other_least)

    def links(self) -> Iterator[tuple[int, int]]:
        """Pairs of linked documents that connect all that are linked, none of them superfluous."""
        todo = [((0, len(self.sets)),) * 2]
        while todo:
            x, y = todo.pop()
            groups = self.group[self.order[x[0]:x[1]]]
            if (groups == groups[0]).all() and (self.group[self.order[y[0]:y[1]]] == groups[0]).all() and (
                    x != y or x[1] - x[0] > 1):
                continue
            if not self.may_link(x, y):
                continue
            if max(x[1] - x[0], y[1] - y[0]) <= LEAF:
                yield from self._compare(x, y)
                continue
            halves = [[(n[0], (n[0] + n[1]) // 2), ((n[0] + n[1]) // 2, n[1])] if n[1] - n[0] > LEAF else [n] for n in (x, y)]
            pairs = [(a, b) for a in halves[0] for b in halves[1] if x != y or a <= b]
            todo += sorted(pairs, key=lambda p: p[0] == p[1])  # pairs of a node with itself come first

    def _compare(self, x: tuple[int, int], y: tuple[int, int]) -> Iterator[tuple[int, int]]:
        for i in range(*x):
            for j in range(max(i + 1, y[0]) if x == y else y[0], y[1]):
                a, b = int(self.order[i]), int(self.order[j])
                if self.group[a] != self.group[b] and self.may_link((i, i + 1), (j, j + 1)) and linked(self.sets[a], self.sets[b]):
                    self.group[self.group == self.group[b]] = self.group[a]
                    yield a, b


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets have a Jaccard similarity of at least ``PERCENT`` percent."""
    if len(a) > len(b):
        a, b = b, a
    both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * both >= PERCENT * (len(a) + len(b) - both)


def sharing_a_key(keyed: DataFrame) -> DataFrame:
    """Documents that have a ``key`` in common with others, with the smallest doc_id of the key as ``host``.

    Near copies can put a large part of the corpus under one key. So keys are aggregated, which
    combines rows before the shuffle, and joined back, which lets Spark split a large key.
    """
    hosts = keyed.groupBy("key").agg(F.min("doc_id").alias("host"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    hosts = materialize(hosts.drop("n"), "band-hosts")
    # Both sides grow with the corpus, so the join is planned as a merge at any size.
    return keyed.join(hosts.hint("merge"), "key").select("host", "doc_id", "n_shingles").distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents by chains of links, a link being a Jaccard similarity of word 5-grams of 0.75 or more.

    Returns doc_id, n_shingles (distinct 5-grams) and component_id, the smallest doc_id of the group.
    Words stand between ASCII white space; the case of A-Z doesn't count. A text of one to four words
    is one gram; a null text or one without words has none and is a group of its own. doc_ids have to
    be unique; an empty table gives an empty result; other columns of ``docs`` are not read.
    """
    texts = docs.select("doc_id", whole_text(docs).alias("text"))

    def sign(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for first, sets in text_sets(table):
                full = [i for i, s in enumerate(sets) if len(s)]
                keys: list = [None] * len(sets)
                if full:
                    for i, row in zip(full, band_keys([sets[i] for i in full]).view(np.int64)):
                        keys[i] = row
                marks = np.array([(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [table["doc_id"].slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(marks[:, 0]), pa.array(marks[:, 1]), pa.array(keys, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "sum", "mixed", "keys"])

    signed = materialize(texts.mapInArrow(
        sign, "doc_id long, n_shingles long, sum long, mixed long, keys array<long>"), "signatures")
    same = ["n_shingles", "sum", "mixed"]
    full = signed.filter("n_shingles > 0")
    classes = materialize(full.groupBy(*same).agg(F.min("doc_id").alias("first")), "classes")

    keyed = full.join(classes.select(F.col("first").alias("doc_id")), "doc_id").select(
        "doc_id", "n_shingles", F.explode("keys").alias("key"))
    members = materialize(sharing_a_key(keyed), "members")
    parts = members.groupBy("host").agg(F.ceil(F.sum("n_shingles") / COLLECTION_GRAMS).cast("int").alias("parts"))
    mine = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    placed = members.join(parts, "host").select("doc_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
            "host", F.least(mine, other).alias("one"), F.greatest(mine, other).alias("other")))).alias("at"))
    wanted = placed.groupBy("doc_id").agg(F.collect_list("at").alias("at"))

    def collect(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for first, sets in text_sets(table):
                yield pa.RecordBatch.from_arrays(
                    [table["doc_id"].slice(first, len(sets)), table["at"].slice(first, len(sets)),
                     pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "at", "grams"])

    def join(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join each collection with itself; the rows come sorted by collection."""
        def solve(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
            pairs = [(ids[a], ids[b]) for a, b in SignatureTree(sets).links()]
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

        current, ids, sets = None, [], []
        for table in tables:
            for host, one, other, doc_id, grams in zip(*(table[c].to_pylist() for c in ("host", "one", "other", "doc_id", "grams"))):
                if (host, one, other) != current:
                    if len(ids) > 1:
                        yield solve(ids, sets)
                    current, ids, sets = (host, one, other), [], []
                ids.append(doc_id)
                sets.append(np.frombuffer(grams, np.uint64))
        if len(ids) > 1:
            yield solve(ids, sets)

    at = "at array<struct<host: long, one: int, other: int>>"
    # The documents wanted grow with the corpus, so the join is planned as a merge at any size.
    collections = texts.join(wanted.hint("merge"), "doc_id").mapInArrow(collect, f"doc_id long, {at}, grams binary").select(
        "doc_id", "grams", F.inline("at")).repartition("host", "one", "other").sortWithinPartitions("host", "one", "other")
    links = materialize(collections.mapInArrow(join, "a long, b long"), "links")
    groups = connected_components(links, "a", "b").select(F.col("node").alias("first"), "component")
    of_class = classes.join(groups, "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    of_class = materialize(of_class, "groups")
    return signed.drop("keys").join(of_class, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
