"""Removal of long byte strings that occur more than once in a corpus.

Suffixes are ordered column by column: every string of a collection gains one symbol each round,
from its right end to its left, and a stable sort by that symbol turns the order of the suffixes one
symbol shorter into the new one, along with the common prefixes of neighbours. A suffix whose common
prefix with a neighbour reaches ``length`` bytes starts a repeated string.

One collection can't span a cluster, so the corpus is cut into small collections that no repeat
crosses. Each run of ``length`` bytes contains the runs of ``ANCHOR`` bytes that lie in it, and the one
with the smallest hash is its anchor; equal runs have equal anchors in equal places. Consecutive
starts with the same anchor form a segment. Only segments whose anchor occurs again go on, of equal
ones a single copy, and all segments of an anchor meet in one collection, lined up by it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestack.llm.buffers import BYTE_CODES, U64, RangeHashes, gram_hashes, sliding_min, text_bytes
from tunestack.llm.columns import packed, unpacked
from tunestack.session import materialize

ANCHOR = 100
PLACE_BITS = 21
#: Starts that are looked at together, to bound the memory for texts of any length.
CHUNK = 1 << 18
#: Segments ordered together. An anchor with more kinds of segments has its windows compared one by one instead.
COLLECTION = 8_192
KEY = ["anchor", "content"]


def segments(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int = ANCHOR) -> dict[str, np.ndarray]:
    """Segments of concatenated texts: row of the text, start in it, number of starts, bytes before the anchor, hashes."""
    found = []
    ends = np.repeat(offsets[1:], np.diff(offsets)) if len(data) else np.zeros(0, np.int64)
    for first in range(0, len(data) - length + 1, CHUNK):
        part = data[first:first + CHUNK + length - 1]
        codes = BYTE_CODES[part]
        hashes = gram_hashes(codes, anchor)
        places = np.arange(len(hashes), dtype=np.uint64)
        best = sliding_min((hashes >> U64(PLACE_BITS) << U64(PLACE_BITS)) | places, length - anchor + 1)
        best = (best & U64((1 << PLACE_BITS) - 1)).astype(np.int64)
        starts = np.arange(len(best))
        best[starts + first + length > ends[first:first + len(best)]] = -1
        cut = np.flatnonzero(np.diff(best, prepend=-2))
        size = np.diff(cut, append=len(best))
        # A text's end always has starts with -1 behind it, so a run of one anchor lies in one text.
        cut, size = cut[best[cut] >= 0], size[best[cut] >= 0]
        at = best[cut]
        content = RangeHashes(codes)(cut, cut + size + length - 1)
        found.append((cut + first, size, at - cut, hashes[at].view(np.int64), content.view(np.int64)))
    start, size, before, anchors, content = (
        np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else [()] * 5))
    row = np.searchsorted(offsets, start, side="right") - 1
    return {"row": row, "start": start - offsets[row], "size": size, "before": before, "anchor": anchors, "content": content}


def repeated_starts(texts: list[bytes], before: np.ndarray, size: np.ndarray, length: int) -> list[np.ndarray]:
    """For each segment, which of its ``size`` starts begin a run of ``length`` bytes that another start begins too."""
    total = np.array([len(t) for t in texts])
    left, right = int(before.max()), int((total - before).max())
    columns = np.zeros((left + right, len(texts)), np.uint16)  # 0: outside of the segment
    for i, text in enumerate(texts):
        columns[left - before[i]:left - before[i] + len(text), i] = np.frombuffer(text, np.uint8)
        columns[left - before[i]:left - before[i] + len(text), i] += 1
    order, common = np.arange(len(texts)), np.zeros(len(texts) + 1, np.int32)
    repeated = np.zeros((left + 1, len(texts)), bool)
    for column in range(left + right - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        previous = moved[:-1]
        shared = common[moved]
        apart = np.flatnonzero(moved[1:] != previous + 1)
        apart = apart[symbols[apart] == symbols[apart + 1]]
        if len(apart):  # the common prefix of former neighbours of neighbours is the least between them
            bounds = np.stack([previous[apart] + 1, moved[apart + 1] + 1], axis=1).ravel()
            shared[apart + 1] = np.minimum.reduceat(common, bounds)[::2]
        same = np.zeros(len(texts), bool)
        same[1:] = (symbols[1:] == symbols[:-1]) & (symbols[1:] > 0)
        common = np.append(np.where(same, shared + 1, 0), 0).astype(np.int32)
        order = order[moved]
        if column <= left:
            long = common >= length
            repeated[column, order] = long[:-1] | long[1:]
    return [repeated[left - b:left - b + n, i] for i, (b, n) in enumerate(zip(before, size))]


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last index of each run of true values."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """Byte ranges (doc_id, from, to) that repeated runs of ``length`` bytes cover; they may overlap."""
    def find(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            if len(table):
                found = segments(*text_bytes(table["text"]), length)
                ids = table["doc_id"].take(pa.array(found.pop("row")))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found.values())], ["doc_id", *found])

    place = "doc_id long, start long, size long, before long"
    found = materialize(docs.select("doc_id", "text").mapInArrow(find, f"{place}, anchor long, content long"), "segments")
    kinds = found.groupBy(*KEY).agg(F.count(F.lit(1)).alias("copies"), F.min(
        F.struct("doc_id", "start", "size", "before")).alias("first"))
    kinds = materialize(kinds, "segment-kinds")
    shared = materialize(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1"), "anchors")

    wanted = kinds.join(shared, "anchor").select(F.col("first.doc_id").alias("doc_id"), F.struct(
        *KEY, "first.start", "first.size", "first.before", (F.col("kinds") > COLLECTION).alias("crowded")).alias("x"))
    cut = materialize(docs.join(wanted.groupBy("doc_id").agg(F.collect_list("x").alias("xs")), "doc_id").select(
        F.encode("text", "UTF-8").alias("text"), F.explode("xs").alias("x")).select(
        "x.*", F.expr(f"substring(text, int(x.start) + 1, int(x.size) + {length - 1})").alias("text")), "segment-texts")

    def compare(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Order collections of whole anchors; the rows come sorted by anchor."""
        def solve(rows: pa.Table) -> pa.RecordBatch:
            before, size = (rows[c].to_numpy() for c in ("before", "size"))
            flags = repeated_starts(rows["text"].to_pylist(), before, size, length)
            bounds = [runs(x) for x in flags]
            row = np.repeat(np.arange(len(rows)), [len(a) for a, _ in bounds])
            first, last = (np.concatenate(x) for x in zip(*bounds))
            keys = [rows[c].combine_chunks().take(pa.array(row)) for c in KEY]
            return pa.RecordBatch.from_arrays([*keys, pa.array(first), pa.array(last)], [*KEY, "first", "last"])

        waiting: list[pa.RecordBatch] = []
        for table in tables:
            if not len(table):
                continue
            waiting.append(table)
            if sum(map(len, waiting)) >= COLLECTION:
                rows = pa.Table.from_batches(waiting)
                anchors = rows["anchor"].to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))
                if whole:
                    yield solve(rows.slice(0, whole))
                    waiting = rows.slice(whole).to_batches()
        if waiting:
            yield solve(pa.Table.from_batches(waiting))

    def windows(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for anchor, content, size, before, text in zip(*(table[c].to_pylist() for c in (*KEY, "size", "before", "text"))):
                at = np.arange(size)
                hashes = RangeHashes(BYTE_CODES[np.frombuffer(text, np.uint8)])(at, at + length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    np.full(size, anchor), np.full(size, content), at, before - at, hashes)],
                    [*KEY, "first", "before", "window"])

    plain = cut.filter(~F.col("crowded")).drop("crowded", "start").repartition("anchor").sortWithinPartitions("anchor")
    partly = plain.mapInArrow(compare, "anchor long, content long, first long, last long")
    single = cut.filter("crowded").select(*KEY, "size", "before", "text").mapInArrow(
        windows, "anchor long, content long, first long, before long, window long")
    window = ["anchor", "before", "window"]
    again = single.groupBy(*window).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    partly = materialize(partly.unionByName(single.join(again, window).select(
        *KEY, "first", (F.col("first") + 1).alias("last"))), "repeated-starts")

    whole = found.join(kinds.filter("copies > 1").select(*KEY), KEY).select(
        "doc_id", F.col("start").alias("from"), (F.col("start") + F.col("size") + length - 1).alias("to"))
    return whole.unionByName(found.join(partly, KEY).select(
        "doc_id", (F.col("start") + F.col("first")).alias("from"), (F.col("start") + F.col("last") + length - 1).alias("to")))


def without_ranges(text: bytes, ranges: list[dict]) -> tuple[bytes, bytes, int]:
    """The bytes outside of all ranges, the same with characters that a range only touches kept, and the number of gaps."""
    covered = np.zeros(len(text), bool)
    for x in ranges:
        covered[x["from"]:x["to"]] = True
    first, last = runs(covered)
    exact, readable, at, done = [], [], 0, 0
    for a, b in zip(first.tolist(), last.tolist()):
        exact.append(text[at:a])
        at = b
        while a < b and text[a] & 0xC0 == 0x80:
            a += 1
        while a < b < len(text) and text[b] & 0xC0 == 0x80:
            b -= 1
        readable.append(text[done:a])
        done = b
    return b"".join(exact) + text[at:], b"".join(readable) + text[done:], len(first)


def drop_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that lies in a run of ``length`` UTF-8 bytes which also starts anywhere else.

    All occurrences go, also those within one document and those that overlap. Returns every column
    of ``docs`` with the new ``text``, where a character that is only partly covered stays whole, and
    n_bytes (before), n_removed, n_spans (removed runs) and kept_sha256 (of exactly the bytes not
    covered). A null text counts as empty; an empty table gives an empty result; doc_ids have to be
    unique; columns named like added ones are replaced.
    """
    base = packed(docs)
    ranges = repeated_ranges(base, length).groupBy("doc_id").agg(F.collect_set(F.struct("from", "to")).alias("ranges"))

    def remove(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            rows = []
            for text, gaps in zip(table["text"].to_pylist(), table["ranges"].to_pylist()):
                raw = text.encode()
                kept, readable, n = without_ranges(raw, gaps) if gaps else (raw, raw, 0)
                rows.append((readable.decode(), len(raw), len(raw) - len(kept), n, hashlib.sha256(kept).hexdigest()))
            if rows:
                new = [pa.array(x) for x in zip(*rows)]
                yield pa.RecordBatch.from_arrays([table["doc_id"], table["rest"], *new], ["doc_id", "rest", *added])

    added = ["text", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    joined = base.join(ranges, "doc_id", "left")
    schema = T.StructType([T.StructField("doc_id", T.LongType()), base.schema["rest"], T.StructField("text", T.StringType()),
                           *[T.StructField(c, T.LongType()) for c in added[1:4]], T.StructField("kept_sha256", T.StringType())])
    done = joined.select("doc_id", "rest", "text", "ranges").mapInArrow(remove, schema)
    return unpacked(done, docs.columns, *added[1:])
