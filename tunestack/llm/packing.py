"""Packing of tokenized documents into sequences of limited length by best-two-fit.

Documents of equal length are interchangeable, so the packing is planned on the number of pieces of
each length: at most ``capacity`` counts, however large the corpus. The plan says how the first,
second, ... piece of each length is placed; each piece then finds its own place by its rank among
the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestack.llm.columns import whole_text
from tunestack.llm.tokens import shared_encoder, text_batches
from tunestack.session import materialize


def _fill(left: np.ndarray, capacity: int) -> list[int]:
    """Lengths of one bin, largest first; ``left`` has the unpacked pieces by length and stays as it is."""
    free = left.copy()
    lengths = np.flatnonzero(free)
    bin_, gap = [], capacity
    while gap:
        lengths = lengths[(lengths <= gap) & (free[lengths] > 0)]
        if not len(lengths):
            break
        bin_.append(int(lengths[-1]))
        free[bin_[-1]] -= 1
        gap -= bin_[-1]
    if gap and bin_:  # swap the smallest for two that fill its room and the gap better
        room = gap + bin_[-1]
        free[bin_[-1]] += 1
        some = np.flatnonzero(free[:room])
        if len(some):
            partner = np.searchsorted(some, room - some, side="right") - 1
            partner = np.where((partner >= 0) & (some[partner] == some) & (free[some] < 2), partner - 1, partner)
            sums = np.where(partner >= 0, some + some[partner], 0)
            best = int(np.argmax(sums))
            if sums[best] > bin_[-1]:
                bin_[-1:] = sorted((int(some[best]), int(some[partner[best]])), reverse=True)
    return bin_


def plan_bins(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Place all pieces; ``counts[n]`` is the number of pieces with n tokens.

    Returns rows (length, rank, sequence, offset) in ascending order: from that rank on, pieces of
    that length go to that sequence and the following ones, at that offset. A bin that is filled is
    repeated as often as the counts allow, so the number of steps depends on ``capacity`` only.
    """
    left = counts.astype(np.int64).copy()
    used, sequence, rows = np.zeros_like(left), 0, []
    while left.any():
        bin_ = _fill(left, capacity)
        lengths, times = np.unique(bin_, return_counts=True)
        repeats, offset = int((left[lengths] // times).min()), 0
        for length in bin_:
            rows.append((length, used[length], sequence, offset))
            used[length] += repeats
            left[length] -= repeats
            offset += length
        sequence += repeats
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of every document with at most ``capacity`` ids; of a longer one the first takes what is over."""
    def cut(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        seen, shard = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for table in tables:
            rows = []
            for ids, texts in text_batches(table):
                for doc_id, raw in zip(ids, encoder.encode(texts)):
                    raw += end
                    size, start, piece = len(raw) // 4, 0, 0
                    while start < size:
                        length = (size - start - 1) % capacity + 1 if start == 0 else capacity
                        rows.append((doc_id, piece, start, length, zlib.crc32(raw[start * 4:(start + length) * 4]),
                                     shard, seen[length]))
                        seen[length] += 1
                        start, piece = start + length, piece + 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "shard", "nth"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, shard int, nth long"
    return docs.select("doc_id", whole_text(docs).alias("text")).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` token ids as best-two-fit finds.

    ``end_id`` follows each document. Returns one row for each piece: doc_id, piece, start (its
    document's ids before it), length, ids_crc32, sequence_id and offset. A null text counts as
    empty and is packed as its end alone; repeated rows are packed each; an empty table gives an
    empty result; other columns of ``docs`` are not read.
    """
    pieces = materialize(cut_pieces(docs, tokenizer, capacity, end_id), "pieces")
    per_shard = pieces.groupBy("length", "shard").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in per_shard.groupBy("length").agg(F.sum("n")).collect():  # one row for each length
        counts[length] = n
    plan = plan_bins(counts, capacity)
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    ranked = pieces.join(per_shard.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"),
                         ["length", "shard"]).withColumn("rank", F.col("before") + F.col("nth"))

    def place(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.searchsorted(plan[:, 0], np.arange(capacity + 2))
        for table in tables:
            length, rank = (table[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            row = np.empty(len(length), np.int64)
            for n in np.unique(length):
                at, (a, b) = length == n, starts[n:n + 2]
                row[at] = a + np.searchsorted(plan[a:b, 1], rank[at], side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(table[c] for c in kept), pa.array(plan[row, 2] + rank - plan[row, 1]), pa.array(plan[row, 3])],
                [*kept, "sequence_id", "offset"])

    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.select(*kept, "rank").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
