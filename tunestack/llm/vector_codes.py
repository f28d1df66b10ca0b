"""Vectors compressed to one small code per part, with codebooks learned by exact k-means.

Most vectors keep their codes from round to round, and most of their distances needn't be computed again to
know that. Each part of a vector remembers its distance to its own codebook entry, the distance to the
nearest other one, and the round in which both were measured. The codebooks of all rounds are kept, so
a later round knows how far each entry has really moved since then (the norm of the sum of its moves, not
the larger sum of their norms). If the own entry is still nearer than any other can be, nothing is
measured; otherwise all distances of that part are, and the round is stamped anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.session import materialize

#: Largest size of a scaled component for which all sums of squares fit 64-bit integers.
MOST = 1 << 27
#: Rounding of square roots can't turn a comparison that keeps this relative distance.
SAFE = 1e-9
STATE = "vec_id long, label long, parts binary, entries binary, own binary, other binary, stamps binary, sums binary"


def _squares(parts: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of vectors (rows) to all entries of a codebook."""
    return ((parts[:, None, :] - book[None]) ** 2).sum(axis=2)


def assign(parts: np.ndarray, books: list[np.ndarray], entries: np.ndarray, own: np.ndarray, other: np.ndarray,
           stamps: np.ndarray) -> None:
    """Find the nearest entry of the last of ``books`` for each part of each vector, ties to the lower index.

    ``parts`` is by vector, part and component; a codebook by part, entry and component. The other arrays, by
    vector and part, hold what earlier rounds know and are brought up to date: entry, distance to it, distance to the
    nearest other one, round of these two (-1 for none).
    """
    now = len(books) - 1
    for part in range(parts.shape[1]):
        book, stamp = books[now][part], stamps[:, part]
        unsure = stamp < 0
        for then in np.unique(stamp[~unsure]):
            moved = np.sqrt(((book - books[then][part]) ** 2).sum(axis=1).astype(np.float64))
            order = np.argsort(moved)
            rows = np.flatnonzero(stamp == then)
            entry = entries[rows, part]
            # The farthest move of any entry but the own one.
            rival = np.where(entry == order[-1], moved[order[-2]] if len(order) > 1 else 0.0, moved[order[-1]])
            nearest = (own[rows, part] + moved[entry]) * (1 + SAFE)
            unsure[rows] = ~(nearest < (other[rows, part] - rival) * (1 - SAFE))
        rows = np.flatnonzero(unsure)
        if not len(rows):
            continue
        squares = _squares(parts[rows, part], book)
        entries[rows, part] = entry = squares.argmin(axis=1)
        own[rows, part] = np.sqrt(squares[np.arange(len(rows)), entry].astype(np.float64))
        squares[np.arange(len(rows)), entry] = np.iinfo(np.int64).max
        other[rows, part] = np.sqrt(squares.min(axis=1).astype(np.float64)) if len(book) > 1 else np.inf
        stamps[rows, part] = now


def _column(table: pa.RecordBatch, name: str, kind: str, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind).reshape(len(table), *shape).copy()


def _binary(values: np.ndarray) -> pa.Array:
    """One binary value for each row of an array."""
    data = np.ascontiguousarray(values)
    offsets = np.arange(len(data) + 1, dtype=np.int32) * (data.nbytes // max(1, len(data)))
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and the components as integers floor(scale * x), without vectors that have one that isn't finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.filter(vectors["vec_id"].isNotNull() & vectors["embedding"].isNotNull()).filter(finite)
    return kept.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                       F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("components"))


def compress_vectors(vectors: DataFrame, n_parts: int = 8, n_entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """Codes of all vectors (vec_id, embedding, label) by codebooks that ``rounds`` rounds of k-means fit to all of them.

    Components are scaled to integers, all arithmetic on them is exact, and a vector is cut into ``n_parts``
    equal parts, each with a codebook of its own. Codebooks start as the vectors with the smallest
    vec_ids. Returns vec_id, code (two hex digits for each part), error (the squared distances of the
    vector's parts to their entries), label_error (the errors of all vectors with that label) and
    codebooks_sha256.

    Vectors that are null or hold a null or non-finite component are left out, as are null vec_ids;
    repeated rows count each; null labels are one label; with fewer vectors than entries the codebooks are
    smaller; an empty table gives an empty result; other columns are not read. Vectors of different lengths, lengths that
    ``n_parts`` doesn't divide, and components beyond 2**27 once scaled raise ValueError.
    """
    spark = vectors.sparkSession
    base = scaled_vectors(vectors, scale)
    first = base.orderBy("vec_id", "components").limit(n_entries).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    size = len(first[0]["components"])
    if size % n_parts:
        raise ValueError(f"{size} components can't be cut into {n_parts} equal parts")
    width = size // n_parts
    shape = (n_parts, len(first), width)
    books = [np.array([r["components"] for r in first], np.int64).reshape(len(first), n_parts, width).transpose(1, 0, 2)]

    def begin(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            lengths = table["components"].value_lengths().to_numpy()
            flat = table["components"].flatten().to_numpy()
            if (lengths != size).any() or (len(flat) and np.abs(flat).max() > MOST):
                raise ValueError(f"vectors need {size} components of at most {MOST / scale:g} in size")
            n = len(table)
            yield pack(table["vec_id"], table["label"], flat.astype(np.int32).reshape(n, size), np.zeros((n, n_parts), np.uint8),
                       np.zeros((n, n_parts)), np.zeros((n, n_parts)), np.full((n, n_parts), -1, np.int8))

    def pack(ids: pa.Array, labels: pa.Array, *arrays: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([ids, labels, *map(_binary, arrays), pa.nulls(len(ids), pa.binary())], names)

    def step(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One round over a task's vectors; its last row has the sums and numbers of vectors that entries gained."""
        gained = np.zeros((n_parts, len(first), width + 1), np.int64)
        for table in tables:
            parts = _column(table, "parts", "<i4", n_parts, width).astype(np.int64)
            entries, stamps = _column(table, "entries", "u1", n_parts), _column(table, "stamps", "i1", n_parts)
            own, other = (_column(table, c, "<f8", n_parts) for c in ("own", "other"))
            before, fresh = entries.copy(), stamps < 0
            assign(parts, books, entries, own, other, stamps)
            counted = np.concatenate([parts, np.ones((len(parts), n_parts, 1), np.int64)], axis=2)
            for part in range(n_parts):
                rows = np.flatnonzero(fresh[:, part] | (before[:, part] != entries[:, part]))
                np.add.at(gained[part], entries[rows, part], counted[rows, part])
                old = rows[~fresh[rows, part]]
                np.subtract.at(gained[part], before[old, part], counted[old, part])
            yield pack(table["vec_id"], table["label"], parts.astype(np.int32).reshape(len(parts), -1), entries, own, other, stamps)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), *[pa.nulls(1, pa.binary())] * 5, _binary(gained.reshape(1, -1))], names)

    def add_up(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_parts * len(first) * (width + 1), np.int64)
        for table in tables:
            for sums in table["sums"].to_pylist():
                total += np.frombuffer(sums, np.int64)
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    names = [column.split()[0] for column in STATE.split(", ")]
    state, totals = base.mapInArrow(begin, STATE), np.zeros((n_parts, len(first), width + 1), np.int64)
    for _ in range(rounds):
        written = materialize(state.mapInArrow(step, STATE), "vector-codes")
        gains = written.filter("vec_id is null").select("sums").mapInArrow(add_up, "place long, value long")
        for place, value in gains.groupBy("place").agg(F.sum("value")).collect():  # one for each number in the codebooks
            totals.reshape(-1)[place] += value
        counts = totals[:, :, -1:]
        books.append(np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books[-1]))
        state = written.filter("vec_id is not null")

    def finish(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            parts = _column(table, "parts", "<i4", n_parts, width).astype(np.int64)
            entries, stamps = _column(table, "entries", "u1", n_parts), _column(table, "stamps", "i1", n_parts)
            assign(parts, books, entries, *(_column(table, c, "<f8", n_parts) for c in ("own", "other")), stamps)
            chosen = books[-1][np.arange(n_parts), entries]
            codes = [row.tobytes().hex() for row in entries]
            yield pa.RecordBatch.from_arrays([table["vec_id"], table["label"], pa.array(codes, pa.string()),
                                              pa.array(((parts - chosen) ** 2).sum(axis=(1, 2)))], ["vec_id", "label", "code", "error"])

    assert books[-1].shape == shape
    digest = hashlib.sha256(",".join(map(str, books[-1].reshape(-1).tolist())).encode()).hexdigest()
    coded = materialize(state.mapInArrow(finish, "vec_id long, label long, code string, error long"), "vector-errors")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["of_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
