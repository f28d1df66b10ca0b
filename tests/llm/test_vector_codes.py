"""Vector codes against k-means that measures every distance in every round."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from tunestack.llm import vector_codes
from tunestack.llm.vector_codes import compress_vectors


def _expected(rows, n_parts=8, n_entries=16, rounds=6):
    kept = sorted(((vec_id, [math.floor(4096 * x) for x in v], label) for vec_id, v, label in rows
                   if v is not None and all(x is not None and math.isfinite(x) for x in v)), key=lambda r: r[:2])
    parts = np.array([v for _, v, _ in kept]).reshape(len(kept), n_parts, -1)
    books = parts[:n_entries].transpose(1, 0, 2).copy()

    def nearest():
        distances = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        return distances.argmin(axis=2), distances.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        chosen, _ = nearest()
        for part in range(n_parts):
            for entry in range(books.shape[1]):
                members = parts[chosen[:, part] == entry, part]
                if len(members):
                    books[part, entry] = members.sum(axis=0) // len(members)
    chosen, errors = nearest()
    by_label = defaultdict(int)
    for (_, _, label), error in zip(kept, errors.tolist()):
        by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return sorted((vec_id, "".join(f"{c:02x}" for c in codes), error, by_label[label], digest)
                  for (vec_id, _, label), codes, error in zip(kept, chosen.tolist(), errors.tolist()))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_whole_table(spark, data_root, folder):
    vectors = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet")
    rows = [tuple(r) for r in vectors.select("vec_id", "embedding", "label").collect()]
    assert sorted(map(tuple, compress_vectors(vectors).collect())) == _expected(rows)


def test_made_up_vectors(spark):
    rng, schema = np.random.default_rng(5), "vec_id long, embedding array<double>, label int"
    rows = [(i, [float(x) for x in rng.normal(i % 5, 0.05, 16)], i % 3 or None) for i in range(400)]
    rows += [(500, None, 1), (501, [None] + [0.0] * 15, 1), (502, [math.nan] * 16, 1), (503, [math.inf] * 16, 1), (3, rows[3][1], 2)]
    rows += [(600 + i, [0.0] * 16, 9) for i in range(40)]
    table = spark.createDataFrame(rows, schema).selectExpr("*", "1 as code", "2 as `parts.x`")
    assert sorted(map(tuple, compress_vectors(table).collect())) == _expected(rows)
    few = table.filter("vec_id < 3")
    assert sorted(map(tuple, compress_vectors(few).collect())) == _expected(rows[:3])
    assert compress_vectors(table.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(table, n_parts=5)


def test_bounds_save_distances(monkeypatch):
    rng = np.random.default_rng(1)
    centers = rng.integers(-4000, 4000, (16, 1, 8))
    parts = centers[rng.integers(0, 16, 5000)] + rng.integers(-300, 300, (5000, 1, 8))
    measured, squares = [], vector_codes._squares
    monkeypatch.setattr(vector_codes, "_squares", lambda p, book: measured.append(len(p)) or squares(p, book))
    books, shape = [centers.transpose(1, 0, 2)], (5000, 1)
    state = np.zeros(shape, np.uint8), np.zeros(shape), np.zeros(shape), np.full(shape, -1, np.int8)
    for _ in range(6):
        vector_codes.assign(parts, books, *state)
        assert (state[0][:, 0] == squares(parts[:, 0], books[-1][0]).argmin(axis=1)).all()
        books.append(books[-1] + rng.integers(-40, 40, books[-1].shape))
    assert measured[0] == 5000 and sum(measured[1:]) < 5000
