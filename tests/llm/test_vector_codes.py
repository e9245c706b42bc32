"""Vector codes against plain k-means on whole numbers, on random vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from demandcast.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, code string"


def plain(rows, parts=8, entries=16, rounds=6):
    """``vec_id`` to code and error, and the codebooks, with Python's integers."""
    kept = sorted((r[0], [math.floor(4096 * x) for x in r[1]]) for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1]))
    size = len(kept[0][1]) // parts
    codes, errors, books = [""] * len(kept), [0] * len(kept), []
    for j in range(parts):
        xs = [v[j * size:(j + 1) * size] for _, v in kept]
        book = xs[:entries]
        nearest = lambda x: min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
        for _ in range(rounds):
            mine = [nearest(x)[1] for x in xs]
            groups = [[x for x, k in zip(xs, mine) if k == i] for i in range(len(book))]
            book = [[sum(c) // len(g) for c in zip(*g)] if g else e for g, e in zip(groups, book)]
        for i, x in enumerate(xs):
            error, k = nearest(x)
            codes[i], errors[i] = codes[i] + f"{k:02x}", errors[i] + error
        books.append(book)
    return [(i, c, e) for (i, _), c, e in zip(kept, codes, errors)], books


@pytest.mark.parametrize("scale", [1.0, 60_000.0])
def test_codes_equal_plain_means(spark, tmp_path, scale):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((12, 16))[rng.integers(0, 12, 700)] + rng.standard_normal((700, 16)) * 0.2
    x[300:330] = x[5]
    rows = [(i * 3, (v * scale).tolist(), None if i % 9 == 0 else i % 3, "x") for i, v in enumerate(x)]
    broken = [(7, None, 1, "x"), (10, [math.nan] * 16, 1, "x"), (13, [None] * 16, None, "x"), (16, [math.inf] * 16, 1, "x"), (19, [], 1, "x")]
    spark.createDataFrame(rows + broken, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    want, books = plain(rows + broken)
    found = sorted(vector_codes.embedding_codes(spark, str(tmp_path)).collect())
    assert [(r.vec_id, r.code, r.error) for r in found] == want
    label = {r[0]: r[2] for r in rows}
    totals = {k: sum(e for i, _, e in want if label[i] == k) for k in (None, 0, 1, 2)}
    assert all(r.label_error == totals[label[r.vec_id]] for r in found)
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in found} == {hashlib.sha256(text.encode()).hexdigest()}


def test_few_repeated_and_no_vectors(spark):
    rows = [(1, [1.0] * 8, 1, "a"), (1, [1.0] * 8, 1, "a"), (2, [0.5] * 8, 1, "b")]
    found = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), "embedding", "vec_id", keep=("label",), rounds=2)
    assert [tuple(r)[2:] for r in sorted(found.rows.collect())] == [("00" * 8, 0), ("00" * 8, 0), ("02" * 8, 0)]
    none = vector_codes.compress(spark.createDataFrame([(1, None, 1, "a")], SCHEMA), "embedding", "vec_id")
    assert none.rows.columns == ["vec_id", "code", "error"] and none.rows.count() == 0
    with pytest.raises(ValueError, match="length"):
        vector_codes.compress(spark.createDataFrame([(1, [1.0] * 8, 1, "a"), (2, [1.0] * 16, 1, "a")], SCHEMA), "embedding", "vec_id")


def test_the_curve_visits_neighbouring_cells():
    grid = np.stack(np.meshgrid(np.arange(8), np.arange(8), np.arange(8)), axis=-1).reshape(-1, 3)
    # 10 bits a side: only cells at the corners of a coarse grid are given, so steps stay one coarse cell long.
    path = grid[vector_codes.hilbert_order(grid)]
    assert np.median(np.abs(np.diff(path, axis=0)).sum(axis=1)) == 1
