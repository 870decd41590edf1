"""Vector compression against plain numpy, on vectors that the test builds."""

import hashlib
import random

import numpy as np

from candlewick.llm import vector_codes


def modelled(vectors, parts, entries, rounds):
    x = np.floor(np.array(vectors) * 4096).astype(np.int64)
    cut = [slice(x.shape[1] * p // parts, x.shape[1] * (p + 1) // parts) for p in range(parts)]
    books = [x[:entries, c].copy() for c in cut]
    for last in [False] * rounds + [True]:
        away = [((x[:, None, c] - b) ** 2).sum(2) for c, b in zip(cut, books)]
        code = np.stack([a.argmin(1) for a in away], 1)
        if last:
            return code, sum(a.min(1) for a in away), books
        for b, c, k in zip(books, cut, code.T):
            for e in set(k):
                b[e] = x[k == e, c].sum(0) // (k == e).sum()


def test_codes_equal_a_full_search(spark):
    draw = random.Random(5)
    good = [(i, [draw.choice([0.0, 0.25, -0.5, draw.gauss(0, 0.2)]) for _ in range(10)]) for i in range(300)]
    good += [(i + 300, v) for i, v in good[:40]]  # repeated vectors
    odd = [(1000, None), (1001, [None] + [0.0] * 9), (1002, [float("nan")] * 10), (1003, [float("inf")] * 10), (1004, [])]
    rows = [(i, v, i % 3 or None, "kept") for i, v in good + odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, error string")
    out = vector_codes.compress(table, parts=4, entries=16, rounds=3)
    out = vector_codes.with_group_error(out, "label").orderBy("vec_id").collect()
    code, error, books = modelled([v for _, v in good], 4, 16, 3)
    assert [r["vec_id"] for r in out] == [i for i, _ in good]
    assert [r["code"] for r in out] == [bytes(c.tolist()).hex() for c in code]
    assert [r["error"] for r in out] == error.tolist()
    whole = ",".join(str(n) for b in books for n in b.ravel())
    assert {r["codebooks_sha256"] for r in out} == {hashlib.sha256(whole.encode()).hexdigest()}
    for label in (None, 1, 2):
        same = [r for r in out if r["label"] == label]
        assert {r["group_error"] for r in same} == {sum(r["error"] for r in same)}


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert vector_codes.compress(spark.createDataFrame([], schema)).collect() == []
    (row,) = vector_codes.compress(spark.createDataFrame([(1, [3e38] * 8)], schema)).collect()
    assert (row["code"], row["error"]) == ("00" * 8, 0)


def test_cells_that_share_a_hash_are_searched_in_full():
    book = np.array([[0, 0], [1000, 0], [0, 1000]])
    cache = vector_codes.CellCache(book, 4)
    cache.factors[:] = 0  # all cells hash alike
    points = np.random.default_rng(1).integers(-1500, 1500, (500, 2))
    entry, distance = cache.nearest(points)
    away = ((points[:, None] - book) ** 2).sum(2)
    assert (entry == away.argmin(1)).all() and (distance == away.min(1)).all()
