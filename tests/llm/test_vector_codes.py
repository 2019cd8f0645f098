"""Vector codes against a plain search through whole codebooks, on vectors made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np

from wagebasket.llm import vector_codes

ROWS = "vec_id long, embedding array<float>, label int, codes string, error string"


def plain(rows: list[tuple[int, list[float]]], parts: int, entries: int, rounds: int):
    """Codebooks and (codes, error) by id, with Python's integers."""
    kept = {i: [math.floor(1024 * x) for x in v] for i, v in sorted(rows)}
    size = len(next(iter(kept.values()))) // parts
    cut = {i: [tuple(v[k * size:(k + 1) * size]) for k in range(parts)] for i, v in kept.items()}
    books = [[cut[i][k] for i in sorted(kept)[:entries]] for k in range(parts)]
    near = lambda p, book: min((sum((a - b) ** 2 for a, b in zip(p, e)), j) for j, e in enumerate(book))
    for _ in range(rounds):
        for k, book in enumerate(books):
            members: dict[int, list] = {}
            for v in cut.values():
                members.setdefault(near(v[k], book)[1], []).append(v[k])
            books[k] = [tuple(sum(c) // len(c) for c in zip(*members[j])) if j in members else e for j, e in enumerate(book)]
    found = {i: [near(v[k], books[k]) for k in range(parts)] for i, v in cut.items()}
    return books, {i: ([j for _, j in f], sum(d for d, _ in f)) for i, f in found.items()}


def test_codes_equal_a_plain_search(spark):
    rng = random.Random(5)
    rows = [(i, [np.float32(rng.gauss(i % 3, 0.2)).item() for _ in range(8)]) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)]  # one vector holds a large share
    odd = [(2000, None), (2001, [None] + [0.0] * 7), (2002, [float("nan")] * 8), (2003, [float("-inf")] * 8), (2004, [0.0] * 4), (2005, [])]
    table = spark.createDataFrame([(i, v, None, "x", "y") for i, v in rows + odd], ROWS).repartition(5)
    found, books = vector_codes.compress_vectors(table, parts=4, entries=20, rounds=3)
    want_books, want = plain(rows, 4, 20, 3)
    assert [[tuple(e) for e in book] for book in books.tolist()] == want_books
    assert {r.vec_id: (r.codes, r.error) for r in found.collect()} == want


def test_cells_keep_every_entry_that_can_be_nearest():
    rng = np.random.default_rng(2)
    finder = vector_codes.NearestEntries(rng.integers(-300, 300, (40, 3)), width=64)
    points = np.concatenate([rng.integers(-400, 400, (3000, 3)), finder.entries])
    entry, distance = finder.find(points)
    every = ((points[:, None] - finder.entries) ** 2).sum(axis=2)
    assert (entry == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert np.mean([len(x) for x in finder.known.values()]) < 20


def test_without_vectors(spark):
    found, books = vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1, "x", "y")], ROWS))
    assert found.collect() == [] and books is None and found.columns == ["vec_id", "label", "codes", "error"]
