"""Vector codes against plain Python."""

import hashlib
import math
import random

import numpy as np
import pytest

from rowkeeper.llm import codes
from rowkeeper.llm.ship import ship_library


def plain_codes(rows, parts, entries, rounds):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = -(-max(len(v) for _, v, _ in rows) // parts)
    rows = [(i, v + [0] * (size * parts - len(v)), label) for i, v, label in rows]
    cut = lambda v, p: v[p * size:(p + 1) * size]
    near = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
    books = [[cut(v, p) for _, v, _ in sorted(rows, key=lambda r: r[:2])[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            mine = [[] for _ in book]
            for _, v, _ in rows:
                mine[near(cut(v, p), book)[1]].append(cut(v, p))
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(mine, book)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = [(i, [near(cut(v, p), books[p]) for p in range(parts)], label) for i, v, label in rows]
    errors = {label: sum(d for _, f, other in found if other == label for d, _ in f) for _, _, label in found}
    return sorted((i, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f), errors[label], digest) for i, f, label in found)


def test_codes_equal_plain_python(spark):
    rng = random.Random(4)
    vector = lambda n=8: [rng.choice([0.0, 0.1, -0.3, rng.gauss(0, 1)]) for _ in range(n)]
    rows = [(i, vector(), rng.choice([None, 1, 1, 2])) for i in range(400)] + [(900 + i, [0.5] * 8, 1) for i in range(200)]
    rows += [(7, vector(), 2), (7, vector(), 2), (1000, None, 1), (1001, [1.0, None] * 4, 1), (1002, [float("nan")] * 8, 1),
             (1003, [float("-inf")] * 8, 5), (1004, vector(3), None), (1005, [], 3), (-1, vector(), 2)]
    df = ship_library(spark).createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    for parts, entries in ((4, 16), (3, 64)):
        got = codes.compress_vectors(df, parts=parts, entries=entries)
        assert sorted(map(tuple, got.collect())) == plain_codes(rows, parts, entries, 2)


def test_no_vectors_no_codes(spark):
    df = ship_library(spark).createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert codes.compress_vectors(df).collect() == []


@pytest.mark.parametrize("together", [1, 5, 10_000])
def test_walk_finds_the_nearest_entries(monkeypatch, together):
    monkeypatch.setattr(codes, "TOGETHER", together)
    rng = np.random.default_rng(3)
    leaves, entries = np.unique(rng.integers(-3, 4, (500, 4)), axis=0), rng.integers(-3, 4, (20, 4))
    far = ((leaves[:, None] - entries) ** 2).sum(axis=2)
    found = codes.walk(leaves, entries)
    assert (found.entry == far.argmin(axis=1)).all() and (found.error == far.min(axis=1)).all()
