"""Vector codes against the plain definition: nearest entries by comparing with all of them."""

import hashlib
import math
import random

import numpy as np

from loadledger.llm import vector_codes


def by_definition(rows):
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    width = len(kept[0][1]) // 8

    def part(vector, p):
        return vector[p * width : (p + 1) * width]

    def nearest(book, x):
        return min((sum((a - b) ** 2 for a, b in zip(entry, x, strict=True)), i) for i, entry in enumerate(book))

    books = [[part(v, p) for _, v, _ in kept[:16]] for p in range(8)]
    for _ in range(6):
        for p, book in enumerate(books):
            groups = {}
            for _, v, _ in kept:
                groups.setdefault(nearest(book, part(v, p))[1], []).append(part(v, p))
            books[p] = [[sum(c) // len(groups[e]) for c in zip(*groups[e], strict=True)] if e in groups else old for e, old in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    coded = [(i, label, [nearest(books[p], part(v, p)) for p in range(8)]) for i, v, label in kept]
    errors = {}
    for _, label, found in coded:
        errors[label] = errors.get(label, 0) + sum(d for d, _ in found)
    return [(i, "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), errors[label], digest) for i, label, found in coded]


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "'x' as code", "1 as n")


def test_codes_follow_the_definition(spark):
    rng = random.Random(5)
    grid = [x / 64 for x in range(-4, 5)]  # coarse values, so that many distances tie
    rows = [(i, [rng.choice(grid) for _ in range(16)], rng.choice([0, 1, None])) for i in rng.sample(range(1000), 120)]
    rows += [(2000 + i, rows[0][1], 1) for i in range(40)]
    rows += [(-1, None, 0), (-2, [], 0), (-3, [None] + [0.0] * 15, 0), (-4, [math.nan] * 16, None), (-5, [math.inf] + [0.0] * 15, 1)]
    got = vector_codes.compress(frame(spark, rows)).collect()
    assert sorted(map(tuple, got)) == sorted(by_definition(rows))


def test_fewer_vectors_than_entries(spark):
    rows = [(3, [0.5] * 8, None), (1, [0.25] * 8, None), (2, [0.5] * 8, 4)]
    assert sorted(map(tuple, vector_codes.compress(frame(spark, rows)).collect())) == sorted(by_definition(rows))


def test_no_usable_vector_gives_no_rows(spark):
    assert vector_codes.compress(frame(spark, [])).collect() == []
    assert vector_codes.compress(frame(spark, [(1, None, 1), (2, [math.nan] * 8, 1)])).collect() == []


def test_tree_finds_the_nearest_point_and_the_lower_of_equals():
    rng = np.random.default_rng(3)
    for n in (1, 3, 16, 60):
        points = rng.integers(-9, 9, (n, 4))
        queries = rng.integers(-12, 12, (500, 4))
        apart = ((queries[:, None] - points) ** 2).sum(axis=2)
        found, least = vector_codes.Gnat(points).nearest(queries)
        assert (found == apart.argmin(axis=1)).all() and (least == apart.min(axis=1)).all()
