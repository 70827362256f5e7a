"""Hard negatives against a plain search over all rows, on vectors made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from auditflow.llm import hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, score string, number int"


def brute(rows, every, positives=5, negatives=3):
    good = [(i, y, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, y, v in rows
            if None not in (i, y, v) and all(x is not None and np.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, y, v in {r[0]: r for r in good if r[0] % every == 0}.values():
        ranked = sorted((-score(v, w), j, z) for j, z, w in good)
        for p, j, _ in [r for r in ranked if r[2] == y and r[1] != i][:positives]:
            close = [r for r in ranked if r[2] != y and 50 * -p <= 100 * -r[0] <= 95 * -p][:negatives]
            out += [(i, j, k + 1, r[1], -p, -r[0]) for k, r in enumerate(close)]
    return sorted(out)


def mined(spark, rows, every):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    return sorted(tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % every == 0).collect())


def made_up_vectors(n):
    rnd = random.Random(2)
    rows = [(i, rnd.randrange(3), [rnd.gauss(0.1, 0.3) for _ in range(6)]) for i in range(n)]
    rows += [(n + i, i % 3, [0.5, 0.25, 0.0, 0.0, 0.0, 0.0]) for i in range(30)]  # ties
    odd = [(None, 1, [0.1]), (4000, None, [0.1] * 6), (4010, 1, None), (4020, 1, []), (4030, 1, [None, 1.0]), (4040, 2, [float("nan")] * 6),
           (4050, 2, [float("inf")]), (4060, 1, [0.4]), (4070, 1, [3e4] * 6), (4080, 2, [2e4] * 6), (4081, 1, [3e4] * 6), (4090, 0, [-0.5] * 6)]
    return rows + odd + rows[5:6]


def test_equals_plain_search(spark):
    rows = made_up_vectors(200)
    assert mined(spark, rows, 10) == brute(rows, 10)


def test_several_blocks_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "ROWS", 7)
    rows = made_up_vectors(100)
    assert mined(spark, rows, 3) == brute(rows, 3)


def test_nothing_to_find(spark):
    assert mined(spark, [], 1) == []
    assert mined(spark, [(1, 1, [0.5]), (2, 1, [0.5])], 1) == []  # no other label
    assert mined(spark, [(1, 1, [0.5]), (2, 2, [0.5])], 5) == []  # no anchor


def test_products_beyond_doubles_are_exact():
    a, b = np.array([[2.0**40, 1.0]]), np.array([[2.0**20, 1.0]])
    assert hard_negatives.products(a, b).tolist() == [[2**60 + 1]]
    assert hard_negatives.products(a * 2.0**30, b)[0, 0] == 2**63 - 1
