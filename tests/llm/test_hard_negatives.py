"""Hard negatives of small made-up vectors, compared with trying all pairs."""

import math
import random

import pytest

from pyspark.sql import functions as F

from orbitlake.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def by_hand(rows, every: int, k: int = 5) -> set[tuple]:
    good = {}
    for vec_id, label, vector, _ in rows:
        if label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        good[vec_id] = (label, [math.floor(256 * x) for x in vector])
    out = set()
    for a, (label, q) in good.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(q, v)), i) for i, (_, v) in good.items())
        own = [(i, -s) for s, i in scored if i != a and good[i][0] == label][:k]
        for p, top in own:
            near = [(i, -s) for s, i in scored if good[i][0] != label and 80 * top <= -100 * s <= 100 * top][:k]
            out |= {(a, p, rank, n, top, s) for rank, (n, s) in enumerate(near, 1)}
    return out


def made_up(count: int, width: int, seed: int):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(count):
        # Halves and quarters are exact in single precision.
        vector = [round(4 * (c + rng.gauss(0, 0.7))) / 4 for c in rng.choice(centres)]
        rows.append((i, rng.randrange(3), vector, None))
    return rows


@pytest.mark.parametrize("width", [1, 3, 70])
def test_equals_all_pairs(spark, width):
    rows = made_up(400, width, seed=width)
    # A third of all rows are the same vector.
    rows = [(i, label, rows[0][2] if i % 3 == 0 else v, x) for i, label, v, x in rows]
    out = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 20 == 0)
    got = [tuple(r) for r in out.collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(rows, 20)


def test_chunks_of_anchors_change_nothing(spark, monkeypatch):
    rows = made_up(200, 8, seed=2)
    monkeypatch.setattr(hn, "CHUNK_BYTES", 500)
    out = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in out.collect()} == by_hand(rows, 10)


def test_odd_rows(spark):
    """Nulls and numbers that aren't finite keep a row out; copies count once."""
    good = made_up(60, 4, seed=5)
    odd = [
        (100, None, [1.0] * 4, None),
        (101, 1, None, None),
        (102, 1, [1.0, None, 1.0, 1.0], "x"),
        (103, 1, [1.0, float("nan"), 1.0, 1.0], None),
        (104, 2, [float("inf")] * 4, None),
    ]
    rows = spark.createDataFrame(good + odd + good[:30] + [(None, 1, [1.0] * 4, None)], SCHEMA)
    got = [tuple(r) for r in hn.hard_negatives(rows, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(good + odd, 10)


def test_nothing_to_do(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(empty, F.lit(True)).count() == 0
    zero = spark.createDataFrame([(0, 1, [0.0, 0.0], None), (1, 1, [0.0, 0.0], None), (2, 2, [0.0, 0.0], None), (3, 1, [], None)], SCHEMA)
    assert {tuple(r) for r in hn.hard_negatives(zero, F.col("vec_id") == 0).collect()} == {(0, 1, 1, 2, 0, 0)}


def test_bounds_hold(spark):
    """Every exact score lies within the interval that its code gives."""
    import numpy as np

    rng = np.random.default_rng(3)
    vectors = rng.integers(-90, 90, (300, 65))
    turned = vectors @ hn.rotation(65)
    size = np.linalg.norm(turned, axis=1)
    rows = hn.Vectors(
        np.arange(300), np.zeros(300), vectors, hn.words(turned > 0), size, np.abs(turned).sum(axis=1) / np.sqrt(65) / size
    )
    low, high = hn.Anchors(rows).bounds(rows)
    exact = vectors @ vectors.T
    assert (low <= exact).all() and (exact <= high).all()
