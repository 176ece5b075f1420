"""Hard negatives against a search of all pairs."""

import math
import random

from pyspark.sql import functions as F

from gridcube.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, score string, lane int"


def expected(rows, is_anchor):
    usable = {}
    for vec_id, vector, label in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = (label, [math.floor(256 * x) for x in vector])
        usable[vec_id] = min(usable.get(vec_id, whole), whole)
    out = []
    for anchor, (label, vector) in usable.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), vec_id, its) for vec_id, (its, other) in usable.items() if vec_id != anchor)
        for top, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(vec_id, -score) for score, vec_id, its in scored if its != label and 50 * -top <= -100 * score <= 95 * -top]
            out += [(anchor, positive, rank, vec_id, -top, score) for rank, (vec_id, score) in enumerate(fits[:3], 1)]
    return sorted(out)


def mined(spark, rows, every):
    df = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    return sorted(tuple(r) for r in mining.hard_negatives(df, F.col("id") % every == 0).collect())


def vectors(count, size, seed, coarse=8):
    """Made-up vectors of few different values, so that many scores are equal."""
    rng = random.Random(seed)
    return [(k, [rng.randint(-2, coarse) / 8 for _ in range(size)], rng.randint(0, 3)) for k in range(count)]


def test_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(mining, "HELD_SCORES", 50)
    monkeypatch.setattr(mining, "LANE_ANCHORS", 20)
    rows = vectors(400, 4, 1)
    assert mined(spark, rows, 5) == expected(rows, lambda k: k % 5 == 0)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = vectors(60, 3, 2) + [
        (100, None, 1), (101, [], 1), (102, [1.0, None, 1.0], 1), (103, [nan, 1.0, 1.0], 1), (104, [inf, 1.0, 1.0], 1),
        (105, [1.0, 1.0, 1.0], None), (None, [1.0, 1.0, 1.0], 1), (106, [0.5], 1), (107, [0.0, 0.0, 0.0], 1), (10, [0.1, 0.2, 0.3], 0), (10, [0.1, 0.2, 0.3], 0),
        *((200 + k, [0.9, 0.9, 0.9], 2) for k in range(30)),
    ]  # nulls, no numbers, short vectors, a repeated row and thirty equal vectors
    assert mined(spark, rows, 1) == expected(rows, lambda k: True)


def test_empty_and_lonely(spark):
    assert mined(spark, [], 1) == []
    assert mined(spark, [(1, [1.0], 1)], 1) == []
    assert mined(spark, [(1, [1.0], 1), (2, [0.8], 1), (3, [0.5], 2)], 1) == [(1, 2, 1, 3, 204 * 256, 128 * 256), (2, 1, 1, 3, 204 * 256, 128 * 204)]
