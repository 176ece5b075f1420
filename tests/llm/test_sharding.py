"""The shuffle into shards: exact sizes, gapless slots, uniform arrangements."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from gridcube.llm import sharding


def test_matrix_sums():
    matrix = np.array(sharding.communication_matrix([5, 0, 17, 3], [9, 8, 8], 1))
    assert matrix.sum(axis=1).tolist() == [5, 0, 17, 3]
    assert matrix.sum(axis=0).tolist() == [9, 8, 8]


def test_hypergeometric_distribution():
    rng = np.random.default_rng(2)
    drawn = Counter(sharding.hypergeometric(rng, 3, 5, 4) for _ in range(20_000))
    exact = {0: 5 / 70, 1: 30 / 70, 2: 30 / 70, 3: 5 / 70}
    assert all(abs(drawn[k] / 20_000 - p) < 0.015 for k, p in exact.items())
    huge = [sharding.hypergeometric(rng, 10**10, 10**11, 10**6) for _ in range(200)]
    assert abs(np.mean(huge) - 10**6 / 11) < 100


def test_column_draws_follow_the_distribution(spark):
    uniform = ((F.col("id") + 0.5) / 7000).alias("u")
    draws = spark.range(7000).select(uniform, *(F.lit(n).cast("long").alias(c) for c, n in (("good", 3), ("bad", 5), ("n", 4))))
    found = Counter(r[0] for r in draws.select(sharding.drawn(F.col("good"), F.col("bad"), F.col("n"), F.col("u"))).collect())
    assert found == {0: 500, 1: 3000, 2: 3000, 3: 500}
    huge = spark.range(1, 200).select(sharding.drawn(F.lit(10**10), F.lit(10**11), F.lit(10**6), F.col("id") / 200).alias("k"))
    values = [r["k"] for r in huge.collect()]
    assert values == sorted(values) and abs(np.mean(values) - 10**6 / 11) < 10 and 250 < np.std(values) < 300


def test_blocks_are_divided_exactly(spark):
    parts, room = [5, 0, 17, 3, 40], [20, 0, 25, 20]
    rows = [(list(enumerate(parts)), room)]
    blocks = spark.createDataFrame(rows, "parts array<struct<part: bigint, n: bigint>>, room array<bigint>")
    ends = {r["part"]: r["ends"] for r in sharding.divided_blocks(blocks, 1).collect()}
    matrix = np.diff(np.array([ends[k] for k in range(5)]), axis=1, prepend=0)
    assert (matrix >= 0).all() and matrix.sum(axis=1).tolist() == parts and matrix.sum(axis=0).tolist() == room


def test_many_partitions_in_few_blocks_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MATRIX_BLOCKS", 2)
    monkeypatch.setattr(sharding, "BROADCAST_NUMBERS", 0)
    rows = sharding.shuffle_into_shards(spark.range(0, 901, 1, 9), 4).collect()
    assert sorted(r["id"] for r in rows) == list(range(901))
    assert sorted(Counter(r["shard"] for r in rows).values()) == [225, 225, 225, 226]


def test_sizes_and_slots(spark):
    df = spark.createDataFrame([(k // 3, None if k % 5 else "x", k) for k in range(1003)], "doc_id long, shard string, n long")
    rows = sharding.shuffle_into_shards(df, 7).collect()
    assert Counter(r["n"] for r in rows) == Counter(range(1003))
    by = {}
    for r in rows:
        by.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(map(len, by.values())) == [143] * 5 + [144] * 2
    assert all(sorted(slots) == list(range(len(slots))) for slots in by.values())


def test_lanes_and_fewer_rows_than_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "LANE_ROWS", 10)
    rows = sharding.shuffle_into_shards(spark.range(500), 3).collect()
    for shard in range(3):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) in (166, 167)
    assert {r["slot"] for r in sharding.shuffle_into_shards(spark.range(3), 40).collect()} == {0}
    assert sharding.shuffle_into_shards(spark.range(0), 40).count() == 0


def test_order_is_unrelated_to_input(spark):
    rows = sharding.shuffle_into_shards(spark.range(4000), 2, 11).collect()
    ids = np.array([r["id"] for r in rows], float)
    for place in ("shard", "slot"):
        assert abs(np.corrcoef(ids, [r[place] for r in rows])[0, 1]) < 0.08
