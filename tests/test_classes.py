"""Histograms, quantile breaks and colour classes against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcube.operators import classes

N_CLASSES = 64


def day_cells(spark, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for p, n in (("a", 301), ("b", 5), ("c", 1)):
        vals = np.round(rng.normal(280, 10, n) * 4) / 4
        for i, v in enumerate(vals):
            rows.append((p, i // 20, i % 20, float(v)))
    rows.append(("a", 99, 99, None))
    return spark.createDataFrame(rows, "path string, y int, x int, value float")


def values(df):
    out = {}
    for r in df.where(F.col("value").isNotNull()).collect():
        out.setdefault(r["path"], []).append(r["value"])
    return {k: sorted(v) for k, v in out.items()}


def test_exact_breaks_are_discrete_percentiles(spark):
    d = day_cells(spark)
    got = {}
    for r in classes.quantile_breaks(d, N_CLASSES).collect():
        got.setdefault(r["path"], {})[r["k"]] = r["break_value"]
    for p, vals in values(d).items():
        n = len(vals)
        for k in range(1, N_CLASSES + 1):
            expect = min(v for v in vals if sum(1 for w in vals if w <= v) >= k * n / N_CLASSES)
            assert got[p][k] == pytest.approx(expect), (p, k)
        assert got[p][N_CLASSES] == max(vals)


def test_approx_breaks_rank_error(spark):
    d = day_cells(spark)
    for r in classes.quantile_breaks_approx(d, N_CLASSES).collect():
        vals = values(d)[r["path"]]
        n = len(vals)
        # Equal values share every rank from lo to hi; the bound is met by
        # one of them (with ties the number of values <= v alone can jump
        # past the bound even for the exact break).
        lo = sum(1 for v in vals if v < r["break_value"]) + 1
        hi = sum(1 for v in vals if v <= r["break_value"])
        target = r["k"] * n / N_CLASSES
        assert r["break_value"] in vals
        assert max(lo - target, target - hi, 0) <= 0.001 * n + 1


def test_histograms_count_every_value(spark):
    d = day_cells(spark)
    exact = classes.value_histogram(d, 10).groupBy("path").agg(F.sum("count").alias("n")).collect()
    approx = classes.value_histogram_approx(d, 10).groupBy("path").agg(F.sum("count").alias("n")).collect()
    sizes = {p: len(v) for p, v in values(d).items()}
    assert {r["path"]: r["n"] for r in exact} == sizes
    assert {r["path"]: r["n"] for r in approx} == sizes


def test_rank_colouring_equals_class_lookup(spark):
    d = day_cells(spark)
    stops = spark.createDataFrame(
        [("r", 0, 0.0, 0, 0, 255, 255), ("r", 1, 0.5, 255, 255, 255, 255), ("r", 2, 1.0, 255, 0, 0, 255)],
        "ramp string, stop_index int, position double, red int, green int, blue int, alpha int",
    )
    cmap = classes.color_map(classes.quantile_breaks(d, N_CLASSES), stops, "r")
    looked_up = {(r["path"], r["y"], r["x"]): (r["class_id"], r["rgba"]) for r in classes.colorize(d, cmap).collect()}
    ranked = classes.quantile_colors(d, stops, ["y", "x"], N_CLASSES, "r")
    assert {(r["path"], r["y"], r["x"]): (r["class_id"], r["rgba"]) for r in ranked.collect()} == looked_up
    assert looked_up[("a", 99, 99)] == (None, 0)


def test_approx_breaks_rank_error_with_many_classes(spark):
    d = day_cells(spark, seed=11)
    n = 4096
    vals = values(d)
    for r in classes.quantile_breaks_approx(d, n).where("k % 97 = 1").collect():
        v = vals[r["path"]]
        lo = sum(1 for x in v if x < r["break_value"]) + 1
        hi = sum(1 for x in v if x <= r["break_value"])
        target = r["k"] * len(v) / n
        assert max(lo - target, target - hi, 0) <= 0.001 * len(v) + 1
