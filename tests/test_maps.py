"""Maps in a given colour table, and in one shared by all days of a file."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcube.operators import classes, render
from gridcube.plans import maps, queries
from gridcube.plans.workspace import Workspace

RED, GREEN, BLUE = 0xFF0000FF, 0x00FF00FF, 0x0000FFFF


@pytest.fixture(scope="module")
def given(spark, small):
    """A made-up colour table: three classes around each file's middle values."""
    values = Workspace(spark, small).values.where("value is not null").groupBy("path")
    limits = values.agg(*(F.percentile("value", p).cast("float").cast("double").alias(n) for p, n in ((0.2, "a"), (0.5, "b"), (0.9, "c"))))
    rows = [(r["path"], k + 1, r[n], colour) for r in limits.collect() for k, (n, colour) in enumerate((("a", RED), ("b", GREEN), ("c", BLUE)))]
    return spark.createDataFrame(rows, "path string, class_id int, upper double, rgba bigint")


def expected_color(table, path, value):
    if value is None:
        return 0
    return next((rgba for upper, rgba in table[path] if upper >= value), 0)


def test_every_kind_of_image_of_any_day(spark, small, given):
    table = {}
    for r in given.sort("path", "class_id").collect():
        table.setdefault(r["path"], []).append((r["upper"], r["rgba"]))
    ws = Workspace(spark, small)
    day = 3
    values = {(r["path"], r["y"], r["x"]): r["value"] for r in ws.values.where(F.col("t") == day).collect()}
    grids = {r["path"]: r for r in ws.regular_grids.collect()}
    windows = {(r["zone_path"], r["ordinal"], r["path"], r["x_start"]): r for r in ws.windows.collect()}
    covered = {tuple(r) for r in ws.coverage().select("zone_path", "ordinal", "path", "y", "x").collect()}
    images = queries.render_png(spark, small, day, colors=given).collect()
    present = {path for path, _, _ in values}
    assert {r["path"] for r in images} == present & grids.keys()
    assert len(images) == len(present & grids.keys()) + 2 * sum(k[2] in present for k in windows)
    for r in images:
        grid = grids[r["path"]]
        if r["image"] == "whole":
            assert (r["zone_path"], r["ordinal"], r["x_start"]) == ("", -1, 0)
            y0, y1, x0, x1 = 0, grid["ny"] - 1, 0, grid["nx"] - 1
        else:
            w = windows[r["zone_path"], r["ordinal"], r["path"], r["x_start"]]
            y0, y1, x0, x1 = w["y_start"], w["y_stop"], w["x_start"], w["x_stop"]
        want = np.zeros((y1 - y0 + 1, x1 - x0 + 1), np.int64)
        for y in range(y0, y1 + 1):
            for x in range(x0, x1 + 1):
                if r["image"] != "masked" or (r["zone_path"], r["ordinal"], r["path"], y, x) in covered:
                    place = y1 - y if grid["dlat"] > 0 else y - y0, x - x0 if grid["dlon"] > 0 else x1 - x
                    want[place] = expected_color(table, r["path"], values.get((r["path"], y, x)))
        assert (render.decode_png(bytes(r["png"])) == want).all() and want.shape == (r["height"], r["width"])


def test_days_share_the_colours_of_all_values(spark, small):
    """The default table, made in another way: by the breaks of all values."""
    ws = Workspace(spark, small)
    n = 50
    breaks = classes.quantile_breaks(ws.values, n)
    table = classes.color_map(breaks, ws.raw.ramp_stops)
    values = ws.values.select("path", "value").where("value is not null").distinct()
    ranked = {(r["path"], r["value"]): r["rgba"] for r in classes.value_colors(ws.values, ws.raw.ramp_stops, n).collect()}
    looked_up = {(r["path"], r["value"]): r["rgba"] for r in classes.value_classes(values, table).collect()}
    assert ranked == looked_up and len(ranked) > 100


def test_frames_hold_every_cell_once(spark, small, given):
    ws = Workspace(spark, small)
    frames = queries.daily_map_frames(spark, small)
    cells = {(r["path"], r["t"], r["row"], r["col"]): r["value"] for r in queries.north_up(spark, small).collect()}
    colour_of, seen = {}, 0
    for r in frames.collect():
        assert len(r["pixels"]) == r["height"] * r["width"]
        for k, rgba in enumerate(r["pixels"]):
            value = cells.get((r["path"], r["t"], *divmod(k, r["width"])))
            assert (value is None) == (rgba == 0)
            if value is not None:
                seen += 1
                assert colour_of.setdefault((r["path"], value), rgba) == rgba
    assert seen == sum(v is not None for v in cells.values())
    one = maps.day_frames(ws, given).where("t = 3").join(maps.image_pixels(ws, maps.colored_day(ws, 3, given), ("whole",)), "path")
    assert one.where(F.get("pixels", F.col("row") * F.col("width") + F.col("col")) != F.col("rgba")).isEmpty()


def test_value_lookup_over_many_ranges(spark):
    values = spark.createDataFrame([("a", float(v)) for v in range(-5, 3000)] + [("b", 1.0)], "path string, value double")
    table = spark.createDataFrame([("a", 1, 0.0, 10), ("a", 2, 0.0, 20), ("a", 3, 2500.0, 30), ("c", 1, 9.0, 40)], "path string, class_id int, upper double, rgba bigint")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {(r["path"], r["value"]): r["class_id"] for r in classes.value_classes(values, table).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found == {("b", 1.0): None} | {("a", float(v)): 1 if v <= 0 else 3 if v <= 2500 else None for v in range(-5, 3000)}
