"""Tile reorientation laws, tile packing round trip and PNG round trip."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from gridcube.operators import render, tiles


def tile_df(spark):
    # A non-square 3 x 4 tile with a missing pixel, and a 1 x 1 tile.
    rows = [("a", 0, 3, 4, [float(i) if i != 5 else None for i in range(12)]), ("b", 0, 1, 1, [7.0])]
    return spark.createDataFrame(rows, "path string, t int, n_rows int, n_cols int, pixels array<float>")


def pixels(df):
    return {r["path"]: r["pixels"] for r in df.collect()}


def test_rotate_and_flip_laws(spark):
    t = tile_df(spark)
    assert pixels(tiles.rotate180(tiles.rotate180(t))) == pixels(t)
    assert pixels(tiles.flip_columns(tiles.flip_columns(t))) == pixels(t)
    rows_reversed = pixels(tiles.flip_columns(tiles.rotate180(t)))["a"]
    orig = pixels(t)["a"]
    assert rows_reversed == orig[8:12] + orig[4:8] + orig[0:4]
    assert pixels(tiles.flip_columns(t))["a"][:4] == [3.0, 2.0, 1.0, 0.0]


def test_tiles_to_cells_and_back(spark):
    t = tile_df(spark)
    cells = tiles.tiles_to_cells(t).withColumn("variable", F.lit("v"))
    shapes = spark.createDataFrame([("a", "v", 3, 4), ("b", "v", 1, 1)], "path string, variable string, ny int, nx int")
    back = tiles.to_tiles(cells, shapes)
    assert pixels(back) == pixels(t)
    absent = cells.where(~((F.col("y") == 2) & (F.col("x") == 3)))
    assert pixels(tiles.to_tiles(absent, shapes))["a"][11] is None


def test_png_round_trip():
    img = np.array([[0x102030FF, 0], [0xFFFFFFFF, 0x01020304]], dtype=np.int64)
    assert (render.decode_png(render.encode_png(img)) == img).all()


def test_render_png_places_pixels(spark):
    px = spark.createDataFrame(
        [("k", 0, 0, 0x112233FF), ("k", 1, 2, 0x445566FF)], "key string, row int, col int, rgba bigint"
    )
    out = render.render_png(px, ["key"]).collect()[0]
    img = render.decode_png(bytes(out["png"]))
    assert (out["width"], out["height"]) == (3, 2)
    assert img[0, 0] == 0x112233FF and img[1, 2] == 0x445566FF and img[0, 1] == 0


def test_write_images(spark, scratch):
    import os

    imgs = spark.createDataFrame([("one.png", bytearray(b"x1")), ("two.png", bytearray(b"x2"))], "name string, png binary")
    render.write_images(spark, imgs, scratch)
    render.write_images(spark, imgs, scratch)
    assert sorted(os.listdir(scratch)) == ["one.png", "two.png"]
    assert open(os.path.join(scratch, "two.png"), "rb").read() == b"x2"
