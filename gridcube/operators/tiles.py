"""Whole-grid tiles: one row per file and day with a row-major pixel array.

A tile is bounded by one grid's size, so array work on it stays inside one
row; files with many days spread over many rows and tasks. All array
operations are built-in higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcube.operators.catalog import grid_catalog
from gridcube.operators.cells import join_files, with_block

# Default number of tiles read by a dump request.
DEFAULT_DUMP_TILES = 7


def tile_fill(nc_variables: DataFrame) -> DataFrame:
    """Fill value of each (path, var_index), found by attribute name."""
    return grid_catalog(nc_variables).select("path", "var_index", "fill_value")


def latest_tiles(grid_tiles: DataFrame) -> DataFrame:
    """Per (path, t), the tile with the latest ``loaded_at``."""
    latest = grid_tiles.groupBy("path", "t").agg(
        F.max_by(F.struct("var_index", "n_rows", "n_cols", "pixels", "loaded_at"), "loaded_at").alias("m")
    )
    return latest.select("path", "t", "m.var_index", "m.n_rows", "m.n_cols", "m.pixels", "m.loaded_at")


def tile_status() -> Column:
    return (
        F.when(F.col("pixels").isNull(), F.lit("unreadable"))
        .when(F.size("pixels") != F.col("n_rows") * F.col("n_cols"), F.lit("truncated"))
        .otherwise(F.lit("ok"))
    )


def _with_fill(tiles: DataFrame, nc_variables: DataFrame) -> DataFrame:
    return tiles.join(tile_fill(nc_variables), ["path", "var_index"], "left")


def _valid(p: Column) -> Column:
    return ~(F.isnan(p) | (p == F.col("fill_value")).eqNullSafe(True))


def describe_tiles(grid_tiles: DataFrame, nc_variables: DataFrame) -> DataFrame:
    """One line per tile: size, pixel count, valid cells and status."""
    t = _with_fill(latest_tiles(grid_tiles), nc_variables)
    return t.select(
        "path",
        "t",
        "n_rows",
        "n_cols",
        F.size("pixels").cast("int").alias("n_pixels"),
        F.size(F.filter("pixels", _valid)).cast("long").alias("n_valid"),
        tile_status().alias("status"),
    )


def checked_tiles(grid_tiles: DataFrame, nc_variables: DataFrame) -> DataFrame:
    """Latest tiles with status, and pixels with NaN and fill values nulled."""
    t = _with_fill(latest_tiles(grid_tiles), nc_variables)
    clean = F.transform("pixels", lambda p: F.when(_valid(p), p))
    return t.select(
        "path", "t", "n_rows", "n_cols", clean.alias("pixels"), "loaded_at", tile_status().alias("status")
    )


def ingest_tiles(grid_tiles: DataFrame, nc_variables: DataFrame) -> DataFrame:
    """Complete, readable tiles with fill values as nulls."""
    return checked_tiles(grid_tiles, nc_variables).where(F.col("status") == "ok").drop("status")


def tile_quarantine(grid_tiles: DataFrame, nc_variables: DataFrame) -> DataFrame:
    """Latest tiles that are unreadable or truncated, with their status."""
    c = checked_tiles(grid_tiles, nc_variables).where(F.col("status") != "ok")
    return c.select("path", "t", "n_rows", "n_cols", "loaded_at", "status")


def tiles_to_cells(tiles: DataFrame) -> DataFrame:
    """One row per pixel, with storage indices (row 0 as stored)."""
    e = tiles.select("path", "t", "n_cols", F.posexplode("pixels").alias("k", "value"))
    return e.select(
        "path",
        "t",
        (F.col("k") / F.col("n_cols")).cast("int").alias("y"),
        F.pmod(F.col("k"), F.col("n_cols")).cast("int").alias("x"),
        "value",
    )


def scan_time_range(tiles: DataFrame, n: int = DEFAULT_DUMP_TILES) -> DataFrame:
    """Cells of the first ``n`` days of each file, in storage order."""
    return tiles_to_cells(tiles.where(F.col("t") < n))


def rotate180(tiles: DataFrame) -> DataFrame:
    """Turn each tile by 180 degrees: reverse the pixels end to end."""
    return tiles.select("path", "t", "n_rows", "n_cols", F.reverse("pixels").alias("pixels"))


def flip_columns_expr(pixels: Column, n_cols: Column) -> Column:
    """Mirror a row-major array left to right within each row."""
    return F.transform(
        pixels,
        lambda p, k: F.get(pixels, k - 2 * F.pmod(k, n_cols) + n_cols - 1),
    )


def flip_columns(tiles: DataFrame) -> DataFrame:
    """Mirror each tile left to right; the order of rows is kept."""
    return tiles.select(
        "path", "t", "n_rows", "n_cols", flip_columns_expr(F.col("pixels"), F.col("n_cols")).alias("pixels")
    )


def scatter(tiles: DataFrame, size: Column, kind: str = "float") -> DataFrame:
    """``entries`` of (idx, value) replaced by dense ``pixels``; gaps are null.

    ``kind`` is the type of the values.

    The entries are merged with one placeholder for each index and sorted,
    then the first entry of each index is kept: a real value sorts before its
    placeholder. The sorted array is a column of its own, so that looking at
    an entry's neighbour does not sort again.
    """
    holes = F.transform(
        F.sequence(F.lit(0), size - 1),
        lambda i: F.struct(i.alias("idx"), F.lit(1).alias("hole"), F.lit(None).cast(kind).alias("value")),
    )
    real = F.transform(
        "entries", lambda e: F.struct(e["idx"].alias("idx"), F.lit(0).alias("hole"), e["value"].alias("value"))
    )
    merged = tiles.withColumn("merged", F.sort_array(F.concat(real, holes))).drop("entries")
    first = F.filter("merged", lambda e, k: (k == 0) | (F.get("merged", k - 1)["idx"] != e["idx"]))
    return merged.withColumn("pixels", F.transform(first, lambda e: e["value"])).drop("merged")


def to_tiles(cells: DataFrame, shapes: DataFrame) -> DataFrame:
    """Pack each file's cells of each day into a row-major tile in storage order.

    ``shapes`` gives (path, variable, ny, nx).
    """
    c = join_files(with_block(cells), shapes, ["path", "variable"], "inner")
    c = c.where((F.col("y") < F.col("ny")) & (F.col("x") < F.col("nx")))
    idx = (F.col("y") * F.col("nx") + F.col("x")).cast("int")
    # A day has one block, so the join's partitions serve the grouping too.
    grouped = c.groupBy("path", "variable", "block", "t", "ny", "nx").agg(
        F.collect_list(F.struct(idx.alias("idx"), F.col("value").alias("value"))).alias("entries")
    )
    size = (F.col("ny") * F.col("nx")).cast("int")
    return scatter(grouped, size).select(
        "path", "variable", "t", F.col("ny").cast("int").alias("n_rows"), F.col("nx").cast("int").alias("n_cols"), "pixels"
    )
