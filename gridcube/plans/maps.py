"""Maps of an archive: pixels and PNG images of days, in a given colour table.

A colour table has one row for each file and class: path, class_id, upper and
rgba. A cell takes the colour of the lowest class whose upper limit is at or
above its value; anything else is transparent. Each map operator takes such a
table, or makes one from the values it draws. Colours are found once for each
cell, before windows are cut, so a cell looks the same in all images.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcube.operators import classes, render, windows
from gridcube.operators.cells import BROADCAST_FILES, PLAIN_ROWS, tasks_for
from gridcube.operators.tiles import scatter
from gridcube.plans.workspace import Workspace
from gridcube.session import broadcast_if_small

KINDS = ("whole", "clipped", "masked")
IMAGE_KEY = ["image", "zone_path", "ordinal", "path", "x_start"]
ZONE_KEY = ["zone_path", "ordinal", "path"]


def colored_day(ws: Workspace, day: int, colors: DataFrame | None = None) -> DataFrame:
    """Colour of each cell of one day: (path, y, x, rgba).

    Without ``colors``, those of the day's own quantile classes.
    """
    cells = ws.values.where(F.col("t") == day)
    found = classes.quantile_colors(cells, ws.raw.ramp_stops, ["y", "x"]) if colors is None else classes.class_of(cells, colors, ["y", "x"])
    return found.select("path", "y", "x", "rgba")


def whole_grids(ws: Workspace) -> DataFrame:
    """Each regular grid as a window of its own, without a zone."""
    zero = F.lit(0)
    return ws.regular_grids.select(
        F.lit("").alias("zone_path"), F.lit(-1).alias("ordinal"), "path", zero.alias("x_start"), (F.col("nx") - 1).alias("x_stop"), zero.alias("y_start"), (F.col("ny") - 1).alias("y_stop"), F.col("ny").alias("n_rows"), F.col("nx").alias("n_cols")
    )


def image_pixels(ws: Workspace, colored: DataFrame, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """Every pixel of the wanted kinds of image of the files in ``colored``.

    ``whole`` shows a grid, ``clipped`` a zone's window and ``masked`` that
    window without the cells outside the zone. Pixels without a cell are
    transparent.
    """
    present = colored.select("path").distinct()
    parts = []
    for kind in kinds:
        frames = whole_grids(ws) if kind == "whole" else ws.windows.select(*whole_grids(ws).columns)
        places = windows.window_places(frames.join(present, "path", "left_semi"), ws.regular_grids)
        pixels = places.join(colored, ["path", "y", "x"], "left")
        rgba = F.col("rgba")
        if kind == "masked":
            pixels = pixels.join(ws.coverage("center").withColumn("inside", F.lit(True)), [*ZONE_KEY, "y", "x"], "left")
            rgba = F.when(F.col("inside"), rgba)
        parts.append(pixels.select(F.lit(kind).alias("image"), *IMAGE_KEY[1:], "row", "col", F.coalesce(rgba, F.lit(0).cast("long")).alias("rgba"), "n_rows", "n_cols"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def images(ws: Workspace, day: int, kinds: tuple[str, ...] = KINDS, colors: DataFrame | None = None) -> DataFrame:
    """One PNG for each image of a day: IMAGE_KEY, height, width, png."""
    drawn = render.render_png(image_pixels(ws, colored_day(ws, day, colors), kinds), IMAGE_KEY, "n_cols", "n_rows")
    return drawn.select(*IMAGE_KEY, "height", "width", "png")


def day_frames(ws: Workspace, colors: DataFrame | None = None) -> DataFrame:
    """Each file's map of each day, all in one colour table.

    One row for each file and day present: height, width and ``pixels`` from
    the north-west, row by row. Without ``colors``, the classes are equally
    frequent among the valid values of all the file's days.
    """
    grids = ws.regular_grids.select("path", "dlat", "dlon", "ny", "nx")
    cells = ws.values.join(grids.select("path"), "path", "left_semi").select("path", "t", "y", "x", "value")
    if colors is None:
        colored = cells.join(classes.value_colors(cells, ws.raw.ramp_stops), ["path", "value"], "left")
    else:
        colored = classes.class_of(cells, colors, ["t", "y", "x"])
    zero = F.lit(0)
    row, col = windows.north_up_position(F.col("y"), F.col("x"), zero, F.col("ny") - 1, zero, F.col("nx") - 1)
    entry = F.struct((row * F.col("nx") + col).cast("int").alias("idx"), F.col("rgba").alias("value"))
    # Pixels are dealt before they are grouped: lists of parts of days would only fill memory.
    placed = colored.join(broadcast_if_small(grids, BROADCAST_FILES * PLAIN_ROWS), "path").select("path", "t", "ny", "nx", entry.alias("entry"))
    dealt = placed.repartition(tasks_for(ws.raw.grid_cells), "path", "t")
    packed = dealt.groupBy("path", "t", "ny", "nx").agg(F.collect_list("entry").alias("entries"))
    dense = scatter(packed, F.col("ny") * F.col("nx"), "long")
    return dense.select("path", "t", F.col("ny").alias("height"), F.col("nx").alias("width"), F.transform("pixels", lambda p: F.coalesce(p, F.lit(0).cast("long"))).alias("pixels"))
