"""Zone boxes and the index windows they cover on each grid.

Zones and grids are paired with an equi-join on coarse tiles of latitude
and longitude (longitude taken modulo 360), not a cross product: a zone is
only compared with the grids that share a tile with it. The exact window
arithmetic then runs on those candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcube.functions.geo import lit_d

# Width, in degrees, of the tiles used to pair zones with grids.
PAIR_TILE_DEG = 10.0

# Grid boxes are widened by this many steps before pairing: snapping a box
# outward reaches one step past the outer centres, and the shifted
# registration moves test points by at most one more step.
PAIR_MARGIN_STEPS = 2.5

REGISTRATIONS = ("center", "shifted")


def zone_envelope(zones: DataFrame) -> DataFrame:
    """Bounding box of each zone's outer ring, longitudes as given."""
    outer = F.get(F.col("rings"), 0)
    lons = F.transform(outer, lambda p: F.get(p, 0))
    lats = F.transform(outer, lambda p: F.get(p, 1))
    return zones.select(
        "zone_path",
        "ordinal",
        F.array_min(lons).alias("xmin"),
        F.array_min(lats).alias("ymin"),
        F.array_max(lons).alias("xmax"),
        F.array_max(lats).alias("ymax"),
    )


def _tiles(lo: F.Column, hi: F.Column, n_tiles: int, wrap: bool) -> F.Column:
    """Tile numbers covered by [lo, hi]; modulo ``n_tiles`` when ``wrap``."""
    a = F.floor(lo / lit_d(PAIR_TILE_DEG))
    b = F.floor(hi / lit_d(PAIR_TILE_DEG))
    if wrap:
        full = (b - a + 1) >= n_tiles
        seq = F.transform(F.sequence(a, F.greatest(a, b)), lambda i: F.pmod(i, F.lit(n_tiles)))
        return F.when(full, F.sequence(F.lit(0).cast("long"), F.lit(n_tiles - 1).cast("long"))).otherwise(seq)
    a = F.greatest(a, F.lit(0).cast("long"))
    b = F.least(b, F.lit(n_tiles - 1).cast("long"))
    return F.when(a <= b, F.sequence(a, b)).otherwise(F.array().cast("array<bigint>"))


def grid_zone_pairs(envelopes: DataFrame, grids: DataFrame) -> DataFrame:
    """Candidate (zone, grid) pairs whose boxes share a coarse tile.

    The result is a superset of the pairs with a window; the exact test is
    ``envelope_to_window``.
    """
    n_lat = int(180 / PAIR_TILE_DEG)
    n_lon = int(360 / PAIR_TILE_DEG)
    lat_last = F.col("lat0") + (F.col("ny") - 1) * F.col("dlat")
    lon_last = F.col("lon0") + (F.col("nx") - 1) * F.col("dlon")
    my = lit_d(PAIR_MARGIN_STEPS) * F.abs("dlat")
    mx = lit_d(PAIR_MARGIN_STEPS) * F.abs("dlon")
    g = grids.select(
        "path",
        _tiles(F.least("lat0", lat_last) - my + lit_d(90.0), F.greatest("lat0", lat_last) + my + lit_d(90.0), n_lat, False).alias("ty"),
        _tiles(F.least("lon0", lon_last) - mx, F.greatest("lon0", lon_last) + mx, n_lon, True).alias("tx"),
    )
    g = g.select("path", F.explode("ty").alias("ty"), "tx").select(
        "path", "ty", F.explode("tx").alias("tx")
    )
    z = envelopes.select(
        "zone_path",
        "ordinal",
        _tiles(F.col("ymin") + lit_d(90.0), F.col("ymax") + lit_d(90.0), n_lat, False).alias("ty"),
        _tiles(F.col("xmin"), F.col("xmax"), n_lon, True).alias("tx"),
    )
    z = z.select("zone_path", "ordinal", F.explode("ty").alias("ty"), "tx").select(
        "zone_path", "ordinal", "ty", F.explode("tx").alias("tx")
    )
    return z.join(g, ["ty", "tx"]).select("zone_path", "ordinal", "path").distinct()


def _snap(low: F.Column, high: F.Column, c0: F.Column, d: F.Column):
    u1 = (low - c0) / d
    u2 = (high - c0) / d
    return F.floor(F.least(u1, u2)), F.ceil(F.greatest(u1, u2))


def envelope_to_window(
    envelopes: DataFrame, grids: DataFrame, registration: str = "center"
) -> DataFrame:
    """Inclusive index windows around each zone box on each grid.

    One row per placement of the box (moved by whole turns) that meets the
    grid on both axes; ``turns`` says how many turns of 360 it was moved.
    With ``registration='shifted'`` the box is first moved one step west
    and half a step south, so the window holds every cell whose shifted
    test point can fall inside the zone.
    """
    pairs = grid_zone_pairs(envelopes, grids)
    e = envelopes.join(pairs, ["zone_path", "ordinal"]).join(grids, "path")
    if registration == "shifted":
        ox, oy = F.abs("dlon"), F.abs("dlat") / lit_d(2.0)
    elif registration == "center":
        ox, oy = lit_d(0.0), lit_d(0.0)
    else:
        raise ValueError(f"unknown registration {registration!r}")
    e = e.select(
        "zone_path",
        "ordinal",
        "path",
        "lat0",
        "dlat",
        "ny",
        "lon0",
        "dlon",
        "nx",
        (F.col("xmin") - ox).alias("bx0"),
        (F.col("xmax") - ox).alias("bx1"),
        (F.col("ymin") - oy).alias("by0"),
        (F.col("ymax") - oy).alias("by1"),
    )
    y0, y1 = _snap(F.col("by0"), F.col("by1"), F.col("lat0"), F.col("dlat"))
    e = e.withColumns({"ys": y0, "ye": y1}).where(
        (F.col("ye") >= 0) & (F.col("ys") <= F.col("ny") - 1)
    )
    w = F.col("lon0") - F.abs("dlon") / lit_d(2.0)
    k0 = F.floor((w - lit_d(360.0) - F.col("bx0")) / lit_d(360.0))
    e = e.withColumn("w", w).withColumn(
        "turns", F.explode(F.array(k0 - 1, k0, k0 + 1, k0 + 2, k0 + 3))
    )
    placed = F.col("bx0") + F.col("turns") * lit_d(360.0)
    e = e.where((placed >= F.col("w") - lit_d(360.0)) & (placed < F.col("w") + lit_d(360.0)))
    x0, x1 = _snap(
        placed, F.col("bx1") + F.col("turns") * lit_d(360.0), F.col("lon0"), F.col("dlon")
    )
    e = e.withColumns({"xs": x0, "xe": x1}).where(
        (F.col("xe") >= 0) & (F.col("xs") <= F.col("nx") - 1)
    )
    zero = F.lit(0).cast("long")

    def clip(c, n):
        return F.least(F.greatest(c, zero), F.col(n) - 1).cast("int")

    out = e.select(
        "zone_path",
        "ordinal",
        "path",
        clip(F.col("xs"), "nx").alias("x_start"),
        clip(F.col("xe"), "nx").alias("x_stop"),
        clip(F.col("ys"), "ny").alias("y_start"),
        clip(F.col("ye"), "ny").alias("y_stop"),
        F.col("turns").cast("int").alias("turns"),
    )
    return out.withColumns(
        {
            "n_cols": F.col("x_stop") - F.col("x_start") + 1,
            "n_rows": F.col("y_stop") - F.col("y_start") + 1,
        }
    )


WINDOW_COLUMNS = [
    "zone_path",
    "ordinal",
    "path",
    "x_start",
    "x_stop",
    "y_start",
    "y_stop",
    "n_cols",
    "n_rows",
]


def window_extent(windows: DataFrame, grids: DataFrame) -> DataFrame:
    """Geographic extent of each window, in both registrations."""
    g = windows.join(grids.select("path", "lat0", "dlat", "lon0", "dlon"), "path")

    def edges(c0, d, start, stop):
        a = F.col(c0) + F.col(start) * F.col(d)
        b = F.col(c0) + F.col(stop) * F.col(d)
        half = F.abs(d) / lit_d(2.0)
        return F.least(a, b) - half, F.greatest(a, b) + half

    west, east = edges("lon0", "dlon", "x_start", "x_stop")
    south, north = edges("lat0", "dlat", "y_start", "y_stop")
    base = g.select(
        "zone_path", "ordinal", "path", "x_start", west.alias("west"), south.alias("south"),
        east.alias("east"), north.alias("north"), F.abs("dlon").alias("sx"), (F.abs("dlat") / lit_d(2.0)).alias("sy"),
    )
    center = base.select(
        "zone_path", "ordinal", "path", "x_start", F.lit("center").alias("registration"),
        "west", "south", "east", "north",
    )
    shifted = base.select(
        "zone_path", "ordinal", "path", "x_start", F.lit("shifted").alias("registration"),
        (F.col("west") + F.col("sx")).alias("west"),
        (F.col("south") + F.col("sy")).alias("south"),
        (F.col("east") + F.col("sx")).alias("east"),
        (F.col("north") + F.col("sy")).alias("north"),
    )
    return center.unionByName(shifted)


def north_up_position(y: F.Column, x: F.Column, y_start: F.Column, y_stop: F.Column, x_start: F.Column, x_stop: F.Column) -> tuple[F.Column, F.Column]:
    """Row from the north and column from the west of a cell of an index window.

    Reads the grid's steps ``dlat`` and ``dlon``.
    """
    row = F.when(F.col("dlat") > 0, y_stop - y).otherwise(y - y_start)
    col = F.when(F.col("dlon") > 0, x - x_start).otherwise(x_stop - x)
    return row.cast("int"), col.cast("int")


def window_places(windows: DataFrame, grids: DataFrame) -> DataFrame:
    """Every cell of every window with its ``row`` and ``col``, north up.

    The columns of ``windows`` are kept.
    """
    placed = windows.join(grids.select("path", "dlat", "dlon"), "path")
    placed = placed.withColumn("y", F.explode(F.sequence("y_start", "y_stop"))).withColumn("x", F.explode(F.sequence("x_start", "x_stop")))
    row, col = north_up_position(*map(F.col, ("y", "x", "y_start", "y_stop", "x_start", "x_stop")))
    return placed.select(*windows.columns, "y", "x", row.alias("row"), col.alias("col"))
