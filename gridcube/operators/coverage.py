"""Which grid cells lie inside each zone polygon.

Coverage is computed once per (zone, grid), never per day, with the
even-odd rule and no geometry library:

1. every ring becomes edges, an unclosed ring closed from last to first;
2. each edge meets the grid rows whose test latitude it straddles (one
   endpoint strictly above, the other at or below), found by index
   arithmetic and confirmed against the stored latitudes;
3. per zone and row, the crossing longitudes are sorted and paired, so a
   test longitude is inside when it lies in [left, right) of a pair;
4. each pair becomes a short range of candidate columns, confirmed against
   the stored longitudes.

The work grows with the polygon's perimeter and covered area, not with the
size of the grid or the number of days. Centres on a west or south edge
are in, those on an east or north edge are out, holes are excluded and the
winding does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcube.functions.geo import lit_d, signed_lon
from gridcube.operators.catalog import distinct_axes
from gridcube.operators.windows import envelope_to_window, zone_envelope

COVERAGE_COLUMNS = ["zone_path", "ordinal", "path", "y", "x"]


def zone_edges(zones: DataFrame) -> DataFrame:
    """One row per non-horizontal edge of every ring of every zone."""
    r = zones.select("zone_path", "ordinal", F.posexplode("rings").alias("ring_no", "ring"))
    pts = F.filter(F.col("ring"), lambda p: (F.size(p) >= 2) & p.isNotNull())
    r = r.select("zone_path", "ordinal", "ring_no", pts.alias("ring")).where(F.size("ring") >= 2)
    first = F.get(F.col("ring"), 0)
    last = F.get(F.col("ring"), F.size("ring") - 1)
    closed = F.when(
        (F.get(first, 0) == F.get(last, 0)) & (F.get(first, 1) == F.get(last, 1)), F.col("ring")
    ).otherwise(F.concat(F.col("ring"), F.array(first)))
    r = r.select("zone_path", "ordinal", "ring_no", closed.alias("ring"))
    n = F.size("ring")
    edges = F.arrays_zip(
        F.slice("ring", 1, n - 1).alias("a"), F.slice("ring", 2, n - 1).alias("b")
    )
    e = r.select("zone_path", "ordinal", F.explode(edges).alias("e"))
    e = e.select(
        "zone_path",
        "ordinal",
        F.get(F.col("e.a"), 0).alias("x1"),
        F.get(F.col("e.a"), 1).alias("y1"),
        F.get(F.col("e.b"), 0).alias("x2"),
        F.get(F.col("e.b"), 1).alias("y2"),
    )
    return e.where(F.col("y1") != F.col("y2"))


def _offsets(registration: str):
    if registration == "center":
        return lit_d(0.0), lit_d(0.0)
    if registration == "shifted":
        return F.abs("dlon"), F.abs("dlat") / lit_d(2.0)
    raise ValueError(f"unknown registration {registration!r}")


def _index_range(lo: F.Column, hi: F.Column, c0: F.Column, d: F.Column):
    """Indices whose lattice centre may fall in [lo, hi], one index of slack."""
    u1 = (lo - c0) / d
    u2 = (hi - c0) / d
    return F.floor(F.least(u1, u2)) - 1, F.ceil(F.greatest(u1, u2)) + 1


def zone_coverage(
    zones: DataFrame,
    grids: DataFrame,
    nc_axes: DataFrame,
    registration: str = "center",
    windows: DataFrame | None = None,
) -> DataFrame:
    """Cells (y, x) of each regular grid whose test point is inside each zone.

    ``registration='center'`` tests the cell centre; ``'shifted'`` tests a
    point one longitude step east and half a latitude step north of it.
    ``windows``, when given, are the zones' windows for that registration
    (with their ``turns``), so they are not computed again.
    """
    grids = grids.where(F.col("regular"))
    if windows is None:
        windows = envelope_to_window(zone_envelope(zones), grids, registration)
    g = grids.select("path", "lat0", "dlat", "lon0", "dlon")
    ox, oy = _offsets(registration)
    win = windows.join(g, "path").select(
        "zone_path", "ordinal", "path", "x_start", "x_stop", "y_start", "y_stop", "turns",
        "lat0", "dlat", "lon0", "dlon", ox.alias("ox"), oy.alias("oy"),
    )
    ax = distinct_axes(nc_axes)
    lat = ax.where(F.col("axis") == "lat").select(
        "path", F.col("idx").alias("y"), F.col("coord").alias("lat")
    )
    lon = ax.where(F.col("axis") == "lon").select(
        "path", F.col("idx").alias("x"), signed_lon("coord").alias("lon")
    )

    # Edges to the rows they may straddle, then the exact straddle test.
    e = zone_edges(zones).join(win, ["zone_path", "ordinal"])
    ylo, yhi = F.least("y1", "y2"), F.greatest("y1", "y2")
    r0, r1 = _index_range(ylo - F.col("oy"), yhi - F.col("oy"), F.col("lat0"), F.col("dlat"))
    r0 = F.greatest(r0, F.col("y_start").cast("long"))
    r1 = F.least(r1, F.col("y_stop").cast("long"))
    e = e.where(r0 <= r1).withColumn("y", F.explode(F.sequence(r0, r1)))
    e = e.withColumn("y", F.col("y").cast("int"))
    e = e.join(lat, ["path", "y"])
    py = F.col("lat") + F.col("oy")
    e = e.where((ylo <= py) & (py < yhi))
    xc = F.col("x1") + (py - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    row_key = ["zone_path", "ordinal", "path", "x_start", "y"]
    crossings = e.select(
        *row_key, "x_stop", "turns", "lon0", "dlon", "ox", xc.alias("xc")
    )

    # Sort and pair the crossings of each row: [xs[0], xs[1]), [xs[2], xs[3]) ...
    rows = crossings.groupBy(*row_key, "x_stop", "turns", "lon0", "dlon", "ox").agg(
        F.sort_array(F.collect_list("xc")).alias("xs")
    )
    n_pairs = F.floor((F.size("xs") + 1) / 2)
    spans = F.transform(
        F.sequence(F.lit(0).cast("long"), n_pairs - 1),
        lambda i: F.struct(
            F.get(F.col("xs"), (2 * i).cast("int")).alias("a"),
            F.get(F.col("xs"), (2 * i + 1).cast("int")).alias("b"),
        ),
    )
    s = rows.select(
        *row_key, "x_stop", "turns", "lon0", "dlon", "ox", F.explode(spans).alias("s")
    ).select(*row_key, "x_stop", "turns", "lon0", "dlon", "ox", "s.a", "s.b")

    # Candidate columns of each span in the window's placement, then the
    # exact test on the stored longitude.
    shift = F.col("turns") * lit_d(360.0) - F.col("ox")
    hi_edge = F.coalesce(F.col("b"), F.col("a") + lit_d(720.0))
    c0, c1 = _index_range(F.col("a") + shift, hi_edge + shift, F.col("lon0"), F.col("dlon"))
    c0 = F.greatest(c0, F.col("x_start").cast("long"))
    c1 = F.least(c1, F.col("x_stop").cast("long"))
    cand = s.where(c0 <= c1).withColumn("x", F.explode(F.sequence(c0, c1)))
    cand = cand.withColumn("x", F.col("x").cast("int"))
    cand = cand.join(lon, ["path", "x"])
    px = F.col("lon") + F.col("ox")
    inside = (F.col("a") <= px) & (F.col("b").isNull() | (px < F.col("b")))
    return cand.where(inside).select(*COVERAGE_COLUMNS).distinct()


def zone_cell_counts(center: DataFrame, shifted: DataFrame) -> DataFrame:
    """Covered cells per zone and grid under both registrations, and in both."""
    key = ["zone_path", "ordinal", "path", "y", "x"]
    c = center.select(*key).withColumn("in_c", F.lit(1))
    s = shifted.select(*key).withColumn("in_s", F.lit(1))
    both = c.join(s, key, "full")
    return both.groupBy("zone_path", "ordinal", "path").agg(
        F.count("in_c").alias("n_center"),
        F.count("in_s").alias("n_shifted"),
        F.count(F.when(F.col("in_c").isNotNull() & F.col("in_s").isNotNull(), 1)).alias("n_both"),
    )


def coverage_runs(coverage: DataFrame) -> DataFrame:
    """Covered cells as unbroken runs of columns: (zone, path, y, x_start, x_stop)."""
    row = ["zone_path", "ordinal", "path", "y"]
    run = F.col("x") - F.row_number().over(Window.partitionBy(*row).orderBy("x"))
    return coverage.withColumn("run", run).groupBy(*row, "run").agg(F.min("x").alias("x_start"), F.max("x").alias("x_stop")).drop("run")


def unfolded(masks: DataFrame, files: DataFrame) -> DataFrame:
    """Covered cells of every file from the runs of its grid.

    ``masks`` name their grid ``grid_path``; ``files`` says which files are on it.
    """
    cells = masks.join(files.select("path", "grid_path"), "grid_path")
    return cells.select("zone_path", "ordinal", "path", "y", F.explode(F.sequence("x_start", "x_stop")).alias("x")).select(*COVERAGE_COLUMNS)
