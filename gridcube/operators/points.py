"""Requested points: parsing, the nearest cell, and daily point series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcube.functions.geo import decimal_text, into_frame, lit_d, nearest_index, signed_lon
from gridcube.operators.catalog import distinct_axes
from gridcube.session import broadcast_if_small

# Upper bound on requested point cells broadcast to every task.
BROADCAST_POINT_ROWS = 2_000_000

_MAX_DOUBLE = 1.7976931348623157e308


def distinct_requests(run_requests: DataFrame) -> DataFrame:
    """One row per request_id: repeated submissions are copies."""
    return run_requests.dropDuplicates(["request_id"])


def parse_points(run_requests: DataFrame) -> DataFrame:
    """Each request's ``"lat,lon"`` text as two checked doubles."""
    r = distinct_requests(run_requests)
    text = F.trim(F.col("lat_lon"))
    parts = F.split(text, ",", -1)
    lat = decimal_text(F.get(parts, 0))
    lon = decimal_text(F.get(parts, 1))
    ok = (
        (F.size(parts) == 2)
        & lat.between(lit_d(-90.0), lit_d(90.0))
        & lon.between(lit_d(-_MAX_DOUBLE), lit_d(_MAX_DOUBLE))
    )
    ok = F.coalesce(ok, F.lit(False))
    return r.select(
        "request_id",
        F.when(ok, lat).alias("lat"),
        F.when(ok, signed_lon(lon)).alias("lon"),
        ok.alias("valid"),
    )


def nearest_cell(points: DataFrame, requests: DataFrame, grids: DataFrame, nc_axes: DataFrame) -> DataFrame:
    """The cell whose centre is nearest each valid point of each report request.

    ``points`` comes from ``parse_points``; ``requests`` supplies
    (request_id, nc_path). Ties go north and east; points off the grid and
    files without a regular grid give no row.
    """
    req = distinct_requests(requests).where(F.col("program") == "report").select(
        "request_id", F.col("nc_path").alias("path")
    )
    p = points.where(F.col("valid")).join(req, "request_id")
    g = grids.where(F.col("regular")).select("path", "lat0", "dlat", "ny", "lon0", "dlon", "nx")
    p = p.join(g, "path")
    w = F.col("lon0") - F.abs("dlon") / lit_d(2.0)
    lon_f = into_frame(F.col("lon"), w)
    y = nearest_index(F.col("lat"), F.col("lat0"), F.col("dlat"))
    x = nearest_index(lon_f, F.col("lon0"), F.col("dlon"))
    p = p.select("request_id", "path", y.alias("y"), x.alias("x"), "ny", "nx")
    p = p.where(
        (F.col("y") >= 0) & (F.col("y") < F.col("ny")) & (F.col("x") >= 0) & (F.col("x") < F.col("nx"))
    ).select("request_id", "path", F.col("y").cast("int"), F.col("x").cast("int"))
    ax = distinct_axes(nc_axes)
    lat = ax.where(F.col("axis") == "lat").select("path", F.col("idx").alias("y"), F.col("coord").alias("lat"))
    lon = ax.where(F.col("axis") == "lon").select(
        "path", F.col("idx").alias("x"), signed_lon("coord").alias("lon")
    )
    return p.join(lat, ["path", "y"]).join(lon, ["path", "x"]).select(
        "request_id", "path", "y", "x", "lat", "lon"
    )


def sample_points(nearest: DataFrame, cells: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Daily value of each request's nearest cell, no interpolation.

    ``extra`` columns of ``nearest`` are carried through.
    """
    extra = extra or []
    n = broadcast_if_small(nearest.select("request_id", "path", "y", "x", *extra), BROADCAST_POINT_ROWS)
    # Below the latest-delivery aggregation, so that other cells never move.
    wanted = broadcast_if_small(nearest.select("path", "y", "x").distinct(), BROADCAST_POINT_ROWS)
    cells = cells.join(wanted, ["path", "y", "x"], "left_semi")
    j = cells.select("path", "t", "y", "x", "value").join(n, ["path", "y", "x"])
    return j.select("request_id", "t", "value", *extra)
