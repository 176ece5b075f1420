"""Per-request reports: zonal and point series, window tiles and images.

Many requests share a file or a zone file (one shared zone file serves a
fifth of them). Work is therefore done once per distinct (file, zone)
pair or per distinct point cell, and joined back to the requests at the
end, so a popular file or zone costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcube.operators import classes, coverage, points, render, windows, zonal
from gridcube.operators.tiles import scatter
from gridcube.plans.workspace import Workspace
from gridcube.session import materialize_small

# Tasks that write lists, for each core.
TASKS_A_CORE = 4
REPORT = "report"
DUMP = "dump"
REPORT_SERIES = (("MINS", "zone_min"), ("MEANS", "zone_mean"), ("MAXS", "zone_max"), ("VALUES", "point_value"))


def request_status(ws: Workspace) -> DataFrame:
    """Whether each request can run, or the first reason it cannot."""
    r = ws.requests.select("request_id", "program", "nc_path", "zones_path")
    known = ws.raw.nc_variables.select(F.col("path").alias("nc_path")).distinct().withColumn("known", F.lit(True))
    has_var = ws.selection.select(F.col("path").alias("nc_path")).withColumn("has_var", F.lit(True))
    regular = ws.grids.select(F.col("path").alias("nc_path"), F.col("regular"))
    zone_files = ws.raw.zone_files.select(F.col("path").alias("zones_path")).withColumn("zf", F.lit(True))
    bad = ws.raw.zone_files.select(F.col("path").alias("zones_path")).join(
        ws.zones_quarantine.select(F.col("zone_path").alias("zones_path")), "zones_path", "left_semi"
    ).withColumn("unparsed", F.lit(True))
    has_zone = ws.first_zones.select(F.col("zone_path").alias("zones_path")).withColumn("has_zone", F.lit(True))
    pts = ws.points.select("request_id", "valid")
    cell = ws.nearest.select("request_id").withColumn("on_grid", F.lit(True))
    tiles = ws.raw.grid_tiles.select(F.col("path").alias("nc_path")).distinct().withColumn("has_tiles", F.lit(True))
    j = (
        r.join(known, "nc_path", "left")
        .join(has_var, "nc_path", "left")
        .join(regular, "nc_path", "left")
        .join(zone_files, "zones_path", "left")
        .join(bad, "zones_path", "left")
        .join(has_zone, "zones_path", "left")
        .join(pts, "request_id", "left")
        .join(cell, "request_id", "left")
        .join(tiles, "nc_path", "left")
    )
    report_status = (
        F.when(F.col("known").isNull(), "unknown_file")
        .when(F.col("has_var").isNull(), "no_variable")
        .when(~F.coalesce(F.col("regular"), F.lit(False)), "irregular_grid")
        .when(F.col("zf").isNull() | F.col("unparsed").isNotNull(), "bad_zone_file")
        .when(F.col("has_zone").isNull(), "no_zone")
        .when(~F.coalesce(F.col("valid"), F.lit(False)), "bad_point")
        .when(F.col("on_grid").isNull(), "off_grid")
        .otherwise("ok")
    )
    dump_status = F.when(F.col("has_tiles").isNull(), "unknown_file").otherwise("ok")
    status = F.when(F.col("program") == DUMP, dump_status).otherwise(report_status)
    return j.select("request_id", "program", status.alias("status"))


def _memo(ws: Workspace, key: str, build):
    """Build a request-scoped table once per workspace."""
    memo = ws.__dict__.setdefault("_report_memo", {})
    if key not in memo:
        memo[key] = build()
    return memo[key]


def _report_requests(ws: Workspace) -> DataFrame:
    """Report requests with a known regular file and a first polygon."""
    return _memo(ws, "requests", lambda: _build_report_requests(ws))


def _build_report_requests(ws: Workspace) -> DataFrame:
    r = ws.requests.where(F.col("program") == REPORT).select(
        "request_id", F.col("nc_path").alias("path"), F.col("zones_path").alias("zone_path")
    )
    known = ws.selection.select("path")
    regular = ws.regular_grids.select("path")
    fz = ws.first_zones.select("zone_path", "ordinal")
    out = r.join(known, "path", "left_semi").join(regular, "path", "left_semi").join(fz, "zone_path")
    return materialize_small(out)


def _requested_zones(ws: Workspace, req: DataFrame) -> DataFrame:
    """Only the zones some request uses, so geometry work follows demand."""
    return ws.zones.join(req.select("zone_path", "ordinal").distinct(), ["zone_path", "ordinal"], "left_semi")


def _requested_grids(ws: Workspace, req: DataFrame) -> DataFrame:
    return ws.regular_grids.join(req.select("path").distinct(), "path", "left_semi")


def _pair_coverage(ws: Workspace, req: DataFrame) -> DataFrame:
    """Centre coverage of each distinct requested (zone, file) pair."""
    every = _memo(ws, "coverage", lambda: _build_pair_coverage(ws, _report_requests(ws)))
    pairs = req.select("zone_path", "ordinal", "path").distinct()
    return every.join(pairs, ["zone_path", "ordinal", "path"], "left_semi")


def _build_pair_coverage(ws: Workspace, req: DataFrame) -> DataFrame:
    cov = coverage.zone_coverage(_requested_zones(ws, req), _requested_grids(ws, req), ws.axes, "center")
    pairs = req.select("zone_path", "ordinal", "path").distinct()
    return materialize_small(cov.join(pairs, ["zone_path", "ordinal", "path"], "left_semi"))


def _requested_cells(ws: Workspace, req: DataFrame) -> DataFrame:
    return ws.values.join(req.select("path").distinct(), "path", "left_semi")


def region_report(ws: Workspace) -> DataFrame:
    """Per report request and day: zone min, mean, max and the point value."""
    req = _report_requests(ws)
    cells = _requested_cells(ws, req)
    cov = _pair_coverage(ws, req)
    v = F.col("value")
    stats = (
        zonal.at_places(cells, cov)
        .groupBy("zone_path", "ordinal", "path", "t")
        .agg(
            F.count(v).alias("n_valid"),
            F.min(v).cast("double").alias("zone_min"),
            F.avg(v.cast("double")).alias("zone_mean"),
            F.max(v).cast("double").alias("zone_max"),
        )
    )
    days = ws.days.join(req.select("path").distinct(), "path", "left_semi").select("path", "t")
    near = ws.nearest.join(req.select("request_id"), "request_id", "left_semi")
    point = points.sample_points(near, cells).withColumnRenamed("value", "point_value")
    out = (
        req.join(days, "path")
        .join(stats, ["zone_path", "ordinal", "path", "t"], "left")
        .join(point, ["request_id", "t"], "left")
    )
    return out.select(
        "request_id",
        "t",
        F.coalesce("n_valid", F.lit(0).cast("long")).alias("n_valid"),
        "zone_min",
        "zone_mean",
        "zone_max",
        "point_value",
    )


def series_report(report: DataFrame) -> DataFrame:
    """The four daily series of each request in long form."""
    series = F.array(
        *(F.struct(F.lit(name).alias("series"), F.col(col).cast("double").alias("value")) for name, col in REPORT_SERIES)
    )
    return report.select("request_id", "t", F.explode(series).alias("s")).select("request_id", "s.series", "t", "s.value")


def write_series(series: DataFrame, location: str) -> None:
    """One CSV file per request and series, values in increasing day order.

    Hash partitioning on (request_id, series) puts each list in one task.
    The lists are small but many: the time goes into creating files, so tasks
    are not merged by size, and each list is written straight to its place,
    ``request_id=<id>/series=<name>/values.csv``.
    """
    spark = series.sparkSession
    tasks = TASKS_A_CORE * spark.sparkContext.defaultParallelism
    line = F.struct("t", F.to_csv(F.struct("t", "value")).alias("line"))
    lists = series.repartition(tasks, "request_id", "series").groupBy("request_id", "series").agg(F.sort_array(F.collect_list(line)).alias("days"))
    text = F.concat(F.lit("t,value\n"), F.array_join("days.line", "\n"), F.lit("\n"))
    name = F.format_string("request_id=%d/series=%s/values.csv", "request_id", "series")
    render.write_files(spark, lists.select(name.alias("name"), F.encode(text, "UTF-8").alias("content")), location)


# Window tiles and images -----------------------------------------------


def _tile_requests(ws: Workspace, status: DataFrame | None = None) -> DataFrame:
    """Report requests that can produce window tiles (status ok, bad_point, off_grid)."""
    if status is None:
        return _memo(ws, "tile_requests", lambda: _build_tile_requests(ws, ws.status))
    return _build_tile_requests(ws, status)


def _build_tile_requests(ws: Workspace, status: DataFrame) -> DataFrame:
    keep = status.where(F.col("status").isin("ok", "bad_point", "off_grid")).select("request_id")
    return materialize_small(_report_requests(ws).join(keep, "request_id", "left_semi"))


def _request_windows(ws: Workspace, req: DataFrame) -> DataFrame:
    every = _memo(ws, "windows", lambda: _build_request_windows(ws, _report_requests(ws)))
    pairs = req.select("zone_path", "ordinal", "path").distinct()
    return every.join(pairs, ["zone_path", "ordinal", "path"], "left_semi")


def _build_request_windows(ws: Workspace, req: DataFrame) -> DataFrame:
    env = windows.zone_envelope(_requested_zones(ws, req))
    w = windows.envelope_to_window(env, _requested_grids(ws, req))
    pairs = req.select("zone_path", "ordinal", "path").distinct()
    return materialize_small(w.join(pairs, ["zone_path", "ordinal", "path"], "left_semi"))


def _oriented(cells: DataFrame, wins: DataFrame, grids: DataFrame, coverage: DataFrame | None = None) -> DataFrame:
    """Window cells with their north-up (row, col) inside each window.

    With ``coverage``, only the cells inside each window's zone.
    """
    g = grids.select("path", "dlat", "dlon")
    wc = wins.join(g, "path").select(
        "zone_path", "ordinal", "path", "x_start", "x_stop", "y_start", "y_stop", "n_rows", "n_cols", "dlat", "dlon"
    )
    wcells = zonal.window_cells(wins).join(wc, ["zone_path", "ordinal", "path", "x_start"])
    row = F.when(F.col("dlat") > 0, F.col("y_stop") - F.col("y")).otherwise(F.col("y") - F.col("y_start"))
    col = F.when(F.col("dlon") > 0, F.col("x") - F.col("x_start")).otherwise(F.col("x_stop") - F.col("x"))
    wcells = wcells.select(
        "zone_path", "ordinal", "path", "x_start", "y", "x", "n_rows", "n_cols",
        row.cast("int").alias("row"), col.cast("int").alias("col"),
    )
    if coverage is not None:
        wcells = wcells.join(coverage, [*WINDOW_KEY, "y", "x"], "left_semi")
    wcells = zonal.broadcast_if_small(wcells, zonal.BROADCAST_GEOMETRY_ROWS)
    cells = zonal.cells_at(cells, wcells)
    return cells.select("path", "t", "y", "x", "value").join(wcells, ["path", "y", "x"])


def _pack_windows(oriented: DataFrame, days: DataFrame, wins: DataFrame) -> DataFrame:
    key = ["zone_path", "ordinal", "path", "x_start", "t"]
    idx = (F.col("row") * F.col("n_cols") + F.col("col")).cast("int")
    grouped = oriented.groupBy(*key).agg(
        F.collect_list(F.struct(idx.alias("idx"), "value")).alias("entries")
    )
    frame = wins.select("zone_path", "ordinal", "path", "x_start", "n_rows", "n_cols").join(days, "path")
    none = F.array().cast("array<struct<idx:int,value:float>>")
    full = frame.join(grouped, key, "left").withColumn("entries", F.coalesce("entries", none))
    size = (F.col("n_rows") * F.col("n_cols")).cast("int")
    return scatter(full, size).select(*key, "n_rows", "n_cols", "pixels")


def window_tiles(ws: Workspace, masked: bool = False, status: DataFrame | None = None) -> DataFrame:
    """Per request, window and day: the north-up tile of the window's values.

    With ``masked`` every cell whose centre is outside the zone is null.
    """
    req = _tile_requests(ws, status)
    cells = _requested_cells(ws, req)
    wins = _request_windows(ws, req)
    # A masked cell has no entry in its tile, like a missing one.
    o = _oriented(cells, wins, ws.regular_grids, _pair_coverage(ws, req) if masked else None)
    days = ws.days.join(req.select("path").distinct(), "path", "left_semi").select("path", "t")
    packed = _pack_windows(o, days, wins)
    out = req.join(packed, ["zone_path", "ordinal", "path"])
    return out.select("request_id", "x_start", "t", "n_rows", "n_cols", "pixels")


WINDOW_KEY = ["zone_path", "ordinal", "path"]


def _image_pixels(ws: Workspace, req: DataFrame, day: int, n: int, ramp: str) -> tuple[DataFrame, DataFrame]:
    """Pixels of every distinct image that the requests need, with its size.

    The first table has the whole images, by path; the second the clipped and
    masked ones, by zone, file and placement. All take the colours of the
    whole grid's classes.
    """
    cells = _requested_cells(ws, req).where(F.col("t") == day)
    colored = classes.quantile_colors(cells, ws.raw.ramp_stops, ["y", "x"], n, ramp).select("path", "y", "x", "rgba")

    g = ws.regular_grids.select("path", "dlat", "dlon", "ny", "nx")
    whole = colored.join(g, "path").select(
        "path",
        F.lit("whole").alias("image"),
        F.lit(0).alias("x_start"),
        F.when(F.col("dlat") > 0, F.col("ny") - 1 - F.col("y")).otherwise(F.col("y")).cast("int").alias("row"),
        F.when(F.col("dlon") > 0, F.col("x")).otherwise(F.col("nx") - 1 - F.col("x")).cast("int").alias("col"),
        "rgba",
        F.col("nx").alias("image_width"),
        F.col("ny").alias("image_height"),
    )

    o = _oriented(colored.withColumn("t", F.lit(day)).withColumnRenamed("rgba", "value"), _request_windows(ws, req), ws.regular_grids)
    cov = _pair_coverage(ws, req).withColumn("inside", F.lit(True))
    blanked = F.when(F.col("inside"), F.col("value")).otherwise(F.lit(0).cast("long"))
    images = F.array(
        F.struct(F.lit("clipped").alias("image"), F.col("value").alias("rgba")),
        F.struct(F.lit("masked").alias("image"), blanked.alias("rgba")),
    )
    windowed = o.join(cov, [*WINDOW_KEY, "y", "x"], "left").select(
        *WINDOW_KEY, "x_start", "row", "col", F.col("n_cols").alias("image_width"), F.col("n_rows").alias("image_height"), F.explode(images).alias("i")
    )
    return whole, windowed.select(*WINDOW_KEY, "i.image", "x_start", "row", "col", "i.rgba", "image_width", "image_height")


def report_image_pixels(
    ws: Workspace,
    day: int = 0,
    n: int = classes.DEFAULT_CLASSES,
    ramp: str = classes.DEFAULT_RAMP,
    status: DataFrame | None = None,
) -> DataFrame:
    """Colour of every pixel of each request's whole, clipped and masked image."""
    req = _tile_requests(ws, status)
    whole, windowed = _image_pixels(ws, req, day, n, ramp)
    columns = ["request_id", "image", "x_start", "row", "col", "rgba"]
    return req.join(whole, "path").select(*columns).unionByName(req.join(windowed, WINDOW_KEY).select(*columns))


def region_report_images(ws: Workspace, status: DataFrame | None = None) -> DataFrame:
    """Per report request: PNGs of day 0, whole, clipped and masked.

    An image that several requests share is drawn once.
    """
    req = _tile_requests(ws, status)
    whole, windowed = _image_pixels(ws, req, 0, classes.DEFAULT_CLASSES, classes.DEFAULT_RAMP)
    size = ("image_width", "image_height")
    columns = ["request_id", "image", "x_start", "width", "height", "png"]
    imgs = req.join(render.render_png(whole, ["path", "image", "x_start"], *size), "path").select(*columns)
    imgs = imgs.unionByName(
        req.join(render.render_png(windowed, [*WINDOW_KEY, "image", "x_start"], *size), WINDOW_KEY).select(*columns)
    )
    return render.image_names(imgs, ["request_id", "image", "x_start"]).select(
        "request_id", "image", "x_start", "name", "width", "height", "png"
    )


def tile_dump(ws: Workspace, default_tiles: int = 7) -> DataFrame:
    """Per dump request: size, valid count and range of each of the first N tiles."""
    from gridcube.operators.tiles import latest_tiles, tile_fill

    req = ws.requests.where(F.col("program") == DUMP).select(
        "request_id", F.col("nc_path").alias("path"), F.coalesce("n_tiles", F.lit(default_tiles)).alias("n")
    )
    t = latest_tiles(ws.raw.grid_tiles.join(req.select("path").distinct(), "path", "left_semi"))
    fill = tile_fill(ws.raw.nc_variables).where(F.col("var_index") == 1).select("path", "fill_value")
    t = t.join(fill, "path", "left").where(
        F.col("pixels").isNotNull() & (F.size("pixels") == F.col("n_rows") * F.col("n_cols"))
    )
    ok = F.filter("pixels", lambda p: ~(F.isnan(p) | (p == F.col("fill_value")).eqNullSafe(True)))
    d = t.select("path", "t", "n_rows", "n_cols", ok.alias("ok")).select(
        "path",
        "t",
        "n_rows",
        "n_cols",
        F.size("ok").cast("long").alias("n_valid"),
        F.array_min("ok").alias("min_value"),
        F.array_max("ok").alias("max_value"),
    )
    out = req.join(d, "path").where(F.col("t") < F.col("n"))
    return out.select("request_id", "t", "n_rows", "n_cols", "n_valid", "min_value", "max_value")
