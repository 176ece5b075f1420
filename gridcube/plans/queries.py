"""Named queries over an archive folder.

Each function takes a session and the folder holding the raw tables and
returns a DataFrame plan over the whole tables. Jobs whose purpose is to
write a table write it below the session's shared warehouse folder and
return the table read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.operators import blocks, catalog, cells, classes, climate, coverage, points, render, tiles, windows
from gridcube.plans import jobs, maps, single
from gridcube.plans.workspace import Workspace
from gridcube.session import fresh_location
from gridcube.sources import zones as zone_source

# Default day of the one-day operators: the first day of each file.
DEFAULT_DAY = 0


# Headers ---------------------------------------------------------------


def grid_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog of every file variable, written as a table and read back."""
    ws = Workspace(spark, folder)
    return jobs.write_catalog(ws.raw, fresh_location(spark, "catalog")).table


def grid_axes(spark: SparkSession, folder: str) -> DataFrame:
    """Grid geometry of every file, written as a table and read back."""
    ws = Workspace(spark, folder)
    return jobs.write_grids(ws.raw, fresh_location(spark, "grids")).table


def select_variable(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's data variable."""
    return Workspace(spark, folder).selection.select("path", "var_index", "variable")


def fill_values(spark: SparkSession, folder: str) -> DataFrame:
    """Fill value of each data variable by name, with its attribute position."""
    return catalog.fill_values(Workspace(spark, folder).raw.nc_variables)


def wrap_longitude(spark: SparkSession, folder: str) -> DataFrame:
    """Stored longitudes in signed form and back in each file's frame."""
    ws = Workspace(spark, folder)
    return catalog.wrap_longitude(ws.raw.nc_axes, ws.grids)


# Cells -----------------------------------------------------------------


def ingest_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Curated cells, written partitioned by variable and path, read back."""
    ws = Workspace(spark, folder)
    return jobs.write_curated_cells(ws.raw, fresh_location(spark, "cells")).table


def quarantine_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Raw cell rows that cannot be curated, with the reason."""
    ws = Workspace(spark, folder)
    return cells.quarantine_cells(ws.raw.grid_cells, ws.raw.nc_variables)


def fill_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Latest delivery of every cell with fill values and NaN as nulls."""
    ws = Workspace(spark, folder)
    return cells.fill_to_null(ws.raw.grid_cells, ws.raw.nc_variables)


def late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Cells delivered more than once, with first and final values."""
    return cells.late_corrections(Workspace(spark, folder).raw.grid_cells)


def missing_cells_report(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, fill and NaN counts per file, variable and day."""
    ws = Workspace(spark, folder)
    return cells.missing_cells_report(ws.raw.grid_cells, ws.raw.nc_variables)


def file_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered days and cells of each data variable against its shape."""
    ws = Workspace(spark, folder)
    return cells.file_completeness(ws.raw.grid_cells, ws.raw.nc_variables)


def count_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct time steps delivered per file and variable."""
    ws = Workspace(spark, folder)
    return cells.count_steps(ws.raw.grid_cells, ws.raw.grid_tiles)


# Scans of curated cells ------------------------------------------------


def scan_timestep(spark: SparkSession, folder: str, day: int = DEFAULT_DAY) -> DataFrame:
    """Whole grid of one day for every file's data variable."""
    ws = Workspace(spark, folder)
    c = ws.selected.where(F.col("t") == day)
    return c.select("path", "variable", "y", "x", "lat", "lon", "value")


def _first_file(ws: Workspace) -> str | None:
    """The first file, by path, holding usable cells of its data variable.

    Looks at keys and headers only; no cell is curated for it.
    """
    usable = cells.usable_keys(ws.raw.grid_cells, ws.headers)
    return cells.selected_cells(usable, ws.selection).agg(F.min("path")).first()[0]


def scan_window(
    spark: SparkSession,
    folder: str,
    path: str | None = None,
    y_range: tuple[int, int] = (0, 2),
    x_range: tuple[int, int] = (1, 3),
) -> DataFrame:
    """One inclusive index rectangle of a file, every day.

    Without ``path``, the first file by path is read.
    """
    ws = Workspace(spark, folder)
    path = path if path is not None else _first_file(ws)
    c = ws.values.where(
        (F.col("path") == F.lit(path))
        & F.col("y").between(*y_range)
        & F.col("x").between(*x_range)
    )
    return c.select("t", "y", "x", "value")


def scan_cell(
    spark: SparkSession, folder: str, path: str | None = None, y: int = 1, x: int = 1
) -> DataFrame:
    """One cell of a file, every day. Without ``path``, the first file by path."""
    ws = Workspace(spark, folder)
    path = path if path is not None else _first_file(ws)
    c = ws.values.where((F.col("path") == F.lit(path)) & (F.col("y") == y) & (F.col("x") == x))
    return c.select("t", "value")


def first_tile(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of the earliest delivered day of each file's data variable."""
    ws = Workspace(spark, folder)
    sel = ws.values
    t0 = ws.days.groupBy("path").agg(F.min("t").alias("t"))
    return cells.join_files(cells.with_block(sel), t0, ["path", "t"], "left_semi").select("path", "t", "y", "x", "value")


def north_up(spark: SparkSession, folder: str) -> DataFrame:
    """Image position of every cell: north at the top, west at the left."""
    ws = Workspace(spark, folder)
    g = ws.regular_grids.select("path", "dlat", "dlon", "ny", "nx")
    c = cells.join_files(cells.with_block(ws.values), g, ["path"], "inner")
    row = F.when(F.col("dlat") > 0, F.col("ny") - 1 - F.col("y")).otherwise(F.col("y"))
    col = F.when(F.col("dlon") > 0, F.col("x")).otherwise(F.col("nx") - 1 - F.col("x"))
    return c.select("path", "t", row.cast("int").alias("row"), col.cast("int").alias("col"), "value")


def to_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each file-day of curated cells packed into a row-major tile."""
    ws = Workspace(spark, folder)
    return tiles.to_tiles(ws.values, ws.shapes)


# Summaries along time ----------------------------------------------------


def time_blocks(spark: SparkSession, folder: str, edge: int = blocks.EDGE) -> DataFrame:
    """Small blocks of cells that hold their whole year, written as a table."""
    ws = Workspace(spark, folder)
    places = blocks.block_starts(edge)
    packed = blocks.time_blocks(ws.values_together(["path", "variable", *places], places), ws.headers, edge)
    return jobs.written(blocks.stored_order(packed), fresh_location(spark, "time_blocks"))


def climate_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Frost and summer days, extremes, rain and dry spells, written as a table."""
    ws = Workspace(spark, folder)
    return jobs.written(climate.climate_indices(ws.values_together(cells.SERIES), ws.raw.nc_axes), fresh_location(spark, "climate_indices"))


def gap_free_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each cell's daily temperatures with missing days bridged, written as a table."""
    ws = Workspace(spark, folder)
    return jobs.written(climate.gap_free_series(ws.values_together(cells.SERIES), ws.headers), fresh_location(spark, "gap_free_series"))


def monthly_grids(spark: SparkSession, folder: str) -> DataFrame:
    """Each cell's mean, least and greatest value by month, written as a table."""
    ws = Workspace(spark, folder)
    return jobs.written(climate.monthly_grids(ws.values_together(cells.SERIES), ws.raw.nc_axes), fresh_location(spark, "monthly_grids"))


def regrid_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Second-layout tiles on the quarter-degree lattice, written as a table."""
    ws = Workspace(spark, folder)
    return jobs.written(climate.regrid_tiles(ws.tiles, ws.raw.nc_axes), fresh_location(spark, "regridded"))


# Zones -----------------------------------------------------------------


def read_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Every polygon of every zone file, written as a table and read back."""
    ws = Workspace(spark, folder)
    out = jobs.write_zones(ws.raw, fresh_location(spark, "zones")).table
    return out.select(*zone_source.ZONE_COLUMNS)


def first_zone(spark: SparkSession, folder: str) -> DataFrame:
    """The first polygon of each zone file."""
    return Workspace(spark, folder).first_zones


def zone_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box of each zone."""
    return Workspace(spark, folder).envelopes


def envelope_to_window(spark: SparkSession, folder: str) -> DataFrame:
    """Index window of each zone on each regular grid."""
    return Workspace(spark, folder).windows.select(*windows.WINDOW_COLUMNS)


def window_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Geographic extent of each window in both registrations."""
    ws = Workspace(spark, folder)
    return windows.window_extent(ws.windows, ws.regular_grids)


def zone_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Cells whose centres lie inside each zone, per grid."""
    return Workspace(spark, folder).coverage("center")


def zone_coverage_shifted(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage with each centre tested one step east and half a step north."""
    return Workspace(spark, folder).coverage("shifted")


def zone_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Covered cells per zone and grid in both registrations, and in both."""
    ws = Workspace(spark, folder)
    return coverage.zone_cell_counts(ws.coverage("center"), ws.coverage("shifted"))


def shared_zone_masks(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's mask once for each distinct grid, in runs of columns.

    The masks are written as a table, beside one that names each file's grid.
    """
    ws = Workspace(spark, folder)
    location = fresh_location(spark, "zone_masks")
    files = jobs.written(ws.shared_grids, f"{location}/grids")
    sizes = files.select("grid_path", "n_files").distinct()
    masks = ws.masks("center").join(sizes, "grid_path")
    return jobs.written(masks.select("zone_path", "ordinal", "grid_path", "y", "x_start", "x_stop", "n_files"), f"{location}/masks")


# Points ----------------------------------------------------------------


def parse_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's point as two checked doubles."""
    return Workspace(spark, folder).points


def nearest_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest grid cell of each report request's point."""
    return Workspace(spark, folder).nearest


def sample_points(spark: SparkSession, folder: str) -> DataFrame:
    """Daily series of each request's nearest cell."""
    ws = Workspace(spark, folder)
    return points.sample_points(ws.nearest, ws.values)


def point_series_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily series at the point of each report request whose zone file fails."""
    ws = Workspace(spark, folder)
    failed = ws.status.where(F.col("status").isin("bad_zone_file", "no_zone")).select("request_id", "status")
    placed = ws.nearest.join(failed, "request_id")
    return points.sample_points(placed, ws.values, ["status", "lat", "lon"]).select("request_id", "t", "status", "lat", "lon", "value")


# Tiles of the second layout -------------------------------------------


def ingest_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Valid tiles with fill values nulled, written and read back."""
    ws = Workspace(spark, folder)
    out = jobs.write_tiles(ws.raw, fresh_location(spark, "tiles")).table
    return out.select("path", "t", "n_rows", "n_cols", "pixels", "loaded_at")


def describe_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """One descriptive line per tile."""
    ws = Workspace(spark, folder)
    return tiles.describe_tiles(ws.raw.grid_tiles, ws.raw.nc_variables)


def tiles_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid tile exploded to cells."""
    return tiles.tiles_to_cells(Workspace(spark, folder).tiles)


def scan_time_range(
    spark: SparkSession, folder: str, n: int = tiles.DEFAULT_DUMP_TILES
) -> DataFrame:
    """Cells of the first ``n`` days of every second-layout file."""
    return tiles.scan_time_range(Workspace(spark, folder).tiles, n)


def rotate180(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid tile turned by 180 degrees."""
    return tiles.rotate180(Workspace(spark, folder).tiles)


def flip_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid tile mirrored left to right."""
    return tiles.flip_columns(Workspace(spark, folder).tiles)


def tile_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump request, the first N tiles described."""
    from gridcube.plans import report

    return report.tile_dump(Workspace(spark, folder))


# Colour classes ----------------------------------------------------------


def _day(ws: Workspace, day: int) -> DataFrame:
    return ws.values.where(F.col("t") == day)


def value_histogram(
    spark: SparkSession, folder: str, day: int = DEFAULT_DAY, n: int = classes.DEFAULT_BINS
) -> DataFrame:
    """Exact equal-width histogram, of ``n`` bins, of one day's valid values per file."""
    return classes.value_histogram(_day(Workspace(spark, folder), day), n)


def value_histogram_approx(spark: SparkSession, folder: str, day: int = DEFAULT_DAY) -> DataFrame:
    """Merge-nearest-bins histogram sketch of one day's valid values per file."""
    return classes.value_histogram_approx(_day(Workspace(spark, folder), day))


def quantile_breaks(
    spark: SparkSession, folder: str, day: int = DEFAULT_DAY, n: int = classes.DEFAULT_CLASSES
) -> DataFrame:
    """Exact limits of ``n`` equal-frequency classes of one day per file."""
    return classes.quantile_breaks(_day(Workspace(spark, folder), day), n)


def quantile_breaks_approx(
    spark: SparkSession, folder: str, day: int = DEFAULT_DAY, n: int = classes.DEFAULT_CLASSES
) -> DataFrame:
    """Approximate limits of ``n`` equal-frequency classes of one day per file."""
    return classes.quantile_breaks_approx(_day(Workspace(spark, folder), day), n)


def color_map(
    spark: SparkSession,
    folder: str,
    day: int = DEFAULT_DAY,
    n: int = classes.DEFAULT_CLASSES,
    ramp: str = classes.DEFAULT_RAMP,
) -> DataFrame:
    """Colour classes from a ramp spread over each file's ``n`` breaks."""
    ws = Workspace(spark, folder)
    return classes.color_map(classes.quantile_breaks(_day(ws, day), n), ws.raw.ramp_stops, ramp)


def colorize(spark: SparkSession, folder: str, day: int = DEFAULT_DAY) -> DataFrame:
    """Class and colour of every cell of one day."""
    ws = Workspace(spark, folder)
    return classes.quantile_colors(_day(ws, day), ws.raw.ramp_stops, ["y", "x"])


# Reports -----------------------------------------------------------------


def request_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each request can run, or the first reason it cannot."""
    from gridcube.plans import report

    return Workspace(spark, folder).status


def region_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per report request and day: zone min, mean, max and point value.

    The requested files' cells are curated once into a stored table, from
    which the report is computed, written below the session warehouse and
    read back; from the stored report the job writes the four series per
    request, and it also writes the three day-0 images per request and the
    status of every request.
    """
    from gridcube.plans import report

    ws = Workspace(spark, folder)
    location = fresh_location(spark, "region_report")
    # Curate the requested files' cells once; the series, point values and
    # images all read this stored table.
    requested = ws.requests.where(F.col("program") == report.REPORT).select(F.col("nc_path").alias("path"))
    ws.values.join(requested.distinct(), "path", "left_semi").write.mode("overwrite").parquet(
        f"{location}/cells"
    )
    ws.use_curated(spark.read.parquet(f"{location}/cells"))
    report.region_report(ws).write.mode("overwrite").parquet(f"{location}/report")
    stored = spark.read.parquet(f"{location}/report")
    report.write_series(report.series_report(stored), f"{location}/series")
    ws.status.write.mode("overwrite").parquet(f"{location}/status")
    render.write_images(spark, report.region_report_images(ws), f"{location}/images")
    return stored


def single_report(
    spark: SparkSession,
    folder: str,
    nc_path: str | None = None,
    zones_path: str | None = None,
    lat_lon: str | None = None,
) -> DataFrame:
    """Report on one grid file, one zone file and one ``"lat,lon"`` point.

    Without arguments, the inputs of the first request that can run. The
    series, the three images and the status are written as for
    ``region_report``, from which the rows differ only in having no request.
    Inputs that cannot run give no rows, and a status that says why.
    Only the given file's cells and the given zone file are read.
    """
    if nc_path is None:
        one = single.first_runnable(spark, folder)
    else:
        one = single.OneReport(spark, folder, nc_path, zones_path, lat_lon)
    return single.write_report(one, fresh_location(spark, "single_report")) if one else spark.createDataFrame([], single.SCHEMA)


def series_report(spark: SparkSession, folder: str) -> DataFrame:
    """The four series of every report request, written one file per list."""
    from gridcube.plans import report

    location = fresh_location(spark, "series")
    # The rows come from one table, not from the many files of the lists.
    stored = jobs.written(report.region_report(Workspace(spark, folder)), f"{location}/report")
    series = report.series_report(stored)
    report.write_series(series, f"{location}/lists")
    return series


def window_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """North-up window tile per report request and day."""
    from gridcube.plans import report

    return report.window_tiles(Workspace(spark, folder))


def masked_window_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """North-up window tile per request and day, blanked outside the zone."""
    from gridcube.plans import report

    return report.window_tiles(Workspace(spark, folder), masked=True)


def report_image_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Colour of every pixel of each report's three day-0 images."""
    from gridcube.plans import report

    return report.report_image_pixels(Workspace(spark, folder))


def region_report_images(spark: SparkSession, folder: str) -> DataFrame:
    """Three PNG images of day 0 per report request."""
    from gridcube.plans import report

    return report.region_report_images(Workspace(spark, folder))


def overview_image(spark: SparkSession, folder: str, day: int = DEFAULT_DAY) -> DataFrame:
    """North-up PNG of one day per file, coloured by quantile classes."""
    ws = Workspace(spark, folder)
    colored = classes.quantile_colors(_day(ws, day), ws.raw.ramp_stops, ["y", "x"])
    g = ws.regular_grids.select("path", "dlat", "dlon", "ny", "nx")
    px = colored.join(g, "path").select(
        "path",
        F.when(F.col("dlat") > 0, F.col("ny") - 1 - F.col("y")).otherwise(F.col("y")).cast("int").alias("row"),
        F.when(F.col("dlon") > 0, F.col("x")).otherwise(F.col("nx") - 1 - F.col("x")).cast("int").alias("col"),
        "rgba",
        F.col("nx").cast("int").alias("img_w"),
        F.col("ny").cast("int").alias("img_h"),
    )
    imgs = render.render_png(px, ["path"], "img_w", "img_h")
    return imgs.withColumn("t", F.lit(day))


def render_png(
    spark: SparkSession, folder: str, day: int = DEFAULT_DAY, kinds: tuple[str, ...] = maps.KINDS, colors: DataFrame | None = None
) -> DataFrame:
    """PNGs of one day: whole grids, zone windows, and windows masked by their zones.

    ``colors`` is a colour table (path, class_id, upper, rgba) to draw with, by
    default that of each file's own values of the day.
    """
    return maps.images(Workspace(spark, folder), day, kinds, colors)


def zone_window_images_pixels(spark: SparkSession, folder: str, day: int = DEFAULT_DAY, colors: DataFrame | None = None) -> DataFrame:
    """Every pixel of the images of zone windows masked by their zones."""
    ws = Workspace(spark, folder)
    return maps.image_pixels(ws, maps.colored_day(ws, day, colors), ("masked",)).select(*maps.ZONE_KEY, "x_start", "row", "col", "rgba")


def overview_image_pixels(spark: SparkSession, folder: str, day: int = DEFAULT_DAY, colors: DataFrame | None = None) -> DataFrame:
    """Every pixel of each file's whole map of one day."""
    ws = Workspace(spark, folder)
    return maps.image_pixels(ws, maps.colored_day(ws, day, colors), ("whole",)).select("path", "row", "col", "rgba")


def daily_map_frames(spark: SparkSession, folder: str, colors: DataFrame | None = None) -> DataFrame:
    """Each file's maps of all days in one colour table, for films and comparison.

    The frames are written as a table and as one PNG file for each day.
    """
    location = fresh_location(spark, "map_frames")
    frames = jobs.written(maps.day_frames(Workspace(spark, folder), colors), f"{location}/frames")
    images = render.image_names(frames.select("path", "t", render.png_of("pixels", "width").alias("png")), ["path", "t"])
    render.write_images(spark, images, f"{location}/images")
    return frames


def write_images(spark: SparkSession, folder: str, day: int = DEFAULT_DAY) -> DataFrame:
    """Write every file's overview PNG to a fresh folder; list what was written."""
    drawn = fresh_location(spark, "drawn")
    render.image_names(overview_image(spark, folder, day), ["path"]).write.parquet(drawn)
    imgs = spark.read.parquet(drawn)
    location = fresh_location(spark, "images")
    render.write_images(spark, imgs, location)
    return imgs.select("name", "width", "height", F.length("png").alias("n_bytes")).withColumn(
        "folder", F.lit(location)
    )


# Late deliveries and streams -------------------------------------------


def upsert_late_cells(spark: SparkSession, folder: str, cutoff: str = jobs.LATE_CUTOFF) -> DataFrame:
    """Curated table of early deliveries, upserted in place with later ones.

    The job keeps the counts of inserted and replaced keys beside the table.
    """
    ws = Workspace(spark, folder)
    table, _ = jobs.upsert_late_cells(ws.raw, fresh_location(spark, "late_cells"), cutoff)
    return table


def _source(folder: str, name: str) -> str:
    """Stream source for a raw table: a glob matching exactly its Parquet
    file or folder, since a file stream source needs a glob or a folder."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"
