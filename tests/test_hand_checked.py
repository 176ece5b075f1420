"""A made-up archive of one 2 x 3 grid with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from compare import compare_rows

from gridcube.operators import classes, render, tiles
from gridcube.plans import jobs, queries
from gridcube.plans.reference_sql import INGEST_CELLS_SQL
from gridcube.sources.tables import Archive

FILE = "s3://made-up/tasmin_day_model_scenario_run_2000.nc"
ZONES = "s3://made-up/zones.geojson"
FILL = 1e20
EARLY, LATE = dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 9)

# One box around the centres of columns 0 and 1; longitudes are stored as 0 to 360.
BOX = [[-160.0, 10.0], [-159.5, 10.0], [-159.5, 10.5], [-160.0, 10.5], [-160.0, 10.0]]


def cells():
    """Day 0 whole, day 1 corrected later, day 2 without its last column."""
    day0 = [(FILE, "tasmin", 0, y, x, float(3 * y + x + 1), EARLY) for y in range(2) for x in range(3)]
    day0[-1] = (FILE, "tasmin", 0, 1, 2, FILL, EARLY)
    day1 = [(FILE, "tasmin", 1, y, x, 10.0, EARLY) for y in range(2) for x in range(3)]
    again = [(FILE, "tasmin", 1, y, x, 20.0 if (y, x) == (0, 0) else 10.0, LATE) for y in range(2) for x in range(3)]
    day2 = [(FILE, "tasmin", 2, y, x, float("nan") if y else 7.0, EARLY) for y in range(2) for x in range(2)]
    return day0 + day0[:2] + day1 + again + day2 + [("s3://made-up/unknown.nc", "pr", 0, 0, 0, 1.0, EARLY), (FILE, "tasmin", 3, 0, 0, 1.0, EARLY)]


@pytest.fixture(scope="module")
def archive(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archive"))
    feature = {"type": "Feature", "properties": {"name": "box"}, "geometry": {"type": "Polygon", "coordinates": [BOX]}}
    attrs = [("units", "K"), ("_FillValue", " 1E20")]
    made = {
        "nc_variables": (
            [(FILE, 0, "lat", "double", ["lat"], [2], []), (FILE, 1, "tasmin", "float", ["time", "lat", "lon"], [3, 2, 3], attrs)],
            "path string, var_index int, name string, dtype string, dims array<string>, shape array<bigint>, attrs array<struct<name string, value string>>",
        ),
        "nc_axes": (
            [(FILE, "lat", k, 10.125 + k / 4) for k in range(2)] + [(FILE, "lon", k, 200.125 + k / 4) for k in range(3)] + [(FILE, "time", k, k + 0.5) for k in range(3)],
            "path string, axis string, idx int, coord double",
        ),
        "grid_cells": (cells(), "path string, variable string, t int, y int, x int, value float, loaded_at timestamp"),
        "grid_tiles": ([], "path string, var_index int, t int, n_rows int, n_cols int, pixels array<float>, loaded_at timestamp"),
        "zone_files": ([(ZONES, json.dumps({"type": "FeatureCollection", "features": [feature]}), EARLY)], "path string, body string, modified_at timestamp"),
        "run_requests": (
            [(7, "report", FILE, ZONES, "10.3, -159.6", None, EARLY), (8, "report", "nowhere.nc", ZONES, "1,1", None, EARLY), (9, "report", FILE, ZONES, "80,0", None, EARLY)],
            "request_id bigint, program string, nc_path string, zones_path string, lat_lon string, n_tiles int, submitted_at timestamp",
        ),
    }
    for name, (rows, schema) in made.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{small}/ramp_stops.parquet").write.parquet(f"{folder}/ramp_stops.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_curated_cells(spark, archive):
    got = {(r["t"], r["y"], r["x"]): (r["lat"], r["lon"], r["value"]) for r in queries.ingest_cells(spark, archive).collect()}
    assert len(got) == 16
    assert got[0, 0, 0] == (10.125, -159.875, 1.0) and got[0, 1, 2] == (10.375, -159.375, None)
    assert got[1, 0, 0][2] == 20.0 and got[1, 1, 1][2] == 10.0 and got[2, 1, 0][2] is None
    reasons = rows(queries.quarantine_cells(spark, archive), "path", "t", "reason")
    assert reasons == [(FILE, 3, "outside_shape"), ("s3://made-up/unknown.nc", 0, "no_header")]


def test_headers_and_completeness(spark, archive):
    grid = queries.grid_axes(spark, archive).first()
    assert (grid["lat0"], grid["dlat"], grid["ny"], grid["lon0"], grid["dlon"], grid["nx"], grid["regular"]) == (10.125, 0.25, 2, -159.875, 0.25, 3, True)
    done = queries.file_completeness(spark, archive).where(f"path = '{FILE}'").first()
    assert (done["days_expected"], done["days_incomplete"], done["first_missing_day"]) == (3, 2, None)
    changed = rows(queries.late_corrections(spark, archive).where("changed"), "t", "y", "x", "first_value", "final_value")
    assert changed == [(1, 0, 0, 10.0, 20.0)] and queries.late_corrections(spark, archive).count() == 6


def test_north_up(spark, archive):
    top = queries.north_up(spark, archive).where("t = 0 and row = 0")
    assert rows(top, "col", "value") == [(0, 4.0), (1, 5.0), (2, None)]


def test_report_images(spark, archive):
    drawn = {r["image"]: r for r in queries.region_report_images(spark, archive).where("request_id = 7").collect()}
    images = {name: render.decode_png(bytes(r["png"])) for name, r in drawn.items()}
    whole = images["whole"]
    assert whole.shape == (2, 3) and whole[0, 2] == 0  # the fill value is transparent
    assert len(set(whole.ravel().tolist())) == 6
    assert all((images[k][:, :2] == whole[:, :2]).all() for k in ("clipped", "masked"))
    assert (images["masked"][:, 2:] == 0).all()


def test_updates_add_up(spark, small, scratch):
    """Two different updates to one table give the same cells as one ingestion."""
    raw = Archive(spark, small)
    third = [raw.grid_cells.where(f"pmod(t, 3) = {k}") for k in range(3)]
    jobs.write_curated_cells(raw, scratch, third[0])
    counts = [jobs.upsert_cells(raw, scratch, part) for part in (third[1], third[2], third[2])]
    assert counts[1] == counts[2] and all(c.inserted > 0 and c.replaced == 0 for c in counts)
    assert compare_rows(jobs.read_curated(spark, scratch), small, INGEST_CELLS_SQL) == []
    assert spark.read.parquet(f"{scratch}/updates").count() == 2


def test_approximate_breaks_use_every_class(spark):
    day = spark.range(100_000).selectExpr("'f' as path", "cast(pmod(id * 7919, 100000) as float) as value")
    breaks = [r["break_value"] for r in classes.quantile_breaks_approx(day).orderBy("k").collect()]
    assert len(breaks) == 32768 and len(set(breaks)) > 30_000
    assert all(abs(b + 1 - 100_000 * (k + 1) / 32768) <= 101 for k, b in enumerate(breaks))


def test_large_tiles_pack(spark):
    """A hundred thousand cells, which any quadratic step would take minutes for."""
    cells = spark.range(100_000).selectExpr("'f' as path", "'v' as variable", "0 as t", "cast(id div 400 as int) as y", "cast(id % 400 as int) as x", "cast(id as float) as value")
    shapes = spark.createDataFrame([("f", "v", 250, 401)], "path string, variable string, ny int, nx int")
    pixels = tiles.to_tiles(cells, shapes).first()["pixels"]
    assert len(pixels) == 250 * 401 and pixels[400] is None and pixels[401] == 400.0
