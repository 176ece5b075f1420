"""Zone coverage, windows and points on small grids built by the tests."""

from __future__ import annotations

import json

import numpy as np

from gridcube.operators import catalog, coverage, points, windows
from gridcube.sources import zones as zone_source

# A 10 x 15 grid of 0.25 degree cells stored with 0-360 longitudes.
NY, NX = 10, 15
LAT0, LON0_STORED = 36.125, 235.125

ZONES = {
    "concave": [[[-124.3, 36.55], [-122.2, 36.45], [-122.05, 37.95], [-123.1, 37.2], [-124.2, 38.05], [-124.3, 36.55]]],
    "holed": [
        [[-124.05, 36.3], [-122.3, 36.3], [-122.3, 37.8], [-124.05, 37.8], [-124.05, 36.3]],
        [[-123.55, 36.8], [-122.8, 36.8], [-122.8, 37.3], [-123.55, 37.3], [-123.55, 36.8]],
    ],
    "on_edge": [[[-124.625, 36.375], [-124.125, 36.375], [-124.125, 36.875], [-124.625, 36.875], [-124.625, 36.375]]],
    "overhang": [[[-121.9, 37.9], [-120.9, 37.9], [-120.9, 39.0], [-121.9, 39.0], [-121.9, 37.9]]],
    "sliver": [[[-123.05, 36.95], [-122.95, 36.95], [-123.0, 37.05], [-123.05, 36.95]]],
    "outside": [[[10, 50], [11, 50], [11, 51], [10, 50]]],
    "unclosed": [[[-124.3, 36.55], [-122.2, 36.45], [-122.05, 37.95]]],
}


def axes_df(spark, path="grid.nc"):
    rows = [(path, "lat", i, LAT0 + 0.25 * i) for i in range(NY)]
    rows += [(path, "lon", i, LON0_STORED + 0.25 * i) for i in range(NX)]
    rows += [(path, "time", i, 0.5 + i) for i in range(3)]
    return spark.createDataFrame(rows, "path string, axis string, idx int, coord double")


def zone_file(features) -> str:
    # A leading Point feature that zone reading must skip, made up for the test.
    feats = [{"type": "Feature", "geometry": {"type": "Point", "coordinates": [0, 0]}}]
    for name, rings in features.items():
        feats.append({"type": "Feature", "id": name, "properties": {"name": name},
                      "geometry": {"type": "Polygon", "coordinates": rings}})
    return json.dumps({"type": "FeatureCollection", "features": feats})


def zones_df(spark, features=ZONES):
    zf = spark.createDataFrame([("zones.geojson", zone_file(features))], "path string, body string")
    return zone_source.read_zones(zf)


def brute_force(rings, shift=(0.0, 0.0)):
    """Even-odd test of every centre against every edge, in plain Python."""
    inside = set()
    for y in range(NY):
        for x in range(NX):
            py = LAT0 + 0.25 * y + shift[1]
            px = (LON0_STORED + 0.25 * x - 360.0) + shift[0]
            n = 0
            for ring in rings:
                pts = list(ring)
                if pts[0] != pts[-1]:
                    pts = pts + [pts[0]]
                for (x1, y1), (x2, y2) in zip(pts[:-1], pts[1:]):
                    if (y1 > py) != (y2 > py):
                        if x1 + (py - y1) * (x2 - x1) / (y2 - y1) <= px:
                            n += 1
            if n % 2 == 1:
                inside.add((y, x))
    return inside


def covered(spark, registration="center", features=ZONES):
    ax = axes_df(spark)
    grids = catalog.grid_axes(ax)
    cov = coverage.zone_coverage(zones_df(spark, features), grids, ax, registration)
    names = {r["ordinal"]: r["feature_id"] for r in zones_df(spark, features).collect()}
    out = {}
    for r in cov.collect():
        out.setdefault(names[r["ordinal"]], set()).add((r["y"], r["x"]))
    return out


def test_coverage_matches_brute_force(spark):
    got = covered(spark)
    for name, rings in ZONES.items():
        assert got.get(name, set()) == brute_force(rings), name


def test_shifted_coverage_matches_brute_force(spark):
    got = covered(spark, "shifted")
    for name, rings in ZONES.items():
        assert got.get(name, set()) == brute_force(rings, (0.25, 0.125)), name


def test_known_counts_and_edges(spark):
    got = covered(spark)
    assert len(got["concave"]) == 37
    assert len(got["holed"]) == 36
    assert len(got["on_edge"]) == 4
    assert len(got["overhang"]) == 6
    assert "sliver" not in got and "outside" not in got


def test_winding_does_not_matter(spark):
    reversed_zones = {k: [list(reversed(r)) for r in v] for k, v in ZONES.items()}
    assert covered(spark, features=reversed_zones) == covered(spark)


def test_windows_cut_to_grid(spark):
    ax = axes_df(spark)
    env = windows.zone_envelope(zones_df(spark))
    w = windows.envelope_to_window(env, catalog.grid_axes(ax))
    names = {r["ordinal"]: r["feature_id"] for r in zones_df(spark).collect()}
    got = {names[r["ordinal"]]: (r["x_start"], r["x_stop"], r["y_start"], r["y_stop"]) for r in w.collect()}
    assert got["concave"] == (2, 12, 1, 8)
    assert got["holed"] == (3, 11, 0, 7)
    assert got["on_edge"] == (1, 3, 1, 3)
    assert got["overhang"] == (11, 14, 7, 9)
    assert "outside" not in got


def test_zone_reading_skips_other_geometries(spark):
    z = zones_df(spark).orderBy("ordinal").collect()
    assert z[0]["ordinal"] == 1
    assert [r["feature_id"] for r in z] == list(ZONES)


def test_bad_zone_files_are_quarantined(spark):
    # Made-up bodies: a truncated document, a JSON list, and one with a byte-order mark.
    zf = spark.createDataFrame(
        [("cut", '{"type": "FeatureCollection", "features": [{"type"'), ("list", "[1, 2]"),
         ("bom", "﻿\r\n" + zone_file({"a": ZONES["on_edge"]}) + "\r\n")],
        "path string, body string",
    )
    q = {r["zone_path"] for r in zone_source.zone_file_quarantine(zf).collect()}
    assert q == {"cut", "list"}
    assert [r["zone_path"] for r in zone_source.read_zones(zf).collect()] == ["bom"]


def test_parse_points_odd_text(spark):
    rows = [(1, "37.1,-123.3"), (2, "37.1,236.7"), (3, "abc"), (4, " 4e1 , 2 "), (5, "nan,1"),
            (6, "1,2,3"), (7, None), (8, "91,0"), (9, "10,180"), (10, "1e999,0")]
    r = spark.createDataFrame(rows, "request_id bigint, lat_lon string")
    got = {x["request_id"]: (x["lat"], x["lon"], x["valid"]) for x in points.parse_points(r).collect()}
    assert got[1][2] and got[2][2]
    assert np.isclose(got[2][1], -123.3)
    assert got[4] == (40.0, 2.0, True)
    assert got[9] == (10.0, -180.0, True)
    for bad in (3, 5, 6, 7, 8, 10):
        assert got[bad] == (None, None, False), bad


def test_nearest_cell_ties_go_north_and_east(spark):
    ax = axes_df(spark)
    grids = catalog.grid_axes(ax)
    req = spark.createDataFrame(
        [(1, "report", "grid.nc", "37.1,-123.3"), (2, "report", "grid.nc", "37.1,236.7"),
         (3, "report", "grid.nc", "36.75,-123.25"), (4, "report", "grid.nc", "10,10")],
        "request_id bigint, program string, nc_path string, lat_lon string",
    )
    n = points.nearest_cell(points.parse_points(req), req, grids, ax)
    got = {r["request_id"]: (r["y"], r["x"]) for r in n.collect()}
    assert got == {1: (4, 6), 2: (4, 6), 3: (3, 7)}
