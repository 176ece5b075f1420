"""Laws tying the report outputs together on the smallest archive."""

from __future__ import annotations

import glob
import math
import os

from pyspark.sql import functions as F

from gridcube.operators import render
from gridcube.plans import report
from gridcube.plans.workspace import Workspace


def test_images_decode_to_report_pixels(spark, small):
    ws = Workspace(spark, small)
    px = {}
    for r in report.report_image_pixels(ws).collect():
        px.setdefault((r["request_id"], r["image"], r["x_start"]), {})[(r["row"], r["col"])] = r["rgba"]
    images = report.region_report_images(ws).collect()
    assert len(images) == len(px)
    for im in images:
        key = (im["request_id"], im["image"], im["x_start"])
        img = render.decode_png(bytes(im["png"]))
        for (row, col), rgba in px[key].items():
            assert img[row, col] == rgba, key


def test_masked_tiles_give_report_statistics(spark, medium):
    ws = Workspace(spark, medium)
    rr = {(r["request_id"], r["t"]): r for r in report.region_report(ws).collect()}
    tiles = report.window_tiles(ws, masked=True).collect()
    assert tiles
    per_day = {}
    for t in tiles:
        per_day.setdefault((t["request_id"], t["t"]), []).extend(v for v in t["pixels"] if v is not None)
    for key, vals in per_day.items():
        row = rr[key]
        assert row["n_valid"] == len(vals)
        if vals:
            assert row["zone_min"] == min(vals) and row["zone_max"] == max(vals)
            assert math.isclose(row["zone_mean"], sum(vals) / len(vals), rel_tol=1e-9)
            assert row["zone_min"] <= row["zone_mean"] <= row["zone_max"]


def test_series_files_one_per_list_in_day_order(spark, small, scratch):
    ws = Workspace(spark, small)
    rr = report.region_report(ws)
    report.write_series(report.series_report(rr), scratch)
    folders = glob.glob(os.path.join(scratch, "request_id=*", "series=*"))
    n_requests = rr.select("request_id").distinct().count()
    assert len(folders) == 4 * n_requests
    for f in folders:
        parts = glob.glob(os.path.join(f, "*.csv"))
        assert len(parts) == 1
        days = [int(line.split(",")[0]) for line in open(parts[0]).read().splitlines()[1:]]
        assert days == sorted(days)


def test_report_rows_follow_the_file_days(spark, small):
    ws = Workspace(spark, small)
    rr = report.region_report(ws)
    req = report._report_requests(ws)
    days = ws.selected.select("path", "t").distinct()
    expected = req.join(days, "path").count()
    assert rr.count() == expected
    assert rr.where(F.col("n_valid") == 0).where(F.col("zone_mean").isNotNull()).count() == 0
