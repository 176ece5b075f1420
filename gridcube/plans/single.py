"""A report on one grid file, one zone file and one point, in few jobs.

With a single file, zone and point there is nothing to join requests to: one
aggregation over the file's cells gives all four daily series.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.operators import coverage, points, render
from gridcube.plans import jobs, maps, report
from gridcube.plans.workspace import Workspace
from gridcube.session import materialize_small
from gridcube.sources import zones as zone_source

SCHEMA = "t int, n_valid long, zone_min double, zone_mean double, zone_max double, point_value float"


class OneReport(Workspace):
    """The derived tables of an archive cut to one report's inputs."""

    def __init__(self, spark: SparkSession, folder: str, nc_path: str, zones_path: str, lat_lon: str):
        super().__init__(spark, folder)
        self.raw = self.raw.only(nc_path, zones_path, lat_lon)

    @cached_property
    def grids(self) -> DataFrame:
        return materialize_small(super().grids)

    @cached_property
    def zones(self) -> DataFrame:
        """The zone file's first polygon only."""
        return materialize_small(zone_source.read_zones(self.raw.zone_files).orderBy("ordinal").limit(1))

    @cached_property
    def covered(self) -> DataFrame:
        return materialize_small(coverage.zone_coverage(self.zones, self.regular_grids, self.axes, "center", self.windows))

    def coverage(self, registration: str = "center") -> DataFrame:
        return self.covered

    @cached_property
    def cell(self) -> tuple[int, int] | None:
        """Row and column of the cell nearest the point, if it has one."""
        row = points.nearest_cell(self.points, self.raw.run_requests, self.grids, self.axes).first()
        return (row["y"], row["x"]) if row else None

    def failure(self) -> str | None:
        """Why there can be no rows, in the words of the request status."""
        if self.raw.nc_variables.isEmpty():
            return "unknown_file"
        if self.selection.isEmpty():
            return "no_variable"
        if self.regular_grids.isEmpty():
            return "irregular_grid"
        if self.zones.isEmpty():
            unread = self.raw.zone_files.isEmpty() or not self.zones_quarantine.isEmpty()
            return "bad_zone_file" if unread else "no_zone"
        return None

    def point_status(self) -> str:
        """The status of inputs that give rows, with a usable point or without."""
        if self.cell:
            return "ok"
        return "off_grid" if self.points.first()["valid"] else "bad_point"


def first_runnable(spark: SparkSession, folder: str) -> OneReport | None:
    """The inputs of the report request with the lowest id that can run.

    Headers rule out most others; what is left is tried in order.
    """
    ws = Workspace(spark, folder)
    usable = ws.regular_grids.join(ws.selection, "path").select(F.col("path").alias("nc_path"))
    known = ws.requests.where(F.col("program") == report.REPORT).join(usable, "nc_path", "left_semi")
    valid = known.join(ws.points.where("valid").select("request_id"), "request_id", "left_semi")
    for request in valid.select("request_id", "nc_path", "zones_path", "lat_lon").orderBy("request_id").toLocalIterator():
        one = OneReport(spark, folder, request["nc_path"], request["zones_path"], request["lat_lon"])
        if not one.failure() and one.cell:
            return one
    return None


def daily_rows(ws: OneReport) -> DataFrame:
    """Rows of ``SCHEMA`` for each day present, by one pass over the cells."""
    y, x = ws.cell or (-1, -1)
    inside = F.broadcast(ws.covered.select("y", "x").withColumn("inside", F.lit(True)))
    value = F.col("value")
    zone = F.when(F.col("inside"), value)
    return ws.values.join(inside, ["y", "x"], "left").groupBy("t").agg(
        F.count(zone).alias("n_valid"),
        F.min(zone).cast("double").alias("zone_min"),
        F.avg(zone.cast("double")).alias("zone_mean"),
        F.max(zone).cast("double").alias("zone_max"),
        F.max(F.when((F.col("y") == y) & (F.col("x") == x), value)).alias("point_value"),
    )


def write_report(ws: OneReport, location: str) -> DataFrame:
    """Write the report, its four series, three images and status; return the report."""
    spark = ws.spark
    failure = ws.failure()
    status = spark.range(1).select(F.lit(failure or ws.point_status()).alias("status"))
    jobs.written(status, f"{location}/status")
    if failure:
        return spark.createDataFrame([], SCHEMA)
    ws.use_curated(jobs.written(ws.values, f"{location}/cells"))
    rows = jobs.written(daily_rows(ws), f"{location}/report")
    report.write_series(report.series_report(rows.withColumn("request_id", F.lit(0))), f"{location}/series")
    render.write_images(spark, render.image_names(maps.images(ws, 0), ["image", "x_start"]), f"{location}/images")
    return rows
