"""Raw archive tables as extracted from NetCDF headers, grids and GeoJSON.

A folder holds one Parquet dataset per table. Only the columns an operator
selects are read, and filters on them reach the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = (
    "nc_variables",
    "nc_axes",
    "grid_cells",
    "grid_tiles",
    "zone_files",
    "run_requests",
    "ramp_stops",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Archive:
    """The raw tables of one archive folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def only(self, nc_path: str, zones_path: str, lat_lon: str) -> Archive:
        """This archive cut to one report request's file and zone file.

        The filters reach the Parquet scans.
        """
        part = Archive(self.spark, self.folder)
        for name in ("nc_variables", "nc_axes", "grid_cells", "grid_tiles"):
            part.__dict__[name] = self.table(name).where(F.col("path") == nc_path)
        part.__dict__["zone_files"] = self.zone_files.where(F.col("path") == zones_path)
        values = {
            "request_id": F.lit(0).cast("long"),
            "program": F.lit("report"),
            "nc_path": F.lit(nc_path),
            "zones_path": F.lit(zones_path),
            "lat_lon": F.lit(lat_lon),
            "n_tiles": F.lit(None).cast("int"),
        }
        part.__dict__["run_requests"] = self.spark.range(1).select(*(v.alias(k) for k, v in values.items()))
        return part

    @cached_property
    def nc_variables(self) -> DataFrame:
        return self.table("nc_variables")

    @cached_property
    def nc_axes(self) -> DataFrame:
        return self.table("nc_axes")

    @cached_property
    def grid_cells(self) -> DataFrame:
        return self.table("grid_cells")

    @cached_property
    def grid_tiles(self) -> DataFrame:
        return self.table("grid_tiles")

    @cached_property
    def zone_files(self) -> DataFrame:
        return self.table("zone_files")

    @cached_property
    def run_requests(self) -> DataFrame:
        return self.table("run_requests")

    @cached_property
    def ramp_stops(self) -> DataFrame:
        return self.table("ramp_stops")
