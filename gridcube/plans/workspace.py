"""Derived tables of one archive, built lazily and shared between operators.

Each property is created on first use. Small derived tables (headers,
grids, zones, windows, coverage, requests) are computed once and reused
(``materialize_small``), which keeps query plans short; the cell tables
stay lazy plans over the raw files, so filters and column pruning reach the
Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.operators import catalog, cells, coverage, points, tiles, windows
from gridcube.session import configure, materialize_small, read_in_small_parts
from gridcube.sources import zones as zone_source
from gridcube.sources.tables import Archive


class Workspace:
    """Derived tables of the archive in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        read_in_small_parts(spark)
        self.raw = Archive(spark, folder)
        self._masks: dict[str, DataFrame] = {}

    # Headers -----------------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        return catalog.grid_catalog(self.raw.nc_variables)

    @cached_property
    def selection(self) -> DataFrame:
        return catalog.select_variable(self.raw.nc_variables)

    @cached_property
    def grids(self) -> DataFrame:
        return catalog.grid_axes(self.raw.nc_axes)

    @cached_property
    def regular_grids(self) -> DataFrame:
        return catalog.regular_grids(self.grids)

    @cached_property
    def shapes(self) -> DataFrame:
        h = catalog.headers(self.raw.nc_variables)
        return h.select(
            "path", "variable", F.col("ny_decl").alias("ny"), F.col("nx_decl").alias("nx")
        )

    # Cells -------------------------------------------------------------
    @cached_property
    def curated(self) -> DataFrame:
        return cells.curate_cells(
            self.raw.grid_cells, self.raw.nc_variables, self.axes, header_table=self.headers
        )

    @cached_property
    def curated_values(self) -> DataFrame:
        """Curated cells without centres (no axis joins)."""
        return self.values_together(cells.DAY)

    def values_together(self, together: list[str], places: dict[str, Column] | None = None) -> DataFrame:
        """Curated cells without centres, those equal in ``together`` in one task."""
        return cells.curate_cells(
            self.raw.grid_cells, self.raw.nc_variables, self.axes, header_table=self.headers, centres=False, together=together, places=places
        )

    @cached_property
    def values(self) -> DataFrame:
        """Curated values of each file's selected data variable, without centres."""
        return cells.selected_cells(self.curated_values, self.selection)

    @cached_property
    def days(self) -> DataFrame:
        """Days on which each file's selected data variable has usable cells: (path, variable, t).

        Read from keys alone; no cell is curated for it.
        """
        return cells.selected_cells(cells.usable_keys(self.raw.grid_cells, self.headers), self.selection).distinct()

    def use_curated(self, table: DataFrame) -> None:
        """Take curated cells from a stored table from now on.

        A table without centres replaces only the values.
        """
        if "lat" in table.columns and "lon" in table.columns:
            self.__dict__["curated"] = table.select(*cells.CURATED_COLUMNS)
        self.__dict__["curated_values"] = table.select(*cells.VALUE_COLUMNS)
        for derived in ("selected", "values"):
            self.__dict__.pop(derived, None)
        self.__dict__["days"] = self.values.select("path", "variable", "t").distinct()

    @cached_property
    def selected(self) -> DataFrame:
        """Curated cells of each file's selected data variable."""
        return cells.selected_cells(self.curated, self.selection)

    # Zones -------------------------------------------------------------
    @cached_property
    def zones(self) -> DataFrame:
        return materialize_small(zone_source.read_zones(self.raw.zone_files))

    @cached_property
    def zones_quarantine(self) -> DataFrame:
        return zone_source.zone_file_quarantine(self.raw.zone_files)

    @cached_property
    def first_zones(self) -> DataFrame:
        return zone_source.first_zone(self.zones)

    @cached_property
    def envelopes(self) -> DataFrame:
        return windows.zone_envelope(self.zones)

    @cached_property
    def windows(self) -> DataFrame:
        return materialize_small(windows.envelope_to_window(self.envelopes, self.regular_grids))

    @cached_property
    def shared_grids(self) -> DataFrame:
        """The grid of each regular file, one row for each file."""
        regular = self.raw.nc_axes.join(self.regular_grids.select("path"), "path", "left_semi")
        return materialize_small(catalog.shared_grids(regular))

    def masks(self, registration: str = "center") -> DataFrame:
        """Each zone's mask, once for each distinct grid, as runs of columns."""
        if registration not in self._masks:
            first = self.shared_grids.select(F.col("grid_path").alias("path")).distinct()
            known = self.windows.join(first, "path", "left_semi") if registration == "center" else None
            grids = self.regular_grids.join(first, "path", "left_semi")
            covered = coverage.zone_coverage(self.zones, grids, self.axes, registration, known)
            self._masks[registration] = materialize_small(coverage.coverage_runs(covered).withColumnRenamed("path", "grid_path"))
        return self._masks[registration]

    def coverage(self, registration: str = "center") -> DataFrame:
        """The cells of each file that each zone covers."""
        return coverage.unfolded(self.masks(registration), self.shared_grids)

    def coverage_runs(self, registration: str = "center") -> DataFrame:
        """The same cells as unbroken runs of columns, ``run_start`` to ``run_stop``."""
        runs = self.masks(registration).join(self.shared_grids.select("path", "grid_path"), "grid_path")
        return runs.select("zone_path", "ordinal", "path", "y", F.col("x_start").alias("run_start"), F.col("x_stop").alias("run_stop"))

    @cached_property
    def axes(self) -> DataFrame:
        """Axis coordinates, one row per (path, axis, idx)."""
        return catalog.distinct_axes(self.raw.nc_axes)

    @cached_property
    def headers(self) -> DataFrame:
        return catalog.headers(self.raw.nc_variables)

    # Requests ----------------------------------------------------------
    @cached_property
    def requests(self) -> DataFrame:
        return points.distinct_requests(self.raw.run_requests)

    @cached_property
    def points(self) -> DataFrame:
        return points.parse_points(self.raw.run_requests)

    @cached_property
    def nearest(self) -> DataFrame:
        return materialize_small(points.nearest_cell(self.points, self.raw.run_requests, self.grids, self.axes))

    @cached_property
    def status(self) -> DataFrame:
        """Whether each request can run, or the first reason it cannot."""
        from gridcube.plans import report

        return materialize_small(report.request_status(self))

    # Tiles -------------------------------------------------------------
    @cached_property
    def tiles(self) -> DataFrame:
        return tiles.ingest_tiles(self.raw.grid_tiles, self.raw.nc_variables)
