"""Batch jobs that write the curated tables of an archive.

Each job writes to a location given by the caller and returns the table
read back from it, so later stages start from stored files rather than
from the raw lineage. Writes overwrite their target, so a rerun, or a
restart after a failure, leaves the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.operators import catalog, cells, tiles
from gridcube.plans.upsert import UpsertCounts, content_id, read_if_exists, upsert
from gridcube.sources import zones as zone_source
from gridcube.sources.tables import Archive


@dataclass
class Written:
    """A table a job wrote, and rows it set aside."""

    table: DataFrame
    quarantine: DataFrame | None = None


def _write(df: DataFrame, location: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        # Dynamic overwrite replaces only the partition folders this run
        # writes, so reruns are idempotent and other files stay untouched.
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.parquet(location)


def written(df: DataFrame, location: str) -> DataFrame:
    """``df`` written to ``location`` and read back."""
    _write(df, location)
    return df.sparkSession.read.parquet(location)


def write_catalog(raw: Archive, location: str) -> Written:
    """Write the variable catalog (one row per file variable)."""
    _write(catalog.grid_catalog(raw.nc_variables), location)
    return Written(raw.spark.read.parquet(location))


def write_grids(raw: Archive, location: str) -> Written:
    """Write the grid geometry table (one row per file)."""
    _write(catalog.grid_axes(raw.nc_axes), location)
    return Written(raw.spark.read.parquet(location))


def write_zones(raw: Archive, location: str) -> Written:
    """Write the zones table and the list of zone files that fail to parse."""
    _write(zone_source.read_zones(raw.zone_files), f"{location}/zones")
    _write(zone_source.zone_file_quarantine(raw.zone_files), f"{location}/quarantine")
    spark = raw.spark
    return Written(
        spark.read.parquet(f"{location}/zones"), spark.read.parquet(f"{location}/quarantine")
    )


def curated_layout(curated: DataFrame) -> DataFrame:
    """Sort curated cells, already in ranges of files and days, for writing.

    Each task holds few files, or some days of one, so it writes few files of
    many days each, while a large file still spreads over tasks; sorting by (t, y, x)
    gives row groups with tight statistics, so day, window and cell scans
    skip most of each file.
    """
    return curated.sortWithinPartitions("variable", "path", "t", "y", "x")


def write_curated_cells(raw: Archive, location: str, grid_cells: DataFrame | None = None) -> Written:
    """Write curated cells partitioned by variable and path, and quarantine.

    ``grid_cells`` defaults to the archive's whole raw cell table.
    """
    raw_cells = raw.grid_cells if grid_cells is None else grid_cells
    cur = cells.curate_cells(raw_cells, raw.nc_variables, raw.nc_axes, by_day=True)
    spark = raw.spark
    _write(curated_layout(cur), f"{location}/cells", ["variable", "path"])
    _write(cells.quarantine_cells(raw_cells, raw.nc_variables), f"{location}/quarantine")
    table = spark.read.parquet(f"{location}/cells").select(*cells.CURATED_COLUMNS)
    return Written(table, spark.read.parquet(f"{location}/quarantine"))


# Cut-off of the late-delivery merge: rows loaded before it form the stored
# table, rows loaded at or after it are the update.
LATE_CUTOFF = "2026-03-01T00:00:00Z"


def upsert_cells(raw: Archive, location: str, delivered: DataFrame) -> UpsertCounts:
    """Merge raw cell rows into the curated cells below ``location``.

    The counts of inserted and replaced keys are kept in a table beside the
    cells, one row for each update, named by the update's content. An update
    that is already there is not applied again.
    """
    spark = raw.spark
    update_id = content_id(delivered)
    log = read_if_exists(spark, f"{location}/updates")
    known = log.where(F.col("update_id") == update_id).first() if log is not None else None
    if known:
        return UpsertCounts(known["inserted"], known["replaced"])
    update = cells.curate_cells(delivered, raw.nc_variables, raw.nc_axes, by_day=True)
    counts = upsert(
        spark, f"{location}/cells", update, cells.CELL_KEY, ["variable", "path"], "loaded_at",
        f"{location}/staging/{update_id}", spread=["t"], in_ranges=True,
    )
    row = spark.range(1).select(
        F.lit(update_id).alias("update_id"),
        F.lit(counts.inserted).cast("long").alias("inserted"),
        F.lit(counts.replaced).cast("long").alias("replaced"),
    )
    row.write.mode("append").parquet(f"{location}/updates")
    return counts


def upsert_late_cells(raw: Archive, location: str, cutoff: str = LATE_CUTOFF) -> tuple[DataFrame, UpsertCounts]:
    """Curate cells loaded before ``cutoff``, then upsert the later deliveries.

    Returns the final table and the counts of inserted and replaced keys.
    Rerunning with the same location changes nothing.
    """
    c = F.to_timestamp(F.lit(cutoff))
    # The first load is noted once its cells are complete, and before any update.
    if read_if_exists(raw.spark, f"{location}/first_load") is None:
        write_curated_cells(raw, location, raw.grid_cells.where(F.col("loaded_at") < c))
        _write(raw.spark.range(1).select(F.lit(cutoff).alias("loaded_before")), f"{location}/first_load")
    counts = upsert_cells(raw, location, raw.grid_cells.where(F.col("loaded_at") >= c))
    return read_curated(raw.spark, location), counts


def write_tiles(raw: Archive, location: str) -> Written:
    """Write the valid tiles table and the quarantined tiles with status."""
    _write(tiles.ingest_tiles(raw.grid_tiles, raw.nc_variables), f"{location}/tiles")
    _write(tiles.tile_quarantine(raw.grid_tiles, raw.nc_variables), f"{location}/quarantine")
    spark = raw.spark
    return Written(
        spark.read.parquet(f"{location}/tiles"), spark.read.parquet(f"{location}/quarantine")
    )


def read_curated(spark: SparkSession, location: str) -> DataFrame:
    """Curated cells previously written by ``write_curated_cells``."""
    return spark.read.parquet(f"{location}/cells").select(*cells.CURATED_COLUMNS)
