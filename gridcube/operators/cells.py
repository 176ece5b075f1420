"""Cell curation: latest delivery per cell, fill values, centres, quarantine.

``grid_cells`` is the big table. Every operator here makes at most one
shuffle of it, by file and day or by file and place, so one large file does
not pile up in one task. The cells are dealt before they are grouped: nearly
every row is a group of its own, so that grouping them where they are read
would fill memory and disk and save nothing. File headers and axes have one row for each
file: few are broadcast, many are repeated for each block of days and joined
on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from gridcube.functions.geo import clean_value, signed_lon
from gridcube.operators.catalog import axis_arrays, headers, shared_grids

CELL_KEY = ["path", "variable", "t", "y", "x"]
CURATED_COLUMNS = ["path", "variable", "t", "y", "x", "lat", "lon", "value", "loaded_at"]
# Curated cells without centres, for operators that need only the values.
VALUE_COLUMNS = ["path", "variable", "t", "y", "x", "value", "loaded_at"]

# Neighbouring days stay together in blocks; a file's blocks spread over tasks.
BLOCK_DAYS, BLOCKS = 16, 32
# Files whose axes may be broadcast: some 20 kB each on a global quarter-degree
# grid. Of rows with plain values alone, a few hundred bytes each, this many
# times more may be.
BROADCAST_FILES, PLAIN_ROWS = 2000, 100
# What the cells of a task share, for those who need whole days or whole series.
DAY, SERIES = ["path", "variable", "t"], ["path", "variable", "y", "x"]
# Raw rows that one task curates and sorts in memory, some 700 bytes each. They
# compress so well that their size in a shuffle does not tell.
ROWS_A_TASK = 500_000


def join_files(cells: DataFrame, files: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join of cells, with their ``block``, to a table of one row per file.

    No join key names a file alone unless the table is broadcast: a large
    file's cells are matched block by block.
    """
    plain = not any(isinstance(f.dataType, (ArrayType, MapType)) for f in files.schema)
    most = BROADCAST_FILES * (PLAIN_ROWS if plain else 1)
    if files.limit(most + 1).count() <= most:
        return cells.join(F.broadcast(files), keys, how)
    repeated = files.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
    return cells.join(repeated, [*keys, "block"], how)


def with_block(cells: DataFrame) -> DataFrame:
    """Cells with the number of their block of days."""
    return cells.withColumn("block", F.pmod(F.floor(F.col("t") / BLOCK_DAYS), F.lit(BLOCKS)).cast("int"))


def tasks_for(grid_cells: DataFrame) -> int:
    """How many tasks curate these raw rows without running out of memory."""
    return max(grid_cells.sparkSession.sparkContext.defaultParallelism, grid_cells.count() // ROWS_A_TASK + 1)


def latest_delivery(cells: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Per cell key, the row with the latest ``loaded_at``.

    Exact repeats share their ``loaded_at`` and collapse. ``extra`` columns
    that depend only on the cell key are carried through. Rows should be dealt
    to tasks by a part of the key first.
    """
    extra = extra or []
    keys = CELL_KEY + extra
    # max_by keeps fixed-width buffers, so this stays a hash aggregate.
    return cells.groupBy(*keys).agg(
        F.max_by("value", "loaded_at").alias("value"), F.max("loaded_at").alias("loaded_at")
    )


def inside_shape() -> F.Column:
    """True when (t, y, x) lies inside the declared (time, lat, lon) shape."""
    t, y, x = F.col("t"), F.col("y"), F.col("x")
    return (
        (t >= 0)
        & (y >= 0)
        & (x >= 0)
        & (t < F.col("nt_decl"))
        & (y < F.col("ny_decl"))
        & (x < F.col("nx_decl"))
    )


def quarantine_reason() -> F.Column:
    """Why a raw cell row cannot be curated, or null when it can."""
    return (
        F.when(F.col("has_header").isNull(), F.lit("no_header"))
        .when(~F.coalesce(inside_shape(), F.lit(False)), F.lit("outside_shape"))
    )


def _checked(grid_cells: DataFrame, nc_variables: DataFrame, header_table: DataFrame | None = None) -> DataFrame:
    h = (headers(nc_variables) if header_table is None else header_table).withColumn("has_header", F.lit(True))
    return join_files(with_block(grid_cells), h, ["path", "variable"]).withColumn("reason", quarantine_reason())


def usable_keys(grid_cells: DataFrame, header_table: DataFrame) -> DataFrame:
    """Path, variable and day of each raw row that can be curated."""
    keys = grid_cells.select("path", "variable", "t", "y", "x")
    checked = join_files(with_block(keys), header_table.withColumn("has_header", F.lit(True)), ["path", "variable"])
    return checked.where(quarantine_reason().isNull()).select("path", "variable", "t")


def quarantine_cells(grid_cells: DataFrame, nc_variables: DataFrame) -> DataFrame:
    """Distinct raw cell rows that cannot be curated, with the reason."""
    q = _checked(grid_cells, nc_variables).where(F.col("reason").isNotNull())
    return q.select(
        "path", "variable", "t", "y", "x", "loaded_at", "value", "reason"
    ).dropDuplicates(["path", "variable", "t", "y", "x", "loaded_at"])


def fill_to_null(grid_cells: DataFrame, nc_variables: DataFrame) -> DataFrame:
    """Latest delivery of every cell with NaN and fill values as nulls.

    Rows of files without a header are kept, with only NaN nulled.
    """
    h = headers(nc_variables).select("path", "variable", "fill_value")
    cells = join_files(with_block(grid_cells), h, ["path", "variable"]).withColumn(
        "value", clean_value("value", "fill_value")
    )
    dealt = cells.select(*CELL_KEY, "block", "value", "loaded_at").repartition(tasks_for(grid_cells), *DAY)
    return latest_delivery(dealt, ["block"]).select("path", "variable", "t", "y", "x", "value")


def attach_centres(cells: DataFrame, nc_axes: DataFrame) -> DataFrame:
    """Add each cell's centre: latitude as stored, longitude in [-180, 180).

    Coordinates are kept once for each distinct grid, not once for each file.
    """
    files = shared_grids(nc_axes).select("path", "grid_path")
    first = files.select(F.col("grid_path").alias("path")).distinct()
    axes = axis_arrays(nc_axes.join(first, "path", "left_semi")).select(F.col("path").alias("grid_path"), "lats", "lons")
    on_grids = join_files(cells, files, ["path"])
    return join_files(on_grids, axes, ["grid_path"]).withColumns(
        {"lat": F.get("lats", F.col("y")), "lon": signed_lon(F.get("lons", F.col("x")))}
    )


def curate_cells(
    grid_cells: DataFrame,
    nc_variables: DataFrame,
    nc_axes: DataFrame,
    by_day: bool = False,
    header_table: DataFrame | None = None,
    centres: bool = True,
    together: list[str] = DAY,
    places: dict[str, F.Column] | None = None,
) -> DataFrame:
    """The curated cells: valid keys only, latest delivery, nulls, centres.

    With ``centres=False`` the axis join is skipped, for operators that need
    only the values. Rows are dealt to tasks before the latest delivery is
    taken; that partitioning satisfies the aggregation, and later ones by the
    columns ``together``. ``places`` are more columns, computed from the cell
    key, that these may name and the result has. With ``by_day`` the rows are
    dealt in ranges of files and their days, so one shuffle gives both the
    result and a write layout with few files in each task.
    """
    places = places or {}
    checked = _checked(grid_cells, nc_variables, header_table).where(F.col("reason").isNull())
    cleaned = checked.withColumn("value", clean_value("value", "fill_value"))
    cleaned = cleaned.select(*CELL_KEY, "block", "value", "loaded_at", *(c.alias(name) for name, c in places.items()))
    tasks = tasks_for(grid_cells)
    dealt = cleaned.repartitionByRange(tasks, "variable", "path", "t") if by_day else cleaned.repartition(tasks, *together)
    latest = latest_delivery(dealt, ["block", *places])
    if not centres:
        return latest.select(*VALUE_COLUMNS, *places)
    return attach_centres(latest, nc_axes).select(*CURATED_COLUMNS, *places)


def selected_cells(curated: DataFrame, selection: DataFrame) -> DataFrame:
    """Curated cells of each file's selected data variable only."""
    chosen = selection.select("path", "variable")
    return join_files(with_block(curated), chosen, ["path", "variable"], "left_semi").drop("block")


def late_corrections(grid_cells: DataFrame) -> DataFrame:
    """Cells delivered at two or more distinct times, first and final values.

    Both groupings use one shuffle, by file and day.
    """
    per_load = grid_cells.repartition(tasks_for(grid_cells), *DAY).groupBy(*CELL_KEY, "loaded_at").agg(F.first("value").alias("value"))
    agg = per_load.groupBy(*CELL_KEY).agg(
        F.count("*").alias("n_deliveries"),
        F.min_by("value", "loaded_at").alias("first_value"),
        F.max_by("value", "loaded_at").alias("final_value"),
    )
    f, g = F.col("first_value"), F.col("final_value")
    same = (F.isnan(f) & F.isnan(g)) | (~F.isnan(f) & ~F.isnan(g) & (f == g))
    return agg.where(F.col("n_deliveries") >= 2).select(
        *CELL_KEY,
        "n_deliveries",
        f.alias("first_value"),
        g.alias("final_value"),
        (~same).alias("changed"),
    )


def missing_cells_report(grid_cells: DataFrame, nc_variables: DataFrame) -> DataFrame:
    """Per file, variable and day: counts of valid, fill and NaN cells."""
    latest = latest_delivery(grid_cells.repartition(tasks_for(grid_cells), *DAY))
    h = headers(nc_variables).select("path", "variable", "fill_value")
    c = join_files(with_block(latest), h, ["path", "variable"])
    v = F.col("value")
    nan = F.isnan(v)
    fill = ~nan & (v == F.col("fill_value")).eqNullSafe(True)
    out = c.groupBy("path", "variable", "t").agg(
        F.count("*").alias("n_cells"),
        F.count(F.when(fill, 1)).alias("n_fill"),
        F.count(F.when(nan, 1)).alias("n_nan"),
    )
    return out.select(
        "path",
        "variable",
        "t",
        "n_cells",
        "n_fill",
        "n_nan",
        (F.col("n_cells") - F.col("n_fill") - F.col("n_nan")).alias("n_valid"),
    )


def file_completeness(grid_cells: DataFrame, nc_variables: DataFrame) -> DataFrame:
    """Each data variable's delivered days and cells against its declared shape."""
    from gridcube.operators.catalog import distinct_variables

    data = distinct_variables(nc_variables).where(F.size("dims") == 3).select(
        "path",
        F.col("name").alias("variable"),
        F.get(F.col("shape"), 0).alias("nt"),
        F.get(F.col("shape"), 1).alias("ny"),
        F.get(F.col("shape"), 2).alias("nx"),
    )
    cells = selected_cells(grid_cells, data.select("path", "variable").distinct())
    per_day = cells.groupBy("path", "variable", "t").agg(
        F.count_distinct("y", "x").alias("n_cells")
    )
    days = data.join(per_day, ["path", "variable"], "left")
    inside = (F.col("t") >= 0) & (F.col("t") < F.col("nt"))
    gaps = per_day.join(data, ["path", "variable"]).where(inside).groupBy("path", "variable").agg(
        F.sort_array(F.collect_list("t")).alias("ts")
    )
    summary = days.groupBy("path", "variable", "nt", "ny", "nx").agg(
        F.count("t").alias("days_present"),
        F.count(F.when(F.col("n_cells") < F.col("ny") * F.col("nx"), 1)).alias("days_incomplete"),
    )
    out = summary.join(gaps, ["path", "variable"], "left")
    ts = F.coalesce(F.col("ts"), F.array().cast("array<int>"))
    # The first missing day is the first position k where the sorted list of
    # present days no longer equals k.
    first_gap = F.get(
        F.filter(
            F.transform(ts, lambda v, i: F.when(v != i, i)),
            lambda k: k.isNotNull(),
        ),
        0,
    )
    n_present = F.size(ts)
    first_missing = F.when(first_gap.isNotNull(), first_gap).when(
        n_present < F.col("nt"), n_present
    )
    return out.select(
        "path",
        "variable",
        F.col("nt").alias("days_expected"),
        "days_present",
        "days_incomplete",
        first_missing.cast("int").alias("first_missing_day"),
    )


def count_steps(grid_cells: DataFrame, grid_tiles: DataFrame) -> DataFrame:
    """Distinct time steps delivered per (path, variable), cells and tiles."""
    c = grid_cells.groupBy("path", "variable").agg(F.count_distinct("t").alias("n_steps"))
    t = grid_tiles.groupBy("path").agg(F.count_distinct("t").alias("n_steps")).select(
        "path", F.lit("tasmax").alias("variable"), "n_steps"
    )
    return c.unionByName(t)
