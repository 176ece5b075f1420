"""Climate summaries along time: yearly indices, months, ensembles, lattices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcube.functions.geo import lit_d, signed_lon
from gridcube.operators.catalog import axis_arrays, distinct_axes
from gridcube.operators.cells import BLOCKS, attach_centres, join_files, with_block

FREEZING, SUMMER = 273.15, 298.15
SECONDS_A_DAY = 86_400.0
WET_DAY_MM = 1.0
CELL = ["path", "variable", "y", "x"]

# Files of one model run are named variable_day_model_scenario_run_year.nc.
NAME_PARTS, SCENARIO_PART = 6, 3
SQUARE = 0.25


def longest_run(days: Column) -> Column:
    """Length of the longest unbroken succession in an ascending array of days."""
    start = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0).alias("length"), F.lit(0).alias("longest"))

    def step(state: Column, day: Column) -> Column:
        length = F.when(state["last"] == day - 1, state["length"] + 1).otherwise(1)
        return F.struct(day.alias("last"), length.alias("length"), F.greatest(state["longest"], length).alias("longest"))

    return F.aggregate(days, start, step, lambda state: state["longest"])


def climate_indices(cells: DataFrame, nc_axes: DataFrame) -> DataFrame:
    """Yearly indices of each cell of temperature and precipitation variables.

    One row for each cell with a valid day, and index: frost days and coldest
    night of ``tasmin``, summer days and hottest day of ``tasmax``, total
    millimetres and longest dry spell of ``pr``. Missing days count for
    nothing and end a spell.
    """
    value = F.col("value").cast("double")
    mm = value * lit_d(SECONDS_A_DAY)
    rain = F.col("variable") == "pr"
    valid = cells.where(F.col("variable").isin("tasmin", "tasmax", "pr") & F.col("value").isNotNull())
    years = valid.groupBy(*CELL).agg(
        F.count("*").alias("n_valid"),
        F.count_if(value < FREEZING).alias("frost"),
        F.count_if(value > SUMMER).alias("summer"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
        F.sum(F.when(rain, mm)).alias("total"),
        F.sort_array(F.collect_list(F.when(rain & (mm < WET_DAY_MM), F.col("t")))).alias("dry"),
    )

    def index(name: str, of: Column) -> Column:
        return F.struct(F.lit(name).alias("index_name"), of.cast("double").alias("value"))

    indices = (
        F.when(F.col("variable") == "tasmin", F.array(index("frost_days", F.col("frost")), index("coldest_night", F.col("least"))))
        .when(F.col("variable") == "tasmax", F.array(index("summer_days", F.col("summer")), index("hottest_day", F.col("greatest"))))
        .otherwise(F.array(index("total_mm", F.col("total")), index("longest_dry_spell", longest_run(F.col("dry")))))
    )
    placed = attach_centres(years.withColumn("block", F.pmod("y", F.lit(BLOCKS)).cast("int")), nc_axes)
    return placed.select(*CELL, "lat", "lon", "n_valid", F.explode(indices).alias("i")).select(*CELL, "i.index_name", "lat", "lon", "n_valid", "i.value")


def gap_free_series(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Every day of each cell's temperatures, missing days on a straight line.

    One row for each cell with a valid day, and each day that its file
    declares. A missing day lies between the nearest valid days before and
    after; before the first and after the last it stays null. ``gap_days`` is
    the length of the unbroken run of missing days, 0 on valid days. Rain does
    not run on from day to day, so only ``tasmin`` and ``tasmax`` are completed.
    """
    valid = cells.where(F.col("variable").isin("tasmin", "tasmax") & F.col("value").isNotNull())
    series = valid.groupBy(*CELL).agg(F.sort_array(F.collect_list(F.struct("t", F.col("value").cast("double").alias("value")))).alias("days"))
    placed = join_files(
        series.withColumn("block", F.pmod("y", F.lit(BLOCKS)).cast("int")), headers.select("path", "variable", "nt_decl"), ["path", "variable"], "inner"
    )

    def edge(t: Column) -> Column:
        return F.array(F.struct(t.cast("int").alias("t"), F.lit(None).cast("double").alias("value")))

    # A stretch runs from one valid day to the next; the first begins before day 0.
    stretches = F.arrays_zip(F.concat(edge(F.lit(-1)), "days").alias("left"), F.concat("days", edge(F.col("nt_decl"))).alias("right"))
    each = placed.select(*CELL, F.explode(stretches).alias("s")).select(*CELL, "s.left", "s.right")
    days = each.select(*CELL, "left", "right", F.explode(F.sequence(F.col("left.t"), F.col("right.t") - 1)).alias("t")).where("t >= 0")
    start, length = F.col("left.value"), F.col("right.t") - F.col("left.t")
    on_line = start + (F.col("right.value") - start) * ((F.col("t") - F.col("left.t")) / length)
    known = F.col("t") == F.col("left.t")
    return days.select(*CELL, "t", F.when(known, start).otherwise(on_line).alias("value"), F.when(known, 0).otherwise(length - 1).alias("gap_days"))


def day_dates(nc_axes: DataFrame) -> DataFrame:
    """The date of each day of each file: (path, t, date).

    Time coordinates are days since 1950-01-01, with a half for noon.
    """
    time = distinct_axes(nc_axes).where(F.col("axis") == "time")
    return time.select("path", F.col("idx").alias("t"), F.date_add(F.lit("1950-01-01").cast("date"), F.floor("coord").cast("int")).alias("date"))


def monthly_grids(cells: DataFrame, nc_axes: DataFrame) -> DataFrame:
    """Mean, least and greatest value of each cell in each calendar month.

    ``n_days`` counts the days on which the cell is present, ``n_valid`` those
    with a value. Days without a time coordinate are left out.
    """
    dates = day_dates(nc_axes).groupBy("path").agg(F.map_from_entries(F.collect_list(F.struct("t", F.trunc("date", "month")))).alias("months"))
    dated = join_files(with_block(cells), dates, ["path"]).withColumn("month", F.try_element_at("months", F.col("t")))
    value = F.col("value")
    return dated.where(F.col("month").isNotNull()).groupBy("path", "variable", "month", "y", "x").agg(
        F.count("*").alias("n_days"),
        F.count(value).alias("n_valid"),
        F.avg(value.cast("double")).alias("mean_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def ensemble_zone_series(stats: DataFrame, nc_axes: DataFrame) -> DataFrame:
    """Mean and range of the zonal means of all model runs of a scenario, by date.

    ``stats`` are daily zonal statistics; each file is one run and weighs the
    same. Files not named like a model run, and days without a date, are left
    out.
    """
    parts = F.split(F.substring_index("path", "/", -1), "_")
    runs = stats.where(F.col("zone_mean").isNotNull() & (F.size(parts) == NAME_PARTS)).withColumn("scenario", F.get(parts, F.lit(SCENARIO_PART)))
    mean = F.col("zone_mean")
    return runs.join(day_dates(nc_axes), ["path", "t"]).groupBy("zone_path", "ordinal", "variable", "scenario", "date").agg(
        F.count("*").alias("n_runs"), F.avg(mean).alias("run_mean"), F.min(mean).alias("run_min"), F.max(mean).alias("run_max")
    )


def regrid_tiles(tiles: DataFrame, nc_axes: DataFrame, square: float = SQUARE) -> DataFrame:
    """Tiles brought to squares of ``square`` degrees: counts and mean of each.

    A pixel belongs to the square that holds its centre; a centre on an edge
    belongs to the square north or east of it. Pixels without a centre are
    left out.
    """
    placed = join_files(with_block(tiles), axis_arrays(nc_axes), ["path"])
    each = placed.select("path", "t", "n_cols", "lats", "lons", F.posexplode("pixels").alias("k", "value"))

    def centre(of: Column) -> Column:
        return (F.floor(of / lit_d(square)) + lit_d(0.5)) * lit_d(square)

    lat, lon = F.get("lats", F.expr("int(k DIV n_cols)")), F.get("lons", F.expr("k % n_cols"))
    squares = each.select("path", "t", centre(lat).alias("lat"), centre(signed_lon(lon)).alias("lon"), "value")
    return squares.where("lat is not null and lon is not null").groupBy("path", "t", "lat", "lon").agg(
        F.count("*").alias("n_pixels"), F.count("value").alias("n_valid"), F.avg(F.col("value").cast("double")).alias("mean_value")
    )
