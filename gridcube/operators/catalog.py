"""File headers: the variable catalog, data-variable choice and grid geometry.

Header tables have one row per file variable or axis coordinate, so they
grow with the number of files, not with the number of cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcube.functions.geo import (
    attr_position,
    attr_value,
    fill_text_to_float,
    lit_d,
    signed_lon,
    into_frame,
)

# Names a data variable may have; the first in file order is used.
DATA_VARIABLE_NAMES = ("tasmin", "tasmax", "pr")

# Tolerance, in degrees, for calling an axis regular.
REGULAR_TOLERANCE = 1e-6

# Step of a one-value axis: files of the second layout use 1/16 degree,
# daily grids 1/4 degree.
SECOND_LAYOUT_MARK = "/sixteenth/"
SECOND_LAYOUT_STEP = 1.0 / 16.0
DAILY_STEP = 0.25


def distinct_variables(nc_variables: DataFrame) -> DataFrame:
    """One row per (path, var_index): repeated header rows are copies."""
    return nc_variables.dropDuplicates(["path", "var_index"])


def grid_catalog(nc_variables: DataFrame) -> DataFrame:
    """Catalog of every file variable with units, parsed fill value and role."""
    v = distinct_variables(nc_variables)
    return v.select(
        "path",
        "var_index",
        "name",
        "dtype",
        "dims",
        "shape",
        attr_value("attrs", "units").alias("units"),
        fill_text_to_float(attr_value("attrs", "_FillValue")).alias("fill_value"),
        (F.size("dims") == 3).alias("is_data"),
    )


def fill_values(nc_variables: DataFrame) -> DataFrame:
    """Fill value of each data variable by attribute name, with its position."""
    v = distinct_variables(nc_variables).where(F.size("dims") == 3)
    return v.select(
        "path",
        "var_index",
        "name",
        attr_position("attrs", "_FillValue").alias("fill_position"),
        fill_text_to_float(attr_value("attrs", "_FillValue")).alias("fill_value"),
        F.get(F.col("attrs"), 4)["name"].alias("attr4_name"),
    )


def select_variable(nc_variables: DataFrame) -> DataFrame:
    """Each file's data variable: the first, in file order, with a data name."""
    v = nc_variables.where(F.col("name").isin(*DATA_VARIABLE_NAMES))
    return v.groupBy("path").agg(
        F.min("var_index").alias("var_index"),
        F.min_by("name", "var_index").alias("variable"),
    )


def headers(nc_variables: DataFrame) -> DataFrame:
    """Per (path, variable name): its shape and float32 fill value.

    This is what cells are checked against; a file is expected to hold one
    variable of each name, and the first in file order is used otherwise.
    """
    cat = grid_catalog(nc_variables)
    return cat.groupBy("path", F.col("name").alias("variable")).agg(
        F.min_by(F.struct("shape", "fill_value"), "var_index").alias("h")
    ).select(
        "path",
        "variable",
        F.get(F.col("h.shape"), 0).alias("nt_decl"),
        F.get(F.col("h.shape"), 1).alias("ny_decl"),
        F.get(F.col("h.shape"), 2).alias("nx_decl"),
        F.col("h.fill_value").alias("fill_value"),
    )


def distinct_axes(nc_axes: DataFrame) -> DataFrame:
    """One row per (path, axis, idx): repeated coordinates are copies."""
    return nc_axes.dropDuplicates(["path", "axis", "idx"])


def axis_arrays(nc_axes: DataFrame) -> DataFrame:
    """Each file's coordinates as arrays by index: (path, lats, lons).

    An index without a coordinate has a null.
    """
    axes = distinct_axes(nc_axes).where(F.col("axis").isin("lat", "lon"))
    last = axes.groupBy("path", "axis").agg(F.max("idx").alias("last"))
    every = last.select("path", "axis", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("idx"))
    full = every.join(axes, ["path", "axis", "idx"], "left")
    at = F.struct("idx", "coord")
    lists = full.groupBy("path").agg(
        F.array_sort(F.collect_list(F.when(F.col("axis") == "lat", at))).alias("lats"),
        F.array_sort(F.collect_list(F.when(F.col("axis") == "lon", at))).alias("lons"),
    )
    return lists.select("path", *(F.transform(c, lambda e: e["coord"]).alias(c) for c in ("lats", "lons")))


def grid_axes(nc_axes: DataFrame) -> DataFrame:
    """Each file's grid: first centre, step and size per axis, and regularity."""
    ax = distinct_axes(nc_axes)
    w = Window.partitionBy("path", "axis").orderBy("idx")
    steps = ax.withColumn("diff", F.col("coord") - F.lag("coord").over(w))
    per_axis = steps.groupBy("path", "axis").agg(
        F.max(F.when(F.col("idx") == 0, F.col("coord"))).alias("c0"),
        (
            F.max(F.when(F.col("idx") == 1, F.col("coord")))
            - F.max(F.when(F.col("idx") == 0, F.col("coord")))
        ).alias("d1"),
        F.count("*").cast("int").alias("n"),
        F.collect_set(F.col("diff")).alias("diffs"),
    )
    per_axis = per_axis.withColumn(
        "regular",
        F.coalesce(
            F.forall(
                "diffs", lambda d: F.abs(d - F.col("d1")) <= lit_d(REGULAR_TOLERANCE)
            ),
            F.lit(True),
        ),
    )
    one_step = F.when(
        F.col("path").contains(SECOND_LAYOUT_MARK), lit_d(SECOND_LAYOUT_STEP)
    ).otherwise(lit_d(DAILY_STEP))
    per_axis = per_axis.withColumn("d", F.coalesce(F.col("d1"), one_step))
    pivot = per_axis.groupBy("path").agg(
        *[
            F.max(F.when(F.col("axis") == a, F.col(c))).alias(f"{a}_{c}")
            for a in ("lat", "lon")
            for c in ("c0", "d", "n", "regular")
        ],
        F.max(F.when(F.col("axis") == "time", F.col("n"))).alias("time_n"),
    )
    return pivot.where(F.col("lat_n").isNotNull() & F.col("lon_n").isNotNull()).select(
        "path",
        F.col("lat_c0").alias("lat0"),
        F.col("lat_d").alias("dlat"),
        F.col("lat_n").alias("ny"),
        signed_lon("lon_c0").alias("lon0"),
        F.col("lon_d").alias("dlon"),
        F.col("lon_n").alias("nx"),
        F.coalesce(F.col("time_n"), F.lit(0)).cast("int").alias("nt"),
        (F.col("lat_regular") & F.col("lon_regular")).alias("regular"),
    )


def shared_grids(nc_axes: DataFrame) -> DataFrame:
    """Which files share a grid: (path, grid_path, n_files).

    Files share one if their latitudes are equal at each index, and their
    longitudes once these lie in [-180, 180). The grid goes by the first of
    their paths.
    """
    arrays = axis_arrays(nc_axes).select("path", "lats", F.transform("lons", signed_lon).alias("lons"))
    grids = arrays.groupBy("lats", "lons").agg(F.sort_array(F.collect_list("path")).alias("paths"))
    return grids.select(F.explode("paths").alias("path"), F.get("paths", F.lit(0)).alias("grid_path"), F.size("paths").cast("long").alias("n_files"))


def regular_grids(grids: DataFrame) -> DataFrame:
    """Grids that later jobs may use: regular on both axes."""
    return grids.where(F.col("regular"))


def wrap_longitude(nc_axes: DataFrame, grids: DataFrame) -> DataFrame:
    """Stored longitude centres in signed form and back in the file's frame."""
    lon = distinct_axes(nc_axes).where(F.col("axis") == "lon")
    first = lon.where(F.col("idx") == 0).select("path", F.col("coord").alias("first"))
    g = grids.select("path", "dlon").join(first, "path")
    out = lon.join(g, "path").select(
        "path",
        "idx",
        F.col("coord").alias("stored"),
        signed_lon("coord").alias("signed"),
        F.col("first") - F.abs("dlon") / lit_d(2.0),
    ).toDF("path", "idx", "stored", "signed", "west")
    return out.select(
        "path", "idx", "stored", "signed", into_frame("signed", "west").alias("back")
    )
