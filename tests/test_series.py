"""Blocks of whole years, runs of days, and masks shared between files."""

from __future__ import annotations

import random
from pathlib import Path

from pyspark.sql import functions as F

from gridcube.operators import blocks, catalog, climate
from gridcube.plans import queries, report
from gridcube.plans.workspace import Workspace


def test_blocks_give_back_every_value(spark, small):
    ws = Workspace(spark, small)
    columns = ["path", "variable", "t", "y", "x", "value"]
    cells = ws.curated_values.where("value is not null").select(*columns)
    packed = queries.time_blocks(spark, small, edge=3)
    back = blocks.unpacked(packed).select(*columns)
    assert back.exceptAll(cells).isEmpty() and cells.exceptAll(back).isEmpty()
    y, x, path = cells.agg(F.max(F.struct("y", "x", "path"))).first()[0]
    near = blocks.block_series(packed, path, (y - 1, y), (x, x), edge=3)
    want = cells.where((F.col("path") == path) & F.col("y").between(y - 1, y) & (F.col("x") == x)).drop("path")
    assert near.exceptAll(want).isEmpty() and want.exceptAll(near.select(*columns[1:])).isEmpty() and not near.isEmpty()
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = near.select("value")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(y_start," in plan and "EqualTo(path," in plan


def test_longest_run_of_days(spark):
    rng = random.Random(3)
    rows = [sorted(rng.sample(range(20), rng.randrange(21))) for _ in range(200)]

    def longest(days):
        return max((b - a for a in range(21) for b in range(a, 21) if set(range(a, b)) <= set(days)), default=0)

    found = spark.createDataFrame([(r, longest(r)) for r in rows], "days array<int>, want int").select("want", climate.longest_run(F.col("days")).alias("got"))
    assert found.where("want != got").isEmpty()


def test_files_on_one_grid_store_one_mask(spark, small):
    ws = Workspace(spark, small)
    path = ws.masks().join(ws.shared_grids, "grid_path").agg(F.min("path")).first()[0]
    axes = ws.raw.nc_axes
    one = axes.where(F.col("path") == path)
    turned = F.when(F.col("axis") == "lon", F.pmod(F.col("coord") + 180, F.lit(360.0)) - 180).otherwise(F.col("coord"))
    copies = one.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(9)))).select(
        F.concat(F.lit("z"), "k", "path").alias("path"), "axis", "idx", F.when(F.col("k") % 2 == 0, turned).otherwise(F.col("coord")).alias("coord")
    )
    before = ws.masks().count()
    more = Workspace(spark, small)
    more.raw.__dict__["nc_axes"] = axes.unionByName(copies).cache()
    assert more.masks().count() == before
    assert more.shared_grids.where(F.col("path") == path).first()["n_files"] >= 10
    per_file = more.coverage().groupBy("path").count().where(F.col("path").endswith(path))
    assert per_file.count() == 10 and per_file.select("count").distinct().count() == 1


def test_monthly_days_add_up(spark, small):
    months = queries.monthly_grids(spark, small).groupBy("path", "variable", "y", "x").agg(F.sum("n_days").alias("n"))
    dated = Workspace(spark, small).curated_values.join(climate.day_dates(catalog.distinct_axes(Workspace(spark, small).raw.nc_axes)), ["path", "t"])
    days = dated.groupBy("path", "variable", "y", "x").agg(F.count("*").alias("n"))
    assert months.exceptAll(days).isEmpty() and days.exceptAll(months).isEmpty()


def test_gaps_are_bridged_on_a_straight_line(spark):
    # Made-up cell: days 1, 2 and 5 of 8 have values, day 3 has a null and the rest no row.
    rows = [("f", "tasmax", t, 0, 0, v) for t, v in ((1, 10.0), (2, 20.0), (3, None), (5, 50.0))] + [("f", "pr", 0, 0, 0, 1.0)]
    cells = spark.createDataFrame(rows, "path string, variable string, t int, y int, x int, value float")
    headers = spark.createDataFrame([("f", "tasmax", 8), ("f", "pr", 8)], "path string, variable string, nt_decl int")
    found = sorted((r["t"], r["value"], r["gap_days"]) for r in climate.gap_free_series(cells, headers).collect())
    assert found == [(0, None, 1), (1, 10.0, 0), (2, 20.0, 0), (3, 30.0, 2), (4, 40.0, 2), (5, 50.0, 0), (6, None, 2), (7, None, 2)]


def test_each_list_is_one_file_and_nothing_else(spark, scratch):
    rows = [(r, name, t, None if t == 3 else r + t / 4) for r in (7, 8) for name in ("MINS", "MEANS") for t in (10, 3, 0, 2)]
    series = spark.createDataFrame(rows, "request_id long, series string, t int, value double")
    report.write_series(series, f"{scratch}/lists")
    files = {str(f.relative_to(f"{scratch}/lists")): f.read_text() for f in Path(f"{scratch}/lists").rglob("*") if f.is_file()}
    assert set(files) == {f"request_id={r}/series={name}/values.csv" for r in (7, 8) for name in ("MINS", "MEANS")}
    assert files["request_id=7/series=MINS/values.csv"].splitlines() == ["t,value", "0,7.0", "2,7.5", "3,", "10,9.5"]
    back = spark.read.csv(f"{scratch}/lists", header=True, schema="t int, value double, request_id long, series string").select(*series.columns)
    assert sorted(back.collect(), key=str) == sorted(series.collect(), key=str)
