"""Cells are dealt to tasks by their number, before anything is grouped."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridcube.operators import cells
from gridcube.plans import maps, queries
from gridcube.plans.workspace import Workspace


@pytest.fixture()
def few_rows_a_task(monkeypatch):
    monkeypatch.setattr(cells, "ROWS_A_TASK", 500)


def tasks_of(rows, *together):
    """How many tasks hold the rows, and whether each group is in one of them."""
    placed = rows.withColumn("task", F.spark_partition_id()).groupBy(*together).agg(F.collect_set("task").alias("tasks")).collect()
    return len({t for r in placed for t in r["tasks"]}), all(len(r["tasks"]) == 1 for r in placed)


@pytest.mark.parametrize("together", [cells.DAY, cells.SERIES])
def test_more_rows_take_more_tasks(spark, small, few_rows_a_task, together):
    ws = Workspace(spark, small)
    most = ws.raw.grid_cells.count() // 500 + 1
    tasks, whole = tasks_of(ws.values_together(together), *together)
    assert whole and most > 20 and tasks > most / 4


def test_reports_on_deliveries_take_more_tasks(spark, small, few_rows_a_task):
    raw = Workspace(spark, small).raw
    for rows in (cells.missing_cells_report(raw.grid_cells, raw.nc_variables), cells.fill_to_null(raw.grid_cells, raw.nc_variables), cells.late_corrections(raw.grid_cells)):
        assert tasks_of(rows, *cells.DAY)[0] > 8


def test_large_files_are_read_in_small_parts(spark, scratch):
    settings = {"spark.sql.files.maxPartitionBytes": "128m", "spark.sql.files.minPartitionNum": "1"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = spark.range(4_000_000).select(F.rand(1).alias("value")).coalesce(1)
        rows.write.option("parquet.block.size", 1 << 20).parquet(f"{scratch}/grid_cells.parquet")
        read = Workspace(spark, scratch).raw.grid_cells.groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in read) == 4_000_000 and max(r["count"] for r in read) < 2_000_000
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_days_are_known_without_the_cells(spark, small):
    ws = Workspace(spark, small)
    assert sorted(ws.days.collect()) == sorted(ws.values.select("path", "variable", "t").distinct().collect())


def test_map_frames_take_more_tasks(spark, small, few_rows_a_task):
    tasks, whole = tasks_of(maps.day_frames(Workspace(spark, small)), "path", "t")
    assert whole and tasks > 8


def test_series_are_read_from_one_table(spark, small):
    files = queries.series_report(spark, small).inputFiles()
    assert files and all(f.endswith(".parquet") for f in files)
