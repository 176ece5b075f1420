"""Plan shape: pushed-down scans, no Python or cartesian steps in statistics."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from gridcube.operators import cells
from gridcube.plans import queries


def plan_of(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def scans_of(plan: str, table: str) -> list[str]:
    """The formatted description blocks of the scans of ``table``."""
    blocks = plan.split("\n\n")
    return [b for b in blocks if "Scan parquet" in b and f"{table}.parquet" in b]


def test_cell_scan_filters_reach_parquet(spark, small):
    scans = scans_of(plan_of(queries.scan_cell(spark, small)), "grid_cells")
    assert scans and all("EqualTo(y,1)" in b and "EqualTo(x,1)" in b and "EqualTo(path," in b for b in scans)


def test_window_scan_prunes_columns(spark, small):
    scans = scans_of(plan_of(queries.scan_window(spark, small)), "grid_cells")
    assert scans and all("GreaterThanOrEqual(y,0)" in b and "LessThanOrEqual(x,3)" in b for b in scans)


@pytest.mark.parametrize("name", ["to_tiles", "north_up", "first_tile", "missing_cells_report"])
def test_no_file_is_shuffled_into_one_task(spark, small, monkeypatch, name):
    """With too many files to broadcast, cells still move by blocks of days."""
    monkeypatch.setattr(cells, "BROADCAST_FILES", 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = getattr(queries, name)(spark, small)
        plan = df._jdf.queryExecution().executedPlan()
        joins = [line for line in plan.toString().splitlines() if "SortMergeJoin" in line or "ShuffledHashJoin" in line]
        assert joins and all(re.search(r"\b(block|t)#", line) for line in joins), joins
        assert df.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_headers_of_many_files_are_broadcast_once(spark):
    """Rows without arrays are not repeated for blocks of days once there are a few thousand files."""
    files = spark.range(2500).select(F.col("id").cast("string").alias("path"), F.lit(1).alias("ny_decl"))
    rows = cells.with_block(spark.createDataFrame([("7", 40)], "path string, t int"))
    joined = cells.join_files(rows, files, ["path"])
    assert "Generate" not in plan_of(joined)
    assert [r["ny_decl"] for r in joined.collect()] == [1]
