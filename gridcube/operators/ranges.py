"""Sorted ranges: order over a table that no single task could sort.

A table is dealt into ranges of its sort columns, each range to one task,
and stored with its range's number. Running values are then found within
ranges, and carried from one range to the next by one row for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcube.session import fresh_location


def in_ranges(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``range``, which ascends with ``order``.

    Rows that are equal in ``order`` share a range.
    """
    location = fresh_location(rows.sparkSession, "ranges")
    rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).write.parquet(location)
    return rows.sparkSession.read.parquet(location)
