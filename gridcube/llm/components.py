"""Stored tables, keys of texts, and connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcube.session import fresh_location


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new shared folder and read back.

    Work before this point is not repeated, and a lost executor costs nothing
    that was written.
    """
    path = fresh_location(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def text_key(text: Column) -> Column:
    """A 128-bit key that equal texts share, null ones too.

    Results that depend on a text alone are joined to their rows by it,
    whatever ids the rows have.
    """
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: (node, component).

    ``links`` has the columns ``a`` and ``b``, in any order and number. Each
    pass takes the least label among a node and its neighbours, then the label
    of that label, so that long chains shorten by half.
    """
    both = stored(
        links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "component-links"
    )
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).select(F.col("a").alias("node"), "label"), "component-labels")
    while True:
        near = (
            both.join(labels, F.col("b") == F.col("node"))
            .groupBy("a")
            .agg(F.min("label").alias("near"))
            .join(labels, F.col("a") == F.col("node"))
            .select("node", F.col("label").alias("old"), F.least("near", "label").alias("label"))
        )
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        moved = stored(near.join(jump, "label", "left").select("node", "old", F.least("label", "further").alias("label")), "component-labels")
        labels = moved.select("node", "label")
        if moved.filter("label < old").isEmpty():
            return labels.withColumnRenamed("label", "component")
