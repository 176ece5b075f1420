"""Blocks of neighbouring cells that hold their whole year.

Daily grids keep a day together, so that a point's series lies in as many
places as there are days. A block holds a small square of cells with all
their days, one cell's series after the other: a point or a small window is
read from one or a few rows, found by the statistics of the stored files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcube.operators.cells import join_files, with_block
from gridcube.operators.tiles import scatter

# Cells along each side; a year of daily values then takes about 23 kB.
EDGE = 4
BLOCK_COLUMNS = ["path", "variable", "y_start", "x_start", "n_rows", "n_cols", "n_days", "values"]


def block_starts(edge: int = EDGE) -> dict[str, Column]:
    """The first row and column of the block that holds a cell."""
    return {f"{c}_start": F.col(c) - F.pmod(F.col(c), F.lit(edge)) for c in ("y", "x")}


def time_blocks(cells: DataFrame, headers: DataFrame, edge: int = EDGE) -> DataFrame:
    """Curated cells packed into blocks of ``edge`` by ``edge`` cells.

    ``headers`` gives each variable's declared shape. Missing and absent cells
    are null. Cells may come with their ``block_starts``.
    """
    for name, start in block_starts(edge).items():
        cells = cells if name in cells.columns else cells.withColumn(name, start)
    shaped = join_files(with_block(cells), headers.select("path", "variable", "nt_decl", "ny_decl", "nx_decl"), ["path", "variable"])
    placed = shaped.select(
        "path", "variable", "t", "y", "x", "value", "y_start", "x_start",
        F.least(F.lit(edge), F.col("ny_decl") - F.col("y_start")).cast("int").alias("n_rows"),
        F.least(F.lit(edge), F.col("nx_decl") - F.col("x_start")).cast("int").alias("n_cols"),
        F.col("nt_decl").cast("int").alias("n_days"),
    )
    place = ((F.col("y") - F.col("y_start")) * F.col("n_cols") + F.col("x") - F.col("x_start")) * F.col("n_days") + F.col("t")
    # Null values leave a gap, but a block of nulls alone is still a block.
    entry = F.when(F.col("value").isNotNull(), F.struct(place.cast("int").alias("idx"), "value"))
    packed = placed.groupBy(*BLOCK_COLUMNS[:-1]).agg(F.collect_list(entry).alias("entries"))
    dense = scatter(packed, F.col("n_rows") * F.col("n_cols") * F.col("n_days"))
    return dense.select(*BLOCK_COLUMNS[:-1], F.col("pixels").alias("values"))


def stored_order(blocks: DataFrame) -> DataFrame:
    """Blocks in the order in which lookups find them with few reads."""
    order = ["path", "variable", "y_start", "x_start"]
    return blocks.repartitionByRange(*order).sortWithinPartitions(*order)


def block_series(blocks: DataFrame, path: str, y_range: tuple[int, int], x_range: tuple[int, int], edge: int = EDGE) -> DataFrame:
    """Daily values of an inclusive window of one file: (variable, t, y, x, value).

    Only the blocks that hold the window are read. Missing days have no rows.
    """
    near = blocks.where(
        (F.col("path") == path)
        & F.col("y_start").between(y_range[0] - y_range[0] % edge, y_range[1])
        & F.col("x_start").between(x_range[0] - x_range[0] % edge, x_range[1])
    )
    return unpacked(near).where(F.col("y").between(*y_range) & F.col("x").between(*x_range)).drop("path")


def unpacked(blocks: DataFrame) -> DataFrame:
    """The cells of blocks that have a value: (path, variable, t, y, x, value)."""
    each = blocks.select("*", F.posexplode("values").alias("k", "value")).where(F.col("value").isNotNull())
    cell = F.expr("k DIV n_days")
    return each.select(
        "path",
        "variable",
        F.expr("k % n_days").alias("t"),
        (F.col("y_start") + F.floor(cell / F.col("n_cols"))).cast("int").alias("y"),
        (F.col("x_start") + cell % F.col("n_cols")).cast("int").alias("x"),
        "value",
    )
