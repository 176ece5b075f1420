"""Value distributions of one day and the colour classes made from them.

Exact operators on one day rank its values with a window partitioned by
file; a file-day is bounded by the grid's size, so no partition grows with
the archive. Operators on all days, and those that look up classes of a given
table, work on distinct values in sorted ranges. Approximate operators use Spark's one-pass sketches:
``histogram_numeric`` is a merge-nearest-bins streaming histogram (Ben-Haim
and Tom-Tov), and ``percentile_approx`` a Greenwald-Khanna summary with a
stated rank error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcube.functions.geo import lit_d
from gridcube.operators.ranges import in_ranges

# Number of equal-frequency colour classes used for day images.
DEFAULT_CLASSES = 32768
DEFAULT_BINS = 80
DEFAULT_RAMP = "blue_to_red"
# percentile_approx accuracy: its rank error is at most N / accuracy.
APPROX_ACCURACY = 100_000


def valid_values(day_cells: DataFrame) -> DataFrame:
    """Non-null (path, value) pairs of one day's cells."""
    return day_cells.where(F.col("value").isNotNull()).select("path", "value")


def value_histogram(day_cells: DataFrame, n: int = DEFAULT_BINS) -> DataFrame:
    """Exact equal-width histogram of each file's valid values; empty bins omitted."""
    v = valid_values(day_cells)
    rng = v.groupBy("path").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    lo = F.col("lo").cast("double")
    hi = F.col("hi").cast("double")
    width = hi - lo
    k = F.when(width == 0, F.lit(1).cast("long")).otherwise(
        F.least(F.lit(n).cast("long"), 1 + F.floor(lit_d(n) * (F.col("value").cast("double") - lo) / width))
    )
    binned = v.join(rng, "path").select("path", k.cast("int").alias("bin"), lo.alias("lo"), width.alias("width"))
    counts = binned.groupBy("path", "bin", "lo", "width").agg(F.count("*").alias("count"))
    return counts.select(
        "path",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width") / lit_d(n)).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("width") / lit_d(n)).alias("upper"),
        "count",
    )


def value_histogram_approx(day_cells: DataFrame, n: int = DEFAULT_BINS) -> DataFrame:
    """One-pass merge-nearest-bins histogram sketch of each file's valid values."""
    v = valid_values(day_cells)
    h = v.groupBy("path").agg(F.histogram_numeric(F.col("value").cast("double"), F.lit(n)).alias("h"))
    e = h.select("path", F.posexplode("h").alias("pos", "b"))
    return e.select(
        "path",
        (F.col("pos") + 1).cast("int").alias("bin"),
        F.col("b.x").alias("center"),
        F.col("b.y").cast("long").alias("count"),
    )


def quantile_breaks(day_cells: DataFrame, n: int = DEFAULT_CLASSES) -> DataFrame:
    """Exact equal-frequency class limits: n per file, repeats kept.

    Break k is the value of rank ceil(k * N / n) among the N sorted valid
    values, i.e. the smallest v with at least k * N / n values <= v. Each
    ranked value is expanded into the k that point at it, the integers in
    (floor((r - 1) * n / N), floor(r * n / N)], so no join is needed.
    """
    v = valid_values(day_cells)
    w = Window.partitionBy("path").orderBy("value")
    ranked = v.select(
        "path",
        "value",
        F.row_number().over(w).cast("long").alias("r"),
        F.count("*").over(Window.partitionBy("path")).alias("N"),
    )
    k_lo = F.expr(f"(r - 1) * {n} DIV N + 1")
    k_hi = F.expr(f"r * {n} DIV N")
    out = ranked.where(k_lo <= k_hi).select(
        "path", "value", F.explode(F.sequence(k_lo, k_hi)).alias("k")
    )
    return out.select("path", F.col("k").cast("int").alias("k"), F.col("value").cast("double").alias("break_value"))


def quantile_breaks_approx(
    day_cells: DataFrame, n: int = DEFAULT_CLASSES, accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """Approximate equal-frequency class limits from a one-pass quantile summary.

    The summary is asked for all ``n`` evenly spaced fractions; the rank error
    of each is at most N / accuracy. Breaks are values of the day and never
    decrease with k.
    """
    # One text literal instead of n expressions keeps the plan small.
    fractions = F.split(F.lit(",".join(repr(k / n) for k in range(1, n + 1))), ",").cast("array<double>")
    q = valid_values(day_cells).groupBy("path").agg(
        F.percentile_approx(F.col("value").cast("double"), fractions, accuracy).alias("q")
    )
    e = q.select("path", F.posexplode("q").alias("pos", "break_value"))
    return e.select("path", (F.col("pos") + 1).cast("int").alias("k"), "break_value")


def ramp_table(ramp_stops: DataFrame, ramp: str) -> DataFrame:
    """One row: the named ramp's stops as an array ordered by position."""
    r = ramp_stops.where(F.col("ramp") == ramp).dropDuplicates(["ramp", "stop_index"])
    return r.groupBy("ramp").agg(
        F.array_sort(
            F.collect_list(F.struct("position", "stop_index", "red", "green", "blue", "alpha"))
        ).alias("stops")
    )


def ramp_color(p: F.Column, stops: F.Column) -> F.Column:
    """Packed 0xRRGGBBAA colour at position ``p`` in [0, 1] of a ramp.

    Each channel is interpolated linearly between the two stops whose
    positions bracket ``p`` and rounded to the nearest integer, halves up.
    Returns a struct of red, green, blue, alpha and rgba.
    """
    below = F.filter(stops, lambda s: s["position"] <= p)
    above = F.filter(stops, lambda s: s["position"] > p)
    s0 = F.coalesce(F.get(below, F.size(below) - 1), F.get(stops, 0))
    s1 = F.coalesce(F.get(above, 0), s0)
    span = s1["position"] - s0["position"]
    frac = F.when(span > 0, (p - s0["position"]) / span).otherwise(lit_d(0.0))

    def channel(c: str) -> F.Column:
        a = s0[c].cast("double")
        z = s1[c].cast("double")
        return F.floor(a + frac * (z - a) + lit_d(0.5)).cast("int")

    r, g, b, a = channel("red"), channel("green"), channel("blue"), channel("alpha")
    rgba = r.cast("long") * 16777216 + g.cast("long") * 65536 + b.cast("long") * 256 + a.cast("long")
    return F.struct(r.alias("red"), g.alias("green"), b.alias("blue"), a.alias("alpha"), rgba.alias("rgba"))


def class_position(k: F.Column, n: F.Column) -> F.Column:
    """Position (k - 1) / (n - 1) of class k of n on the ramp; 0 when n = 1."""
    return F.when(n == 1, lit_d(0.0)).otherwise((k - 1).cast("double") / (n - 1).cast("double"))


def color_map(breaks: DataFrame, ramp_stops: DataFrame, ramp: str = DEFAULT_RAMP) -> DataFrame:
    """One colour class per break, the ramp spread linearly over class positions."""
    n_per = breaks.groupBy("path").agg(F.max("k").alias("n"))
    w = Window.partitionBy("path").orderBy("k")
    b = breaks.join(n_per, "path").select(
        "path",
        F.col("k").alias("class_id"),
        F.lag("break_value").over(w).alias("lower"),
        F.col("break_value").alias("upper"),
        class_position(F.col("k"), F.col("n")).alias("p"),
        F.lit(ramp).alias("ramp"),
    )
    b = b.join(F.broadcast(ramp_table(ramp_stops, ramp)), "ramp")
    c = b.select("path", "class_id", "lower", "upper", ramp_color(F.col("p"), F.col("stops")).alias("c"))
    return c.select("path", "class_id", "lower", "upper", "c.red", "c.green", "c.blue", "c.alpha", "c.rgba")


def quantile_colors(
    day_cells: DataFrame,
    ramp_stops: DataFrame,
    keys: list[str],
    n: int = DEFAULT_CLASSES,
    ramp: str = DEFAULT_RAMP,
) -> DataFrame:
    """Class and colour of each cell under the quantile classes of its own day.

    With N valid values in a file-day and c of them strictly below a cell's
    value, the lowest break at or above the value is break
    floor(c * n / N) + 1, since break k has rank ceil(k * N / n). So the
    class follows from the cell's rank and its colour from the class
    position: the n classes are never materialised. Equal to colouring with
    ``color_map`` of ``quantile_breaks`` of the same cells.
    """
    valid = day_cells.where(F.col("value").isNotNull())
    w = Window.partitionBy("path").orderBy("value")
    ranked = valid.select(
        "path",
        *keys,
        (F.rank().over(w) - 1).cast("long").alias("c"),
        F.count("*").over(Window.partitionBy("path")).alias("N"),
    )
    k = (F.floor(F.col("c") * F.lit(n) / F.col("N")) + 1).cast("int")
    ranked = ranked.withColumn("class_id", k).withColumn("ramp", F.lit(ramp))
    ranked = ranked.join(F.broadcast(ramp_table(ramp_stops, ramp)), "ramp")
    colored = ranked.select(
        "path",
        *keys,
        "class_id",
        ramp_color(class_position(F.col("class_id"), F.lit(n)), F.col("stops"))["rgba"].alias("rgba"),
    )
    out = day_cells.select("path", *keys).join(colored, ["path", *keys], "left")
    return out.select("path", *keys, "class_id", F.coalesce("rgba", F.lit(0).cast("long")).alias("rgba"))


def value_ranks(cells: DataFrame) -> DataFrame:
    """Each distinct valid value of a file: (path, value, below, total).

    ``below`` counts the file's valid values that are smaller, over all its
    days, and ``total`` counts them all. Counts of equal values are added up
    first and then summed over sorted ranges, so that no task sorts a file.
    """
    counts = valid_values(cells).groupBy("path", "value").agg(F.count("*").alias("n"))
    placed = in_ranges(counts, "path", "value")
    file = Window.partitionBy("path")
    sums = placed.groupBy("path", "range").agg(F.sum("n").alias("n_range"))
    starts = sums.select("path", "range", (F.sum("n_range").over(file.orderBy("range")) - F.col("n_range")).alias("start"), F.sum("n_range").over(file).alias("total"))
    up = F.sum("n").over(Window.partitionBy("path", "range").orderBy("value")) - F.col("n")
    return placed.withColumn("up", up).join(starts, ["path", "range"]).select("path", "value", (F.col("start") + F.col("up")).alias("below"), "total")


def value_colors(cells: DataFrame, ramp_stops: DataFrame, n: int = DEFAULT_CLASSES, ramp: str = DEFAULT_RAMP) -> DataFrame:
    """Colour of each distinct valid value of a file: (path, value, rgba).

    The ``n`` classes are equally frequent among the values of all days
    together. As in ``quantile_colors`` a value's class follows from its rank.
    """
    ranks = value_ranks(cells).withColumn("ramp", F.lit(ramp))
    k = F.expr(f"below * {n} DIV total + 1").cast("int")
    stops = F.broadcast(ramp_table(ramp_stops, ramp))
    return ranks.join(stops, "ramp").select("path", "value", ramp_color(class_position(k, F.lit(n)), F.col("stops"))["rgba"].alias("rgba"))


def value_classes(values: DataFrame, classes: DataFrame) -> DataFrame:
    """The lowest class at or above each value: (path, value, class_id, rgba).

    Distinct values and class limits are put into one order, in sorted ranges.
    A value takes the limit that follows it there, or else the first one of
    the ranges after its own. Values above the last limit have null classes.
    """
    limit = F.struct(F.col("upper").cast("double").alias("v"), "class_id", "rgba")
    both = (
        values.select("path", F.col("value").cast("double").alias("v")).distinct().withColumn("limit", F.lit(None).cast("struct<v: double, class_id: int, rgba: bigint>"))
        .unionByName(classes.select("path", F.col("upper").cast("double").alias("v"), limit.alias("limit")))
    )
    placed = in_ranges(both, "path", "v")
    # From high to low; a limit comes before a value that equals it, the lowest class last.
    down = Window.partitionBy("path", "range").orderBy(F.desc("v"), F.desc_nulls_last("limit.class_id"))
    later = Window.partitionBy("path").orderBy("range").rowsBetween(1, Window.unboundedFollowing)
    nexts = placed.groupBy("path", "range").agg(F.min("limit").alias("least")).select("path", "range", F.first("least", ignorenulls=True).over(later).alias("next"))
    found = placed.withColumn("here", F.last("limit", ignorenulls=True).over(down)).filter("limit is null").join(nexts, ["path", "range"])
    hit = F.coalesce("here", "next")
    return found.select("path", F.col("v").alias("value"), hit["class_id"].alias("class_id"), hit["rgba"].alias("rgba"))


def class_of(cells: DataFrame, classes: DataFrame, keys: list[str]) -> DataFrame:
    """The lowest class whose upper limit is at or above each cell's value.

    ``classes`` has the columns path, class_id, upper and rgba. Cells with null
    values, above the last limit, or of a file without classes get class null
    and colour 0.
    """
    valued = cells.select("path", *keys, F.col("value").cast("double").alias("value"))
    found = value_classes(valued.where(F.col("value").isNotNull()), classes)
    return valued.join(found, ["path", "value"], "left").select("path", *keys, "class_id", F.coalesce("rgba", F.lit(0).cast("long")).alias("rgba"))


def colorize(day_cells: DataFrame, classes: DataFrame) -> DataFrame:
    """Class and colour of each cell of one day; missing or too high is transparent."""
    return class_of(day_cells, classes, ["y", "x"])
