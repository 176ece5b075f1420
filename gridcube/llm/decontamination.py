"""Benchmark passages found in documents by a prefix-filtered set join.

An item's windows of 13 words are sets of word pairs. A document that holds a
window holds all of its pairs, so it is enough to look for the window's rarest
pair. Where that occurs, the item's other pairs are expected at fixed
distances; runs of pairs that are all in place are exact occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcube.llm.components import text_key
from gridcube.session import configure, fresh_location
from gridcube.sources import tables

WINDOW_WORDS = 13
# A document counts as contaminated if at least one word in so many is hit.
HIT_SHARE = 20

# In a lower-cased text, everything but digits, letters a to z and non-ASCII
# characters separates words.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Benchmark word pairs that a broadcast may hold; each is two 64-bit numbers.
BROADCAST_PAIRS = 1_000_000


def words_of(text: Column) -> Column:
    """Words with A to Z in lower case; none for a null text."""
    lower = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.array_remove(F.split(lower, NO_WORD), "")


def pairs_of(words: Column) -> Column:
    """A hash of each word with the next one, null after the last word."""
    return F.transform(words, lambda word, k: F.xxhash64(word, F.coalesce(F.get(words, k + 1), F.lit(""))))


def small(rows: DataFrame, limit: int = BROADCAST_PAIRS) -> DataFrame:
    """``rows`` with a broadcast hint if they are few, else as they are."""
    return F.broadcast(rows) if rows.limit(limit + 1).count() <= limit else rows


def benchmark_pairs(benchmark: DataFrame) -> DataFrame:
    """The items' word pairs: (item_id, copy, n_words, place, pair).

    Items of one word have that word, joined with nothing, as their only pair.
    ``copy`` tells different texts under one id apart. A null id reads as "".
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words_of(F.col("text")).alias("words"))
    keyed = items.select("item_id", F.xxhash64("words").alias("copy"), "words").dropDuplicates(["item_id", "copy"])
    placed = keyed.select("item_id", "copy", F.size("words").alias("n_words"), F.posexplode(pairs_of(F.col("words"))).alias("place", "pair"))
    return placed.filter((F.col("place") < F.col("n_words") - 1) | (F.col("n_words") == 1))


def occurrences(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """Where texts hold any benchmark pair: (key, total, at, pair).

    ``key`` is that of the text, ``total`` its number of words. Equal texts
    repeat their rows.
    """
    wanted = small(pairs.select("pair").distinct())
    words = documents.select(text_key(F.col("text")).alias("key"), words_of(F.col("text")).alias("words"))
    total = F.size("words").alias("total")
    found = words.select("key", total, F.posexplode(pairs_of(F.col("words"))).alias("at", "pair")).join(wanted, "pair", "left_semi")
    alone = pairs.filter("n_words = 1").select("pair").distinct()
    if not alone.isEmpty():  # an item of one word occurs whatever follows it
        single = F.transform("words", lambda word: F.xxhash64(word, F.lit("")))
        found = found.unionByName(words.select("key", total, F.posexplode(single).alias("at", "pair")).join(small(alone), "pair", "left_semi"))
    return found.select("key", "total", "at", "pair")


def contaminated_spans(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Benchmark passages in texts: (key, total, item_id, start, end).

    ``key`` is the ``text_key`` of the text and ``total`` its number of words.
    ``start`` and ``end`` (exclusive) count words; every word between them lies
    in an occurrence of a window of that item. A window is ``window``
    consecutive words of an item, or the whole item if it is shorter. Equal
    texts have their spans once. Texts without words, null ones included, have
    none. Other columns than ``item_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    pairs = benchmark_pairs(benchmark)
    path = fresh_location(spark, "benchmark-pair-occurrences")
    occurrences(documents, pairs).write.parquet(path)
    found = spark.read.parquet(path)

    # Pairs by rarity over the whole corpus; each window needs only its rarest.
    counted = pairs.join(found.groupBy("pair").agg(F.count("*").alias("n")), "pair")
    every = pairs.join(counted.select("pair", "n").distinct(), "pair", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    width = window - 1
    ahead = Window.partitionBy("item_id", "copy").orderBy("place").rowsBetween(0, width - 1)
    whole = F.count("*").over(ahead) >= F.least(F.lit(width), F.greatest(F.col("n_words") - 1, F.lit(1)))
    rarest = (
        every.select("*", F.min(F.struct("n", "pair", F.col("place").alias("at_place"))).over(ahead).alias("rare"), whole.alias("whole"))
        .filter("whole and rare.n > 0")
        .select("item_id", "copy", F.col("rare.pair").alias("pair"), F.col("rare.at_place").alias("place"))
        .distinct()
    )
    # An item's first word would stand at this place of the document; it may lie before its start.
    aligned = found.join(small(rarest), "pair").select("key", "total", "item_id", "copy", (F.col("at") - F.col("place")).alias("origin")).distinct()
    expected = aligned.join(small(pairs), ["item_id", "copy"]).select("key", "total", "item_id", "copy", "origin", "n_words", "place", "pair", (F.col("origin") + F.col("place")).alias("at"))
    present = expected.filter("at >= 0").join(found, ["key", "at", "pair"], "left_semi")
    alignment = ["key", "total", "item_id", "copy", "origin", "n_words"]
    run = F.col("place") - F.row_number().over(Window.partitionBy(*alignment).orderBy("place"))
    return (
        present.withColumn("run", run)
        .groupBy(*alignment, "run")
        .agg(F.min("at").alias("start"), (F.max("at") + F.when(F.col("n_words") == 1, 1).otherwise(2)).alias("end"))
        .filter(F.col("end") - F.col("start") >= F.least(F.lit(window), F.col("n_words")))
        .select("key", "total", "item_id", "start", "end")
        .distinct()
    )


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Hit words and items of each text that holds a benchmark window.

    Columns: key (the ``text_key``), n_hit, n_items, items_sha256 (of the
    sorted, comma-joined item ids), contaminated.
    """
    spans = contaminated_spans(documents, benchmark, window)
    before = Window.partitionBy("key").orderBy("start", "end", "item_id").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce("reached", F.lit(0))), F.lit(0))
    return (
        spans.withColumn("reached", F.max("end").over(before))
        .groupBy("key", "total")
        .agg(F.sum(fresh).cast("long").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))
        .select(
            "key",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
            (HIT_SHARE * F.col("n_hit") >= F.col("total")).alias("contaminated"),
        )
    )


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document with its words, hit words, items and verdict.

    The result depends on the text alone: repeated rows have equal results,
    and rows with a null id or one that others share have their own.
    """
    text = F.col("text")
    words = documents.select("doc_id", text_key(text).alias("key"), F.size(words_of(text)).cast("long").alias("n_words"))
    return words.join(contamination(documents, benchmark), "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    bad = contamination(documents, benchmark).filter("contaminated").select("key")
    rows = documents.select(F.struct("*").alias("row"), text_key(F.col("text")).alias("key"))
    return rows.join(bad, "key", "left_anti").select("row.*")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document by the benchmark table."""
    configure(spark)
    return contamination_report(tables.read_table(spark, folder, "documents"), tables.read_table(spark, folder, "benchmark"))
