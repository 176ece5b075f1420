"""Uniform shuffle of rows into shards of exact size.

Each input partition is permuted locally and cut into consecutive pieces, one
for each shard. The piece lengths are one draw of the communication matrix
that a uniformly random permutation of all rows would have: its rows sum to
the partitions' sizes, its columns to the shards' sizes, and its entries are
hypergeometric. After the exchange each shard is permuted again. Every
arrangement of rows is then equally likely, though no task ever sorts more
than a partition or a lane of a shard.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcube.llm.components import stored
from gridcube.session import configure, fresh_location
from gridcube.sources import tables

SHARDS = 40
# A shard is permuted in lanes of about so many rows, each sorted by one task.
LANE_ROWS = 65_536
ROW_OVERHEAD = 16
# The driver draws the matrix for so many blocks of partitions at most; tasks
# divide each block among its partitions.
MATRIX_BLOCKS = 256
# Numbers of the matrix that may be broadcast, 8 bytes each.
BROADCAST_NUMBERS = 4_000_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good items among ``draws`` taken without replacement, for any population.

    Inverts the distribution function over twelve standard deviations around
    the mode; what lies beyond is below the resolution of a double.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    total = good + bad
    mode = (draws + 1) * (good + 1) // (total + 2)
    spread = math.sqrt(draws * (good / total) * (bad / total)) * 12 + 20
    low, high = max(low, int(mode - spread)), min(high, int(mode + spread))
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    logs = np.concatenate(([0.0], np.cumsum(steps)))
    mass = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(mass, rng.random() * mass[-1], side="right"))


def communication_matrix(partition_rows: list[int], shard_rows: list[int], seed: int) -> list[list[int]]:
    """How many rows each partition sends to each shard."""
    rng = np.random.default_rng(seed)
    room = list(shard_rows)
    matrix = []
    for rows in partition_rows:
        left, sent, open_room = rows, [], sum(room)
        for shard, free in enumerate(room):
            take = hypergeometric(rng, free, open_room - free, left)
            sent.append(take)
            open_room -= free
            left -= take
            room[shard] -= take
        matrix.append(sent)
    return matrix


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def drawn(good: Column, bad: Column, draws: Column, uniform: Column) -> Column:
    """``hypergeometric`` as a column expression, from a uniform number in [0, 1).

    Weights are relative to that of the least outcome. One pass adds them up,
    the next counts the outcomes that lie below the wanted share of their sum.
    """
    least, most = F.greatest(F.lit(0), draws - bad), F.least(good, draws)
    total = (good + bad).cast("double")
    mode = F.floor((draws + 1.0) * ((good + 1) / (total + 2)))
    spread = F.sqrt(draws * (good / total) * (bad / total)) * 12 + 20
    limits = F.struct(
        F.greatest(least, F.floor(mode - spread)).alias("low"), F.least(most, F.floor(mode + spread)).alias("high"), uniform.alias("uniform")
    )

    def invert(at: Column) -> Column:
        steps = F.sequence(at["low"], at["high"] - 1)

        def following(weight: Column, k: Column) -> Column:
            return weight * ((good - k) / (k + 1.0)) * ((draws - k) / (bad - draws + k + 1.0))

        def add(state: Column, k: Column) -> Column:
            return let(following(state["weight"], k), lambda w: F.struct(w.alias("weight"), (state["sum"] + w).alias("sum")))

        def count(state: Column, k: Column) -> Column:
            return F.struct(
                following(state["weight"], k).alias("weight"),
                (state["left"] - state["weight"]).alias("left"),
                (state["below"] + F.when(state["left"] >= state["weight"], 1).otherwise(0)).alias("below"),
            )

        one = F.lit(1.0)
        mass = F.aggregate(steps, F.struct(one.alias("weight"), one.alias("sum")), add, lambda state: state["sum"])
        start = F.struct(one.alias("weight"), (at["uniform"] * mass).alias("left"), F.lit(0).alias("below"))
        return at["low"] + F.aggregate(steps, start, count, lambda state: state["below"])

    return F.when(least >= most, least).otherwise(let(limits, invert)).cast("long")


def divided_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Each partition's share of what its block sends: (part, ends).

    ``blocks`` has ``parts``, an array of (part, n), and ``room``, the rows
    that the block sends to each shard. ``ends`` are running totals over the
    shards. The random numbers are hashes of partition and shard, so a task
    that runs again draws the same.
    """

    def share(part: Column, room: Column) -> Column:
        """What one partition sends to each shard, given the room left there."""

        def take(state: Column, free: Column) -> Column:
            shard = F.size(state["sent"])
            uniform = F.shiftrightunsigned(F.xxhash64(part["part"], shard, F.lit(seed)), 11) / float(1 << 53)
            others = state["open"] - free
            return let(
                drawn(free, others, state["left"], uniform),
                lambda n: F.struct((state["left"] - n).alias("left"), others.alias("open"), F.concat(state["sent"], F.array(n)).alias("sent")),
            )

        everywhere = F.aggregate(room, F.lit(0).cast("long"), lambda total, free: total + free)
        start = F.struct(part["n"].alias("left"), everywhere.alias("open"), F.array().cast("array<bigint>").alias("sent"))
        return F.aggregate(room, start, take, lambda state: state["sent"])

    def send(state: Column, part: Column) -> Column:
        return let(
            share(part, state["room"]),
            lambda sent: F.struct(
                F.zip_with(state["room"], sent, lambda free, n: free - n).alias("room"),
                F.concat(state["matrix"], F.array(F.struct(part["part"].alias("part"), sent.alias("sent")))).alias("matrix"),
            ),
        )

    none = F.array().cast("array<struct<part: bigint, sent: array<bigint>>>")
    matrix = F.aggregate("parts", F.struct(F.col("room"), none.alias("matrix")), send, lambda state: state["matrix"])
    ends = F.transform("sent", lambda n, k: F.aggregate(F.slice("sent", 1, k + 1), F.lit(0).cast("long"), lambda total, m: total + m))
    return blocks.select(F.inline(matrix)).select("part", ends.alias("ends"))


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 7) -> DataFrame:
    """All rows with their ``shard`` (from 0) and ``slot`` (gapless from 0 in it).

    Shards differ by one row at most. Repeated rows and nulls are rows like
    any other; an empty table gives an empty result. Input columns named
    ``shard`` or ``slot`` are replaced. The random order is stored with the
    rows before use, so a task that runs again sends the same rows to the same
    shards. The driver holds one number for each block of partitions and
    shard, of at most ``MATRIX_BLOCKS`` blocks.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    path = fresh_location(spark, "shuffled-rows")
    (
        rows.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.rand(seed).alias("first"), F.rand(seed + 1).alias("second"))
        .sortWithinPartitions("first")
        .select("row", "second", F.monotonically_increasing_id().alias("at"))
        .select("row", "second", F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND((1 << 33) - 1).alias("place"))
        .write.parquet(path)
    )
    permuted = spark.read.parquet(path)
    partitions = stored(permuted.groupBy("part").agg(F.count("*").alias("n")), "partition-rows")
    in_block = F.pmod("part", F.lit(MATRIX_BLOCKS)).alias("block")
    counts = sorted((r["block"], r["n"]) for r in partitions.groupBy(in_block).agg(F.sum("n").alias("n")).collect())
    total = sum(n for _, n in counts)
    sizes = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = communication_matrix([n for _, n in counts], sizes, seed)
    drawn_rooms = json.dumps([{"block": block, "room": sent} for (block, _), sent in zip(counts, matrix)])
    rooms = spark.range(1).select(F.inline(F.from_json(F.lit(drawn_rooms), "array<struct<block: bigint, room: array<bigint>>>")))
    blocks = partitions.groupBy(in_block).agg(F.sort_array(F.collect_list(F.struct("part", "n"))).alias("parts")).join(rooms, "block")
    pieces = stored(divided_blocks(blocks, seed), "shard-pieces")
    if pieces.count() * shards <= BROADCAST_NUMBERS:
        pieces = F.broadcast(pieces)
    lanes = max(1, math.ceil(total / (shards * LANE_ROWS)))
    placed = permuted.join(pieces, "part").select(
        "row",
        "second",
        "part",
        "place",
        F.size(F.filter("ends", lambda end: end <= F.col("place"))).alias("shard"),
        F.floor(F.col("second") * lanes).alias("lane"),
    )
    before = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "lane")
        .agg(F.count("*").alias("n"))
        .select("shard", "lane", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    in_lane = Window.partitionBy("shard", "lane").orderBy("second", "part", "place")
    return (
        placed.withColumn("rank", F.row_number().over(in_lane))
        .join(offsets, ["shard", "lane"])
        .select("row.*", "shard", (F.col("offset") + F.col("rank") - 1).alias("slot"))
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its stored size and checksum.

    The size is the text's UTF-8 bytes (none for a null text) plus 16.
    """
    documents = tables.read_table(configure(spark), folder, "documents")
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = documents.select(
        "doc_id", (F.octet_length(data) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(data).alias("text_crc32")
    )
    return shuffle_into_shards(sized).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
