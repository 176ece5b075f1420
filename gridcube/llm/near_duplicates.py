"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

Two permutations give a whole signature. The first scatters a document's word
shingles over a ring; the second orders the ring, and shifting it by one place
at a time gives the order for each further signature value. Values are hashed
in bands; documents that share a band are compared on their full shingle sets.

Documents of one band are not all paired. Each is compared with the band's
leader. Documents that are still apart though they had a leader in common are
then compared in blocks, inside tasks that return only what is needed to
connect them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcube.llm.components import connected_components, stored
from gridcube.session import broadcast_if_small, configure
from gridcube.sources import tables

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# A pair at the threshold shares no band in 5 of 10 million cases.
BANDS, BAND_VALUES = 48, 6
RING = 1 << 20
# Members of one leader that a unit of work takes from each of two blocks.
BLOCK_MEMBERS = 1000
# Stands for the blocks that small groups share; nodes are not negative.
MIXED = -1

CACHED_WORDS = 500_000
# Ids (8 bytes each) up to this number are broadcast to select documents.
BROADCAST_IDS = 1_000_000

ODD = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)


class WordHashes(dict):
    """64-bit hashes of words, remembered within one worker."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


WORDS = WordHashes()


def forget_words() -> None:
    """Give memory back after a task, as its worker goes on to others."""
    WORDS.clear()
    pa.default_memory_pool().release_unused()


def scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> HALF)) * MIX
    return values ^ (values >> HALF)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles of ``size`` words.

    A to Z count as lower case, and ASCII white space separates words. Fewer
    words than ``size`` are one shingle; no words, or null, are none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(WORDS.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    count = len(words) - size + 1
    shingles = np.full(count, size, np.uint64)
    for k in range(size):
        shingles = scramble(shingles * ODD + hashes[k : k + count])
    return np.unique(shingles)


@lru_cache(maxsize=1)
def shifted_orders() -> np.ndarray:
    """Row v holds the ranks of ring place v under every shift."""
    order = np.random.default_rng(20).permutation(RING).astype(np.uint32)
    values = BANDS * BAND_VALUES
    return np.lib.stride_tricks.sliding_window_view(np.concatenate((order, order[: values - 1])), values)


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each band of the document's signature."""
    orders = shifted_orders()
    places = (scramble(shingles + ODD) >> np.uint64(44)).astype(np.int64)
    signature = np.full(orders.shape[1], RING, np.uint32)
    for k in range(0, len(places), 1024):
        np.minimum(signature, orders[places[k : k + 1024]].min(axis=0), out=signature)
    hashes = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, BAND_VALUES).T:
        hashes = scramble(hashes * ODD + column)
    return hashes.view(np.int64)


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(node, doc_id, n_shingles, digest, bands) of every row.

    ``node`` is a number of the row's own, so that missing or repeated ids do
    no harm. ``digest`` tells shingle sets apart and is null for an empty set.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = TaskContext.get().partitionId() << 33
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bands.append(band_hashes(shingles).tobytes() if len(shingles) else b"")
            nodes = pa.array(range(node, node + len(sizes)), pa.int64())
            node += len(sizes)
            yield pa.RecordBatch.from_arrays(
                [nodes, batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.binary())],
                names=["node", "doc_id", "n_shingles", "digest", "bands"],
            )
        forget_words()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "node long, doc_id long, n_shingles long, digest binary, bands binary"
    )


def buckets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (bucket, node) from (node, digest, bands).

    Of equal shingle sets in a batch only the first has rows.
    """
    for batch in batches:
        first = {digest: k for k, digest in reversed(list(enumerate(batch.column(1).to_pylist())))}
        batch = batch.take(pa.array(sorted(first.values()), pa.int64()))
        buckets = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int64)
        nodes = np.repeat(batch.column(0).to_numpy(), BANDS)
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(nodes)], names=["bucket", "node"])


def follow_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (leader, node) from rows sorted by bucket and node.

    A bucket's first node leads it; only that node is held in memory.
    """
    last_bucket, leader = None, 0
    for batch in batches:
        buckets, nodes = (c.to_numpy() for c in batch.columns)
        if not len(buckets):
            continue
        first = np.r_[buckets[0] != last_bucket, buckets[1:] != buckets[:-1]]
        leaders = np.r_[leader, nodes[first]][np.cumsum(first)]
        last_bucket, leader = buckets[-1], leaders[-1]
        pairs = np.unique(np.stack((leaders, nodes), axis=1)[~first], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["leader", "node"])


def connections(sets: list[np.ndarray], groups: np.ndarray, min_percent: int) -> np.ndarray:
    """Each set's component, as the number of its first member.

    Sets of one group count as connected; others if similar enough.
    """
    sizes = np.array([len(s) for s in sets])
    tokens, places = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(places)[places] > 1
    owners, places = np.repeat(np.arange(len(sets)), sizes)[shared], np.unique(places[shared], return_inverse=True)[1]
    order = np.argsort(places, kind="stable")
    owners, places = owners[order], places[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(places[-1]) + 1 if len(places) else 0, 4096):
        a, b = np.searchsorted(places, (low, low + 4096))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owners[a:b], places[a:b] - low] = 1
        common += has @ has.T
    linked = 100 * common >= min_percent * (sizes[:, None] + sizes - common)
    linked |= groups[:, None] == groups
    component = np.arange(len(sets), dtype=np.int32)
    while True:
        least = np.where(linked, component, len(sets)).min(axis=1).astype(np.int32)
        if (least == component).all():
            return component
        component = least


def connect_members(rows: DataFrame, min_percent: int) -> DataFrame:
    """Links (a, b) between groups among the members of each leader.

    ``rows`` are (leader, node, group, shingles). A leader's members are dealt
    into blocks, and each pair of blocks is one unit of work, so that neither
    memory nor a single task bounds how many there may be. Members of a large
    group meet only those of others: where most copies are connected already,
    the work grows with their number, not with its square.
    """

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, members in groupby(stream, key=lambda row: row[:3]):
            *_, nodes, groups, sets = zip(*members)
            if len(set(groups)) == 1:
                continue
            nodes, groups = np.array(nodes), np.array(groups)
            component = connections([np.frombuffer(s, np.uint64) for s in sets], groups, min_percent)
            new = np.flatnonzero(groups != groups[component])
            yield pa.RecordBatch.from_arrays([pa.array(nodes[component[new]]), pa.array(nodes[new])], names=["a", "b"])

    # Large groups have blocks of their own, which are not compared with each other; small ones share blocks.
    leader = Window.partitionBy("leader")
    counts = rows.groupBy("leader", "group").agg(F.count("*").alias("n")).withColumn("groups", F.count("*").over(leader)).filter("groups > 1")
    pooled = counts.select("leader", "group", "n", F.when(F.col("n") >= BLOCK_MEMBERS, F.col("group")).otherwise(F.lit(MIXED).cast("long")).alias("pool"))
    pools = pooled.groupBy("leader", "pool").agg(F.ceil(F.sum("n") / BLOCK_MEMBERS).cast("int").alias("blocks"))
    blocks = stored(pools.select("leader", "pool", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")), "member-blocks")
    others = blocks.select(F.col("leader").alias("of"), F.col("pool").alias("other_pool"), F.col("block").alias("other_block"))
    ordered = F.struct("pool", "block") <= F.struct("other_pool", "other_block")
    units = blocks.join(others, (F.col("leader") == F.col("of")) & ordered & ((F.col("pool") == MIXED) | (F.col("pool") != F.col("other_pool"))))
    units = units.withColumns({"low": F.xxhash64("pool", "block"), "high": F.xxhash64("other_pool", "other_block")})
    sides = units.select("leader", "pool", "block", "low", "high").union(units.select("leader", "other_pool", "other_block", "low", "high")).distinct()
    dealt = rows.join(pooled.drop("n").join(pools, ["leader", "pool"]), ["leader", "group"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    return (
        dealt.join(sides, ["leader", "pool", "block"])
        .select("leader", "low", "high", "node", "group", "shingles")
        .repartition("leader", "low", "high")
        .sortWithinPartitions("leader", "low", "high", "group", "node")
        .mapInArrow(connect, "a long, b long")
    )


def similar(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough, by exact count."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                both = np.sort(np.concatenate((x, y)))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= min_percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(confirm, "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Every row with its group: (doc_id, n_shingles, component_id, kept).

    Documents are linked if their distinct shingles have an intersection of at
    least ``min_percent`` percent of the union; ``component_id`` is the
    smallest id among all that links reach. Documents without words, null
    texts included, are linked with nothing. Rows may repeat; those without an
    id take part but name no group. Only ``doc_id`` and ``text`` are read.
    """
    rows = stored(fingerprints(documents, shingle_words), "fingerprints")
    # Equal sets are one class; everything below works on classes.
    classes = stored(
        rows.filter("digest is not null").groupBy("digest").agg(F.min("node").alias("node"), F.min("doc_id").alias("least_id")),
        "shingle-set-classes",
    )
    led = (
        rows.filter("digest is not null")
        .select("node", "digest", "bands")
        .mapInArrow(buckets_of, "bucket long, node long")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "node")
        .mapInArrow(follow_leaders, "leader long, node long")
        .distinct()
    )
    class_of = rows.join(classes.select("digest", F.col("node").alias("class")), "digest").select("node", "class")
    pairs = stored(
        led.join(class_of, "node")
        .select("leader", F.col("class").alias("member"))
        .join(class_of.select(F.col("node").alias("leader"), "class"), "leader")
        .filter("class != member")
        .select(F.col("class").alias("a"), F.col("member").alias("b"))
        .distinct(),
        "near-duplicate-candidates",
    )
    touched = stored(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), "candidate-classes")
    sets = shingle_sets(documents, rows.join(touched, "node", "left_semi"), shingle_words)
    links = stored(similar(pairs, sets, min_percent), "near-duplicate-links")
    groups = connected_components(links)

    members = pairs.select(F.col("a").alias("leader"), F.col("b").alias("node")).join(groups, "node", "left")
    members = members.select("leader", "node", F.coalesce("component", "node").alias("group")).join(sets, "node")
    more = stored(connect_members(members.select("leader", "node", "group", "shingles"), min_percent), "near-duplicate-links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    named = classes.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    ids = named.groupBy("group").agg(F.min("least_id").alias("component_id"))
    component = named.join(ids, "group").select("digest", "component_id")
    found = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        rows.select("doc_id", "n_shingles", "digest")
        .join(component, "digest", "left")
        .select("doc_id", "n_shingles", found.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def shingle_sets(documents: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """(node, shingles) of the wanted fingerprint rows, from their texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle_words).tobytes() for text in batch.column(0)]
            digests = [xxhash.xxh3_128_digest(s) for s in sets]
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(sets, pa.binary())], names=["digest", "shingles"])
        forget_words()

    ids = broadcast_if_small(wanted.select(F.col("doc_id").alias("wanted_id")).distinct(), BROADCAST_IDS)
    texts = documents.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
    read_again = texts.select("text").mapInArrow(read, "digest binary, shingles binary")
    return stored(wanted.select("node", "digest").join(read_again, "digest").dropDuplicates(["node"]).select("node", "shingles"), "shingle-sets")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    It is the one with the smallest id. Rows without an id cannot be told
    apart: they stay if any of them does.
    """
    kept = near_duplicate_groups(documents).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    left = documents.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    repeated = documents.groupBy("doc_id").count().filter("count > 1")
    return left if repeated.isEmpty() else left.dropDuplicates(["doc_id", "text"])


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of four words."""
    return near_duplicate_groups(tables.read_table(configure(spark), folder, "documents"), shingle_words=4)
