"""Strings of 200 bytes that occur more than once, found with suffix arrays.

A suffix array over the whole corpus would need every text in one place.
Instead, each 200-byte window is sent to a shard that its own content names:
the window's least 40-byte gram, so that equal windows meet. Windows whose gram
occurs once cannot repeat and are never sent. Neighbouring windows share a
gram, and their text travels as one piece.

Each shard sorts the suffixes of its pieces by Larsson-Sadakane refinement and
reads repeated windows off the common prefixes (Kasai). A gram that is too
frequent for one shard is spread over several; their distinct windows, sorted,
are then merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcube.llm.components import stored
from gridcube.session import configure
from gridcube.sources import tables

LENGTH = 200
GRAM = 40
# Positions in a shard, and their ranks, take 21 bits: three fit one integer.
BITS = 21
SHARD_BYTES = (1 << BITS) - 1 - LENGTH
# Shards of this size stay in a processor's cache; only one gram's may be larger.
USUAL_BYTES = 1 << 18
PIECE_WINDOWS = 1 << 16
# Pieces with one gram that a shard takes before the gram is spread.
GRAM_PIECES = 4096

ODD = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
BYTE_CODES = np.random.default_rng(1).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def rolling_hash(text: np.ndarray, length: int, factor: int = 0x2545F4914F6CDD1D) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position that has them."""
    power, size, values = np.array([factor], np.uint64), 1, BYTE_CODES[text]
    total, done = None, 0
    while True:
        if length & size:  # strings of one, two, four... bytes joined to the wanted length
            part = values[done:]
            total = part if total is None else total[: len(part)] * power + part[: len(total)]
            done += size
        if done == length:
            return scramble(total[: max(0, len(text) - length + 1)])
        values = values[: max(0, len(values) - size)] * power + values[size:]
        power, size = power * power, size * 2


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of ``width`` values from each position that has them."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def gram_runs(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows of one text by their least gram: (gram hash, first, last, times).

    ``times`` is how often the gram occurs in the run, where texts repeat
    themselves at short distance.
    """
    hashes = rolling_hash(text, GRAM)
    places = np.arange(len(hashes), dtype=np.uint64)
    mask = np.uint64((1 << BITS) - 1)
    least = least_of(hashes & ~mask | places, LENGTH - GRAM + 1)  # of equal grams the first
    least &= mask
    grams = hashes[least.astype(np.int64)]
    new = np.r_[True, grams[1:] != grams[:-1]]
    new[::PIECE_WINDOWS] = True
    first = np.flatnonzero(new)
    moved = new | np.r_[True, least[1:] != least[:-1]]
    return grams[first].view(np.int64), first, np.r_[first[1:], len(grams)] - 1, np.add.reduceat(moved.astype(np.int64), first)


def find_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (node, gram, first, last, times) of every text of (node, data)."""
    step = SHARD_BYTES - LENGTH
    for batch in batches:
        found: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(5)]
        for node, data in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = np.frombuffer(data.as_buffer() or b"", np.uint8) if data.is_valid else np.empty(0, np.uint8)
            for start in range(0, len(text) - LENGTH + 1, step):
                grams, first, last, times = gram_runs(text[start : start + step + LENGTH - 1])
                for column, values in zip(found, (np.full(len(grams), node), grams, first + start, last + start, times)):
                    column.append(values)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found], names=["node", "gram", "first", "last", "times"])


def suffix_order(text: np.ndarray, ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``starts`` sorted by the LENGTH bytes that follow each.

    ``ends`` gives, for each position, where its piece ends. Suffixes are
    grouped by their first five bytes; each pass doubles the depth by sorting
    every group that still ties by the group of what follows. Positions too
    near their piece's end to matter at a depth drop out.
    """
    count, bits = len(text), np.uint64(BITS)
    mask = np.uint64((1 << BITS) - 1)
    padded = np.r_[text, np.zeros(LENGTH, np.uint8)].astype(np.uint64)
    places = np.arange(count, dtype=np.uint64)
    key = np.zeros(count, np.uint64)
    depth = 5
    for k in range(depth):
        key = key << np.uint64(8) | padded[k : k + count]
    packed = np.sort(key << bits | places)
    order = (packed & mask).astype(np.int64)
    new = np.r_[True, packed[1:] >> bits != packed[:-1] >> bits]
    rank = np.empty(count, np.uint64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(count), 0)).astype(np.uint64)
    active = order
    room = ends - np.arange(count)
    while depth < LENGTH:
        step = min(depth, LENGTH - depth)
        active = active[room[active] >= depth + step]
        groups = rank[active]
        ties = np.r_[False, groups[1:] == groups[:-1], False]  # equal ranks stand together
        active = active[(ties[1:] | ties[:-1])[: len(active)]]
        packed = np.sort(rank[active] << bits << bits | rank[active + step] << bits | active.astype(np.uint64))
        active = (packed & mask).astype(np.int64)
        pair = packed >> bits
        group = pair >> bits
        at = np.arange(len(packed))
        new = np.r_[True, pair[1:] != pair[:-1]][: len(packed)]
        fresh = np.r_[True, group[1:] != group[:-1]][: len(packed)]
        begun = np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(fresh, at, 0))
        rank[active] = group + begun.astype(np.uint64)
        depth += step
    return (np.sort(rank[starts] << bits | starts.astype(np.uint64)) & mask).astype(np.int64)


def common_prefixes(text: np.ndarray, order: np.ndarray, lane: int = 64) -> np.ndarray:
    """Bytes, up to LENGTH, that each suffix shares with the one before it.

    If a suffix shared k bytes with the one before it, the suffix one place on
    in the text shares at least k - 1 with its own, provided that the same
    step keeps the two in order. Only what lies beyond is compared. Lanes of
    neighbouring positions are followed side by side.
    """
    words = np.zeros(len(text) + 2 * LENGTH, np.uint64)
    padded = np.r_[text, np.zeros(2 * LENGTH + 8, np.uint8)].astype(np.uint64)
    for k in range(8):
        words |= padded[k : k + len(words)] << np.uint64(8 * k)
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    place = np.full(len(text) + 1, len(text))
    place[order] = np.arange(len(order))
    shared = np.zeros(len(text), np.int64)
    wanted = np.sort(order)
    heads = np.flatnonzero(np.r_[True, np.diff(wanted) != 1])
    sizes = np.diff(np.r_[heads, len(wanted)])
    begins = np.concatenate([np.arange(a, a + n, lane) for a, n in zip(wanted[heads].tolist(), sizes.tolist())] or [[]]).astype(np.int64)
    stops = np.minimum(begins + lane, np.repeat(wanted[heads] + sizes, -(-sizes // lane)))
    known = np.zeros(len(begins), np.int64)
    for k in range(lane):
        alive = begins + k < stops
        begins, stops, known = begins[alive], stops[alive], known[alive]
        here = begins + k
        other = before[here]
        if k:
            ordered = place[before[here - 1] + 1] < place[here]
            known = np.where(ordered & (other >= 0) & (known > 0), known - 1, 0)
        open_ = np.flatnonzero(other >= 0)
        while len(open_):
            differ = words[here[open_] + known[open_]] ^ words[other[open_] + known[open_]]
            lowest = differ & (~differ + np.uint64(1))
            equal = np.where(differ == 0, 8, np.log2(np.maximum(lowest, np.uint64(1)).astype(np.float64)).astype(np.int64) // 8)
            known[open_] += equal
            open_ = open_[(equal == 8) & (known[open_] < LENGTH)]
        known = np.minimum(known, LENGTH)
        shared[here] = known
    return shared[order]


@dataclass
class Group:
    """The distinct pieces of one gram, each with its (node, first window)s."""

    pieces: dict[bytes, list[tuple[int, int]]]
    spread: bool


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of true flags."""
    edges = np.diff(np.r_[False, flags, False].astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def shard_rows(groups: Sequence[Group]) -> pa.RecordBatch:
    """Repeated windows of one shard: (node, first, last, key, known).

    Runs of repeated windows have a null key. A spread gram's distinct windows
    follow with a key of their content, ``known`` if repeated in this shard.
    """
    holders = [h for group in groups for h in group.pieces.values()]
    pieces = [piece for group in groups for piece in group.pieces]
    spread = np.array([group.spread for group in groups for _ in group.pieces])
    # A piece that several texts have is repeated as a whole, and sorted once.
    rows = [(node, first, first + len(piece) - LENGTH) for piece, held in zip(pieces, holders) if len(held) > 1 for node, first in held]
    needed = np.array([g.spread or len(g.pieces) > 1 or len(held) == 1 for g in groups for held in g.pieces.values()])
    compared = np.flatnonzero(needed).tolist()
    columns = [np.array(c, np.int64) for c in zip(*rows)] or [np.empty(0, np.int64)] * 3
    keys, known, n_runs = np.empty(0, np.int64), np.empty(0, bool), len(rows)
    if compared:
        sizes = np.array([len(pieces[k]) for k in compared])
        text = np.frombuffer(b"".join([pieces[k] for k in compared]), np.uint8)
        offsets = np.cumsum(sizes) - sizes
        ends = np.repeat(offsets + sizes, sizes)
        order = suffix_order(text, ends, np.flatnonzero(np.arange(len(text)) + LENGTH <= ends))
        same = common_prefixes(text, order) >= LENGTH
        twice = np.zeros(len(text), bool)
        twice[order] = same | np.r_[same[1:], False]
        whole = np.array([len(holders[k]) > 1 for k in compared])
        nodes, firsts = np.array([holders[k][0] for k in compared], np.int64).T
        shift = firsts - offsets
        first, last = runs(twice & ~np.repeat(whole, sizes))  # a piece's last positions start no window
        owner = np.searchsorted(offsets, first, side="right") - 1
        single = order[~same]  # the first of each group of equal windows
        holder = np.searchsorted(offsets, single, side="right") - 1
        single, holder = (x[spread[compared][holder]] for x in (single, holder))
        if len(single):
            keys = rolling_hash(text, LENGTH)[single].view(np.int64)
            known = twice[single] | whole[holder]
        found = ((nodes[owner], nodes[holder]), (first + shift[owner], single + shift[holder]), (last + shift[owner], single + shift[holder]))
        columns = [np.concatenate((c, *more)) for c, more in zip(columns, found)]
        n_runs += len(first)
    is_run = np.arange(len(columns[0])) < n_runs
    keys = np.concatenate((np.zeros(n_runs, np.int64), keys))
    known = np.concatenate((np.ones(n_runs, bool), known))
    arrays = [*map(pa.array, columns), pa.array(keys, mask=is_run), pa.array(known)]
    return pa.RecordBatch.from_arrays(arrays, names=["node", "first", "last", "key", "known"])


def sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards of whole groups from rows (gram, part, node, first, piece, spread).

    Rows are sorted by gram and part. A group too large for one shard is cut
    and treated as spread.
    """
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    shard, size = [], 0
    for _, members in groupby(rows, key=lambda row: row[:2]):
        group = Group({}, False)
        length = 0
        for _, _, node, first, piece, spread in members:
            group.spread |= spread
            if piece not in group.pieces:
                if length + len(piece) > SHARD_BYTES:
                    group.spread = True
                    yield shard_rows([group])
                    group, length = Group({}, True), 0
                length += len(piece)
            group.pieces.setdefault(piece, []).append((node, first))
        if shard and size + length > USUAL_BYTES:
            yield shard_rows(shard)
            shard, size = [], 0
        shard.append(group)
        size += length
    if shard:
        yield shard_rows(shard)


def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows known to one shard only whose key another shard has too.

    Rows are (key, node, first, known), sorted by key; binary search finds how
    many shards have each. The last key of a batch waits for the next batch.
    """
    rest = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if rest is not None:
            columns = [np.concatenate(pair) for pair in zip(rest, columns)]
        keys = columns[0]
        whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        rest = [c[whole:] for c in columns]
        yield shared_windows([c[:whole] for c in columns])
    if rest is not None:
        yield shared_windows(rest)


def shared_windows(columns: list[np.ndarray]) -> pa.RecordBatch:
    keys, nodes, firsts, known = columns
    times = np.searchsorted(keys, keys, side="right") - np.searchsorted(keys, keys)
    news = (times > 1) & ~known.astype(bool)
    return pa.RecordBatch.from_arrays([pa.array(nodes[news]), pa.array(firsts[news]), pa.array(firsts[news])], names=["node", "first", "last"])


def repeated_windows(texts: DataFrame) -> DataFrame:
    """Runs of repeated windows, (node, first, last), of texts (node, data).

    ``node`` must tell the rows apart; ``first`` and ``last`` are the byte
    offsets at which the run's first and last window start. A text that occurs
    as a whole in several rows is looked at once.
    """
    size = F.octet_length("data")
    facts = stored(texts.filter(size >= LENGTH).select("node", size.alias("size"), F.xxhash64("data").alias("x"), F.xxhash64(F.lit(1), "data").alias("y")), "text-digests")
    content = ["size", "x", "y"]
    copied = facts.groupBy(*content).agg(F.min("node").alias("holder"), F.count("*").alias("n")).filter("n > 1")
    copies = stored(facts.join(copied, content).select("node", "holder", "size"), "equal-texts")

    grams = stored(texts.mapInArrow(find_grams, "node long, gram long, first long, last long, times long"), "window-grams")
    single = grams.join(copies.filter("node != holder"), "node", "left_anti")
    frequent = single.groupBy("gram").agg(F.count("*").alias("n"), F.sum("times").alias("in_all")).filter("in_all > 1")
    parts = F.ceil(F.col("n") / GRAM_PIECES)
    spots = single.join(frequent, "gram").groupBy("node").agg(F.collect_list(F.struct("gram", "n", "first", "last")).alias("spots"))

    def piece(spot: Column) -> Column:
        start, length = spot["first"] + 1, spot["last"] - spot["first"] + LENGTH
        text = F.substring(F.col("data"), start.cast("int"), length.cast("int"))
        return F.struct(spot["gram"].alias("gram"), spot["n"].alias("n"), spot["first"].alias("first"), text.alias("piece"))

    pieces = (
        texts.join(spots, "node")
        .select("node", F.explode(F.transform("spots", piece)).alias("s"))
        .select("node", "s.*")
        .select("gram", F.pmod(F.xxhash64("node", "first"), parts).alias("part"), "node", "first", "piece", (parts > 1).alias("spread"))
    )
    found = stored(
        pieces.repartition("gram", "part")
        .sortWithinPartitions("gram", "part")
        .mapInArrow(sort_shards, "node long, first long, last long, key long, known boolean"),
        "repeated-windows",
    )
    merged = (
        found.filter("key is not null")
        .select("key", "node", "first", "known")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(merge_shards, "node long, first long, last long")
    )
    whole = copies.select("node", F.lit(0).cast("long").alias("first"), (F.col("size") - LENGTH).cast("long").alias("last"))
    return found.filter("key is null").select("node", "first", "last").unionByName(merged).unionByName(whole)


@F.arrow_udf(T.StructType().add("kept", T.BinaryType()).add("n_removed", T.LongType()).add("n_spans", T.LongType()))
def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of a binary text without its (first, last) window runs."""
    kept, removed, counts = [], [], []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        parts, end, gone = [], 0, 0
        for first, stop in sorted((span["first"], span["last"] + LENGTH) for span in found or ()):
            if first > end or not parts:
                parts.append(text[end:first])
            gone += max(0, stop - max(end, first))
            end = max(end, stop)
        kept.append(b"".join(parts) + text[end:])
        removed.append(gone)
        counts.append(len(parts))
    arrays = [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(counts, pa.int64())]
    return pa.StructArray.from_arrays(arrays, names=["kept", "n_removed", "n_spans"])


@F.arrow_udf(T.StringType())
def whole_characters(texts: pa.Array) -> pa.Array:
    """Binary texts as strings, without what is not a whole character."""
    return pa.array([text.decode("utf-8", "ignore") for text in texts.to_pylist()], pa.string())


def numbered(documents: DataFrame) -> DataFrame:
    """(node, row) with a number for each row and the row itself as a struct.

    The number is ``doc_id`` where that is unique; else the rows are stored
    with a number of their own.
    """
    ids = documents.agg(F.count("*").alias("n"), F.count_distinct("doc_id").alias("ids")).first()
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")
    if ids["n"] == ids["ids"]:
        return documents.select(F.col("doc_id").cast("long").alias("node"), row)
    return stored(documents.select(F.monotonically_increasing_id().alias("node"), row), "numbered-documents")


def cut_repeats(documents: DataFrame) -> DataFrame:
    """Each row as a struct ``row``, with the struct ``left`` (kept, n_removed, n_spans).

    A byte is removed if it lies in any LENGTH-byte string that also starts
    elsewhere, in the same text or another; strings never span two texts.
    All occurrences go, judged on the texts as given. A null text counts as
    empty. Repeated rows are texts like any other, and so remove each other.
    """
    rows = numbered(documents)
    data = F.coalesce(F.col("row.text"), F.lit("")).cast("binary")
    spans = repeated_windows(rows.select("node", data.alias("data"))).groupBy("node").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return rows.join(spans, "node", "left").select("row", data.alias("data"), "spans").select("row", "data", cut(F.col("data"), F.col("spans")).alias("left"))


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with repeated strings removed from their texts.

    Characters cut in half at the edge of a removed string go too. ``n_chars``,
    if present, is counted again; texts without repeats are unchanged.
    """
    changed = F.col("left.n_removed") > 0
    text = F.when(changed, whole_characters(F.col("left.kept"))).otherwise(F.col("row.text"))
    columns = {c: F.col(f"row.`{c}`") for c in documents.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length(text)).otherwise(F.col("row.n_chars"))
    return cut_repeats(documents).select(*(value.alias(name) for name, value in columns.items()))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated strings leaves of every document."""
    documents = tables.read_table(configure(spark), folder, "documents").select("doc_id", "text")
    return cut_repeats(documents).select(
        "row.doc_id",
        F.octet_length("data").cast("long").alias("n_bytes"),
        "left.n_removed",
        "left.n_spans",
        F.sha2("left.kept", 256).alias("kept_sha256"),
    )
