"""Token ids packed into rows of a fixed length for training.

Documents longer than a row are split without loss; every piece then goes to
the fullest row that still has room for it, longest piece first
(best-fit decreasing). A segment tree over free capacities finds that row.
Each task packs its own documents in blocks of bounded size, so nothing is
shuffled and a lost task is simply packed again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.llm.tokens import RANKS, encoder
from gridcube.session import configure
from gridcube.sources import tables

ROW_TOKENS = 2048
BLOCK_TOKENS = 4_000_000

PACKED = pa.schema(
    [
        ("pack_id", pa.int64()),
        ("input_ids", pa.binary()),
        ("n_tokens", pa.int32()),
        ("cu_seqlens", pa.list_(pa.int32())),
        ("position_resets", pa.list_(pa.int32())),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_offsets", pa.list_(pa.int32())),
    ]
)
PACKED_DDL = (
    "pack_id long, input_ids binary, n_tokens int, cu_seqlens array<int>, position_resets array<int>, "
    "doc_ids array<long>, doc_offsets array<int>"
)


class FreeCapacities:
    """Which free capacities occur, with search for the least that suffices."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.present = [False] * (2 * self.leaves)

    def set(self, capacity: int, present: bool) -> None:
        node, tree = capacity + self.leaves, self.present
        tree[node] = present
        while node > 1:
            node //= 2
            here = tree[2 * node] or tree[2 * node + 1]
            if tree[node] == here:
                return
            tree[node] = here

    def least(self, wanted: int) -> int | None:
        """The smallest capacity that occurs and is at least ``wanted``."""
        node, tree = wanted + self.leaves, self.present
        while not tree[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not tree[node]:
                node += 1
        return node - self.leaves


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Item numbers for each bin; every length is at most ``capacity``."""
    bins: list[list[int]] = []
    with_room: dict[int, list[int]] = defaultdict(list)
    free = FreeCapacities(capacity)
    for item in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        room = free.least(lengths[item])
        if room is None:
            at, room = len(bins), capacity
            bins.append([])
        else:
            at = with_room[room].pop()
            if not with_room[room]:
                free.set(room, False)
        bins[at].append(item)
        left = room - lengths[item]
        if left:
            if not with_room[left]:
                free.set(left, True)
            with_room[left].append(at)
    return bins


def pack_block(pieces: list[tuple], row_tokens: int, pad: int, first_id: int) -> pa.RecordBatch:
    """Rows of ``PACKED`` from (doc_id, offset in the document, ids) pieces."""
    columns: list[list] = [[] for _ in PACKED]
    for number, items in enumerate(best_fit_decreasing([len(p[2]) for p in pieces], row_tokens)):
        ids = np.full(row_tokens, pad, np.dtype("<u4"))
        ends = np.cumsum([0, *(len(pieces[k][2]) for k in items)]).tolist()
        for k, start, end in zip(items, ends, ends[1:]):
            ids[start:end] = pieces[k][2]
        row = (first_id + number, ids.tobytes(), ends[-1], ends, ends[:-1], [pieces[k][0] for k in items], [pieces[k][1] for k in items])
        for column, value in zip(columns, row):
            column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PACKED)], schema=PACKED)


def pack_documents(
    documents: DataFrame, row_tokens: int = ROW_TOKENS, ranks: str = RANKS, tokenizers: str | None = None
) -> DataFrame:
    """Packed rows of the documents' token ids.

    Reads ``doc_id`` and ``text``; other columns are ignored. Each document is
    followed by one end token (the first id the vocabulary leaves free), which
    also pads the rows. ``input_ids`` holds ``row_tokens`` little-endian
    32-bit ids, of which ``n_tokens`` are filled. ``cu_seqlens`` are the
    cumulative lengths of the row's segments from 0, and positions restart at
    each of ``position_resets``. ``doc_ids`` and ``doc_offsets`` say which
    document, and which place in its ids, each segment holds. A null or empty
    text is an end token alone.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks, tokenizers)
        next_id = TaskContext.get().partitionId() << 40
        pieces, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py()), np.uint32(encode.end_id))
                pieces += [(doc_id, k, ids[k : k + row_tokens]) for k in range(0, len(ids), row_tokens)]
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield (packed := pack_block(pieces, row_tokens, encode.end_id, next_id))
                    next_id += packed.num_rows
                    pieces, held = [], 0
        if pieces:
            yield pack_block(pieces, row_tokens, encode.end_id, next_id)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PACKED_DDL)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows of all documents."""
    return pack_documents(tables.read_table(configure(spark), folder, "documents"))
