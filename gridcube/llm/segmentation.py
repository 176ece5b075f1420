"""Sampled SentencePiece segmentations, distinct for each text, and decoding.

Perturbing every segmentation's log probability with Gumbel noise and taking
the k largest draws k of them without replacement. They are found without
listing segmentations: noise for a branch of the lattice is the maximum over
all that it leads to, so a best-first (A*) search meets them in order. From a
branching point the best continuation is followed to the end of the text, and
the branches passed by wait with their exact bounds.

Pieces never reach from one word into the next, so a worker builds the lattice
of each distinct word once. Noise is a function of the row's
key, which makes samples independent of how rows are spread over tasks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcube.session import configure
from gridcube.sources import tables

MODEL = "piece_bpe_32k.model"
SAMPLES = 2
# Piece probabilities fall with their rank like 1 / (rank + SHIFT) ** SHARPNESS.
SHIFT, SHARPNESS = 20.0, 1.5
BLOCK_CHARACTERS = 400_000

# Pieces lie within these parts of a text, and in most models within the finer ones.
WORDS = re.compile("▁*[^▁]+|▁+")
# Ranges of letters up to U+D7FF; a set of ranges is matched faster than classes.
LETTERS = "".join(f"{run[0]}-{run[-1]}" for run in re.findall(r"[^\W\d_¹²³¼½¾]+", "".join(map(chr, range(0xD800)))))
FINE_WORDS = re.compile(f"▁*(?:[{LETTERS}]+|[^{LETTERS}▁]+)|▁+")
ODD = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
TABLE_BITS = 19
# Beyond so many nodes only the most frequent one in so many words is kept.
KEPT_NODES, KEPT_SHARE = 800_000, 4
DECODED_ROWS = 64

SEGMENTED = "doc_id long, sample int, ids array<int>, log_probability double, inclusion double"
CHECKSUM = "text_crc32"


def scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(29))) * ODD
    return values ^ (values >> np.uint64(32))


def gumbel(keys: np.ndarray) -> np.ndarray:
    """Standard Gumbel noise as a function of 64-bit keys."""
    uniform = ((scramble(keys) >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52
    return -np.log(-np.log(uniform))


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i]``, ``starts[i] + 1``... ``counts[i]`` times, for each i."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class Lattice(NamedTuple):
    """Nodes are the characters of all words, and one end for each word."""

    begins: np.ndarray  # first node of each word
    first_edge: np.ndarray
    degree: np.ndarray
    target: np.ndarray  # of each edge
    piece: np.ndarray  # its id, or -1 - code point for a character spelled in bytes
    log_share: np.ndarray  # log probability of the edge among all continuations


    def joined(self, other: Lattice) -> Lattice:
        """This lattice followed by the words of another."""
        nodes, edges = len(self.degree), len(self.target)
        moved = (other.begins + nodes, other.first_edge + edges, other.degree, other.target + nodes, other.piece, other.log_share)
        return Lattice(*map(np.concatenate, zip(self, moved)))


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class Pieces:
    """A model's pieces, with a hash table of them and their beginnings.

    The lattices of words already met are kept; when there are too many, those
    of the most frequent ones stay.
    """

    def __init__(self, path: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        usable = [k for k in range(len(model)) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        ranks = np.arange(len(usable))[np.argsort(np.argsort([-model.get_score(k) for k in usable], kind="stable"))]
        weight = (ranks + SHIFT) ** -SHARPNESS
        self.log_piece = np.full(len(model), -np.inf)
        self.log_piece[usable] = np.log(weight / weight.sum())
        self.log_byte = float(self.log_piece[usable].min())
        found: dict[int, int] = {}
        texts = [model.id_to_piece(k) for k in usable]
        self.longest = max(map(len, texts))
        self.words = FINE_WORDS if all(FINE_WORDS.fullmatch(text) for text in texts) else WORDS
        for k, text in zip(usable, texts):
            key = np.zeros(1, np.uint64)
            for n, character in enumerate(text, 1):
                key = scramble(key + np.uint64(ord(character)))
                found[int(key[0])] = k if n == len(text) else found.get(int(key[0]), -1)
        self.keys = np.zeros(1 << TABLE_BITS, np.uint64)
        self.values = np.full(1 << TABLE_BITS, -2)
        for key, value in found.items():
            slot = key >> (64 - TABLE_BITS)
            while self.keys[slot]:
                slot = (slot + 1) % len(self.keys)
            self.keys[slot], self.values[slot] = key, value
        self.numbers, self.known, self.met = Numbers(), self.build([]), np.zeros(0, np.int64)
        spelled = {k: model.id_to_piece(k).replace("▁", " ").encode() for k in usable} | {int(k): bytes([b]) for b, k in enumerate(self.byte_ids)}
        sizes = np.array([len(spelled.get(k, b"")) for k in range(len(model))])
        self.spellings = np.frombuffer(b"".join(spelled[k] for k in sorted(spelled)), np.uint8), np.cumsum(sizes) - sizes, sizes

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Piece ids, -1 for beginnings of pieces, -2 for anything else."""
        slots = (keys >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        out = self.values[slots]
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self.keys)
            here = self.keys[slots[open_]]
            out[open_] = np.where(here == 0, -2, self.values[slots[open_]])
            open_ = open_[(here != keys[open_]) & (here != 0)]
        return out

    def lattice(self, texts: list[list[str]]) -> tuple[Lattice, np.ndarray]:
        """A lattice of all words of the texts, and each word's number in it."""
        if len(self.known.degree) > KEPT_NODES:
            often = np.argsort(-self.met, kind="stable")[: len(self.met) // KEPT_SHARE]
            kept = list(map(list(self.numbers).__getitem__, often.tolist()))
            self.numbers, self.known, self.met = Numbers(zip(kept, range(len(kept)))), self.build(kept), self.met[often] // 2
        before = len(self.numbers)
        words = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(texts)), np.int64, sum(map(len, texts)))
        if len(self.numbers) > before:
            self.known = self.known.joined(self.build(list(islice(self.numbers, before, None))))
        met = np.bincount(words, minlength=len(self.numbers))
        met[: len(self.met)] += self.met
        self.met = met
        return self.known, words

    def build(self, words: list[str]) -> Lattice:
        """All segmentations of each word, with their shares of probability."""
        sizes = np.array([len(w) + 1 for w in words], np.int64)
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32).astype(np.uint64)
        ends = np.repeat(np.cumsum(sizes) - 1, sizes)
        nodes = np.arange(len(codes))
        active = nodes[nodes < ends]
        keys = np.zeros(len(active), np.uint64)
        sources, lengths, pieces = [], [], []
        for length in range(1, self.longest + 1):
            inside = active + length <= ends[active]
            active, keys = active[inside], keys[inside]
            keys = scramble(keys + codes[active + length - 1])
            found = self.look_up(keys)
            edge = found >= 0
            if length == 1:  # a character that is no piece is spelled in bytes
                found = np.where(edge, found, np.minimum(found, -1))
                sources.append(active[~edge])
                pieces.append(-1 - codes[active[~edge]].astype(np.int64))
                lengths.append(np.ones(len(sources[-1]), np.int64))
            sources.append(active[edge])
            pieces.append(found[edge])
            lengths.append(np.full(len(sources[-1]), length))
            active, keys = active[found > -2], keys[found > -2]
        source, piece, length = map(np.concatenate, (sources, pieces, lengths))
        degree = np.bincount(source, minlength=len(codes)).astype(np.int32)
        first_edge = (np.cumsum(degree) - degree).astype(np.int32)
        order = np.argsort(source.astype(np.int32), kind="stable")
        source, piece = source[order], piece[order].astype(np.int32)
        target = (source + length[order]).astype(np.int32)
        log_edge = self.log_piece[np.maximum(piece, 0)]
        rare = np.flatnonzero(piece < 0)
        log_edge[rare] = self.log_byte * (1 + sum(piece[rare] < -limit for limit in (0x80, 0x800, 0x10000)))

        total = np.zeros(len(codes))  # log probability of everything from a node to its word's end
        left = ends - nodes
        by_left = np.argsort(left, kind="stable")
        bounds = np.searchsorted(left[by_left], np.arange(1, sizes.max(initial=1) + 1))
        for low, high in zip(bounds, bounds[1:]):
            here = by_left[low:high]
            counts = degree[here]
            edges = spread(first_edge[here], counts)
            sums = log_edge[edges] + total[target[edges]]
            starts = np.cumsum(counts) - counts
            most = np.maximum.reduceat(sums, starts)
            total[here] = most + np.log(np.add.reduceat(np.exp(sums - np.repeat(most, counts)), starts))
        log_share = log_edge + total[target] - total[source]
        return Lattice(np.cumsum(sizes) - sizes, first_edge, degree, target, piece, log_share)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """What runs of ``counts`` piece ids spell, without a first blank.

        A blank before the first word belongs to the encoding.
        """
        spelling, begins, sizes = self.spellings
        ends = np.r_[0, np.cumsum(sizes[ids])][np.r_[0, np.cumsum(counts)]]
        data = spelling[spread(begins[ids], sizes[ids])].tobytes()
        return [data[a + (data[a : a + 1] == b" ") : b] for a, b in zip(ends.tolist(), ends[1:].tolist())]

    def spell(self, pieces: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids with spelled characters as byte pieces, and their owners."""
        rare = np.flatnonzero(pieces < 0)
        if not len(rare):
            return pieces, owners
        data = [chr(-1 - int(p)).encode() for p in pieces[rare]]
        counts = np.ones(len(pieces), np.int64)
        counts[rare] = [len(d) for d in data]
        out = np.repeat(pieces, counts)
        out[out < 0] = self.byte_ids[np.frombuffer(b"".join(data), np.uint8)]
        return out, np.repeat(owners, counts)


@lru_cache(maxsize=2)
def pieces_of(model: str = MODEL, folder: str | None = None) -> Pieces:
    """The worker's pieces of a model file, by default from ``TOKENIZER_DIR``."""
    return Pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], model))


def follow(lattice: Lattice, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    """The best continuation from each node to its word's end.

    Returns the number of edges taken from each node, those edges in order,
    and the branches passed by: (node number, step, edge, noisy share, best
    noisy share at that point).
    """
    at, live, steps = nodes.copy(), np.flatnonzero(lattice.degree[nodes]), []
    counts = np.zeros(len(nodes), np.int64)
    passed = []
    steps_key = np.zeros(1, np.uint64)
    while len(live):
        degree = lattice.degree[at[live]]
        edges = spread(lattice.first_edge[at[live]], degree)
        number = np.repeat(np.arange(len(live)), degree)
        starts = np.cumsum(degree) - degree
        order = (edges - lattice.first_edge[at[live]][number]).astype(np.uint64)
        noisy = lattice.log_share[edges] + gumbel((keys[live] + steps_key)[number] + MIX * order)
        best = np.maximum.reduceat(noisy, starts)
        won = np.flatnonzero(noisy == best[number])
        won = won[np.r_[True, number[won][1:] != number[won][:-1]]]
        lost = np.ones(len(edges), bool)
        lost[won] = False
        number = number[lost]
        passed.append((live[number], np.full(len(number), len(steps)), edges[lost], noisy[lost], best[number]))
        steps.append((live, edges[won]))
        counts[live] += 1
        at[live] = lattice.target[edges[won]]
        live = live[lattice.degree[at[live]] > 0]
        steps_key = steps_key + ODD
    path = np.empty(counts.sum(), np.int64)
    offsets = np.cumsum(counts) - counts
    for step, (who, edges) in enumerate(steps):
        path[offsets[who] + step] = edges
    return counts, path, tuple(map(np.concatenate, zip(*passed))) if passed else (np.empty(0, np.int64),) * 3 + (np.empty(0),) * 2


def largest(texts: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The place of each text's largest finite value, in order of texts."""
    top = np.full(size, -np.inf)
    np.maximum.at(top, texts, values)
    found = np.flatnonzero((values == top[texts]) & (values > -np.inf))
    return found[np.unique(texts[found], return_index=True)[1]]


def draw(lattice: Lattice, words: np.ndarray, sizes: np.ndarray, keys: np.ndarray, samples: int) -> Iterator[tuple]:
    """Up to ``samples`` distinct segmentations of each text.

    ``words`` are the texts' word numbers end to end, ``sizes`` their counts.
    Yields (text numbers, edges, edge counts, log probabilities, noisy log
    probabilities) for the first, second... sample, then once more the texts
    and bounds of what would come next.
    """
    ends = np.cumsum(sizes)
    texts = np.arange(len(sizes))
    bound = gumbel(keys)
    word, node = ends - sizes, None  # where drawing starts
    kept, kept_counts = np.empty(0, np.int64), np.zeros(len(sizes), np.int64)
    waiting: list[tuple] = []
    paths: list[tuple[np.ndarray, np.ndarray]] = []
    for number in range(samples):
        todo = ends[texts] - word
        places = spread(word, todo)
        begins = np.cumsum(todo) - todo
        nodes = lattice.begins[words[places]]
        if node is not None:
            nodes[begins] = node
        owner = np.repeat(np.arange(len(texts)), todo)
        word_keys = scramble(keys[texts][owner] + np.array([number + 1], np.uint64) * MIX + (places - (ends - sizes)[texts][owner]).astype(np.uint64))
        counts, drawn, (who, step, edge, noisy, best) = follow(lattice, nodes, word_keys)
        # Each text's path: what was kept of an earlier one, then what was drawn.
        new = np.bincount(owner, counts, len(texts)).astype(np.int64)
        length = kept_counts + new
        offset = np.cumsum(length) - length
        path = np.empty(length.sum(), np.int64)
        path[spread(offset, kept_counts)] = kept
        path[spread(offset + kept_counts, new)] = drawn
        share = np.r_[0.0, np.cumsum(lattice.log_share[path])]
        yield texts, path, length, share[offset + length] - share[offset], bound
        # Bounds of the branches passed by, given that the best took this bound.
        word_offset = np.cumsum(counts) - counts
        drawn_before = (np.cumsum(new) - new)[owner]
        place = (offset + kept_counts)[owner[who]] + word_offset[who] - drawn_before[who] + step
        before = share[place] - share[offset[owner[who]]]
        with np.errstate(over="ignore", divide="ignore"):
            limit = before - np.log(np.exp(before - bound[owner[who]]) - np.exp(-best) + np.exp(-noisy))
        # As many as there are samples to come, and one more, can matter for a text.
        for _ in range(samples - number):
            near = largest(texts[owner[who]], limit, len(sizes))
            waiting.append((texts[owner[who[near]]], limit[near], np.full(len(near), number), place[near], places[who[near]], edge[near]))
            limit[near] = -np.inf
        paths.append((path, dict(zip(texts.tolist(), offset.tolist()))))

        pool = [np.concatenate(column) for column in zip(*waiting)]
        next_ = largest(pool[0], pool[1], len(sizes))
        texts, bound, source, place, word, edge = (column[next_] for column in pool)
        pool[1][next_] = -np.inf
        waiting = [tuple(pool)]
        node = lattice.target[edge]
        parts = []
        for text, earlier, end, last in zip(texts.tolist(), source.tolist(), place.tolist(), edge.tolist()):
            old, offsets = paths[earlier]
            parts.append(np.append(old[offsets[text] : end], last))
        kept_counts = np.array([len(part) for part in parts], np.int64)
        kept = np.concatenate([np.empty(0, np.int64), *parts])
    yield texts, bound


def sample_block(pieces: Pieces, ids: list, texts: list[str | None], samples: int, seed: int, checksums: bool = False) -> Iterator[pa.RecordBatch]:
    """Rows of ``SEGMENTED`` for a block of texts, sample by sample.

    With ``checksums``, that of the decoded text is a last column.
    """
    split = [pieces.words.findall(pieces.model.normalize(text or "")) for text in texts]
    sizes = np.array([len(s) for s in split], np.int64)
    lattice, words = pieces.lattice(split)
    keys = np.array([xxhash.xxh3_64_intdigest(str(key) if key is not None else f"text {text}", seed) for key, text in zip(ids, texts)], np.uint64)
    *drawn, (more, limit) = draw(lattice, words, sizes, keys, samples)
    threshold = np.full(len(texts), -np.inf)
    threshold[more] = limit
    for number, (who, path, length, log_probability, _) in enumerate(drawn):
        spelled, owner = pieces.spell(lattice.piece[path], np.repeat(np.arange(len(who)), length))
        counts = np.bincount(owner, minlength=len(who))
        offsets = np.r_[0, np.cumsum(counts)].astype(np.int32)
        with np.errstate(over="ignore"):
            inclusion = -np.expm1(-np.exp(log_probability - threshold[who]))
        columns = [
            pa.array([ids[k] for k in who], pa.int64()),
            pa.array(np.full(len(who), number, np.int32)),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(spelled.astype(np.int32))),
            pa.array(log_probability),
            pa.array(inclusion),
        ]
        names = ["doc_id", "sample", "ids", "log_probability", "inclusion"]
        if checksums:
            columns.append(pa.array(list(map(crc32, pieces.decode(spelled, counts))), pa.int64()))
            names.append(CHECKSUM)
        yield pa.RecordBatch.from_arrays(columns, names=names)


def sample_segmentations(documents: DataFrame, samples: int = SAMPLES, seed: int = 5, model: str = MODEL, tokenizers: str | None = None, checksums: bool = False) -> DataFrame:
    """Distinct random segmentations of each whole text.

    Reads ``doc_id`` and ``text``. Each row yields up to ``samples`` rows,
    numbered from 0: fewer if its text has fewer segmentations; a null or empty
    text has one, without pieces. ``log_probability`` is the segmentation's
    own, ``inclusion`` the probability that it is among the samples given the
    bound of the next one (1 if there is no next one), as weights for
    estimates need it. The draw depends on the id alone, and on the text where
    the id is null, so that repeated rows have equal samples. With
    ``checksums``, the last column ``text_crc32`` is that of the text which the
    ids decode to.
    """

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model, tokenizers)
        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids.append(doc_id)
                texts.append(text)
                held += len(text or "")
                if held >= BLOCK_CHARACTERS:
                    yield from sample_block(pieces, ids, texts, samples, seed, checksums)
                    ids, texts, held = [], [], 0
            if ids:
                yield from sample_block(pieces, ids, texts, samples, seed, checksums)
        pa.default_memory_pool().release_unused()  # the worker goes on to other tasks

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(segment, SEGMENTED + (f", {CHECKSUM} long" if checksums else ""))


def decode(ids: Column, model: str = MODEL, tokenizers: str | None = None) -> Column:
    """The text, as binary, that each array of piece ids spells.

    A blank before the first word belongs to the encoding and is left out.
    Ids that are no pieces spell nothing.
    """

    @F.arrow_udf(T.BinaryType())
    def read(batch: pa.Array) -> pa.Array:
        pieces = pieces_of(model, tokenizers)
        slices = (batch.slice(start, DECODED_ROWS) for start in range(0, len(batch), DECODED_ROWS))
        texts = chain.from_iterable(pieces.decode(np.asarray(some.flatten()), np.asarray(pc.fill_null(pc.list_value_length(some), 0))) for some in slices)
        return pa.array(list(texts), pa.binary())

    return read(ids)


def segmented_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled segmentations of all documents, checked by decoding them.

    ``text_crc32`` is that of the decoded text, equal to the document's own
    except where it holds the model's blank mark, which decodes to a blank.
    """
    return sample_segmentations(tables.read_table(configure(spark), folder, "documents"), checksums=True)
