"""Sampled segmentations against all segmentations of short texts."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from gridcube.llm import segmentation as sg


def all_segmentations(pieces, text):
    """Every way to cut a text into pieces, with its probability."""
    mark = pieces.model.normalize(text)
    known = {pieces.model.id_to_piece(k): k for k in np.flatnonzero(np.isfinite(pieces.log_piece)).tolist()}

    def cuts(start):
        if start == len(mark):
            yield (), 0.0
        for end in range(start + 1, len(mark) + 1):
            piece = mark[start:end]
            if piece in known:
                ids, weight = (known[piece],), pieces.log_piece[known[piece]]
            elif end == start + 1:
                ids = tuple(pieces.byte_ids[list(piece.encode())].tolist())
                weight = len(ids) * pieces.log_byte
            else:
                continue
            for rest, more in cuts(end):
                yield ids + rest, weight + more

    found = dict(cuts(0))
    total = math.log(sum(map(math.exp, found.values())))
    return {ids: math.exp(weight - total) for ids, weight in found.items()}


def sampled(texts, samples, keys=None):
    rows = {}
    for batch in sg.sample_block(sg.pieces_of(), list(keys or range(len(texts))), texts, samples, 1):
        for r in batch.to_pylist():
            rows.setdefault(r["doc_id"], []).append(r)
    return rows


def test_every_segmentation_is_found_with_its_probability():
    pieces = sg.pieces_of()
    for text in ["the cat", "a  b", "日①x", "ab\ncd", "x"]:
        want = all_segmentations(pieces, text)
        rows = sampled([text], len(want) + 3)[0]
        got = {tuple(r["ids"]): math.exp(r["log_probability"]) for r in rows}
        assert len(rows) == len(got) and got.keys() == want.keys()
        assert all(abs(got[k] - p) < 1e-9 for k, p in want.items())
        assert all(r["inclusion"] == 1 for r in rows)


def test_draws_are_without_replacement():
    want = all_segmentations(sg.pieces_of(), "cat is")
    rows = sampled(["cat is"] * 20_000, 2)
    first = Counter(tuple(r[0]["ids"]) for r in rows.values())
    second = Counter(tuple(r[1]["ids"]) for r in rows.values())
    for ids, p in want.items():
        later = sum(q * p / (1 - q) for other, q in want.items() if other != ids)
        assert abs(first[ids] / 20_000 - p) < 0.015 and abs(second[ids] / 20_000 - later) < 0.015
    # Horvitz-Thompson weights estimate sums over all segmentations without bias.
    totals = [sum(math.exp(r["log_probability"]) / r["inclusion"] for r in pair) for pair in rows.values()]
    assert abs(np.mean(totals) - 1) < 0.03


def test_round_trip_whatever_the_partitions(spark):
    texts = ["plain words here", "", None, " lead and  trail ", "tab\tand\r\nlines", "日本語 🙂 naïve", "x" * 3000, "word " * 4000, "plain words here"]
    df = spark.createDataFrame([(k if k != 3 else None, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, sample int")

    def drawn(parts):
        rows = sg.sample_segmentations(df.repartition(parts), 3).withColumn("text", sg.decode(F.col("ids")).cast("string")).collect()
        return sorted(((r["doc_id"], r["sample"], tuple(r["ids"]), round(r["log_probability"], 6), round(r["inclusion"], 6), r["text"]) for r in rows), key=str)

    few, many = drawn(1), drawn(6)
    assert few == many
    for doc_id, number, ids, *_, text in few:
        assert text == (texts[3 if doc_id is None else doc_id] or "")
    kinds = Counter(r[0] for r in few)
    assert kinds[1] == kinds[2] == 1 and kinds[0] == kinds[7] == 3
    assert len({tuple(r[2]) for r in few if r[0] == 7}) == 3
    assert sg.sample_segmentations(df.limit(0)).count() == 0
    checked = sg.sample_segmentations(df, checksums=True).join(df.select("doc_id", "text"), "doc_id")
    assert checked.filter(F.col("text_crc32") != F.crc32(F.coalesce("text", F.lit("")).cast("binary"))).isEmpty()
