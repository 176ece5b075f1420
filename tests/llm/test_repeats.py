"""Removal of repeated strings against a brute-force count of every string."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from gridcube.llm import repeats


def brute(texts):
    data = [(t or "").encode() for t in texts]
    size = repeats.LENGTH
    seen = Counter(d[k : k + size] for d in data for k in range(len(d) - size + 1))
    rows = []
    for d in data:
        hit = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - size + 1):
            if seen[d[k : k + size]] > 1:
                hit[k : k + size] = True
        kept = bytes(b for b, h in zip(d, hit) if not h)
        rows.append((len(d), int(hit.sum()), int((np.diff(hit.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return rows


def made_texts(seed):
    rng = random.Random(seed)
    vocabulary = ["alpha", "be", "çedille", "日本", "delta-", "x"]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    shared = prose(120)
    texts = [prose(rng.randrange(5, 200)) + rng.choice(["", shared, shared[rng.randrange(300) :]]) + prose(rng.randrange(90)) for _ in range(40)]
    texts += [texts[0], texts[0], "a" * 3000, "ab" * 500 + "c" * 150, prose(30) * 12, "short", "short", None, "", "é" * 100, "é" * 99]
    return texts


def removed(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = repeats.cut_repeats(df).selectExpr("row.doc_id", "octet_length(data)", "left.n_removed", "left.n_spans", "sha2(left.kept, 256)").collect()
    return [tuple(r)[1:] for r in sorted(rows)]


def test_matches_brute_force(spark):
    texts = made_texts(1)
    assert removed(spark, texts) == brute(texts)


def test_spread_grams_match_brute_force():
    """Small shards and parts, run without a cluster."""
    import pyarrow as pa

    texts = [t.encode() for t in made_texts(2) if t]
    found = pa.Table.from_batches(repeats.find_grams([pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["node", "data"])]))
    for shard_bytes in (70_000, 1500):
        old, repeats.SHARD_BYTES = repeats.SHARD_BYTES, shard_bytes
        try:
            rows = sorted((g, n % 3, n, a, texts[n][a : b + repeats.LENGTH], True) for n, g, a, b in zip(*(c.to_pylist() for c in found.columns[:4])) if b - a < 1200)
            batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=list("abcdef"))
            out = pa.Table.from_batches(repeats.sort_shards([batch])).to_pylist()
        finally:
            repeats.SHARD_BYTES = old
        spread = sorted((r["key"], r["node"], r["first"], r["known"]) for r in out if r["key"] is not None)
        halves = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part)], names=list("abcd")) for part in (spread[:777], spread[777:])]
        got = {(r["node"], k) for r in out if r["key"] is None for k in range(r["first"], r["last"] + 1)}
        got |= {(r["node"], r["first"]) for r in pa.Table.from_batches(repeats.merge_shards(halves)).to_pylist()}
        windows = [(n, a + k, p[k : k + repeats.LENGTH]) for _, _, n, a, p, _ in rows for k in range(len(p) - repeats.LENGTH + 1)]
        seen = Counter(w for *_, w in windows)
        assert got == {(n, k) for n, k, w in windows if seen[w] > 1}


@pytest.mark.parametrize("letters", [1, 2, 60])
def test_suffix_order_and_prefixes(letters):
    rng = np.random.default_rng(letters)
    text = np.tile(rng.integers(97, 97 + letters, 700).astype(np.uint8), 3)
    text[900] = 200
    ends = np.full(len(text), len(text))
    starts = np.arange(len(text) - repeats.LENGTH + 1)
    order = repeats.suffix_order(text, ends, starts)
    strings = [text[k : k + repeats.LENGTH].tobytes() for k in order]
    assert sorted(order) == starts.tolist() and strings == sorted(strings)
    same = [0] + [next((k for k in range(200) if a[k] != b[k]), 200) for a, b in zip(strings, strings[1:])]
    assert repeats.common_prefixes(text, order).tolist() == same


def test_null_and_repeated_ids_and_columns(spark):
    text = "The same long line, made up for this test. " * 3 + "é" * 60
    rows = [(None, text, "a", 1), (None, text + "!", "b", 1), (3, "clean", None, 5), (3, None, "d", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, node string, n_chars long")
    left = repeats.without_repeats(df)
    assert left.columns == df.columns
    assert sorted(map(tuple, left.collect()), key=str) == [(3, "clean", None, 5), (3, None, "d", None), (None, "!", "b", 1), (None, "", "a", 0)]
    assert repeats.without_repeats(df.limit(0)).count() == 0
