"""Token ids, packing and totals: exact round trips and brute-force sums."""

import random
from collections import Counter

import numpy as np
import pytest

from gridcube.llm import packing, token_totals, tokens

ODD = ["", " ", "a", "  two  spaces \n\n then\n text ", "tab\t  and  hard space", "naïve Größe 日本語 🙂", "don't we'll 12345 #!?", "x" * 500, "\n", "a \n", "\r\n windows \r\n"]


def test_ids_decode_to_the_text():
    encode = tokens.encoder()
    for text in [*ODD, "<|endoftext|>"]:
        ids = encode(text)
        assert encode.encoding.decode(ids.tolist()) == text and encode.end_id not in ids
    assert len(encode(None)) == 0


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_matches_brute_force(seed):
    rng = random.Random(seed)
    lengths = [rng.randrange(1, 33) for _ in range(200)]
    bins = packing.best_fit_decreasing(lengths, 32)
    assert sorted(k for items in bins for k in items) == list(range(200))
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - length)
        else:
            rooms.append(32 - length)
    assert sorted(32 - sum(lengths[k] for k in items) for items in bins) == sorted(rooms)


def test_packed_documents_round_trip(spark, monkeypatch):
    texts = ODD + [None, "word " * 300, ODD[3]]
    rows = [(k if k != 5 else None, t, "clash") for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, pack_id string").repartition(3)
    encode, found = tokens.encoder(), {}
    for r in packing.pack_documents(df, 64).collect():
        ids = np.frombuffer(r["input_ids"], "<u4")
        assert len(ids) == 64 and r["cu_seqlens"][-1] == r["n_tokens"] <= 64
        assert r["position_resets"] == r["cu_seqlens"][:-1] and set(ids[r["n_tokens"] :]) <= {encode.end_id}
        for doc, offset, a, b in zip(r["doc_ids"], r["doc_offsets"], r["cu_seqlens"], r["cu_seqlens"][1:]):
            found.setdefault(doc, {})[offset] = ids[a:b].tolist()
    for doc, text, _ in rows:
        ids = [i for _, part in sorted(found[doc].items()) for i in part]
        assert ids[-1] == encode.end_id and encode.encoding.decode(ids[:-1]) == (text or "")
    assert packing.pack_documents(df.limit(0)).count() == 0


def test_totals_follow_changes_and_ignore_replays(spark, scratch):
    def counted(rows):
        return spark.createDataFrame(rows, "source string, lang string, tokenizer string, n_tokens long")

    ledger = f"{scratch}/ledger"
    load = counted([("a", "en", "v1", 5), ("a", "en", "v1", 5), (None, None, "v1", 2), ("b", "de", "v1", 0)])
    token_totals.commit(token_totals.inserted(load), ledger, "load")
    token_totals.commit(token_totals.inserted(load), ledger, "load")
    token_totals.commit(token_totals.deleted(counted([("b", "de", "v1", 0)])), ledger, "delete")
    move = token_totals.revised(counted([("a", "en", "v1", 5)]), counted([("a", "fr", "v2", 7)]))
    token_totals.commit(move, ledger, "revise")
    token_totals.commit(token_totals.inserted(load.limit(0)), ledger, "nothing")
    rows = {tuple(r) for r in token_totals.totals(spark, ledger).collect()}
    assert rows == {("a", "en", "v1", 1, 5), (None, None, "v1", 1, 2), ("b", "de", "v1", 0, 0), ("a", "fr", "v2", 1, 7)}


def test_corpus_totals(spark, small):
    encode = tokens.encoder()
    docs = spark.read.parquet(f"{small}/documents.parquet").collect()
    want, seen = Counter(), set()
    for d in sorted(docs, key=lambda d: d["doc_id"]):
        if d["text"] not in seen:
            seen.add(d["text"])
            want[d["source"], d["lang"]] += len(encode.encoding.encode_ordinary(d["text"]))
    got = {(r["source"], r["lang"]): r["n_tokens"] for r in token_totals.token_totals(spark, small).collect()}
    assert {k: v for k, v in got.items() if v} == want


def test_totals_with_and_without_copies(spark, scratch):
    rows = [(1, "one two", "a"), (2, "one two", "a"), (None, "one two", "a"), (None, "three", "a"), (3, "four", "b"), (3, "four", "b"), (None, None, None)]
    spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, source string, lang string").write.parquet(f"{scratch}/documents.parquet")
    got = {r["source"]: (r["n_documents"], r["n_tokens"], r["n_loaded_documents"], r["n_loaded_tokens"]) for r in token_totals.token_totals(spark, scratch).collect()}
    size = {text: len(tokens.encoder()(text)) for _, text, _ in rows}
    two, three, four = size["one two"], size["three"], size["four"]
    assert got == {"a": (2, two + three, 4, 3 * two + three), "b": (1, four, 2, 2 * four), None: (1, 0, 1, 0)}
