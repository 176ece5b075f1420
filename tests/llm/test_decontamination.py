"""Contamination against a brute-force search of every window."""

import hashlib
import random
import re

from gridcube.llm import decontamination as dc


def words(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(docs, items):
    out = []
    for doc_id, text in docs:
        doc, hit, ids = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(13, len(item))
            for k in range(len(item) - size + 1 if item else 0):
                for at in range(len(doc) - size + 1):
                    if doc[at : at + size] == item[k : k + size]:
                        hit.update(range(at, at + size))
                        ids.add("" if item_id is None else str(item_id))
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        out.append((doc_id, len(doc), len(hit), len(ids), digest, bool(hit) and 20 * len(hit) >= len(doc)))
    return sorted(out, key=str)


def check(spark, docs, items):
    d = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, pair string")
    b = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, n_words int")
    got = sorted(map(tuple, dc.contamination_report(d, b).collect()), key=str)
    want = brute(docs, items)
    assert got == want
    # Kept are all rows but the contaminated ones, as they were.
    good = [row for row in docs if not brute([row], items)[0][-1]] if len(docs) < 100 else None
    assert good is None or sorted(map(tuple, dc.without_benchmark(d, b).collect()), key=str) == sorted([(*r, "x") for r in good], key=str)
    return want


def test_random_texts(spark):
    rng = random.Random(4)
    vocabulary = ["a", "b", "É", "x1", "the"]

    def text(n):
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=n))

    items = [(k, text(rng.choice([2, 5, 13, 14, 30]))) for k in range(12)] + [(3, text(16)), (None, text(15)), (90, ""), (91, None), (92, items_word := "the")]
    docs = []
    for k in range(60):
        item = items[rng.randrange(14)][1]
        cut = item.split(" ")[rng.randrange(2) :]
        docs.append((k, f"{text(rng.randrange(40))} {' '.join(cut).upper() if k % 3 else item} {text(rng.randrange(200))}"))
    docs += [(100, None), (101, ""), (102, "..."), (103, items_word), (104, items[10][1])]
    want = check(spark, docs, items)
    assert sum(v[-1] for v in want) > 5
    check(spark, docs, items[:12])


def test_repeated_rows_and_shared_or_missing_ids(spark):
    item = " ".join(f"w{k}" for k in range(30))
    docs = [(1, item), (1, item), (None, item), (None, "clean text"), (2, "clean text"), (2, f"so {item}"), (2, None), (None, None), (3, item)]
    want = check(spark, docs, [(7, item), (7, item), (8, item)])
    assert sum(v[2] for v in want) == 5 * 30


def test_empty_tables(spark):
    assert check(spark, [(1, "a b c")], [(1, "")])[0][-1] is False
    d = spark.createDataFrame([], "doc_id long, text string")
    assert dc.contamination_report(d, spark.createDataFrame([(1, "a b")], "item_id long, text string")).count() == 0


def test_corpus(spark, small):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").collect()]
    assert any(v[-1] for v in check(spark, docs, items))
