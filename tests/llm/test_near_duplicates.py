"""Near-duplicate groups against exact Jaccard similarity of all pairs."""

import random
import re

import numpy as np

from gridcube.llm import components, near_duplicates as nd


def brute(rows, size=4, percent=80):
    sets, parent = [], list(range(len(rows)))
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
        sets.append(grams or ({tuple(words)} if words else set()))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for k, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root(k)] = min(doc_id, least.get(root(k), doc_id))
    return sorted(((d, len(sets[k]), least.get(root(k))) for k, (d, _) in enumerate(rows)), key=str)


def found(df, **options):
    rows = nd.near_duplicate_groups(df, **options).collect()
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    return sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in rows), key=str)


def test_groups_match_all_pairs(spark):
    rng = random.Random(6)
    vocabulary = [f"w{k}" for k in range(300)] + ["É", "é", "Straße"]
    rows = []
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([3, 40, 120, 400]))
        for _ in range(rng.choice([1, 2, 15])):
            if rng.random() < 0.7:  # edits accumulate, so ends of a chain differ
                words = [*words]
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows) * 7 % 1009, rng.choice([" ", "\t\n"]).join(words).replace("w1", rng.choice(["w1", "W1"]))))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "one"), (2004, "ONE"), (None, "one"), (None, "alone here"), rows[0], (2005, rows[0][1])]
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, digest string, node int").repartition(5)
    assert found(df, shingle_words=4) == brute(rows)


def test_corpus(spark, small):
    df = spark.read.parquet(f"{small}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in df.collect()]
    assert found(df) == brute(rows, size=5)
    kept = nd.without_near_duplicates(df)
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.collect()} == {c for _, _, c in brute(rows, size=5)}
    assert found(df.limit(0)) == []


def test_signature_estimates_similarity():
    a, b = np.arange(1000, dtype=np.uint64), np.arange(200, 1200, dtype=np.uint64)
    same = (nd.band_hashes(a * nd.ODD) == nd.band_hashes(b * nd.ODD)).mean()
    assert abs(same - (800 / 1200) ** nd.BAND_VALUES) < 0.06


def test_members_connect_across_blocks(spark, monkeypatch):
    """Links between members of one leader, none of them with the leader itself."""
    monkeypatch.setattr(nd, "BLOCK_MEMBERS", 3)
    sets = [np.arange(10 * (k // 4), 10 * (k // 4) + 40, dtype=np.uint64) + np.uint64(k % 4) for k in range(24)]
    rows = [(1, k, k, bytearray(s.tobytes())) for k, s in enumerate(sets)] + [(2, k, 7, bytearray(sets[k].tobytes())) for k in range(5)]
    df = spark.createDataFrame(rows, "leader long, node long, group long, shingles binary")
    links = nd.connect_members(df, 80)
    got = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert got == {k: k // 4 * 4 for k in range(24)}


def test_components_of_chains(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, 101), (105, 101)]
    rows = components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in rows} == {k: 0 for k in range(41)} | {100: 100, 101: 100, 105: 100}


def test_members_of_large_and_small_groups(spark, monkeypatch):
    """Groups that have blocks of their own still meet all others."""
    monkeypatch.setattr(nd, "BLOCK_MEMBERS", 4)
    rng = random.Random(8)
    starts = [rng.randrange(0, 60, 3) for _ in range(60)]
    groups = [0] * 20 + [20] * 9 + [*range(29, 60)]
    sets = [np.arange(start, start + 40, dtype=np.uint64) for start in starts]
    df = spark.createDataFrame([(1, k, g, bytearray(s.tobytes())) for k, (g, s) in enumerate(zip(groups, sets))], "leader long, node long, group long, shingles binary")
    known = [(g, k) for k, g in enumerate(groups) if g != k]
    near = [(a, b) for a in range(60) for b in range(a) if len(np.intersect1d(sets[a], sets[b])) * 100 >= 80 * len(np.union1d(sets[a], sets[b]))]
    schema = "a long, b long"
    component = lambda links: {r["node"]: r["component"] for r in components.connected_components(links).collect() if r["node"] != r["component"]}
    found = component(spark.createDataFrame(known, schema).unionByName(nd.connect_members(df, 80)))
    assert found == component(spark.createDataFrame(known + near, schema))
