"""The tagger against enumeration, and its scores on held-out documents."""

from itertools import product

import numpy as np

from gridcube.llm import toxicity


def test_marginals_match_enumeration():
    rng = np.random.default_rng(3)
    links = rng.uniform(0.2, 3, (2, 2))
    sizes = np.array([4, 1, 0, 6])
    odds = rng.uniform(0.1, 4, sizes.sum())
    starts = np.cumsum(sizes) - sizes
    before, after = toxicity.chain(odds, starts, sizes, links)
    got = before * after / (1 + before * after)
    for start, size in zip(starts, sizes):
        mass = np.zeros(size)
        total = 0.0
        for states in product((0, 1), repeat=int(size)):
            weight = np.prod([odds[start + k] ** s for k, s in enumerate(states)]) * np.prod([links[a, b] for a, b in zip(states, states[1:])])
            total += weight
            mass += weight * np.array(states)
        assert np.allclose(got[start : start + size], mass / total)


def test_clean_words_late_in_a_text_count():
    # "zorkface" is a made-up insult; harmless words with its beginning come only after 150 other words.
    filler = [f"w{k}" for k in range(150)]
    clean = [filler + [f"zorkf{chr(97 + k)}{end}" for end in ("lower", "ield", "low")] * 5 for k in range(20)]
    toxic = [filler[:50] + ["zorkface"] for _ in range(20)]
    tagger = toxicity.train_field(toxic + clean, [True] * 20 + [False] * 20)
    insult, harmless = tagger.marginals([["w1", "zorkface", "w2"], ["w1", "zorkfruit", "w2"]])
    assert insult[1] > 0.5 and harmless[1] < 0.01


def test_held_out_accuracy(spark, medium):
    folder = medium.replace("sf0.01", "sf0.1")
    rows = toxicity.toxicity_scores(spark, folder).drop("spans").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    rows = [r for r in rows if r["held_out"]]
    hits = sum(r["predicted"] == 1 and r["toxic"] == 1 for r in rows)
    assert len(rows) > 500
    assert hits / sum(r["toxic"] for r in rows) > 0.9 and hits / sum(r["predicted"] for r in rows) > 0.9


def test_odd_rows_and_spans(spark):
    insult = "zorkface"  # a made-up insult
    documents = [(k, f"plain words {k} in a row {insult if k % 3 == 0 else 'friend'} and {insult if k % 3 == 0 else 'more'} here", "x") for k in range(90)]
    texts = documents + [(900, None, None), (901, "", None), (None, f"A {insult.upper()}!", None), (902, "?" * 50, None)]
    df = spark.createDataFrame(texts, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(90)] + [(900, 0), (950, 1), (None, 1), (901, None)], "doc_id long, toxic int")
    tagger = toxicity.train_tagger(df, labels)
    rows = df.select("doc_id", "text", toxicity.toxicity(df["text"], tagger).alias("t")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        marked = [r["text"][s["start"] : s["end"]].lower() for s in r["t"]["spans"]]
        assert set(marked) <= {insult} and 0 <= r["t"]["score"] <= 1
        if r["doc_id"] is not None and r["doc_id"] < 90:
            assert (r["t"]["score"] >= 0.3) == (r["doc_id"] % 3 == 0) == bool(marked)
    nothing = toxicity.train_tagger(df.limit(0), labels)
    assert df.limit(0).select(toxicity.toxicity(df["text"], nothing)).count() == 0
