"""The dataset manifest against a tree built in one piece."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gridcube.llm import manifest


COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, digest string, tree int"


def reversed_leaf():
    # A made-up corruption: every third text backwards.
    return manifest.leaf_digest(F.when(F.col("doc_id") % 3 == 0, F.reverse("text")).otherwise(F.col("text")))


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = (row[0], row[1], row[2], row[3], text)
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree_of(nodes):
    """Each node's siblings as (before, after) by level, and what remains."""
    paths, owners = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(s, min(s + 8, len(nodes))) for s in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf_ in owners[k]:
                    paths[leaf_].append(("".join(nodes[i] for i in run if i < k), "".join(nodes[i] for i in run if i > k)))
        owners = [[leaf_ for k in run for leaf_ in owners[k]] for run in runs]
        nodes = [h("".join(nodes[k] for k in run)) for run in runs]
    return paths, nodes[0]


def expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = []
    for name in names:
        trees[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
        built.append(tree_of([leaf(r, r[4]) for r in trees[name]]))
    crown, root = tree_of([subroot for _, subroot in built])
    out = []
    for name, (paths, subroot), above in zip(names, built, crown):
        for row, path in zip(trees[name], paths):
            text = row[4]
            if text is not None and row[0] is not None and row[0] % 3 == 0:
                text = text[::-1]
            folded = leaf(row, text)
            for before, after in path + above:
                folded = h(before + folded + after)
            out.append((row[0], leaf(row, row[4]), subroot, root, h("".join(b + a for b, a in path + above)), folded, folded == root))
    return sorted(out, key=str)


def found(spark, rows):
    df = spark.createDataFrame([(*row, "x", 1) for row in rows], COLUMNS)
    return sorted((tuple(r) for r in manifest.verified_manifest(df, reversed_leaf()).collect()), key=str)


def test_odd_rows(spark):
    rows = [(k, "Äb" if k % 3 else None, ["en", None, "", "é"][k % 4] if k < 40 else "en", k, "Text ÄÖ %d" % k) for k in range(90)]
    rows += [(5, "s", "lone", None, None), (7, "s", "en", 3, ""), (7, "s", "en", 3, ""), (None, None, None, None, None), (None, None, None, None, "A" * 70_000)]
    assert found(spark, rows) == expected(rows)


@pytest.mark.parametrize("size", [0, 1, 2, 8, 9])
def test_small_trees(spark, size):
    rows = [(k, "s", "en", 1, "T") for k in range(size)]
    assert found(spark, rows) == (expected(rows) if rows else [])


def test_many_superblocks(spark, monkeypatch):
    rows = [(k * 7 % 1301, "s", "en" if k % 10 else "de", 1, f"Row {k}") for k in range(1301)]
    assert found(spark, rows) == expected(rows)
    assert manifest.steps_up(1) == 0 and manifest.steps_up(9) == 2 and manifest.steps_up(10**9) == 3
