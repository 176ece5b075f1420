"""Licence matching against a brute-force score of every line and notice."""

import re
import textwrap

from gridcube.llm import licenses


def pairs(text):
    words = [w for w in re.split(licenses.NO_WORD, text.lower()) if w]
    return set(zip(words, words[1:]))


def brute(text):
    best = {}
    lines = text.split("\n")
    for line, passage in [*enumerate(lines), *([(-1, text)] if len(lines) > 1 else [])]:
        for name, notice in licenses.NOTICES:
            a, b = pairs(passage), pairs(notice)
            score = 2 * len(a & b) / (len(a) + len(b))
            if score >= 0.8:
                best[line, name] = max(score, best.get((line, name), 0))
    return best


def test_matches_brute_force(spark):
    long_notice = licenses.NOTICES[4][1]
    half = long_notice.split(", to deal")
    texts = [
        "Some text.\nReleased under the MIT License.\nMore.",
        "licensed UNDER the apache license version 2.0!",
        half[0] + ",\nto deal" + half[1],
        "This work is licensed under the GNU General Public License, version 2 or 3.",
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0.",
        "",
        "one",
        "nothing of the kind is said under the sun\n" * 50,
    ]
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(99, None, None)], "doc_id long, text string, license string")
    got = {}
    for r in licenses.license_passages(df).collect():
        got.setdefault(r["doc_id"], {})[r["line"], r["license"]] = r["dice"]
    want = {k: b for k, t in enumerate(texts) if (b := brute(t))}
    assert {k: {m: round(s, 9) for m, s in v.items()} for k, v in got.items()} == {k: {m: round(s, 9) for m, s in v.items()} for k, v in want.items()}
    assert set(want) == {0, 1, 2, 3, 4}


def test_a_long_line_of_one_repeated_notice(spark):
    text = "Licensed under CC BY-NC 4.0. " * 200
    rows = licenses.license_passages(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert {(r["line"], r["license"]): r["dice"] for r in rows} == brute(text) and rows


def test_size_bounds_change_no_score(spark, monkeypatch):
    texts = ["the mit license", licenses.NOTICES[3][1], licenses.NOTICES[3][1] + " More or less, as we said before.", "under the terms of the MIT license. " * 3, "\n".join(text for _, text in licenses.NOTICES)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scan = lambda: sorted(map(tuple, licenses.license_passages(df, min_dice=0.6, windows=True).collect()))
    bounded = scan()
    monkeypatch.setattr(licenses, "may_match", lambda size, other, min_dice: size >= 0)
    assert bounded == scan() and len(bounded) > len(licenses.NOTICES)


def test_rows_without_an_id_of_their_own(spark, scratch):
    rows = [(None, "Released under the MIT License."), (None, "Nothing."), (1, "Nothing."), (1, "Licensed under CC BY 4.0."), (2, None), (3, "Released under the MIT License."), (3, "Released under the MIT License.")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = sorted(((r["doc_id"], r["best_license"]) for r in licenses.license_scan(spark, scratch).collect()), key=str)
    assert got == sorted([(None, "MIT"), (None, None), (1, None), (1, "CC-BY-4.0"), (2, None), (3, "MIT"), (3, "MIT")], key=str)


def test_every_document_is_reported(spark, small):
    rows = licenses.license_scan(spark, small).collect()
    docs = {d["doc_id"]: d["text"] for d in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert len(rows) == len(docs)
    for r in rows:
        assert {m["license"] for m in r["licenses"]} == {name for _, name in brute(docs[r["doc_id"]])}
        assert (r["best_license"] is None) == (not r["licenses"])


def test_wrapped_embedded_and_full_licences(spark, scratch):
    full = dict(licenses.FULL_TEXTS)
    header = next(text for name, text in licenses.NOTICES if name == "GPL-3.0" and text.startswith("This program"))
    other = "The ferry left before dawn while gulls circled over the nets.\n" * 40
    cases = [  # text, best licence, whether its match is exact; all made up around real notices
        (textwrap.fill("Copyright (c) 2020 A. Writer. " + full["MIT"], 80), "MIT", True),
        ("#!/bin/sh\n" + textwrap.indent(textwrap.fill(header, 70), "# ") + "\nexit 0\n" + other, "GPL-3.0", True),
        ("We wrote this in spring. Released under the MIT License. Send us your thoughts about it.", "MIT", True),
        (other + full["GPL-3.0"] + other, "GPL-3.0", True),
        (other + full["GPL-2.0"], "GPL-2.0", True),
        (full["Apache-2.0"].replace("Contributor", "Giver"), "Apache-2.0", True),
        (other + full["BSD"].replace("COPYRIGHT HOLDERS", "REGENTS") + other, "BSD", True),
        (other, None, False),
    ]
    spark.createDataFrame([(k, text) for k, (text, _, _) in enumerate(cases)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r["doc_id"]: r for r in licenses.license_scan(spark, scratch).collect()}
    assert [rows[k]["best_license"] for k in range(len(cases))] == [best for _, best, _ in cases]
    assert [rows[k]["best_dice"] == 1 for k in range(len(cases))] == [exact for _, _, exact in cases]
    assert [(m["license"], m["n_passages"]) for m in rows[2]["licenses"]] == [("MIT", 1)]


def test_full_texts_match_as_a_whole_inside_others(spark):
    other = "Nobody on deck spoke, although the captain hummed an old tune.\n" * 5
    texts = [(k, other + text + other) for k, (_, text) in enumerate(licenses.FULL_TEXTS)]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    found = licenses.license_passages(df, licenses.FULL_TEXTS, windows=True).filter("dice = 1").select("doc_id", "license").distinct().collect()
    assert {tuple(r) for r in found} >= {(k, name) for k, (name, _) in enumerate(licenses.FULL_TEXTS)}
