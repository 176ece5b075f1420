"""Licence notices and full licence texts, by Dice similarity of word pairs.

Each line of a text, each text as a whole, and windows as long as a notice are
normalised to lower-case words and compared with known notices. Two word-pair
sets A and B score 2 * |A and B| / (|A| + |B|). Windows run across line breaks
and lie where a rare word pair stands as far from their start as in the
notice. A text is compared only with notices of which it holds enough rare
pairs, and a passage only with notices of a fitting size; no other can reach
the wanted score.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.llm.components import text_key
from gridcube.session import configure
from gridcube.sources import tables

MIN_DICE = 0.8

# Licence identifiers and the wording of their usual notices.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    # The full Creative Commons texts open with these sentences.
    *(
        (f"CC-{code}-4.0", f"By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons {name} 4.0 International Public License (\"Public License\").")
        for code, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"))
    ),
)
# Full texts; a file is named after its licence, with _N where there are several.
FULL_TEXTS = tuple((path.stem.partition("_")[0], path.read_text()) for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt")))

# Anything else in a lower-case text separates words.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def running_pairs(words: Column) -> Column:
    """The pairs of neighbouring words in their order, as 64-bit hashes."""
    # Not by index into ``words`` for each word: the planner may then split the text anew each time.
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda word, following: F.xxhash64(word, following))
    return F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0)))


def word_pairs(words: Column) -> Column:
    """The distinct pairs of neighbouring words, as 64-bit hashes."""
    return F.array_distinct(running_pairs(words))


def normalised_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), NO_WORD), "")


def notice_table(spark: SparkSession, notices: tuple[tuple[str, str], ...], min_dice: float) -> DataFrame:
    """One row for each notice, with its word pairs and its rare ones.

    A passage that scores ``min_dice`` shares at least ``min_dice / (2 -
    min_dice)`` of the notice's pairs, so it misses few enough of the ``rare``
    ones to hold ``needed`` of them. Pairs of long words count as rare.
    """
    rows = spark.range(1).select(F.explode(F.array(*(F.struct(F.lit(name).alias("license"), F.lit(text).alias("wording")) for name, text in notices))).alias("n"))
    words = rows.select("n.license", normalised_words(F.col("n.wording")).alias("words"))
    by_length = F.array_sort(F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.struct((-F.length(a) - F.length(b)).alias("rank"), F.xxhash64(a, b).alias("pair"))))
    paired = words.select(
        "license",
        running_pairs(F.col("words")).alias("in_order"),
        word_pairs(F.col("words")).alias("notice_pairs"),
        # The last word has no follower and so no length; nulls come first.
        F.array_distinct(F.transform(F.filter(by_length, lambda p: p["rank"].isNotNull()), lambda p: p["pair"])).alias("ranked"),
    )
    size = F.size("notice_pairs")
    may_miss = size - F.ceil(size * (min_dice / (2 - min_dice)) - 1e-9).cast("int")
    needed = 1 + F.floor(size / 12).cast("int")
    return paired.select("license", "in_order", "notice_pairs", needed.alias("needed"), F.slice("ranked", 1, may_miss + needed).alias("rare"))


def may_match(size: Column, other: Column, min_dice: float) -> Column:
    """Whether sets of these sizes can score ``min_dice``.

    The smaller set is all that two sets can share.
    """
    return 2 * F.least(size, other) >= (min_dice - 1e-9) * (size + other)


def dice(pairs: Column, others: Column) -> Column:
    """Similarity of two arrays of word pairs; repeated pairs count once."""
    return 2 * F.size(F.array_intersect(pairs, others)) / (F.size(F.array_distinct(pairs)) + F.size(others))


def license_passages(
    documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, min_dice: float = MIN_DICE, windows: bool = False
) -> DataFrame:
    """Passages that match a licence notice: (doc_id, line, license, dice).

    Reads ``doc_id`` and ``text`` only. ``line`` counts from 0 and is -1 for
    the whole text, which is compared too if it has several lines. With
    ``windows``, notices inside longer passages or across lines are found as
    well; ``line`` is then where they begin. Rows that share an id are taken
    together. Of several notices of one licence
    the best score counts; ties between licences are all returned. Null and
    empty texts match nothing.
    """
    # The notices are constants of this module or an argument of its caller, never data.
    table = notice_table(documents.sparkSession, notices, min_dice)
    # So many constants are looked up in a set that is built once, not for each text.
    all_rare = [row["pair"] for row in table.select(F.explode("rare").alias("pair")).distinct().collect()]
    near = (
        documents.select("doc_id", "text", running_pairs(normalised_words(F.col("text"))).alias("pairs"))
        .select("doc_id", "text", "pairs", F.array_distinct(F.filter("pairs", lambda pair: pair.isin(all_rare))).alias("held"))
        .filter(F.size("held") > 0)
        # No passage has more pairs than the text, so that short texts rule out long notices.
        .join(F.broadcast(table), may_match(F.least(F.size("pairs"), F.size("notice_pairs")), F.size("notice_pairs"), min_dice) & (F.size("held") >= F.col("needed")) & (F.size(F.array_intersect("rare", "held")) >= F.col("needed")))
        .select("doc_id", "text", "pairs", "license", "in_order", "notice_pairs", F.array_intersect("rare", "held").alias("shared"))
    )

    lines = F.split("text", "\n")
    passages = F.transform(
        F.when(F.size(lines) > 1, F.concat(lines, F.array("text"))).otherwise(lines),
        lambda passage, at: F.struct(at.alias("line"), word_pairs(normalised_words(passage)).alias("found")),
    )
    if windows:
        passages = F.concat(passages, notice_windows(min_dice))
    words_of = F.transform(lines, lambda line, at: F.array_repeat(at, F.size(normalised_words(line))))
    scored = (
        near.select("*", F.size(lines).alias("n_lines"), F.flatten(words_of).alias("line_of"))
        .select("doc_id", "license", "notice_pairs", "n_lines", F.explode(passages).alias("p"))
        .filter(may_match(F.size("p.found"), F.size("notice_pairs"), min_dice))
        .select("doc_id", F.when(F.col("p.line") < F.col("n_lines"), F.col("p.line")).otherwise(-1).alias("line"), "license", dice(F.col("p.found"), F.col("notice_pairs")).alias("dice"))
    )
    return scored.filter(F.col("dice") >= min_dice).groupBy("doc_id", "line", "license").agg(F.max("dice").alias("dice"))


def notice_windows(min_dice: float) -> Column:
    """Windows as long as the notice that score ``min_dice``: (line, found).

    Works on a text's running ``pairs``, the line of each word (``line_of``),
    and the notice's pairs ``in_order``, of which the text holds the rare ones
    ``shared``. Each place of a rare pair gives one start.
    """

    def window(start: Column) -> Column:
        return F.slice("pairs", F.greatest(start, F.lit(0)) + 1, F.size("in_order") + F.least(start, F.lit(0)))

    def first_line(start: Column) -> Column:
        """The line of the first word pair that the notice has too."""
        first = F.get(F.array_intersect(window(start), F.col("notice_pairs")), F.lit(0))
        return F.get("line_of", F.greatest(start, F.lit(0)) + F.array_position(window(start), first).cast("int") - 1)

    places = F.transform("pairs", lambda pair, at: F.when(F.array_contains("shared", pair), at + 1 - F.array_position("in_order", pair).cast("int")))
    good = F.filter(F.array_distinct(F.array_compact(places)), lambda start: dice(window(start), F.col("notice_pairs")) >= min_dice)
    return F.transform(good, lambda start: F.struct(first_line(start).alias("line"), F.array_distinct(window(start)).alias("found")))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licences it names, best match first.

    Documents without a notice have an empty list and a null best licence.
    ``n_passages`` counts the lines on which a notice of the licence begins.
    The result depends on the text alone: repeated rows have equal results,
    and rows with a null id or one that others share have their own.
    """
    documents = tables.read_table(configure(spark), folder, "documents").select("doc_id", "text", text_key(F.col("text")).alias("key"))
    found = (
        license_passages(documents.select(F.col("key").alias("doc_id"), "text"), NOTICES + FULL_TEXTS, windows=True)
        .groupBy(F.col("doc_id").alias("key"), "license")
        .agg(F.max("dice").alias("dice"), F.greatest(F.count_if(F.col("line") >= 0), F.lit(1)).cast("long").alias("n_passages"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("dice")).alias("rank"), "license", "dice", "n_passages"))).alias("found"))
        .select("key", F.transform("found", lambda m: F.struct(m["license"].alias("license"), m["dice"].alias("dice"), m["n_passages"].alias("n_passages"))).alias("licenses"))
    )
    none = F.array().cast("array<struct<license: string, dice: double, n_passages: bigint>>")
    return documents.select("doc_id", "key").join(found, "key", "left").select(
        "doc_id",
        F.get("licenses", F.lit(0))["license"].alias("best_license"),
        F.get("licenses", F.lit(0))["dice"].alias("best_dice"),
        F.coalesce("licenses", none).alias("licenses"),
    )
