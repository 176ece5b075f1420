"""A Merkle tree over the rows of a documents table, and proofs for each row.

The leaves of one language ascend by document id. Eight neighbouring nodes
become one until a single node, the language's subroot, is left; the subroots
become one root in the same way. A superblock is what three such steps turn
into one node. Two passes over superblocks do all the work:

- upwards, each superblock is reduced to its node, superblocks of superblocks
  follow, and every step leaves 512 times fewer nodes;
- downwards, the nodes of a superblock meet the outer nodes that their proofs
  need from the rest of the tree, which are the same for the whole superblock.

No task ever holds more than one superblock and one path of outer nodes.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcube.llm.components import stored

FAN_OUT = 8
SUPERBLOCK_STEPS = 3
SUPERBLOCK = FAN_OUT**SUPERBLOCK_STEPS

NODES = "tree string, at long, n long, digest string"
# What lies beside a superblock's path to the root: before and after it in each run, from below to above.
OUTER = "tree string, at long, before array<string>, after array<string>, subroot string, root string"
PROVED = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def field(value: Column) -> Column:
    """A value's UTF-8 byte count, a colon and the value; ``-`` for a null."""
    data = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(data).cast("string"), F.lit(":"), data), F.lit("-"))


def leaf_digest(text: Column) -> Column:
    """The digest of a document row with ``text`` in the place of its text."""
    return F.sha2(F.concat(*(field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")), field(text)), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place ``at`` in their ``tree`` and its size ``n``.

    Rows are sorted over ranges of (tree, order), so that a large tree spreads
    over tasks; only the count of each range and tree is summed up.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(ranges.withColumn("place", F.monotonically_increasing_id()), "manifest-sorted").withColumn("range", F.shiftright("place", 33))
    counts = placed.groupBy("tree", "range").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("range")) - F.col("rows")
    starts = counts.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    return placed.join(starts, ["tree", "range"]).withColumn("at", F.col("place") + F.col("shift")).drop("place", "range", "shift")


def steps_up(n: int) -> int:
    """Steps inside a superblock of a tree that has ``n`` nodes at its level."""
    steps = 0
    while steps < SUPERBLOCK_STEPS and n > 1:
        n, steps = -(-n // FAN_OUT), steps + 1
    return steps


def reduce_superblock(digests: list[str], n: int) -> tuple[list[tuple[list[str], list[str]]], str]:
    """What stands before and after each node's path, and the last node."""
    paths: list[tuple[list[str], list[str]]] = [([], []) for _ in digests]
    width = 1
    for _ in range(steps_up(n)):
        above = []
        for start in range(0, len(digests), FAN_OUT):
            run = digests[start : start + FAN_OUT]
            above.append(hashed("".join(run)))
            for k in range(len(run)):
                before, after = "".join(run[:k]), "".join(run[k + 1 :])
                for path in paths[(start + k) * width : (start + k + 1) * width]:
                    path[0].append(before)
                    path[1].append(after)
        digests, width = above, width * FAN_OUT
    return paths, digests[0]


def superblocks_up(nodes: DataFrame) -> DataFrame:
    """One node for each superblock of ``nodes``."""

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        n = int(block["n"].iloc[0])
        last = reduce_superblock(block["digest"].tolist(), n)[1]
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "at": block["at"].iloc[:1] // SUPERBLOCK, "n": -(-n // SUPERBLOCK), "digest": last})

    return nodes.select("tree", "at", "n", "digest").groupBy("tree", F.floor(F.col("at") / SUPERBLOCK)).applyInPandas(reduce, NODES)


def climbed(leaves: DataFrame) -> list[DataFrame]:
    """The nodes above ``leaves``, one superblock step after the other.

    The last table has one node for each tree. Each step is stored.
    """
    levels = [stored(superblocks_up(leaves), "manifest-nodes")]
    while not levels[-1].filter("n > 1").isEmpty():
        levels.append(stored(superblocks_up(levels[-1]), "manifest-nodes"))
    return levels


def superblocks_down(nodes: DataFrame, outer: DataFrame, prove: Callable[[pd.DataFrame, list[tuple[list[str], list[str]]], pd.Series], pd.DataFrame], schema: str) -> DataFrame:
    """``prove`` applied to each superblock with the outer nodes of its path."""

    def meet(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        paths, _ = reduce_superblock(block["digest"].tolist(), int(block["n"].iloc[0]))
        rest = above.iloc[0]
        return prove(block, [(before + list(rest["before"]), after + list(rest["after"])) for before, after in paths], rest)

    superblock = nodes.groupBy("tree", F.floor(F.col("at") / SUPERBLOCK))
    return superblock.cogroup(outer.groupBy("tree", F.col("at"))).applyInPandas(meet, schema)


def outer_nodes(block: pd.DataFrame, paths: list[tuple[list[str], list[str]]], above: pd.Series) -> pd.DataFrame:
    """Rows of ``OUTER`` for the nodes of a superblock."""
    before, after = zip(*paths)
    return pd.DataFrame({"tree": block["tree"], "at": block["at"], "before": list(before), "after": list(after), "subroot": above["subroot"], "root": above["root"]})


def fold(digest: str, path: tuple[list[str], list[str]]) -> str:
    """The root that a leaf leads to along its path."""
    for before, after in zip(*path):
        digest = hashed(before + digest + after)
    return digest


def proofs(block: pd.DataFrame, paths: list[tuple[list[str], list[str]]], above: pd.Series) -> pd.DataFrame:
    """Rows of ``PROVED`` for the leaves of a superblock."""
    folded = [fold(found, path) for found, path in zip(block["found"], paths)]
    siblings = [hashed("".join(b + a for b, a in zip(*path))) for path in paths]
    return pd.DataFrame(
        {"doc_id": block["doc_id"], "leaf": block["digest"], "subroot": above["subroot"], "root": above["root"], "proof_sha256": siblings, "folded_root": folded, "verified": [root == above["root"] for root in folded]}
    )


def verified_manifest(documents: DataFrame, found: Column) -> DataFrame:
    """Leaf, roots and proof of each document, and whether ``found`` is in the tree.

    Reads ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; other
    columns are ignored. ``found`` is the digest of the row as it was found
    later, for example ``leaf_digest`` of a changed text; it is folded with the
    original siblings into ``folded_root``. Nulls have a mark of their own in
    a digest, so that a null text differs from an empty one. Null languages
    form a tree, before all others; null ids come first in theirs. Rows that
    share an id are ordered by their digests, and repeated rows are leaves
    each. An empty table has no rows and no root.
    """
    # A mark before the language keeps null apart from an empty one, and first.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    digests = documents.select(F.col("doc_id").cast("long"), tree.alias("tree"), leaf_digest(F.col("text")).alias("digest"), found.alias("found"))
    leaves = numbered(stored(digests, "manifest-leaves"), ["doc_id", "digest"])
    levels = climbed(leaves)

    subroots = numbered(levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("digest")), ["of"])
    crown = climbed(subroots)
    outer = crown[-1].select("tree", "at", F.array().cast("array<string>").alias("before"), F.array().cast("array<string>").alias("after"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in [*crown[-2::-1], subroots]:
        outer = superblocks_down(nodes, outer, outer_nodes, OUTER)
    outer = stored(
        subroots.select("of", "at", "digest").join(outer, "at").select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("at"), "before", "after", F.col("digest").alias("subroot"), "root"),
        "manifest-outer",
    )
    for nodes in levels[-2::-1]:
        outer = superblocks_down(nodes, outer, outer_nodes, OUTER)
    return superblocks_down(leaves, outer, proofs, PROVED)
