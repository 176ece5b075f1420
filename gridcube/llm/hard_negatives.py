"""Hard negatives for contrastive training, by a secondary sort.

An anchor's positives are its nearest rows of the same label. Hard negatives
of a positive are the nearest rows of other labels whose scores lie in a
window below the positive's. Anchors and rows meet in cells of a grid, in
matrix products; of each cell only those pairs are kept that can still be
among the first ones, so the pairs that leave it are few.

They are then partitioned by anchor and sorted within partitions by (anchor,
descending score, id). One pass over them opens a window at each positive and
emits negatives until the window is full, whatever number of pairs an anchor
has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcube.llm.components import stored

POSITIVES = 5
NEGATIVES = 3
# Hundredths of a positive's score between which its hard negatives lie.
LEAST, MOST = 50, 95
# Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256

# The most rows and anchors of a cell; small tables are still dealt over some lanes.
LANE_ROWS, LANE_ANCHORS, LEAST_LANES = 32_768, 65_536, 16
# Scores that a task holds at a time.
HELD_SCORES = 2_000_000

PAIRS = "anchor_id long, score long, id long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable_rows(embeddings: DataFrame) -> DataFrame:
    """Rows that take part, one for each id: (id, label, vector)."""
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"),
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))).alias("finite"),
    )
    usable = rows.filter("finite and id is not null and label is not null")
    return usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def columns_of(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and the matrix of vectors, ordered by id.

    Shorter vectors are filled up with zeros, which leaves products as they are.
    """
    rows = rows.sort_by("id").combine_chunks()
    lengths = np.array(rows["vector"].combine_chunks().value_lengths(), np.int64)
    matrix = np.zeros((len(rows), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(rows["vector"].combine_chunks().flatten())
    return np.asarray(rows["id"]), np.asarray(rows["label"]), matrix


def first_ones(order: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Flat places of the ``count`` greatest allowed values of each row."""
    order = np.where(allowed, order, np.iinfo(np.int64).min)
    count = min(count, order.shape[1])
    places = np.argpartition(order, order.shape[1] - count, axis=1)[:, order.shape[1] - count :]
    flat = (places + np.arange(len(order))[:, None] * order.shape[1]).ravel()
    return flat[allowed.ravel()[flat]]


def best_pairs(anchors: DataFrame, rows: DataFrame, lanes: int, groups: int, positives: bool) -> DataFrame:
    """Pairs that may be among an anchor's positives, or among their negatives.

    For negatives ``anchors`` has the array ``windows`` of its positives'
    scores. Products are exact while scores stay below 2 to the 53rd.
    """

    def multiply(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, labels, vectors = columns_of(right)
        anchor_ids, anchor_labels, anchor_vectors = columns_of(left)
        width = min(vectors.shape[1], anchor_vectors.shape[1])
        if not positives:
            windows = left.sort_by("id")["windows"].to_pylist()
            tops = np.array([w + [-1] * (POSITIVES - len(w)) for w in windows], np.int64).reshape(-1, POSITIVES)
        found = []
        held = max(1, HELD_SCORES // max(1, len(ids)))
        for start in range(0, len(anchor_ids) if len(ids) else 0, held):
            some = slice(start, start + held)
            scores = (anchor_vectors[some, :width] @ vectors[:, :width].T).astype(np.int64)
            order = scores * len(ids) - np.arange(len(ids))  # of equal scores the smaller id comes first
            same = anchor_labels[some, None] == labels
            if positives:
                kept = first_ones(order, same & (anchor_ids[some, None] != ids), POSITIVES)
            else:
                in_window = ((LEAST * top <= 100 * scores) & (100 * scores <= MOST * top) & (top >= 0) & ~same for top in tops[some].T[:, :, None])
                kept = np.unique(np.concatenate([first_ones(order, allowed, NEGATIVES) for allowed in in_window]))
            who, place = np.divmod(kept, len(ids))
            found.append((anchor_ids[some][who], scores[who, place], ids[place]))
        columns = zip(*found) if found else ([np.empty(0, np.int64)],) * 3
        return pa.table(dict(zip(("anchor_id", "score", "id"), map(np.concatenate, columns))))

    dealt = anchors.withColumns({"lane": F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))), "part": F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")})
    met = rows.withColumns({"lane": F.pmod(F.xxhash64("id"), F.lit(lanes)).cast("int"), "part": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))})
    return dealt.groupBy("lane", "part").cogroup(met.groupBy("lane", "part")).applyInArrow(multiply, PAIRS)


def negatives_after_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``MINED`` from sorted pairs, of which some open windows.

    Only the open windows of the present anchor are held.
    """
    anchor, windows = None, []
    for batch in batches:
        out = []
        for anchor_id, score, id_, positive in zip(*(batch[name].to_pylist() for name in ("anchor_id", "score", "id", "positive"))):
            if anchor_id != anchor:
                anchor, windows = anchor_id, []
            if positive:
                windows.append([id_, score, 0])
                continue
            for window in windows:
                top = window[1]
                if window[2] < NEGATIVES and LEAST * top <= 100 * score <= MOST * top:
                    window[2] += 1
                    out.append((anchor_id, window[0], window[2], id_, top, score))
        columns = list(zip(*out)) if out else [()] * 6
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])


def hard_negatives(embeddings: DataFrame, anchor: Column) -> DataFrame:
    """The first hard negatives of each positive of each anchor.

    Reads ``vec_id``, ``embedding`` and ``label``. ``anchor`` is a condition
    on ``id`` and ``label`` that tells which rows are anchors; all rows are
    searched. A score is the inner product of two vectors whose components
    were multiplied by 256 and rounded down; equal scores are ordered by id.

    Rows with a null id, label, vector or component, or with a component that
    is not finite, take no part. Of rows that share an id one counts, that
    with the least label and then vector. Shorter vectors are filled up with
    zeros. Anchors without positives, positives without negatives in their
    window and empty tables give no rows.
    """
    rows = stored(usable_rows(embeddings), "embedding-rows")
    # Under aliases, as the same columns are on both sides of a cell.
    anchors = rows.filter(anchor).select(*(F.col(c).alias(c) for c in rows.columns))
    lanes = max(LEAST_LANES, math.ceil(rows.count() / LANE_ROWS))
    groups = max(1, math.ceil(anchors.count() / LANE_ANCHORS))

    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = best_pairs(anchors, rows, lanes, groups, positives=True)
    positives = stored(near.withColumn("place", F.row_number().over(by_score)).filter(F.col("place") <= POSITIVES).drop("place"), "embedding-positives")

    windows = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("windows"))
    negatives = best_pairs(anchors.join(windows, "id"), rows, lanes, groups, positives=False)
    pairs = positives.withColumn("positive", F.lit(True)).unionByName(negatives.withColumn("positive", F.lit(False)))
    # A positive opens its window before negatives of the same score.
    in_order = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), F.desc("positive"), "id")
    return in_order.mapInArrow(negatives_after_positives, MINED)
