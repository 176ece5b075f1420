"""Toxic spans by a linear-chain conditional random field, and document scores.

Labels say which documents are toxic, not which words. Words that are much more
frequent among toxic documents label the tokens of those documents; the field
learns from them, so that word beginnings and neighbours also speak for words
never seen. Its forward-backward marginals are summed up for each document.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.session import configure
from gridcube.sources import tables

# Toxic and other labelled documents that training reads at most, a fixed
# random choice; about 15 MB of text.
TRAINING_DOCUMENTS = (1000, 3000)
THRESHOLD = 0.3
# Documents with crc32(doc_id) modulo FOLDS equal to HELD_OUT never train.
FOLDS, HELD_OUT = 4, 2

WORD = re.compile(r"\w+")
SLOTS = 1 << 18
BEGINNINGS = (5, 7)
# A token is labelled toxic if its word is so many times as frequent, by
# documents, among toxic ones, where at least so many have it.
MIN_LIFT, MIN_DOCUMENTS = 12, 3
STEPS = 60
# Words of a training chain, and chains in memory at a time.
CHAIN_WORDS, BATCH_CHAINS = 100, 4000

SCORES = "score double, spans array<struct<start: int, end: int, probability: double>>"


def slots(word: str) -> list[int]:
    """Weight slots of a word: the word itself and its beginnings."""
    word = word.lower()
    return [xxhash.xxh3_64_intdigest(word, seed=0) % SLOTS, *(xxhash.xxh3_64_intdigest(word[:n], seed=n) % SLOTS for n in BEGINNINGS)]


def chain(odds: np.ndarray, starts: np.ndarray, sizes: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of "toxic" at every token of many chains.

    ``odds`` are the tokens' own, end to end; ``links[i, j]`` weighs state i
    followed by j. All chains advance together, one token at a time.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    alive = np.searchsorted(-sizes, -np.arange(longest + 1), side="left")  # chains longer than t
    before, after = odds.copy(), np.ones(len(odds))
    for t in range(1, longest):
        at = starts[: alive[t]] + t
        last = before[at - 1]
        before[at] = odds[at] * (links[0, 1] + last * links[1, 1]) / (links[0, 0] + last * links[1, 0])
    for t in range(longest - 2, -1, -1):
        at = starts[: alive[t + 1]] + t
        following = odds[at + 1] * after[at + 1]
        after[at] = (links[1, 0] + links[1, 1] * following) / (links[0, 0] + links[0, 1] * following)
    return before, after


@dataclass
class Tagger:
    """Weights of the field, and of the score that sums up a document."""

    weights: np.ndarray
    bias: float
    links: np.ndarray
    summary: np.ndarray

    def __post_init__(self):
        self.known: dict[str, float] = {}

    def odds_of(self, words: Sequence[str]) -> np.ndarray:
        known = self.known
        if len(known) > 500_000:
            known.clear()
        if new := list({word for word in words if word not in known}):
            weights = self.weights[np.array([slots(word) for word in new])].sum(axis=1)
            known.update(zip(new, np.exp(np.clip(self.bias + weights, -20, 20)).tolist()))
        return np.fromiter(map(known.__getitem__, words), np.float64, len(words))

    def marginals(self, documents: list[list[str]]) -> list[np.ndarray]:
        """The probability of "toxic" for each word of each document."""
        sizes = np.array([len(words) for words in documents], np.int64)
        odds = np.concatenate([np.empty(0), *(self.odds_of(words) for words in documents)])
        before, after = chain(odds, np.cumsum(sizes) - sizes, sizes, self.links)
        joint = before * after
        return np.split(joint / (1 + joint), np.cumsum(sizes)[:-1]) if documents else []


def evidence(words: list[str], marginals: np.ndarray) -> list[float]:
    """What a document's score depends on: toxic words, distinct ones, length.

    Repeating a word adds little: only its surest occurrence counts as distinct.
    """
    surest: dict[str, float] = {}
    for at in np.flatnonzero(marginals > 0.01):
        word = words[at].lower()
        surest[word] = max(surest.get(word, 0.0), marginals[at])
    distinct = sum(surest.values())
    return [1.0, np.log1p(marginals.sum()), np.log1p(distinct), min(distinct, 2.0), np.log1p(len(words)) / 10]


def shortfall(tokens: np.ndarray, labels: np.ndarray, sizes: np.ndarray, word_odds: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Labels less what the field expects: for each token, and for each link."""
    starts = np.cumsum(sizes) - sizes
    odds = word_odds[tokens]
    before, after = chain(odds, starts, sizes, links)
    joint = before * after
    linked = np.ones(len(tokens), bool)
    linked[starts + sizes - 1] = False
    linked = np.flatnonzero(linked)
    seen = np.bincount(2 * labels[linked] + labels[linked + 1], minlength=4).reshape(2, 2)
    follow = odds[linked + 1] * after[linked + 1]
    pairs = np.array([[np.full(len(linked), links[0, 0]), links[0, 1] * follow], [before[linked] * links[1, 0], before[linked] * links[1, 1] * follow]])
    return labels - joint / (1 + joint), seen - (pairs / pairs.sum(axis=(0, 1))).sum(axis=2)


def train_field(documents: list[list[str]], toxic: list[bool]) -> Tagger:
    """Fit the field to labelled tokens and the summary to labelled documents."""
    counts = {flag: Counter() for flag in (True, False)}
    for words, flag in zip(documents, toxic):
        counts[flag].update({word.lower() for word in words})
    n_toxic = max(1, sum(toxic))
    n_clean = max(1, len(toxic) - n_toxic)
    lexicon = {w for w, n in counts[True].items() if n >= MIN_DOCUMENTS and (n / n_toxic) / ((counts[False][w] + 0.5) / n_clean) >= MIN_LIFT}

    # All words train, as chains that advance side by side, one batch after another.
    vocabulary: dict[str, int] = {}
    tokens = np.fromiter((vocabulary.setdefault(w.lower(), len(vocabulary)) for words in documents for w in words), np.int32)
    features = np.array([slots(word) for word in vocabulary], np.int64).reshape(-1, 1 + len(BEGINNINGS))
    bad = np.array([word in lexicon for word in vocabulary], bool)
    labels = bad[tokens] & np.repeat(np.array(toxic, bool), [len(words) for words in documents])
    sizes = np.array([min(CHAIN_WORDS, len(words) - k) for words in documents for k in range(0, len(words), CHAIN_WORDS)], np.int64)
    ends = np.cumsum(sizes)

    tagger = Tagger(np.zeros(SLOTS), -4.0, np.ones((2, 2)), np.zeros(5))
    pull, pull_bias, pull_links = np.full(SLOTS, 1e-8), 1e-8, np.full((2, 2), 1e-8)
    log_links = np.zeros((2, 2))
    for _ in range(STEPS if len(tokens) else 0):  # gradient ascent, each weight at its own pace
        word_odds = np.exp(np.clip(tagger.bias + tagger.weights[features].sum(axis=1), -20, 20))
        by_word, change = np.zeros(len(vocabulary)), -0.05 * log_links
        for k in range(0, len(sizes), BATCH_CHAINS):
            some = sizes[k : k + BATCH_CHAINS]
            words = slice(ends[k] - sizes[k], ends[k + len(some) - 1])
            missing, links_missing = shortfall(tokens[words], labels[words], some, word_odds, tagger.links)
            by_word += np.bincount(tokens[words], missing, len(vocabulary))
            change += links_missing
        step = np.bincount(features.ravel(), np.repeat(by_word, features.shape[1]), SLOTS) - 0.05 * tagger.weights
        pull += step**2
        tagger.weights += step / np.sqrt(pull)
        pull_bias += by_word.sum() ** 2
        tagger.bias += by_word.sum() / np.sqrt(pull_bias)
        pull_links += change**2
        log_links = np.clip(log_links + 0.3 * change / np.sqrt(pull_links), -4, 4)
        tagger.links = np.exp(log_links)

    rows = np.array([evidence(words, p) for words, p in zip(documents, tagger.marginals(documents))]).reshape(-1, 5)
    wanted = np.array(toxic, np.float64)
    for _ in range(30):  # Newton's method for logistic regression
        guess = 1 / (1 + np.exp(-np.clip(rows @ tagger.summary, -30, 30)))
        curve = (rows * (guess * (1 - guess))[:, None]).T @ rows + 0.1 * np.eye(5)
        tagger.summary = tagger.summary + np.linalg.solve(curve, rows.T @ (wanted - guess) - 0.1 * tagger.summary)
    return tagger


def train_tagger(documents: DataFrame, labels: DataFrame, limits: tuple[int, int] = TRAINING_DOCUMENTS) -> Tagger:
    """A tagger from at most ``limits`` toxic and other documents, none held out.

    Rows without a label do not train. Which rows are read depends on their
    ids alone. Scores are set right for how common each label is among all
    labels that may train.
    """
    usable = labels.filter(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", (F.col("toxic") == 1).alias("bad"))
    some = [usable.filter(F.col("bad") == bad).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit) for bad, limit in zip((True, False), limits)]
    chosen = F.broadcast(some[0].union(some[1]))
    sample = documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "bad").toArrow().to_pydict()
    tagger = train_field([[*map(sys.intern, WORD.findall(text or ""))] for text in sample["text"]], sample["bad"])
    n_all = {row["bad"]: row["count"] for row in usable.groupBy("bad").count().collect()}
    n_read = Counter(sample["bad"])
    if len(n_all) == len(n_read) == 2:
        tagger.summary[0] += np.log(n_all[True] / n_all[False]) - np.log(n_read[True] / n_read[False])
    return tagger


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def toxicity(text: Column, tagger: Tagger) -> Column:
    """Score and toxic spans of each whole text.

    ``score`` is between 0 and 1, also for null and empty texts, which have no
    spans. Spans are the words more likely toxic than not, as character
    offsets, with their probability. Equal texts score alike.
    """

    @F.pandas_udf(SCORES)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            documents = [WORD.findall(text or "") for text in texts]
            scores, spans = [], []
            for text, words, marginals in zip(texts, documents, tagger.marginals(documents)):
                total = float(np.dot(evidence(words, marginals), tagger.summary))
                scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
                likely = set(np.flatnonzero(marginals > 0.5).tolist())
                found = enumerate(WORD.finditer(text)) if likely else ()
                spans.append([{"start": m.start(), "end": m.end(), "probability": float(marginals[k])} for k, m in found if k in likely])
            yield pd.DataFrame({"score": scores, "spans": spans})

    return judge(text)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels table."""
    configure(spark)
    documents = tables.read_table(spark, folder, "documents")
    tagger = train_tagger(documents, tables.read_table(spark, folder, "labels"))
    scored = documents.select("doc_id", toxicity(F.col("text"), tagger).alias("t"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "t.score",
        (F.col("t.score") >= THRESHOLD).cast("int").alias("predicted"),
        "t.spans",
    )
