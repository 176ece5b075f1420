"""Token totals by source, language and tokenizer, kept current by deltas.

A batch of changes adds signed sums to a ledger; totals are the sum of all
batches. Nothing stored is ever rewritten, and texts counted once are not
counted again when others change. A batch that is committed twice, say after
a failure, counts once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.llm.tokens import RANKS, encoder
from gridcube.session import configure, fresh_location
from gridcube.sources import tables

KEYS = ("source", "lang", "tokenizer")


def token_count(text: Column, ranks: str = RANKS, tokenizers: str | None = None) -> Column:
    """Tokens of each whole text; none for a null or empty text."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(ranks, tokenizers)
        for texts in batches:
            yield pd.Series([len(encode(text)) for text in texts], dtype="int64")

    return count(text)


def inserted(counted: DataFrame) -> DataFrame:
    """Changes that add counted documents (``KEYS`` and ``n_tokens``)."""
    return counted.select(*KEYS, F.lit(1).alias("documents"), F.col("n_tokens").alias("tokens"))


def deleted(counted: DataFrame) -> DataFrame:
    """Changes that take counted documents out again."""
    return counted.select(*KEYS, F.lit(-1).alias("documents"), (-F.col("n_tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace counts, also where a document moved to another key."""
    return deleted(before).unionByName(inserted(after))


def commit(changes: DataFrame, ledger: str, batch: str) -> None:
    """Add a batch of changes to the ledger folder.

    The batch is pre-aggregated, then appended as one file, which appears as a
    whole or not at all. A batch without changes leaves no rows.
    """
    (
        changes.groupBy(*KEYS)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .withColumns({"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex)})
        .repartition(1)
        .write.mode("append")
        .parquet(ledger)
    )


def totals(spark: SparkSession, ledger: str, load: str | None = None) -> DataFrame:
    """Documents and tokens for each key, one attempt of each batch counting.

    Keys whose documents are all deleted stay, with zeros. Null sources and
    languages are keys of their own. With ``load``, the totals of that batch
    alone stand beside the current ones.
    """
    sums = {"n_documents": F.col("documents"), "n_tokens": F.col("tokens")}
    if load is not None:
        loaded = F.col("batch") == load
        sums |= {"n_loaded_documents": F.when(loaded, F.col("documents")).otherwise(0), "n_loaded_tokens": F.when(loaded, F.col("tokens")).otherwise(0)}
    entries = spark.read.parquet(ledger)
    counted = entries.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (
        entries.join(counted, ["batch", "attempt"], "left_semi")
        .groupBy(*KEYS)
        .agg(*(F.sum(column).alias(name) for name, column in sums.items()))
    )


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the corpus, without exact copies and with them.

    Every document is counted and inserted as one batch, whose totals are
    ``n_loaded_documents`` and ``n_loaded_tokens``. A second batch takes out
    all rows of each text but one, that with the smallest id; rows without an
    id come last.
    """
    documents = tables.read_table(configure(spark), folder, "documents")
    path = fresh_location(spark, "token-counts")
    documents.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        "source",
        "lang",
        F.lit(RANKS.partition(".")[0]).alias("tokenizer"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
        token_count(F.col("text")).alias("n_tokens"),
    ).write.parquet(path)
    counted = spark.read.parquet(path)
    first = counted.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")).select("first.row")
    ledger = fresh_location(spark, "token-ledger")
    commit(inserted(counted), ledger, "load")
    commit(deleted(counted.join(first, "row", "left_anti")), ledger, "withdraw copies")
    return totals(spark, ledger, "load")
