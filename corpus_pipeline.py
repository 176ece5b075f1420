"""From raw documents to training text: filter, deduplicate, clean, segment.

Each stage takes the session, the documents that the stage before it left and
the folder of the corpus tables. All but the last return documents with their
original columns; the last returns sampled SentencePiece segmentations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcube.llm import decontamination, near_duplicates, quality, repeats, segmentation
from gridcube.llm.components import stored
from gridcube.session import configure
from gridcube.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    configure(spark)
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    configure(spark)
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove long strings that occur more than once."""
    configure(spark)
    return repeats.without_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    configure(spark)
    return decontamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def segment(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample segmentations of every document that is left."""
    configure(spark)
    return segmentation.sample_segmentations(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark decontamination", drop_contaminated),
    ("segmentation", segment),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table, each stored before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "pipeline-documents")
    return STAGES[-1][1](spark, docs, folder)
