"""The pipeline on a small corpus: every decision takes effect."""

from functools import reduce

import corpus_pipeline
from gridcube.llm.components import stored


def test_stages(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, small), "test-stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and len(set(counts[:3])) == 3 and counts[-1] > 100
    segmented = corpus_pipeline.segment(spark, docs, small)
    assert segmented.select("doc_id").distinct().count() == counts[-1]


def test_empty_corpus(spark, small):
    empty = spark.read.parquet(f"{small}/documents.parquet").limit(0)
    assert reduce(lambda docs, stage: stage[1](spark, docs, small), corpus_pipeline.STAGES, empty).count() == 0
