"""Prepare a text corpus for training: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes ``(spark, docs, tables)``, where ``docs`` is what the stage before kept, and returns a DataFrame.
``run`` writes the result of each stage as Parquet and hands it to the next one.

Null and empty texts are scored like any other by the quality stage. Those it keeps count as one text in the exact dedup, so
at most one goes on; it has no near-duplicate and no benchmark item, and its list of token ids is empty.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import byte_bpe, decontaminate, exact_dedup, jaccard_join, quality
from sluice.llm.labelled import labels
from sluice.llm.textarrays import documents
from sluice.session import checkpoint_dir


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality model, learnt from the labelled ones, does not reject."""
    score = "quality_score"
    while score in docs.columns:
        score += "_"
    model = quality.train(docs, labels(spark, tables))
    return quality.score_texts(docs, model, out=score).where(F.col(score) >= quality.THRESHOLD).drop(score)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group with the same text."""
    return exact_dedup.without_copies(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates: texts that share at least 80 % of their 5-word n-grams."""
    return jaccard_join.one_of_each(docs, width=5, percent=80)


def unleaked(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_leaks(docs, decontaminate.benchmark(spark, tables))


def tokenized(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document: ``doc_id`` and ``ids``."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks(byte_bpe.rank_file()), with_offsets=False)


STAGES = [
    ("quality", good_quality),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_content),
    ("decontamination", unleaked),
    ("tokens", tokenized),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Results lie in a new folder below the checkpoint folder."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid4().hex}"
    docs = documents(spark, tables)
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
