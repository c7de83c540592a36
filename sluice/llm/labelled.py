"""Labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LABELLED_ROWS = 20_000
FILTER_BITS = 2**26  # of the filter of labelled ids, whatever their number


def labels(spark: SparkSession, tables: str) -> DataFrame:
    """The ``labels`` table under a folder."""
    return spark.read.parquet(f"{tables.rstrip('/')}/labels.parquet")


def labelled_sample(docs: DataFrame, marks: DataFrame, label: str, rows: int = LABELLED_ROWS) -> DataFrame:
    """Texts of at most ``rows`` labelled documents with their label (0 or 1), chosen by a hash of the id.

    The bound keeps the chosen labels small enough to send to every task, so the texts are not shuffled. Rows
    without an id or label are left out.
    """
    chosen = marks.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()) \
        .select("doc_id", F.col(label).cast("int").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")


def labelled_texts(docs: DataFrame, marks: DataFrame, label: str) -> DataFrame:
    """Texts of all labelled documents with their label (0 or 1), equal texts with equal labels once.

    Rows without an id or label are left out. A filter of fixed size holds one bit for each labelled id, so that hardly
    any other text is read. Which document stands for its copies is found by digests, so each text is shuffled once at most.
    """
    known = marks.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()) \
        .select(F.col("doc_id").cast(docs.schema["doc_id"].dataType), F.col(label).cast("int").alias("label"))
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    found = known.select((bit / 8).cast("int").alias("byte"), F.expr("shiftleft(1, cast(pmod(xxhash64(doc_id), 8) as int))").alias("mark")) \
        .groupBy("byte").agg(F.bit_or("mark").alias("marks")).toArrow()  # at most one row for each byte of the filter
    marked = np.zeros(FILTER_BITS // 8, np.uint8)
    marked[found["byte"].to_numpy()] = found["marks"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(marked)

    @F.pandas_udf("boolean")
    def maybe(bits: pd.Series) -> pd.Series:
        return pd.Series(shared.value[bits // 8] >> (bits % 8).to_numpy(np.uint8) & 1 == 1)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(maybe(bit)) \
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
    chosen = texts.select("doc_id", "digest").join(known, "doc_id").groupBy("digest", "label").agg(F.min("doc_id").alias("doc_id"))
    # A repeated row has the same id and digest as the first, so its copies are already in one place.
    return texts.join(chosen, ["doc_id", "digest"]).dropDuplicates(["doc_id", "digest", "label"]).select("text", "label")
