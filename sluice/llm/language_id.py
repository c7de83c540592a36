"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams of one to three characters into a fixed number of buckets per language, inside the tasks;
only these counts reach the driver. Scoring broadcasts the matrix of log probabilities and adds up, for a slice of
texts at a time, the entries of the buckets that each text hits.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.textarrays import documents, id_remainder, slices

BUCKETS = 1 << 15
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, and a blank for every other character."""
    table = np.full(sys.maxunicode + 1, 32, np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def ngram_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the n-grams that end at each character, as (orders, characters), with the offsets of the texts.

    Characters other than letters count as one kind of blank. The third array tells which texts hold a letter.
    Each text is followed by two blanks, so no n-gram reaches from one text into the next.
    """
    texts = [text or "" for text in texts]
    joined = "  ".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass")
    codes = _letters()[np.frombuffer(joined, np.uint32)]
    offsets = np.concatenate([[0], np.cumsum([len(text) + 2 for text in texts])])
    last, before, first = codes[2:], codes[1:-1], codes[:-2]
    one = last * np.uint32(0x9E3779B1)
    two = one ^ (before * np.uint32(0x85EBCA77) + np.uint32(0x165667B1))
    three = (two ^ (first * np.uint32(0xC2B2AE3D) + np.uint32(0x27D4EB2F))) * np.uint32(0x9E3779B1)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    grams = np.stack([one >> shift, (two * np.uint32(0x2545F491)) >> shift, three >> shift])
    lettered = np.add.reduceat((last != 32).astype(np.int64), offsets[:-1]) > 0 if texts else np.zeros(0, bool)
    return grams, offsets, lettered


@dataclass
class LanguageModel:
    """Log probability of each bucket (rows) in each language (columns), and the log share of each language."""

    languages: list[str]
    log_prob: np.ndarray
    log_prior: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Most likely language of each text and its posterior probability."""
        grams, offsets, lettered = ngram_buckets(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        totals = np.empty((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            column = np.ascontiguousarray(self.log_prob[:, k])
            per_character = column[grams[0]] + column[grams[1]] + column[grams[2]]
            totals[:, k] = np.add.reduceat(per_character, offsets[:-1], dtype=np.float64) + self.log_prior[k]
        best = totals.argmax(1)
        score = 1 / np.exp(totals - totals.max(1, keepdims=True)).sum(1)
        names = [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered)]
        return names, np.where(lettered, score, 0.0)


def train(docs: DataFrame, label: str = "lang", text: str = "text") -> LanguageModel:
    """Fit the model on every row with a label and a text. An empty table gives a model without languages."""
    rows = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull()) \
        .select(F.col(label).cast("string").alias("lang"), F.col(text).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for part in slices(batches):
            grams, offsets, _ = ngram_buckets(part["text"].to_pylist())
            langs = np.array(part["lang"].to_pylist(), object)
            for lang in set(langs):
                own = np.repeat(langs == lang, np.diff(offsets))
                found = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for order in grams:
                    found += np.bincount(order[own], minlength=BUCKETS)
                texts[lang] = texts.get(lang, 0) + int((langs == lang).sum())
        for lang, found in counts.items():
            hit = np.flatnonzero(found)
            buckets = np.append(hit, -1).astype(np.int32)  # bucket -1 counts the texts
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(buckets)), pa.array(buckets), pa.array(np.append(found[hit], texts[lang]))],
                ["lang", "bucket", "n"])

    totals = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket") \
        .agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(totals["lang"].to_pylist()))
    matrix = np.zeros((BUCKETS + 1, len(names)))
    column = np.searchsorted(np.array(names, object), np.array(totals["lang"].to_pylist(), object)) if names else []
    matrix[totals["bucket"].to_numpy(), column] = totals["n"].to_numpy()
    counts, texts = matrix[:-1] + 0.5, matrix[-1]
    return LanguageModel(names, np.log(counts / counts.sum(0)).astype(np.float32),
                         np.log(texts / max(texts.sum(), 1)))


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Language of every whole text: the id column, ``lang_pred`` and ``score`` (posterior, 0 to 1).

    A null text, an empty one and one without a letter give ``und`` with score 0, as does a model without languages.
    Null ids and repeated rows pass through; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            names, score = shared.value.predict(part["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(names, pa.string()), pa.array(score)],
                                             ["id", "lang_pred", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones; the rest is held out."""
    docs = documents(spark, tables)
    model = train(docs.where(id_remainder("doc_id", 5) != 0))
    return identify(docs, model).select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"),
                                        "lang_pred", "score")
