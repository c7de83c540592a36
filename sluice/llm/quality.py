"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a few numbers: length, letter case, symbols, repeated words and phrases. Each number falls
into one of a few bins. Boosting goes round the features again and again, each time fitting a shallow tree of one
feature to what is left to explain and adding it to the lookup table of that feature; after that the same is done
for the pairs of features that explain most together. A text's score is the sum of its table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.labelled import LABELLED_ROWS, labelled_sample, labels
from sluice.llm.textarrays import documents, flat_bytes, id_remainder, mix, slices, word_bounds, word_hashes

FEATURES = ("log_words", "word_length", "upper", "digits", "symbols", "exclamations", "bars", "stops", "lines",
            "non_ascii", "same_as_previous", "distinct_words", "distinct_phrases")
THRESHOLD = 0.3

_KINDS = {"upper": range(65, 91), "digits": range(48, 58), "symbols": [*b'#$%&*+/<=>@\\^_`{}~"[]'], "exclamations": b"!?",
          "bars": b"|", "stops": b".,;:", "lines": b"\n", "non_ascii": range(192, 256)}


def _distinct(values: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Number of different values in each text."""
    keys = np.sort((text.astype(np.uint64) << np.uint64(40)) | (values >> np.uint64(24)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=texts)


def text_features(column: pa.Array) -> np.ndarray:
    """Matrix of ``FEATURES``, one row per text. Empty texts give zeros."""
    data, offsets = flat_bytes(column)
    starts, ends, first = word_bounds(data, offsets)
    texts, words, size = len(column), np.diff(first), np.diff(offsets)
    some, letters = np.maximum(words, 1), np.maximum(size, 1)
    owner = np.repeat(np.arange(texts), words)
    hashes = word_hashes(data, starts, ends)
    out = {"log_words": np.log1p(words), "word_length": np.bincount(owner, ends - starts, texts) / some}
    for name, members in _KINDS.items():
        table = np.zeros(256, np.int64)
        table[list(members)] = 1
        sums = np.concatenate([[0], np.cumsum(table[data])])
        out[name] = (sums[offsets[1:]] - sums[offsets[:-1]]) / (some if name == "lines" else letters)
    inside = owner[1:] == owner[:-1]
    out["same_as_previous"] = np.bincount(owner[1:][inside & (hashes[1:] == hashes[:-1])], minlength=texts) / some
    out["distinct_words"] = _distinct(hashes, owner, texts) / some
    phrases = mix(hashes[:-2] + mix(hashes[1:-1] + mix(hashes[2:]))) if len(hashes) > 2 else hashes[:0]
    whole = owner[2:] == owner[:-2] if len(hashes) > 2 else np.zeros(0, bool)
    out["distinct_phrases"] = _distinct(phrases[whole], owner[2:][whole], texts) / np.maximum(words - 2, 1)
    return np.stack([out[name] for name in FEATURES], 1).astype(np.float64)


@dataclass
class AdditiveModel:
    """Bin edges, lookup tables per feature and per pair of features, and a constant, on the log-odds scale."""

    edges: list[np.ndarray]
    constant: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edge, features[:, k], side="right") for k, edge in enumerate(self.edges)], 1)

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.constant)
        for k, table in enumerate(self.single):
            total += table[bins[:, k]]
        for (a, b), table in self.pairs.items():
            total += table[bins[:, a], bins[:, b]]
        return total

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(self.bins(features))))


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + 1.0)


def _line_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Step function over the bins of one feature: the best cut, then the best cut of the parts."""
    cuts = [0, len(gradient)]
    g, w = (np.concatenate([[0], np.cumsum(x)]) for x in (gradient, weight))
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            at = np.arange(a + 1, b)
            if len(at):
                gain = _gain(g[at] - g[a], w[at] - w[a]) + _gain(g[b] - g[at], w[b] - w[at]) - _gain(g[b] - g[a], w[b] - w[a])
                best = max(best, (float(gain.max()), int(at[gain.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    step = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        step[a:b] = (g[b] - g[a]) / (w[b] - w[a] + 1.0)
    return step


def _plane_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Function over the bins of two features, constant in the four quarters of the best pair of cuts; its gain."""
    g, w = (np.pad(x, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for x in (gradient, weight))

    def quarters(x: np.ndarray) -> list[np.ndarray]:
        low, left, all_ = x[1:-1, 1:-1], x[1:-1, -1:], x[-1:, 1:-1]
        return [low, left - low, all_ - low, x[-1, -1] - left - all_ + low]

    parts, sizes = quarters(g), quarters(w)
    gain = sum(_gain(a, b) for a, b in zip(parts, sizes))
    if not gain.size:
        return np.zeros_like(gradient), 0.0
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    step = np.empty_like(gradient)
    for (rows, columns), a, b in zip(((slice(i + 1), slice(j + 1)), (slice(i + 1), slice(j + 1, None)),
                                      (slice(i + 1, None), slice(j + 1)), (slice(i + 1, None), slice(j + 1, None))),
                                     parts, sizes):
        step[rows, columns] = a[i, j] / (b[i, j] + 1.0)
    return step, float(gain[i, j] - _gain(g[-1, -1], w[-1, -1]))


def fit(features: np.ndarray, label: np.ndarray, bins: int = 32, rounds: int = 60, rate: float = 0.2,
        pairs: int = 6) -> AdditiveModel:
    """Fit the model. Without rows, or with one label only, it gives every text the share of that label."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.zeros(0)
             for column in features.T]
    share = (label.sum() + 0.5) / (len(label) + 1)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(edge) + 1) for edge in edges])
    if len(set(label.tolist())) < 2:
        return model
    binned = model.bins(features)
    total = model.log_odds(binned)

    def rest() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return label - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(model.single):
            gradient, weight = (np.bincount(binned[:, k], x, len(table)) for x in rest())
            step = rate * _line_tree(gradient, weight)
            table += step
            total += step[binned[:, k]]

    def plane(a: int, b: int) -> tuple[np.ndarray, float]:
        shape = len(model.single[a]), len(model.single[b])
        at = binned[:, a] * shape[1] + binned[:, b]
        return _plane_tree(*(np.bincount(at, x, shape[0] * shape[1]).reshape(shape) for x in rest()))

    strength = {pair: plane(*pair)[1] for pair in combinations(range(len(edges)), 2)}
    chosen = sorted(strength, key=strength.get, reverse=True)[:pairs]
    model.pairs = {(a, b): np.zeros((len(model.single[a]), len(model.single[b]))) for a, b in chosen}
    for _ in range(rounds // 2):
        for (a, b), table in model.pairs.items():
            step = rate * plane(a, b)[0]
            table += step
            total += step[binned[:, a], binned[:, b]]
    return model


def train(docs: DataFrame, marks: DataFrame, label: str = "quality", rows: int = LABELLED_ROWS) -> AdditiveModel:
    """Fit the model on at most ``rows`` labelled documents; tasks compute the features, the driver the tables."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([*text_features(part["text"]).T, part["label"]], [*FEATURES, "label"])

    sample = labelled_sample(docs, marks, label, rows).select("text", "label") \
        .mapInArrow(run, ", ".join(f"{name} double" for name in FEATURES) + ", label int").toPandas()
    return fit(sample[list(FEATURES)].to_numpy(float), sample["label"].to_numpy(float))


def score_texts(docs: DataFrame, model: AdditiveModel, text_column: str = "text", out: str = "score") -> DataFrame:
    """Add the probability of good quality, 0 to 1, as column ``out``; a column of that name is replaced.

    Every row stays, with all columns. Null and empty texts score as texts without words.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        column = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], ["text"])
        return pd.Series(np.concatenate([shared.value.score(text_features(part["text"])) for part in slices([column])]
                                        or [np.zeros(0)]))

    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(out, score(F.col(text_column).cast("string")))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones; the rest is held out."""
    docs = documents(spark, tables)
    model = train(docs, labels(spark, tables).where(id_remainder("doc_id", 5) != 0))
    return score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
