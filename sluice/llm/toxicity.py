"""Toxicity of texts after undoing disguised spelling with a noisy-channel decoder.

A disguised word (``1d10t``, ``i d i o t``, ``iiidiot``, ``id*ot``) spans a lattice: each written sign stands for one
of a few letters. A Viterbi search over the lattice finds the reading that a character model of undisguised words
makes most likely. The restored words are then weighed by how much more often labelled toxic texts hold them.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.labelled import labelled_texts, labels
from sluice.llm.textarrays import documents, id_remainder, slices

THRESHOLD = 0.3
LEAST_TEXTS = 5
CACHED_WORDS = 300_000

# Letters that a sign is written for.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
    "*": "abcdefghijklmnopqrstuvwxyz", "#": "abcdefghijklmnopqrstuvwxyz",
}
_EDGE = ".,;:!?\"'()[]{}<>|*#-_&%$+=/\\~`"
_SPACED = re.compile(r"(?<!\S)\S(?:[ ]\S){2,}(?!\S)")
_JOINTS = re.compile(r"(?<=\w)[.\-_](?=\w)")
_REPEATED = re.compile(r"(.)\1{2,}")
_EDGE_LETTER = re.compile(r"[!|$]\w|.*\w\$$", re.S)  # a sign at the edge of a word that may stand for a letter


class LetterModel:
    """Chance of a letter after the two before it, smoothed by shorter contexts.

    It is learnt from words with their number, or from the ``triples`` of letters in ``^^word$`` with theirs.
    """

    def __init__(self, words: dict[str, int], triples: dict[str, int] | None = None):
        found = Counter(triples or {})
        for word, n in words.items():
            spelled = f"^^{word}$"
            for k in range(2, len(spelled)):
                found[spelled[k - 2:k + 1]] += n
        self.counts: defaultdict[str, Counter] = defaultdict(Counter)
        for triple, n in found.items():
            for start in range(3):
                self.counts[triple[start:2]][triple[2]] += n
        self.sums = {context: sum(after.values()) for context, after in self.counts.items()}
        self.known: dict[tuple[str, str], float] = {}

    def log_prob(self, context: str, letter: str) -> float:
        key = context, letter
        if key not in self.known:
            p = 1 / 64
            for start in (2, 1, 0):
                after, total = self.counts.get(context[start:], {}), self.sums.get(context[start:], 0)
                p = (after.get(letter, 0) + 4 * p) / (total + 4)
            self.known[key] = math.log(p)
        return self.known[key]

    def decode(self, lattice: list[list[str]]) -> str:
        """Most likely reading of a lattice: for each place the strings that may stand there."""
        paths = {"^^": (0.0, "")}
        for options in [*lattice, ["$"]]:
            new: dict[str, tuple[float, str]] = {}
            for context, (score, text) in paths.items():
                for option in options:
                    value, state = score, context
                    for letter in option:
                        value += self.log_prob(state, letter)
                        state = state[1] + letter
                    if state not in new or value > new[state][0]:
                        new[state] = value, text + option
            paths = new
        return max(paths.values())[1][:-1]


def lattice(word: str) -> list[list[str]] | None:
    """Readings of a lower-case word place by place, or None if it is written plainly.

    Letters stand for themselves. A letter written three times or more stands for one or two of it.
    """
    runs, places, odd = [m for m in re.finditer(r"(.)\1*", word, re.S)], [], False
    for run in runs:
        sign, times = run[1], len(run[0])
        letters = DISGUISES.get(sign, sign)
        odd |= sign in DISGUISES or times > 2
        places += [[letter * n for letter in letters for n in (1, 2)]] if times > 2 else [list(letters)] * times
    return places if odd else None


@dataclass
class ToxicityModel:
    """Letter model, weights of words and word beginnings, and a logistic rule."""

    letters: LetterModel
    weights: dict[str, float] = field(default_factory=dict)
    rule: np.ndarray = field(default_factory=lambda: np.array([-2.0, 0.0, 0.0]))
    seen: dict[str, float] = field(default_factory=dict)

    def restore(self, word: str) -> str:
        """The plain spelling of a lower-case word."""
        bare = _JOINTS.sub("", word) if _JOINTS.search(word) and max(map(len, _JOINTS.split(word))) == 1 else word
        if not any(map(str.isalpha, bare)):
            return word
        places = lattice(bare)
        return self.letters.decode(places) if places else bare

    def restore_text(self, text: str) -> str:
        """The text in lower case with disguised words spelled plainly."""
        joined = _SPACED.sub(lambda m: m[0].replace(" ", ""), text.lower())
        return re.sub(r"\S+", lambda m: self.restore(m[0]), joined)

    def _weight(self, word: str) -> float:
        """Weight of a written word: the largest among its readings with and without the signs at its edges."""
        if word not in self.seen:
            if len(self.seen) > CACHED_WORDS:
                self.seen.clear()
            bare = word.strip(_EDGE)
            plain = bare.isalpha() and not _REPEATED.search(bare) and not _EDGE_LETTER.match(word)
            readings = {bare} if plain else {bare, *map(self.restore, (bare, word))}
            self.seen[word] = max(self.weights.get(name, 0.0) for reading in readings for name in names(reading))
        return self.seen[word]

    def evidence(self, text: str) -> tuple[float, float]:
        """The strongest word weight of a text, and the sum of its five strongest."""
        low = text.lower()
        words = set(low.split())
        words.update(found[0].replace(" ", "") for found in _SPACED.finditer(low))
        strong = sorted(filter(None, map(self._weight, words)), reverse=True)[:5]
        return (strong[0], sum(strong)) if strong else (0.0, 0.0)

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        found = np.array([self.evidence(text or "") for text in texts]).reshape(-1, 2)
        return 1 / (1 + np.exp(-(self.rule[0] + found @ self.rule[1:])))


def names(word: str) -> tuple[str, ...]:
    """What a word counts as: itself and, for words that go on after them, its first five and seven letters."""
    return (word, *(word[:n] + "~" for n in (5, 7) if len(word) > n))


def _logistic(table: DataFrame) -> np.ndarray:
    """Logistic regression of ``label`` on ``first`` and ``sum`` with a small penalty, by Newton's method.

    Tasks add up the slopes of their rows; only the sums reach the driver.
    """
    w = np.zeros(3)
    for _ in range(25):
        def slopes(batches: Iterator[pa.RecordBatch], w: np.ndarray = w) -> Iterator[pa.RecordBatch]:
            total = np.zeros((3, 4))
            for batch in batches:
                first, strong, y = (batch[name].to_numpy() for name in ("first", "sum", "label"))
                x = np.column_stack([np.ones(len(y)), first, strong])
                p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
                total += np.column_stack([(x.T * (p * (1 - p))) @ x, x.T @ (y - p)])
            yield pa.RecordBatch.from_arrays([pa.array(range(12), pa.int32()), pa.array(total.ravel())], ["place", "total"])

        sums = table.mapInArrow(slopes, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")) \
            .toPandas().sort_values("place")["total"].to_numpy().reshape(3, 4)
        step = np.linalg.solve(sums[:, :3] + np.eye(3), sums[:, 3] - w)
        w = w + step
        if np.abs(step).max() < 1e-10:
            break
    return w


def train(docs: DataFrame, marks: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Fit the model on all labelled documents. Without toxic or without clean ones nothing is toxic.

    Only words in at least ``LEAST_TEXTS`` of the labelled texts count. Of these, the driver gets the telling ones and the
    number of each triple of letters.
    """
    texts = labelled_texts(docs, marks, label).persist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = Counter()
            for text, mark in zip(part["text"].to_pylist(), part["label"].to_pylist()):
                words = {word.strip(_EDGE) for word in text.lower().split()}
                found.update((name, mark) for name in {n for word in words if word.isalpha() for n in names(word)})
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in found], pa.string()), pa.array([v * k[1] for k, v in found.items()], pa.int64()),
                 pa.array(found.values(), pa.int64())], ["name", "toxic", "n"])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = np.array([shared.value.evidence(text) for text in part["text"].to_pylist()]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T), part["label"]], ["first", "sum", "label"])

    counts = texts.mapInArrow(count, "name string, toxic long, n long").groupBy("name") \
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).where(F.col("n") >= LEAST_TEXTS).persist()
    triples = counts.where("name not like '%~'").select("n", F.explode(F.expr(
        "transform(sequence(1, length(name) + 1), k -> substring(concat('^^', name, '$'), k, 3))")).alias("triple")) \
        .groupBy("triple").agg(F.sum("n").alias("n")).toPandas()
    model = ToxicityModel(LetterModel({}, dict(zip(triples["triple"], triples["n"].tolist()))))
    total, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if 0 < toxic < total:
        # A word that is not more common in toxic texts can't weigh anything.
        telling = counts.where(F.col("toxic") + 0.5 > (F.col("n") - F.col("toxic") + 0.5) * ((toxic + 1) / (total - toxic + 1))).toPandas()
        a, b = telling["toxic"].to_numpy(float) + 0.5, (telling["n"] - telling["toxic"]).to_numpy(float) + 0.5
        # Log odds less two standard errors: only words that are surely more common in toxic texts weigh anything.
        sure = np.log(a / (toxic + 1)) - np.log(b / (total - toxic + 1)) - 2 * np.sqrt(1 / a + 1 / b)
        model.weights = {name: float(w) for name, w in zip(telling["name"], sure) if w > 0}
        shared = docs.sparkSession.sparkContext.broadcast(model)
        table = texts.mapInArrow(weigh, "first double, sum double, label int").persist()
        model = replace(model, rule=_logistic(table), seen={})
        table.unpersist()
    counts.unpersist()
    texts.unpersist()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", out: str = "score",
                   restored: str | None = None) -> DataFrame:
    """Add the probability that a text is toxic, 0 to 1, as column ``out``, and on demand the restored text.

    Every row stays, with all columns but those of the same names. Null and empty texts score as texts without any
    telling word, and restore to empty texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts))

    @F.pandas_udf("string")
    def plain(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.restore_text(text or "") for text in texts], dtype=object)

    text = F.col(text_column).cast("string")
    return docs.withColumns({out: score(text)} | ({restored: plain(text)} if restored else {}))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learnt from three quarters of the labelled ones; the rest is held out."""
    docs = documents(spark, tables)
    model = train(docs, labels(spark, tables).where(id_remainder("doc_id", 4) != 2))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
