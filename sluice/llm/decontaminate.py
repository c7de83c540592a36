"""Benchmark decontamination with the q-gram lemma.

A text that holds a benchmark item of ``m`` characters with at most ``k`` edits shares at least ``m + 1 - q (k + 1)``
q-grams with it, and their diagonals (place in the text less place in the item) differ by ``k`` at most. Shared
q-grams are counted per item in bands of diagonals that overlap by half, so every such match lies whole in one band.
Bands that reach the bound are verified by an alignment that stays inside the band. Items often share an opening or an end;
so first the last letters of all candidates are aligned at once, then the first ones, and few candidates are left.

Where the bound would fall below one, the q-grams are shorter. Items of less than ``GRAM`` letters are found as whole words,
without edits.

Texts are compared in lower case with every run of other characters than letters and digits as one blank.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.textarrays import documents, mix, numbered, slices
from sluice.session import saved

GRAM = 8
SHORT, SHORT_GRAM = 16, 4  # items of fewer letters use shorter q-grams
GLANCE = 48  # letters that are aligned first
EDIT_SHARE = 0.08
BLOCK_CHARACTERS = 4_000_000
_BREAK = 1  # stands between texts; no item holds it
_SIEVE_BITS = 24


@cache
def _plain() -> np.ndarray:
    """Lower-case code point of letters and digits, 32 for all others."""
    table = np.full(sys.maxunicode + 1, 32, np.uint32)
    for code in range(sys.maxunicode + 1):
        if chr(code).isalnum():
            low = chr(code).lower()
            table[code] = ord(low) if len(low) == 1 else code
    table[_BREAK] = _BREAK
    return table


def normalise(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalised code points of all texts with a break after each, where each text starts, and source places."""
    joined = "".join([(text or "").replace(chr(_BREAK), " ") + chr(_BREAK) for text in texts])
    codes = _plain()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = codes != 32
    keep[1:] |= (codes[:-1] != 32) & (codes[:-1] != _BREAK)
    places = np.flatnonzero(keep)
    codes = codes[places]
    return codes, np.concatenate([[0], np.flatnonzero(codes == _BREAK) + 1]), places


def gram_hashes(codes: np.ndarray, size: int = GRAM) -> np.ndarray:
    """64-bit hash of the q-gram that starts at each place; pairs of shorter grams make longer ones."""
    grams, length = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    while length < size:
        grams = (grams[:-length] ^ (grams[:-length] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + grams[length:]
        length *= 2
    return grams ^ (grams >> np.uint64(31))


def align(item: np.ndarray, text: np.ndarray, low: int, width: int, budget: int) -> tuple[int, int] | None:
    """Least edits between an item and a stretch of text, and where the stretch ends; None if over the budget.

    The text before item place ``i`` must end at one of the places ``i + low`` to ``i + low + width - 1``.
    """
    steps, far = np.arange(width), len(item) + 1
    padded = np.zeros(len(item) + width, text.dtype)  # 0 matches nothing
    a, b = max(low, 0), min(low + len(padded), len(text))
    padded[a - low:max(b, a) - low] = text[a:max(b, a)]
    ends = low + steps
    cost = np.where((ends >= 0) & (ends <= len(text)), 0, far)
    for i, letter in enumerate(item):
        new = cost + (padded[i:i + width] != letter)
        np.minimum(new[:-1], cost[1:] + 1, out=new[:-1])
        cost = np.minimum.accumulate(new - steps) + steps
        if cost.min() > budget:
            return None
    cost[(ends + len(item) < 0) | (ends + len(item) > len(text))] = far
    best = int(cost.argmin())
    return (int(cost[best]), len(item) + low + best) if cost[best] <= budget else None


def glance(items: list[np.ndarray], texts: list[np.ndarray], low: np.ndarray, budget: np.ndarray) -> np.ndarray:
    """Which items may be within their budget: those whose first letters are. Places are meant as in ``align``."""
    width = 2 * (int(budget.max()) + 1)
    size = np.array([len(item) for item in items])
    letters = np.zeros((min(GLANCE, int(size.max())), len(items)), np.uint32)
    around = np.zeros((len(letters) + width, len(items)), np.uint32)  # 0 matches nothing
    for k, (item, text, start) in enumerate(zip(items, texts, low.tolist())):
        part = item[:len(letters)]
        letters[:len(part), k] = part
        a, b = max(start, 0), min(start + len(around), len(text))
        around[a - start:max(a, b) - start, k] = text[a:max(a, b)]
    ends = low + np.arange(width)[:, None]
    cost = np.where((ends >= 0) & (ends <= np.array([len(text) for text in texts])), 0, 30_000).astype(np.int16)
    alive = np.arange(len(items))
    one, steps, shortest = np.int16(1), np.arange(width, dtype=np.int16)[:, None], int(size.min())
    for i in range(len(letters)):
        letter = letters[i]
        new = cost + (around[i:i + width] != letter)
        np.minimum(new[:-1], cost[1:] + one, out=new[:-1])
        new -= steps
        np.minimum.accumulate(new, 0, out=new)
        new += steps
        cost = new if i < shortest else np.where(i < size, new, cost)
        if i % 4 == 3 or i == len(letters) - 1:
            left = cost.min(0) <= budget
            if 2 * left.sum() < len(left) or i == len(letters) - 1:
                alive, cost, budget, size = alive[left], cost[:, left], budget[left], size[left]
                letters, around = letters[:, left], around[:, left]
    return alive


@dataclass
class Benchmark:
    """Q-grams of a block of benchmark items, ready for search."""

    ids: pa.Array
    items: list[np.ndarray]
    gram: int = GRAM

    def __post_init__(self) -> None:
        grams = [gram_hashes(item, self.gram) for item in self.items]
        hashes = np.concatenate([*grams, np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)])
        order = np.lexsort((place, item, hashes))
        item, place = item[order], place[order]
        self.hashes, start, times = np.unique(hashes[order], return_index=True, return_counts=True)
        # Q-grams that stand in the same items at the same distances, like those of a common opening, form one group, so
        # that what they have in common with a text is counted once and not for each item.
        self.base = np.minimum.reduceat(place, start) if len(start) else start
        place = place - np.repeat(self.base, times)
        alike = np.add.reduceat(mix((item.astype(np.uint64) << np.uint64(32)) + place.astype(np.uint64)), start) if len(start) else start
        _, one, self.group = np.unique(alike, return_index=True, return_inverse=True)
        self.first, self.times, self.item, self.place = start[one], times[one], item, place
        self.sizes = np.array([len(item) for item in self.items], np.int64)
        self.budget = (EDIT_SHARE * self.sizes).astype(np.int64)
        self.bound = np.maximum(1, self.sizes + 1 - self.gram * (self.budget + 1))
        self.sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self.sieve[(hashes >> np.uint64(64 - _SIEVE_BITS)).astype(np.int64)] = True

    def _glance(self, item: np.ndarray, text: np.ndarray, low: np.ndarray, bodies: list[np.ndarray]) -> np.ndarray:
        """Places of the candidates whose last and first letters leave a match possible."""
        budget, items = self.budget[item], [self.items[i] for i in item.tolist()]
        bodies = [bodies[t] for t in text.tolist()]
        # Backwards, the band begins as far from the end of the text as it ends from its start.
        back = np.array([len(body) for body in bodies], np.int64) - self.sizes[item] - low - 2 * budget - 1
        left = glance([one[::-1] for one in items], [body[::-1] for body in bodies], back, budget)
        if len(left):
            left = left[glance([items[k] for k in left], [bodies[k] for k in left], low[left], budget[left])]
        return left

    def _candidates(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, text and lowest diagonal of the bands that reach the bound, the fullest first."""
        grams = gram_hashes(codes, self.gram)
        at = np.flatnonzero(self.sieve[(grams >> np.uint64(64 - _SIEVE_BITS)).astype(np.int64)])
        known = np.minimum(np.searchsorted(self.hashes, grams[at]), len(self.hashes) - 1)
        at, known = (values[self.hashes[known] == grams[at]] for values in (at, known))
        text, longest = np.searchsorted(starts, at, side="right") - 1, int(self.sizes.max())
        spread = len(codes) + 2 * longest + 3
        key = (text * len(self.first) + self.group[known]) * spread + at - starts[text] - self.base[known] + longest
        key, count = np.unique(key, return_counts=True)
        group, diagonal = key // spread % len(self.first), key % spread - longest
        times = self.times[group]
        hit = np.repeat(self.first[group] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.item[hit]
        # Diagonals are never negative with the size of the item added. A step of a band holds one more than the budget.
        step = (np.repeat(diagonal, times) - self.place[hit] + self.sizes[item]) // (self.budget[item] + 1)
        key = (np.repeat(key // spread // len(self.first), times) * len(self.items) + item) * spread + step + 1
        order = np.argsort(key, kind="stable")
        key, count = key[order], np.repeat(count, times)[order]
        new = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        key, count = key[new], np.add.reduceat(count, new) if len(new) else count
        # A band is two steps wide: it begins with the step of its hits, or one before.
        ahead = np.append(count[1:] * (key[1:] == key[:-1] + 1), 0)
        alone = np.append(True, key[1:] != key[:-1] + 1)[:len(key)]
        key, count = np.append(key, key[alone] - 1), np.append(count + ahead, count[alone])
        item = key // spread % len(self.items)
        full = np.flatnonzero(count >= self.bound[item])
        full = full[np.argsort(-count[full], kind="stable")]
        key, item = key[full], item[full]
        return item, key // spread // len(self.items), (key % spread - 1) * (self.budget[item] + 1) - self.sizes[item]

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, int]]:
        """Matches as number of the text, number of the item, start and end in the text, and edits."""
        codes, starts, places = normalise(texts)
        if len(codes) < self.gram or not self.items:
            return
        found = self._candidates(codes, starts)
        bodies = [codes[a:b - 1] for a, b in zip(starts, starts[1:])]
        taken: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for k in range(0, len(found[0]), 20_000):
            item, text, low = (values[k:k + 20_000] for values in found)
            for at in self._glance(item, text, low, bodies).tolist():
                i, t = int(item[at]), int(text[at])
                match = self._match(i, bodies[t], int(low[at]))
                spans = taken.setdefault((t, i), [])
                if match and all(match[1] <= a or match[0] >= b for a, b in spans):
                    start, end, edits = match
                    spans.append((start, end))
                    origin = places[starts[t] - 1] + 1 if t else 0
                    yield t, i, int(places[starts[t] + start] - origin), int(places[starts[t] + end - 1] + 1 - origin), edits

    def _match(self, i: int, body: np.ndarray, low: int) -> tuple[int, int, int] | None:
        """Start, end and edits of an item in a band of a text."""
        wanted, size, budget = self.items[i], int(self.sizes[i]), int(self.budget[i])
        first = max(0, low)
        whole, part = wanted.tobytes(), body[first:max(first, low + 2 * (budget + 1) + size)].tobytes()
        at = part.find(whole)
        while at % 4 and at >= 0:  # letters have four bytes
            at = part.find(whole, at + 1)
        if at >= 0:
            return first + at // 4, first + at // 4 + size, 0
        found = align(wanted, body, low, 2 * (budget + 1), budget)
        if found is None:
            return None
        edits, end = found
        back = align(wanted[::-1], body[:end][::-1], -budget, 2 * budget + 1, budget)
        return end - back[1] if back else max(0, end - size), end, edits


@dataclass
class Words:
    """Items too short for edits, found as whole words."""

    ids: pa.Array
    items: list[np.ndarray]

    def __post_init__(self) -> None:
        self.numbers: dict[int, dict[tuple[int, ...], list[int]]] = {}
        for k, item in enumerate(self.items):
            self.numbers.setdefault(len(item), {}).setdefault(tuple(item.tolist()), []).append(k)
        self.keys = {size: self._key(np.array([*known], np.uint64)) for size, known in self.numbers.items()}

    @staticmethod
    def _key(letters: np.ndarray) -> np.ndarray:
        key = np.zeros(len(letters), np.uint64)
        for column in letters.T:
            key = key * np.uint64(0x9E3779B97F4A7C15) + column
        return key

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, int]]:
        """Matches as ``Benchmark.search`` gives them."""
        codes, starts, places = normalise(texts)
        edge = (codes == 32) | (codes == _BREAK)
        begins = np.flatnonzero(np.append(True, edge[:-1])[:len(edge)] & ~edge)
        for size, known in self.numbers.items():
            at = begins[begins + size < len(codes)]
            at = at[edge[at + size]]
            for k in at[np.isin(self._key(codes[at[:, None] + np.arange(size)].astype(np.uint64)), self.keys[size])].tolist():
                t = int(np.searchsorted(starts, k, side="right")) - 1
                origin = places[starts[t] - 1] + 1 if t else 0
                for i in known.get(tuple(codes[k:k + size].tolist()), ()):
                    yield t, i, int(places[k] - origin), int(places[k + size - 1] + 1 - origin), 0


def read_benchmark(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> Iterator[Benchmark | Words]:
    """The items in blocks of bounded size, so that a benchmark of any size can be sent to the tasks block by block.

    Items without a letter or digit are left out. Long items, short ones and single words come in blocks of their own.
    """
    rows = items.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")) \
        .where(F.col("text").isNotNull())
    blocks = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        codes, starts, _ = normalise(part["text"].to_pylist())
        bodies = [codes[a:b - 1] for a, b in zip(starts, starts[1:])]
        bodies = [body[:-1] if len(body) and body[-1] == 32 else body for body in bodies]
        for least, most, kind in ((SHORT, None, Benchmark), (GRAM, SHORT, partial(Benchmark, gram=SHORT_GRAM)), (1, GRAM, Words)):
            kept = [k for k, body in enumerate(bodies) if least <= len(body) < (most or len(body) + 1)]
            if kept or block == 0 and most is None:
                yield kind(part["id"].combine_chunks().take(pa.array(kept, pa.int64())), [bodies[k] for k in kept])


def find_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id") -> DataFrame:
    """Benchmark items found in texts: the id column, the item's id, ``start`` and ``end`` characters, and ``edits``.

    Texts without a match have no row; an item found at several places of a text has one row for each. Null and
    empty texts or items match nothing. Null ids and repeated rows pass through.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kinds = rows.schema["id"].dataType.simpleString(), items.schema[item_column].dataType.simpleString()

    def search(benchmark: Benchmark | Words) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(benchmark)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches):
                found = np.array([*shared.value.search(part["text"].to_pylist())], np.int64).reshape(-1, 5)
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(found[:, 0])), shared.value.ids.take(pa.array(found[:, 1])),
                     *(pa.array(found[:, k].astype(np.int32)) for k in (2, 3, 4))],
                    ["id", "item", "start", "end", "edits"])

        return rows.mapInArrow(run, f"id {kinds[0]}, item {kinds[1]}, start int, end int, edits int")

    first, *rest = map(search, read_benchmark(items, item_column))
    for more in rest:
        first = first.unionAll(more)
    return first.withColumnsRenamed({"id": id_column, "item": item_column})


def without_leaks(docs: DataFrame, items: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of a stored table whose text holds no benchmark item, with all their columns.

    Null and empty texts hold none and stay. A benchmark of several blocks is searched block by block, so that no worker
    holds more than one of them.
    """
    def clean(benchmark: Benchmark | Words):
        shared = docs.sparkSession.sparkContext.broadcast(benchmark)

        @F.pandas_udf("boolean")
        def check(texts: pd.Series) -> pd.Series:
            batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], ["text"])
            out = []
            for part in slices([batch]):
                held = {match[0] for match in shared.value.search(part["text"].to_pylist())}
                out += [k not in held for k in range(part.num_rows)]
            return pd.Series(out, dtype=bool)

        return check(F.col(text_column).cast("string"))

    first, *more = read_benchmark(items)
    if not more:
        return docs.where(clean(first))
    rows, number = numbered(docs)
    for benchmark in (first, *more):
        gone = saved(rows.where(~clean(benchmark)).select(number))
        docs = rows = rows.join(gone, number, "left_anti")
    return docs.drop(number)


def benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The ``benchmark`` table under a folder."""
    return spark.read.parquet(f"{tables.rstrip('/')}/benchmark.parquet")


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and number of edits."""
    return find_leaks(documents(spark, tables), benchmark(spark, tables))
