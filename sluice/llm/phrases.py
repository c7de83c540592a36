"""Collocations: phrases whose words stand together far more often than apart, per language.

Texts form a weighted de Bruijn graph. Its edges are the longest phrases (four words), which lead from their first three
words to their last three. Only edges are counted over the corpus. A shorter phrase is a node, or the start of one: it
occurs as often as the flow that leaves it, plus once for each piece of text that ends with it.

A phrase can only be common if all shorter phrases in it are. So the first passes count words, pairs and triples, and keep
one bit for those that may be common enough. The last pass cuts the pieces at all other pairs and triples. What is left of a
piece are paths through the graph without rare branches. A chunk of texts sends equal paths once, with their number, and
they are taken apart into edges and ends after they have been added up.

Most common phrases consist of words that meet by chance, and have no place among the best. The first passes therefore also
keep bounds of the counts, which limit the score a phrase can reach. At first only phrases that may reach a high score are
counted, with their parts and the longer phrases around them. Where those that do reach it fill the list of a language, it is
final. The other languages go on with a lower score, and at last with all their common phrases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import copy
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.textarrays import (LOWER, bucket_cuts, documents, flat_bytes, mix, pack, pack_hashes, slices, unpack,
                                   unpack_hashes, word_bounds, word_hashes)
from sluice.session import saved

LONGEST = 4
LEAST = 30
ABSORBED_PERCENT = 80
TOP = 2000
CHUNK_WORDS = 500_000
BUCKET_BYTES = 6_000_000  # of text whose pairs one bucket counts
FILTER_BITS = 2**26  # of the filter of common phrases, whatever the size of the corpus
BOUNDS = 2**22  # of the counts of words, and as many of phrases, whatever the size of the corpus
STEPS = 6  # of a bound until it doubles
SCORES = 500_000, 50_000  # to reach at first; large corpora fill their lists with high scores
PATH_WORDS = 60
CHUNK_PATHS = 800_000
PATHS = ["lang", "path", "shared", "times"]
CUT = np.zeros(256, bool)  # bytes that end a piece
CUT[[*b".,;:!?", *range(10, 14)]] = True
BETWEEN = CUT.copy()
BETWEEN[[9, 32]] = True


def _hashes(langs: pa.Array) -> np.ndarray:
    return np.array([int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in langs.to_pylist()], np.uint64)


def _words(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, and of each word its start, end, text and hash, and whether it begins a piece.

    The hash is that of the word in its language.
    """
    data, offsets = flat_bytes(part["text"])
    starts, ends, first = word_bounds(data, offsets, BETWEEN)
    text = np.repeat(np.arange(part.num_rows), np.diff(first))
    langs = part["lang"].dictionary_encode()
    words = mix(word_hashes(data, starts, ends) + _hashes(langs.dictionary)[langs.indices.to_numpy()][text])
    cuts = np.append(0, np.cumsum(CUT[data]))
    begins = np.append(True, (text[1:] != text[:-1]) | (cuts[starts[1:]] != cuts[ends[:-1]]))[:len(words)]
    return data, starts, ends, text, words, begins


def _next(grams: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash of each phrase with one of the words after it."""
    return mix(grams * np.uint64(0x9E3779B97F4A7C15) + words)


def _place(keys: np.ndarray, bits: int) -> np.ndarray:
    """Bit of each hash in the filter; hashes in ascending order have theirs in ascending order."""
    return ((keys >> np.uint64(32)) * np.uint64(bits) >> np.uint64(32)).astype(np.int64)


def _common(keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether the filter has a bit for each hash."""
    place = _place(keys, 8 * (len(marks) - 1))
    return marks[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1 == 1


def _send(batches: Iterator[pa.RecordBatch], buckets: int,
          grams: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """How often the words and phrases that ``grams`` finds occur in each chunk, by bucket.

    The upper half of the hashes is enough for phrases, and their differences pack well. Words keep the whole hash, as no
    other word may add to their number.
    """
    def rows(keys: list[np.ndarray], whole: bool) -> list[dict]:
        key, count = np.unique(np.concatenate(keys), return_counts=True)
        cut = bucket_cuts(key if whole else key << np.uint64(32), buckets)
        return [{"bucket": k, "whole": whole, "size": b - a, "counts": pack(count[a:b]),
                 "keys": pack_hashes(key[a:b]) if whole else pack(np.diff(key[a:b], prepend=np.uint64(0)), np.uint32)}
                for k, (a, b) in enumerate(zip(cut.tolist(), cut[1:].tolist())) if b > a]

    def chunk() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows(words, True) + rows(phrases, False), pa.schema(
            [("bucket", pa.int32()), ("whole", pa.bool_()), ("size", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))

    words, phrases, held = [], [], 0
    for part in slices(batches):
        more = grams(part)
        words.append(more[0])
        phrases.append(more[1] >> np.uint64(32))
        held += len(more[0]) + len(more[1])
        if held > 2 * CHUNK_WORDS:
            yield chunk()
            words, phrases, held = [], [], 0
    if held:
        yield chunk()


def _words_and_pairs(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    *_, words, begins = _words(part)
    return words, _next(words[:-1], words[1:])[~begins[1:]]


def _triples(part: pa.RecordBatch, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Triples of common pairs."""
    *_, words, begins = _words(part)
    pairs = _next(words[:-1], words[1:])
    inside = ~begins[1:] & _common(pairs, marks)
    return words[:0], _next(pairs[:-1], words[2:])[inside[:-1] & inside[1:]]


def _promising(part: pa.RecordBatch, marks: np.ndarray, fewest: np.ndarray, most: np.ndarray,
               score: int) -> tuple[np.ndarray, np.ndarray]:
    """Words, pairs and triples in common phrases that may reach a score, or that have such a phrase inside."""
    *_, words, begins = _words(part)
    bound = lambda table, keys: np.exp2(table[_place(keys, BOUNDS)] / np.float32(STEPS))
    either = lambda found: found[:-1] | found[1:]
    least = bound(fewest, words)
    grams, common, times, good = [words], [], [], []
    for size in range(2, LONGEST + 1):
        first, last = least[:1 - size], least[size - 1:]
        if size == 2:
            grams.append(_next(words[:-1], words[1:]))
            common.append(~begins[1:] & _common(grams[-1], marks))
            times.append(bound(most, grams[-1]))
            apart = first + last
        else:
            common.append(common[-1][:-1] & common[-1][1:])
            times.append(np.minimum(times[-1][:-1], times[-1][1:]))
            if size < LONGEST:
                grams.append(_next(grams[-1][:-1], words[size - 1:]))
                common[-1] &= _common(grams[-1], marks)
                times[-1] = np.minimum(times[-1], bound(most, grams[-1]))
            # The part beside the first or last word occurs as often as the phrase, at least.
            apart = np.maximum(first, last) + times[-1]
        # A little more than the highest score, for rounding.
        good.append(common[-1] & (2_001_000 * times[-1] >= score * apart))
        if size > 2:
            good[-1] |= common[-1] & either(good[-2])
    for found, longer in zip(good[-2::-1], good[:0:-1]):
        found[:-1] |= longer
        found[1:] |= longer
    inside = np.zeros(len(words), bool)
    inside[:-1] |= good[0]
    inside[1:] |= good[0]
    return words[inside], np.concatenate([gram[found] for gram, found in zip(grams[1:], good)])


def _stretch(rows: pa.Table, least: int, bits: int) -> pa.Table:
    """The stretches of the filter and of both kinds of bounds that one bucket fills."""
    rows = rows.to_pylist()
    found = []

    def add(table: str, place: np.ndarray, values: np.ndarray) -> None:
        if len(place):
            found.append({"table": table, "first": int(place[0]), "bytes": values.astype(np.uint8).tobytes()})

    places = []
    for whole in (True, False):
        part = [row for row in rows if row["whole"] == whole]
        if not part:
            continue
        key, place = np.unique(np.concatenate(
            [unpack_hashes(row["keys"], row["size"]) if whole else
             np.cumsum(unpack(row["keys"], row["size"], np.uint32), dtype=np.uint64) << np.uint64(32) for row in part]), return_inverse=True)
        count = np.bincount(place, np.concatenate([unpack(row["counts"], row["size"]) for row in part]))
        key, count = key[count >= least], count[count >= least]
        places.append(_place(key, bits))
        place = _place(key, BOUNDS)
        if len(place):
            values = np.full(place[-1] + 1 - place[0], 255 if whole else 0)
            steps = STEPS * np.log2(count)
            (np.minimum if whole else np.maximum).at(values, place - place[0], (np.floor(steps) if whole else np.ceil(steps)).astype(int))
            add("fewest" if whole else "most", place, values)
    place = np.unique(np.concatenate(places))
    if len(place):
        first = place[0] // 8
        marks = np.zeros((place[-1] // 8 + 1 - first) * 8, bool)
        marks[place - 8 * first] = True
        add("marks", place // 8, np.packbits(marks))
    return pa.Table.from_pylist(found, pa.schema([("table", pa.string()), ("first", pa.int64()), ("bytes", pa.binary())]))


class _Common:
    """What is known of the common phrases of up to three words, in a fixed size.

    ``marks`` has one bit for each. Others may share a bit, which costs time but changes no result. ``fewest`` and ``most``
    bound the number of each common word from below, and that of each common phrase from above.
    """

    def __init__(self, texts: DataFrame, least: int) -> None:
        self.buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
        self.marks = np.zeros(FILTER_BITS // 8 + 1, np.uint8)
        self.fewest, self.most = np.full(BOUNDS, 255, np.uint8), np.zeros(BOUNDS, np.uint8)
        self._find(texts, _words_and_pairs, least)
        known = texts.sparkSession.sparkContext.broadcast(self.marks)
        self._find(texts, lambda part: _triples(part, known.value), least)

    def _find(self, texts: DataFrame, grams: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], least: int) -> None:
        buckets, bits = self.buckets, FILTER_BITS
        found = texts.mapInArrow(lambda batches: _send(batches, buckets, grams),
                                 "bucket int, whole boolean, size int, keys binary, counts binary") \
            .groupBy("bucket").applyInArrow(lambda rows: _stretch(rows, least, bits), "table string, first long, bytes binary")
        for table, first, data in found.collect():  # at most the size of the three tables, and one shared place a bucket
            part = getattr(self, table)[first:first + len(data)]
            {"marks": np.bitwise_or, "fewest": np.minimum, "most": np.maximum}[table](part, np.frombuffer(data, np.uint8), out=part)

    def promising(self, texts: DataFrame, score: int) -> np.ndarray:
        """The filter without phrases that neither can reach a score nor matter to one that can."""
        chosen = copy(self)
        chosen.marks, chosen.fewest, chosen.most = np.zeros_like(self.marks), self.fewest.copy(), self.most.copy()
        known = texts.sparkSession.sparkContext.broadcast((self.marks, self.fewest, self.most))
        chosen._find(texts, lambda part: _promising(part, *known.value, score), 1)
        return chosen.marks


def _cut_paths(words: np.ndarray, begins: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each path, the one after its last, and how many of its last words the next path repeats."""
    pairs = _next(words[:-1], words[1:])
    begins, known = begins.copy(), _common(words, marks)
    begins[1:] |= ~(_common(pairs, marks) & known[:-1] & known[1:])  # else some of their words would not always be counted
    turns = np.zeros(len(words), bool)  # middle words of rare triples end one path and begin another
    turns[1:-1] = ~begins[1:-1] & ~begins[2:] & ~_common(_next(pairs[:-1], words[2:]), marks)
    first = np.flatnonzero(begins | turns)
    shared = np.append(turns[first[1:]], False).astype(np.int64)
    stop = np.append(first[1:], len(words)) + shared
    kept = (stop - first > 1) | known[first]
    first, stop, shared = first[kept], stop[kept], shared[kept]
    # Long paths are cut so that each edge is in one part.
    parts = np.maximum(1, -(-(stop - first - LONGEST + 1) // PATH_WORDS))
    place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    last = place == np.repeat(parts, parts) - 1
    first = np.repeat(first, parts) + PATH_WORDS * place
    return first, np.where(last, np.repeat(stop, parts), first + PATH_WORDS + LONGEST - 1), \
        np.where(last, np.repeat(shared, parts), LONGEST - 1)


def _paths(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Paths of each chunk with their number; the path of null counts all words of a language."""
    def merged() -> tuple[np.ndarray, pa.Table, np.ndarray]:
        key, one, place = np.unique(np.concatenate([part[0] for part in held]), return_index=True, return_inverse=True)
        rows = pa.concat_tables([part[1] for part in held]).take(one)
        return key, rows, np.bincount(place, np.concatenate([part[2] for part in held]), len(key)).astype(np.int64)

    def chunk() -> pa.RecordBatch:
        _, rows, times = merged()
        return pa.RecordBatch.from_arrays([*(column.combine_chunks() for column in rows.columns), pa.array(times)], PATHS)

    held, size = [], 0
    for part in slices(batches):
        data, starts, ends, text, words, begins = _words(part)
        if not len(words):
            continue
        first, stop, shared = _cut_paths(words, begins, marks)
        whole = mix(shared.astype(np.uint64))
        for k in range(int((stop - first).max(initial=0))):
            more = np.flatnonzero(first + k < stop)
            whole[more] = _next(whole[more], words[first[more] + k])
        whole, one, count = np.unique(whole, return_index=True, return_counts=True)
        low = LOWER[data].tobytes()
        path = [b" ".join(low[a:b].split()) for a, b in zip(starts[first[one]].tolist(), ends[stop[one] - 1].tolist())]
        langs = part["lang"].take(pa.array(text[first[one]]))
        totals = part["lang"].take(pa.array(text)).value_counts()
        rows = pa.table([pa.concat_arrays([langs, totals.field("values")]),
                         pa.concat_arrays([pa.array(path, pa.binary()).cast(pa.string()), pa.nulls(len(totals), pa.string())]),
                         pa.array(np.append(shared[one], np.zeros(len(totals), np.int64)))], PATHS[:3])
        held.append((np.append(whole, _hashes(totals.field("values"))), rows, np.append(count, totals.field("counts").to_numpy())))
        size += len(rows)
        if size > CHUNK_PATHS:
            held = [merged()]
            size = len(held[0][0])
            if size > CHUNK_PATHS // 2:
                yield chunk()
                held, size = [], 0
    if held:
        yield chunk()


def _texts(docs: DataFrame, text_column: str, lang_column: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"))


def phrase_counts(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                  least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Occurrences ``times`` of all phrases (``lang``, ``phrase``) of up to four words (``size``) that occur ``least``
    times, and the number ``n`` of words per ``lang``."""
    texts = _texts(docs, text_column, lang_column)
    return _counts(texts, _Common(texts, least).marks, least)


def _counts(texts: DataFrame, wanted: np.ndarray, least: int) -> tuple[DataFrame, DataFrame]:
    """``phrase_counts`` of the phrases in a filter."""
    marks = texts.sparkSession.sparkContext.broadcast(wanted)
    paths = saved(texts.mapInArrow(lambda batches: _paths(batches, marks.value), "lang string, path string, shared long, times long")
                  .groupBy("lang", "path", "shared").agg(F.sum("times").alias("times")))
    split = paths.where("path is not null").select("lang", F.split("path", " ").alias("words"), "shared", "times")
    phrase = lambda start, size: F.struct(F.array_join(F.slice("words", start, size), " ").alias("phrase"), F.lit(size).alias("size"))
    edges = F.transform(F.sequence(F.lit(1), F.size("words") - (LONGEST - 1)), lambda k: phrase(k, LONGEST))
    ends = F.array(*(F.when((F.size("words") >= size) & (F.col("shared") < size), phrase(F.size("words") - (size - 1), size))
                     for size in range(1, LONGEST)))
    counted = saved(split.select("lang", "times", F.inline(F.filter(
        F.when(F.size("words") >= LONGEST, F.concat(edges, ends)).otherwise(ends), lambda found: found.isNotNull())))
        .groupBy("lang", "phrase", "size").agg(F.sum("times").alias("times")))
    # From the edges down to single words: what flows out of a node, and what ends there.
    levels = [counted.where(F.col("size") == LONGEST)]
    for size in range(LONGEST - 1, 0, -1):
        flow = levels[-1].select("lang", F.substring_index("phrase", " ", size).alias("phrase"), F.lit(size).alias("size"), "times")
        levels.append(flow.unionByName(counted.where(F.col("size") == size))
                      .groupBy("lang", "phrase", "size").agg(F.sum("times").alias("times")))
    found = saved(reduce(DataFrame.unionByName, levels).where(F.col("times") >= least))
    return found, paths.where("path is null").groupBy("lang").agg(F.sum("times").alias("n"))


def _inside(phrase: Column, size: Column) -> Column:
    """All phrases of two words or more that lie inside a longer one."""
    words = F.split(phrase, " ")
    return F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda at: F.array_join(F.slice(words, at, length), " "))))


def collocations(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", least: int = LEAST,
                 top: int = TOP) -> DataFrame:
    """The best phrases of two to four words of each language.

    Texts are compared in lower case (A to Z) and split into pieces at punctuation and line ends. A phrase with ``a``
    occurrences, cut into a first part with ``l`` and a rest with ``r``, scores ``floor(2000000 a / (l + r))``; the cut with
    the lowest score counts, the first of equals. Phrases inside a longer one that has at least 80 % of their occurrences
    are left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.
    Null texts are empty, and a null language is ``und``. Other columns are ignored; repeated rows count each time.
    """
    texts = _texts(docs, text_column, lang_column)
    common = _Common(texts, least)
    done = []
    for score in SCORES if np.count_nonzero(common.most) >= top else ():
        best = saved(_best(*_counts(texts, common.promising(texts, score), least), top))
        full = [row.lang for row in best.where(F.col("score") >= score).groupBy("lang").count().where(F.col("count") >= top).collect()]
        if full:
            done.append(best.where(F.col("lang").isin(full)))
            texts = texts.where(~F.col("lang").isin(full))
            if texts.isEmpty():
                return reduce(DataFrame.unionByName, done)
    return reduce(DataFrame.unionByName, [*done, _best(*_counts(texts, common.marks, least), top)])


def _best(counts: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    """The best phrases of each language among those counted."""
    exact = lambda name: F.col(name).cast("decimal(38,0)")
    phrases = counts.where("size > 1").withColumnRenamed("times", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("right"))
    part = lambda name, times: counts.select("lang", F.col("phrase").alias(name), F.col("times").alias(times))
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]) \
        .withColumns({name: exact(name) for name in ("a", "l", "r")}) \
        .withColumn("score", F.expr("2000000 * a div (l + r)")) \
        .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a")).alias("cut")).select("lang", "phrase", "cut.*")
    longer = phrases.where("size > 2").select("lang", F.explode(_inside(F.col("phrase"), F.col("size"))).alias("phrase"), "a") \
        .groupBy("lang", "phrase").agg(F.max("a").cast("decimal(38,0)").alias("around"))
    left = scored.join(longer, ["lang", "phrase"], "left") \
        .where(F.coalesce(100 * F.col("around") < ABSORBED_PERCENT * F.col("a"), F.lit(True))) \
        .select("lang", "phrase", *(F.col(name).cast("long") for name in ("a", "l", "r", "score")))
    # The best of each share of a language first, so that no task sorts a whole language.
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    share = F.pmod(F.xxhash64("phrase"), F.lit(int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    best = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")) \
        .where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The best collocations of the documents of each language."""
    return collocations(documents(spark, tables))
