"""Join of texts whose sets of word n-grams are alike, as groups of linked texts.

Two texts link when the Jaccard similarity of their sets reaches a threshold. The join runs in four steps:

1. Counting. Chunks of texts send their distinct n-grams to buckets, which count how many sets hold each. An n-gram of
   a single set can link nothing; the others go back to their chunks with their count.
2. Partners. With n-grams ordered from the rarest to the most common, two sets that link share one of their first
   n-grams (size less the least overlap, plus one). All sets that have such an n-gram in common meet in the group of the
   first of them. Only numbers travel so far.
3. Prefix-tree join. The sets of a group, ordered the same way, go into a trie. Each set walks the parts of the trie
   that hold partners and shares the overlap counted on the way between all sets below a node. Subtrees whose
   remaining length cannot reach the threshold are cut off, and so are partners that are connected already.
4. The links found span the groups; connected components name them.

Equal sets are found by a hash of the whole set, and one of them stands for all. A group larger than a block is joined
block by block.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.components import components
from sluice.llm.textarrays import (bucket_cuts, documents, flat_bytes, mix, numbered, pack, pack_hashes, slices, unpack,
                                   unpack_hashes, word_bounds, word_hashes)
from sluice.session import saved

WIDTH = 4
PERCENT = 85
CHUNK_GRAMS = 1_000_000
BUCKET_BYTES = 6_000_000  # of text whose n-grams one bucket counts
BLOCK_SETS = 1500
BLOCK_GRAMS = 600_000
SMALL_ROWS = 1_000_000  # of two numbers each that may be broadcast
SETS, GRAMS = range(2)  # what a packed row holds
PACKED = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("kind", pa.int32()), ("size", pa.int32()),
                    *((name, pa.binary()) for name in "abcd")])
PACKED_SQL = "bucket int, chunk long, kind int, size int, a binary, b binary, c binary, d binary"


def shingle_sets(column: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of every text, one text after another, and the offsets of the texts.

    A text with fewer words than ``width`` has its whole sequence as its only n-gram, one without words has none.
    """
    data, offsets = flat_bytes(column)
    starts, ends, first = word_bounds(data, offsets)
    words = word_hashes(data, starts, ends)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    grams = np.zeros(len(words), np.uint64)
    for k in range(width):
        grams = mix(grams + padded[k:k + len(words)])
    out, sizes = [np.zeros(0, np.uint64)], np.zeros(len(column), np.int64)
    for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b - a >= width:
            out.append(np.unique(grams[a:b - width + 1]))
        elif b > a:
            out.append(mix(words[a:b] + np.arange(1, b - a + 1, dtype=np.uint64)).sum(keepdims=True))
        else:
            continue
        sizes[row] = len(out[-1])
    return np.concatenate(out), np.concatenate([[0], np.cumsum(sizes)])


def prefix_sizes(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of its first n-grams a set must compare to find every set it links with, in any common order."""
    return sizes - (sizes * percent + 99) // 100 + 1


def _send(batches: Iterator[pa.RecordBatch], buckets: int, width: int) -> Iterator[pa.RecordBatch]:
    """Rows, sizes and hashes of the sets of each chunk, and by bucket its distinct n-grams with the sets that hold them."""
    def chunk() -> pa.RecordBatch:
        number = (TaskContext.get().partitionId() << 24) + sent
        row, size, whole = (np.concatenate(parts) for parts in (rows, sizes, hashes))
        _, first = np.unique(whole, return_index=True)  # of equal sets one speaks for all
        speaks = np.zeros(len(row), bool)
        speaks[first] = True
        at = np.repeat(np.arange(len(row), dtype=np.int32), size)
        gram = np.concatenate(grams)[speaks[at]]
        order = np.argsort(gram, kind="stable")
        gram, at = gram[order], at[speaks[at]][order]
        start = np.flatnonzero(np.append(True, gram[1:] != gram[:-1])[:len(gram)])
        ends = np.append(start, len(gram))
        gram = gram[start]
        cut = bucket_cuts(gram, buckets)
        out = [{"bucket": sent % buckets, "chunk": number, "kind": SETS, "a": row.tobytes(), "b": pack(size, np.int64),
                "c": whole.tobytes()}]
        out += [{"bucket": k, "chunk": number, "kind": GRAMS, "size": b - a, "a": pack_hashes(gram[a:b]),
                 "b": pack(np.diff(ends[a:b + 1])), "c": pack(at[ends[a]:ends[b]])} for k, (a, b) in enumerate(zip(cut.tolist(), cut[1:].tolist())) if b > a]
        return pa.RecordBatch.from_pylist(out, PACKED)

    rows, sizes, hashes, grams, held, sent = [], [], [], [], 0, 0
    for part in slices(batches):
        found, offsets = shingle_sets(part["text"], width)
        sums = np.append(np.uint64(0), np.cumsum(mix(found)))
        rows.append(part["row"].to_numpy())
        sizes.append(np.diff(offsets))
        hashes.append(mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)))
        grams.append(found)
        held += len(found)
        if held > CHUNK_GRAMS:
            yield chunk()
            rows, sizes, hashes, grams, held, sent = [], [], [], [], 0, sent + 1
    if rows:
        yield chunk()


def _count(packed: pa.Table) -> pa.Table:
    """Send the n-grams of one bucket that several sets hold back to their chunks, with the number of these sets."""
    rows = packed.to_pylist()
    out, asked = [row for row in rows if row["kind"] == SETS], [row for row in rows if row["kind"] == GRAMS]
    if asked:
        grams = [unpack_hashes(row["a"], row["size"]) for row in asked]
        counts = [unpack(row["b"], len(gram)) for gram, row in zip(grams, asked)]
        _, place = np.unique(np.concatenate(grams), return_inverse=True)
        times = np.bincount(place, np.concatenate(counts)).astype(np.int64)[place]
        for gram, count, row, found in zip(grams, counts, asked, np.split(times, np.cumsum([len(g) for g in grams])[:-1])):
            shared = found > 1
            if shared.any():
                at = unpack(row["c"], int(count.sum()))[np.repeat(shared, count)]
                out.append(row | {"size": int(shared.sum()), "a": pack_hashes(gram[shared]), "b": pack(count[shared]), "c": pack(at),
                                  "d": pack(found[shared], np.int64)})
    return pa.Table.from_pylist(out, PACKED)


def _first_grams(packed: pa.Table, percent: int) -> pa.Table:
    """The shared n-grams among the first ones of each set of a chunk, from the rarest on."""
    rows, (sets,) = packed.to_pylist(), packed.filter(pa.compute.equal(packed["kind"], SETS)).to_pylist()
    number = np.frombuffer(sets["a"], np.int64)
    size = unpack(sets["b"], len(number), np.int64)
    gram, at, times = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for row in rows:
        if row["kind"] == GRAMS:
            found = unpack_hashes(row["a"], row["size"])
            count = unpack(row["b"], len(found))
            gram.append(np.repeat(found, count))
            at.append(unpack(row["c"], int(count.sum())))
            times.append(np.repeat(unpack(row["d"], len(found), np.int64), count))
    gram, at, times = np.concatenate(gram), np.concatenate(at), np.concatenate(times)
    order = np.lexsort((gram, times, at))
    gram, at = gram[order], at[order]
    shared = np.bincount(at, minlength=len(number))
    place = np.arange(len(at)) - np.searchsorted(at, at) + (size - shared)[at]  # n-grams of one set come before all others
    kept = place < prefix_sizes(size, percent)[at]
    return pa.table({"gram": gram[kept].view(np.int64), "row": number[at[kept]]})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            number = np.frombuffer(row["a"], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(number), pa.array(unpack(row["b"], len(number), np.int64)),
                 pa.array(np.frombuffer(row["c"], np.int64))], ["row", "n_shingles", "whole"])


@dataclass(slots=True)
class Node:
    """A stretch of n-grams shared by the sets ``low`` to ``high - 1`` of a trie."""

    grams: np.ndarray
    depth: int  # n-grams from the root to the end of the stretch
    low: int
    high: int
    sizes: tuple[int, int]  # of the smallest and the largest set below
    below: list[Node]
    lows: list[int]  # where the sets of each node below begin


class Trie:
    """Sets of numbers in ascending order, in a trie that joins them with each other."""

    def __init__(self, sets: list[np.ndarray], percent: int = PERCENT):
        self.percent = percent
        self.order = sorted(range(len(sets)), key=lambda k: sets[k].astype(">u4").tobytes())
        self.sets = [sets[k] for k in self.order]
        shared = []
        for one, two in zip(self.sets, self.sets[1:]):
            n = min(len(one), len(two))
            other = one[:n] != two[:n]
            shared.append(int(other.argmax()) if other.any() else n)
        self.root = self._build(shared)

    def _build(self, shared: list[int]) -> Node:
        """Build from the number of n-grams that each set shares with the next, without recursion."""
        def close(open_: Node, parent_depth: int) -> Node:
            body = self.sets[open_.low][parent_depth:open_.depth]
            sizes = [len(one) for one in self.sets[open_.low:open_.high]] if not open_.below else \
                [size for node in open_.below for size in node.sizes]
            return Node(body, min(open_.depth, len(self.sets[open_.low])), open_.low, open_.high,
                        (min(sizes), max(sizes)), open_.below, [node.low for node in open_.below])

        path = [Node(None, 0, 0, 0, (0, 0), [], [])]
        for k, one in enumerate(self.sets):
            # One deeper than the set is long, so that a set which begins another still has an end of its own.
            path.append(Node(None, len(one) + 1, k, k + 1, (0, 0), [], []))
            keep = shared[k] if k < len(shared) else 0
            while path[-1].depth > keep:
                last = path.pop()
                last.high = k + 1
                if path[-1].depth < keep:
                    path.append(Node(None, keep, last.low, k + 1, (0, 0), [], []))
                path[-1].below.append(close(last, path[-1].depth))
        path[0].high = len(self.sets)
        return close(path[0], 0)

    def _reachable(self, overlap: int, depth: int, sizes: tuple[int, int], size: int, left: int) -> bool:
        """Whether a set below can still link: all it has left, and all the walking set has left, may be shared."""
        best = min(sizes[1], max(sizes[0], depth + left))
        most = overlap + min(best - depth, left)
        return 100 * most >= self.percent * (size + best - most)

    def _meetings(self) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Sets by the n-grams they begin with: the sets of all n-grams, where each n-gram's begin, and each set's n-grams."""
        first = [one[:size] for one, size in zip(self.sets, prefix_sizes(np.array([len(s) for s in self.sets]), self.percent))]
        gram = np.concatenate(first)
        order = np.argsort(gram, kind="stable")
        begin = np.searchsorted(gram[order], np.arange(int(gram.max()) + 2))
        return np.repeat(np.arange(len(first)), [len(one) for one in first])[order], begin, first

    def links(self) -> Iterator[tuple[int, int]]:
        """Links that connect all sets which the similarity connects, as pairs of places in the list given."""
        held = np.zeros(1 + max(int(one[-1]) for one in self.sets), bool)
        members, begin, first = self._meetings()
        group, groups = np.arange(len(self.sets)), len(self.sets)
        for k, one in enumerate(self.sets):
            if groups == 1:
                return
            partners = np.unique(np.concatenate([members[begin[g]:begin[g + 1]] for g in first[k]]))
            partners = partners[(partners > k) & (group[partners] != group[k])].tolist()
            held[one] = True
            stack = [(self.root, 0, partners)] if partners else []
            while stack:
                node, overlap, partners = stack.pop()
                partners = [p for p in partners if group[p] != group[k]]
                if not partners:
                    continue
                if len(node.grams):
                    overlap += int(np.count_nonzero(held[node.grams]))
                left = len(one) - int(np.searchsorted(one, self.sets[node.low][node.depth - 1], side="right")) \
                    if node.depth else len(one)
                if not self._reachable(overlap, node.depth, node.sizes, len(one), left):
                    continue
                if not node.below:
                    group[group == group[node.low]] = group[k]
                    groups -= 1
                    yield self.order[k], self.order[node.low]
                    continue
                below: dict[int, list[int]] = {}
                for p in partners:
                    below.setdefault(bisect_right(node.lows, p) - 1, []).append(p)
                stack += [(node.below[child], overlap, some) for child, some in below.items()]
            held[one] = False


def join_sets(sets: list[np.ndarray], percent: int = PERCENT) -> Iterator[tuple[int, int]]:
    """Links that span the groups of similar sets, as pairs of places. Equal sets link, empty ones do not."""
    first: dict[bytes, int] = {}
    for k, one in enumerate(sets):
        if len(one) and first.setdefault(one.tobytes(), k) != k:
            yield first[one.tobytes()], k
    places = list(first.values())
    if len(places) < 2:
        return
    _, number, times = np.unique(np.concatenate([sets[k] for k in places]), return_inverse=True, return_counts=True)
    rank = np.empty(len(times), np.int64)
    rank[np.argsort(times, kind="stable")] = np.arange(len(times))
    ends = np.cumsum([len(sets[k]) for k in places])[:-1]
    for a, b in Trie([np.sort(part) for part in np.split(rank[number], ends)], percent).links():
        yield places[a], places[b]


def _join_groups(rows: pa.Table, width: int, percent: int) -> pa.Table:
    """Links within each group of texts."""
    out = []
    rows = rows.sort_by("head").combine_chunks()
    head, numbers = rows["head"].to_numpy(), rows["row"].to_numpy()
    sets = []
    for part in slices(rows.select(["text"]).to_batches()):
        grams, offsets = shingle_sets(part["text"], width)
        sets += [grams[a:b] for a, b in zip(offsets, offsets[1:])]
    cuts = [0, *(np.flatnonzero(head[1:] != head[:-1]) + 1).tolist(), len(head)]
    for a, b in zip(cuts, cuts[1:]):
        out += [(numbers[a + i], numbers[a + j]) for i, j in join_sets(sets[a:b], percent)]
    found = np.array(out, np.int64).reshape(-1, 2)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def _partners(packed: DataFrame, copies: DataFrame, percent: int) -> DataFrame:
    """Groups of sets that share one of their first n-grams: ``head``, the first set of the group, and ``row``.

    A set can be in several groups. Of equal sets only one is in a group.
    """
    first = saved(packed.groupBy("chunk").applyInArrow(lambda rows: _first_grams(rows, percent), "gram long, row long"))
    heads = first.groupBy("gram").agg(F.min("row").alias("head"), F.max("row").alias("last")).where("head != last")
    groups = first.join(heads.drop("last"), "gram").select("head", "row").distinct() \
        .join(copies.select(F.col("b").alias("row"), F.col("a").alias("same")), "row", "left") \
        .select("head", F.coalesce("same", "row").alias("row")).distinct()
    return saved(groups)


def similar_texts(docs: DataFrame, text_column: str = "text", width: int = WIDTH,
                  percent: int = PERCENT) -> tuple[DataFrame, DataFrame]:
    """Group the rows of a stored table, which carry their number in column ``row``.

    Texts link when their sets of ``width``-word n-grams have a Jaccard similarity of at least ``percent`` percent.
    Returns the sizes (``row``, ``n_shingles``) of all rows, and ``node``, ``root`` of the rows that have a link:
    rows are in one group exactly when they have the same root. Null and empty texts have size 0 and no link.
    """
    texts = docs.select("row", F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    packed = saved(texts.mapInArrow(lambda batches: _send(batches, buckets, width), PACKED_SQL)
                   .groupBy("bucket").applyInArrow(_count, PACKED_SQL))
    sets = packed.where(F.col("kind") == SETS).mapInArrow(_sets, "row long, n_shingles long, whole long")
    one = sets.where("n_shingles > 0").groupBy("whole").agg(F.min("row").alias("a"), F.max("row").alias("last")) \
        .where("a != last").drop("last")
    copies = saved(sets.join(one, "whole").where("row != a").select("a", F.col("row").alias("b")))
    groups = _partners(packed, copies, percent).join(sets.drop("whole"), "row")
    blocks = groups.groupBy("head").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("grams")) \
        .where("members > 1").select("head", "members", "grams", F.greatest(
            F.ceil(F.col("members") / BLOCK_SETS), F.ceil(F.col("grams") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    blocks = saved(blocks)
    rows, grams = blocks.agg(F.sum(F.col("members") * F.col("blocks")), F.sum("grams")).first()
    # Small groups share a task; of a large one each pair of blocks has its own.
    tasks = 1 + (grams or 0) // BLOCK_GRAMS
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
    own = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    placed = groups.join(blocks.select("head", "blocks"), "head").select("row", "head", own.alias("own"), other.alias("other")) \
        .where("other = -1 or own != other") \
        .select("row", "head", F.when(F.col("other") == -1, F.pmod(F.xxhash64("head"), F.lit(tasks)))
                .otherwise(F.col("head")).alias("part"),
                F.when(F.col("other") == -1, -1).otherwise(F.least("own", "other")).alias("low"),
                F.when(F.col("other") == -1, -1).otherwise(F.greatest("own", "other")).alias("high"))
    links = texts.join(F.broadcast(placed) if (rows or 0) <= SMALL_ROWS else placed, "row") \
        .groupBy("part", "low", "high").applyInArrow(lambda rows: _join_groups(rows, width, percent), "a long, b long")
    return sets.drop("whole"), components(links.unionAll(copies))


def near_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WIDTH,
                percent: int = PERCENT) -> DataFrame:
    """Group of near-duplicates of every row: the id column, ``n_shingles`` and ``component_id``.

    The component id is the smallest id in the group; a row without a link is its own group, as is every null or empty
    text. Null ids count as larger than others. ``docs`` must read the same rows in the same order each time.
    """
    rows = docs.select(F.col(id_column).alias("id"), text_column).withColumn("row", F.monotonically_increasing_id())
    sizes, found = similar_texts(rows, text_column, width, percent)
    ids = rows.select("row", "id")
    groups = saved(found.join(ids.withColumnRenamed("row", "node"), "node"))
    names = groups.groupBy("root").agg(F.min("id").alias("component_id"))
    named = groups.select("node", "root").join(names, "root").select(F.col("node").alias("row"), "component_id")
    return ids.join(sizes, "row").join(named, "row", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def one_of_each(docs: DataFrame, text_column: str = "text", width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The rows of a stored table without near-duplicates: of each group the first row stays, with all its columns.

    Null and empty texts, and texts without a word, have no near-duplicate and all stay.
    """
    rows, number = numbered(docs)
    found = similar_texts(rows.select(F.col(number).alias("row"), text_column), text_column, width, percent)[1]
    first = found.groupBy("root").agg(F.min("node").alias("first"))
    gone = found.join(first, "root").where("node != first").select(F.col("node").alias(number))
    return rows.join(gone, number, "left_anti").drop(number)


def document_near_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_groups(documents(spark, tables))
