"""Exact deduplication through minimal perfect hashes over the digests seen before.

Texts are equal when they are the same after removing white space. Tasks handle rows in chunks and send the distinct digests
of each chunk to buckets, with the best row of each, so a very common text reaches a bucket once per chunk. In a bucket the
digests of the first half of the chunks form the history: its perfect hash gives every distinct digest a slot, which holds
the full digest and the place of the row that stays. All further digests are looked up, and the slot's bytes are compared
with them: members are repeats and may replace the row that stays, nonmembers are grouped on their own. The chunks get
back which row stands for each of their digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.perfect_hash import PerfectHash
from sluice.llm.textarrays import documents, numbered
from sluice.session import saved

CHUNK_ROWS = 200_000
BUCKET_ROWS = 200_000


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text in UTF-8 without the characters 9 to 13 and blank; null counts as empty."""
    col = F.col(text) if isinstance(text, str) else text
    bare = F.translate(F.coalesce(col.cast("string"), F.lit("")), " \t\n\x0b\x0c\r", "")
    return F.unhex(F.sha2(bare.cast("binary"), 256))


def _words(digests: pa.Array) -> np.ndarray:
    """SHA-256 digests as rows of four 64-bit words."""
    column = digests.cast(pa.large_binary())
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[32 * column.offset:32 * (column.offset + len(column))].view(np.uint64).reshape(-1, 4)


def _groups(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct digests, and the number of each row's one."""
    _, first, group = np.unique(np.ascontiguousarray(digests).view("V32").ravel(), return_index=True, return_inverse=True)
    return digests[first], group


def _best(group: np.ndarray, sizes: np.ndarray, ids: pa.Array) -> np.ndarray:
    """Row of each group that stays: the longest text, then the smallest id, null before all others, then the first row."""
    rank = pc.rank(ids, null_placement="at_start", tiebreaker="min").to_numpy()
    order = np.lexsort((np.arange(len(ids)), rank, -sizes, group))
    return order[np.flatnonzero(np.append(True, np.diff(group[order]) != 0)[:len(order)])]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Rows with the number of their chunk; a stored table gives the same ones each time."""
    number, held = TaskContext.get().partitionId() << 24, []
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            held.append(batch.slice(start, CHUNK_ROWS))
            if sum(part.num_rows for part in held) >= CHUNK_ROWS:
                yield number, pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                number, held = number + 1, []
    if held:
        yield number, pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _send(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Distinct digests of each chunk by bucket, with the number of their rows and the size and id of the best one."""
    for number, rows in _chunks(batches):
        digests, group = _groups(_words(rows["digest"]))
        sizes = rows["size"].to_numpy().astype(np.int64)
        best, count = _best(group, sizes, rows["id"]), np.bincount(group)
        to = (digests[:, 0] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(to, kind="stable")
        ends = np.append(0, np.cumsum(np.bincount(to, minlength=buckets)))
        some = np.flatnonzero(np.diff(ends))
        offsets = pa.array(np.append(ends[some], ends[-1]).astype(np.int32))
        cut = lambda values: pa.array([values[order[a:b]].tobytes() for a, b in zip(ends[some], ends[some + 1])], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(some.astype(np.int32)), pa.array(np.full(len(some), number)), cut(digests), cut(count), cut(sizes[best]),
             pa.ListArray.from_arrays(offsets, rows["id"].take(pa.array(best[order])))],
            ["bucket", "chunk", "digests", "counts", "sizes", "ids"])


def look_up(digests: np.ndarray, known: int) -> np.ndarray:
    """Number of each digest's group. The first ``known`` ones are the history, the others are looked up in its slots."""
    distinct, first = _groups(digests[:known])
    finder = PerfectHash(distinct)
    slots = np.zeros((len(distinct) + 1, 4), np.uint64)  # the last one is that of digests without a slot
    slots[finder.slots] = distinct
    found = finder.lookup(digests[known:])
    repeat = (found >= 0) & (slots[found] == digests[known:]).all(1)
    found[~repeat] = len(distinct) + _groups(digests[known:][~repeat])[1]
    return np.append(finder.slots[first], found)


def _settle(rows: pa.Table) -> pa.Table:
    """Which row stands for each digest of one bucket, as an answer to every chunk."""
    rows = rows.sort_by("chunk").combine_chunks()
    digests, counts, sizes = (np.frombuffer(b"".join(rows[name].to_pylist()), kind)
                              for name, kind in (("digests", np.uint64), ("counts", np.int64), ("sizes", np.int64)))
    digests, lengths = digests.reshape(-1, 4), pc.list_value_length(rows["ids"]).to_numpy()
    ids = pc.list_flatten(rows["ids"]).combine_chunks()
    ends = np.append(0, np.cumsum(lengths))
    group = look_up(digests, int(ends[(len(rows) + 1) // 2]))
    group = np.unique(group, return_inverse=True)[1]
    best, total = _best(group, sizes, ids), np.bincount(group, counts).astype(np.int64)
    stays = np.zeros(len(group), np.int8)
    stays[best] = 1
    cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
    return pa.table({"chunk": rows["chunk"], "digests": rows["digests"], "totals": cut(total[group]), "stays": cut(stays),
                     "keep": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), ids.take(pa.array(best[group])))})


def _mark(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Add ``keep_id``, ``group_size`` and ``kept`` to the rows of one chunk."""
    rows = rows.sort_by("place").combine_chunks()
    ids, answers = rows["id"].combine_chunks(), answers.combine_chunks()
    digests, group = _groups(_words(rows["digest"].combine_chunks()))
    told = np.frombuffer(b"".join(answers["digests"].to_pylist()), np.uint64).reshape(-1, 4)
    at = np.argsort(np.ascontiguousarray(told).view("V32").ravel())  # the distinct digests are in this order
    totals, stays = (np.frombuffer(b"".join(answers[name].to_pylist()), kind)[at] for name, kind in (("totals", np.int64), ("stays", np.int8)))
    kept = np.zeros(len(group), bool)
    kept[_best(group, rows["size"].to_numpy().astype(np.int64), ids)] = stays == 1
    keep = pc.list_flatten(answers["keep"]).combine_chunks().take(pa.array(at[group]))
    return rows.drop_columns(["chunk", "place", "size"]).append_column("keep_id", keep) \
        .append_column("group_size", pa.array(totals[group])).append_column("kept", pa.array(kept))


def deduplicate(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Group rows with equal texts and pick the row of each group that stays.

    The longest original text stays, and of equally long ones that with the smallest id. Returns one row per input
    row: the id column, ``digest`` (binary), ``keep_id``, ``group_size``, ``kept`` and the columns named in ``carry``.
    Null and empty texts form one group. A null id comes before all others. When rows repeat an id within a group, one
    of them stays. An empty table gives an empty result.
    """
    rows = saved(docs.select(F.col(id_column).alias("id"), F.length(F.coalesce(text_column, F.lit(""))).alias("size"),
                             text_digest(text_column).alias("digest"),
                             *(F.col(name).alias(f"carry_{k}") for k, name in enumerate(carry))))
    buckets = 1 + rows.count() // BUCKET_ROWS
    kinds = {field.name: field.dataType.simpleString() for field in rows.schema}
    answers = rows.mapInArrow(
        lambda batches: _send(batches, buckets),
        f"bucket int, chunk long, digests binary, counts binary, sizes binary, ids array<{kinds['id']}>") \
        .groupBy("bucket").applyInArrow(
            _settle, f"chunk long, digests binary, totals binary, stays binary, keep array<{kinds['id']}>")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, part in _chunks(batches):
            yield pa.RecordBatch.from_arrays([np.full(part.num_rows, chunk), np.arange(part.num_rows), *part.columns],
                                             ["chunk", "place", *part.schema.names])

    names = [name for name in rows.columns if name != "size"]
    schema = ", ".join([*(f"{name} {kinds[name]}" for name in names), f"keep_id {kinds['id']}", "group_size long", "kept boolean"])
    found = rows.mapInArrow(number, "chunk long, place long, " + ", ".join(f"{name} {kind}" for name, kind in kinds.items())) \
        .groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_mark, schema)
    return found.select(F.col("id").alias(id_column), "digest", "keep_id", "group_size", "kept",
                        *(F.col(f"carry_{k}").alias(name) for k, name in enumerate(carry)))


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns. ``docs`` must read the same rows in the same order
    each time, as a stored table does. Of all null, empty and blank texts together one stays."""
    rows, number = numbered(docs)
    stay = deduplicate(rows, id_column, text_column, carry=(number,)).where("kept").select(number)
    return rows.join(stay, number, "left_semi").drop(number)


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the one that stands for all with the same text."""
    return deduplicate(documents(spark, tables)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


DOCUMENT_COPIES_SQL = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best = 1 AS kept, text_sha256
FROM bare
WINDOW best AS (PARTITION BY text_sha256 ORDER BY size DESC, doc_id)
"""
