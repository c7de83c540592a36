"""Short codes for vectors: product quantisation in exact integers.

Components become whole numbers and each vector is cut into parts. A codebook per part is refined over some rounds: all
parts go to the nearest entry, and each entry moves to the mean of its parts.

Vectors are stored in chunks. In a chunk the parts of one position are sorted along a Hilbert curve, so that neighbours
lie in one block, and every block keeps the box around its points and their sum. In a round the distances between boxes
and entries leave each block a short list of entries that can be nearest to any of its points. A block with one entry left
adds its sum at once; the others compare their points with the short list only. The result is that of comparing all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import saved

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
BLOCK = 32  # points
CHUNK_VALUES = 1_000_000
LIMIT = 2**24  # whole components from here on could overflow the sums of squares
BINARY = ("order", "points", "low", "high", "total")


def finite(vector: str | Column) -> Column:
    """Whether a vector is there and all its components are numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def hilbert_order(points: np.ndarray, bits: int = 8) -> np.ndarray:
    """Order of points along a Hilbert curve through a grid over their range."""
    points = points[:, :62]
    bits = max(1, min(bits, 62 // points.shape[1]))
    low = points.min(0)
    axes = ((points - low) * (2**bits - 1) // np.maximum(points.max(0) - low, 1)).T.copy()
    for bit in range(bits - 1, 0, -1):  # turn and mirror the curve's pieces, from the largest to the smallest
        below = (1 << bit) - 1
        for axis in axes:
            swapped = np.where(axis >> bit & 1, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(axis >> bit & 1, below, swapped)
            axis ^= swapped
    for one, two in zip(axes, axes[1:]):
        two ^= one
    turn = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis ^ turn) >> bit & 1
    return np.argsort(key, kind="stable")


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Chunks of vectors as sorted blocks: ids and labels, and for all parts the points with their boxes and sums."""
    def chunk(some: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(some).combine_chunks()
        whole = np.concatenate(held).reshape(len(table), parts, -1)
        out: dict[str, list[np.ndarray]] = {name: [] for name in BINARY}
        starts = np.arange(0, len(table), BLOCK)
        for k in range(parts):
            order = hilbert_order(whole[:, k])
            points = whole[order, k]
            for name, values in (("order", order.astype(np.int32)), ("points", points.astype(np.int32)),
                                 ("low", np.minimum.reduceat(points, starts)), ("high", np.maximum.reduceat(points, starts)),
                                 ("total", np.add.reduceat(points, starts))):
                out[name].append(values)
        columns = [pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table[name].combine_chunks())
                   for name in ("id", "label")]
        return pa.RecordBatch.from_arrays([*columns, *(pa.array([np.stack(out[name]).tobytes()], pa.binary()) for name in BINARY)],
                                          ["id", "label", *BINARY])

    some, held, size = [], [], 0
    for batch in batches:
        step = max(1, CHUNK_VALUES // max(1, len(batch["vector"][0]))) if batch.num_rows else 1
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            values = np.floor(pc.list_flatten(part["vector"]).to_numpy().astype(np.float64) * SCALE)
            if len(values) and np.abs(values).max() >= LIMIT:
                raise ValueError(f"components must lie between -{LIMIT // SCALE} and {LIMIT // SCALE}")
            some.append(part.select(["id", "label"]))
            held.append(values.astype(np.int64))
            size += len(values)
            if size >= CHUNK_VALUES:
                yield chunk(some)
                some, held, size = [], [], 0
    if some:
        yield chunk(some)


def short_lists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Which entries can be nearest to a point of each block: no farther from its box than some entry is at most."""
    below, above = low[:, None] - book, book - high[:, None]
    nearest = (np.maximum(np.maximum(below, above), 0)**2).sum(2)
    farthest = (np.maximum(np.abs(below), np.abs(above))**2).sum(2)
    return nearest <= farthest.min(1, keepdims=True)


def nearest_entries(points: np.ndarray, listed: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each point, the lower one of equals, and its squared distance. Row ``k`` of ``listed`` marks the
    entries to compare the points of block ``k`` with."""
    full = np.concatenate([points, np.repeat(points[-1:], -len(points) % BLOCK, 0)]).reshape(-1, BLOCK, points.shape[1])
    block, entry = np.nonzero(listed)
    key = np.zeros((len(block), BLOCK), np.int64)
    for axis in range(points.shape[1]):
        key += (full[block, :, axis] - book[entry, axis][:, None])**2
    key = key * len(book) + entry[:, None]
    best = np.minimum.reduceat(key, np.searchsorted(block, np.arange(len(full)))).ravel()[:len(points)]
    return best % len(book), best // len(book)


def _read(row: dict, parts: int) -> Iterator[dict[str, np.ndarray]]:
    """The blocks of a chunk, part by part."""
    size = len(row["id"])
    shapes = {"order": (parts, size), "points": (parts, size, -1)} | {name: (parts, -(-size // BLOCK), -1) for name in BINARY[2:]}
    whole = {name: np.frombuffer(row[name], np.int32 if name in BINARY[:2] else np.int64).reshape(shapes[name]) for name in BINARY}
    for k in range(parts):
        yield {name: values[k].astype(np.int64) for name, values in whole.items()}


def refine(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Move each entry to the mean of the parts nearest to it, rounded down; entries that no part uses stay."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)  # the last column counts
        for batch in batches:
            for row in batch.to_pylist():
                for k, part in enumerate(_read(row, parts)):
                    listed = short_lists(part["low"], part["high"], books[k])
                    alone = listed.sum(1) == 1
                    sizes = np.full(len(alone), BLOCK)
                    sizes[-1] = len(part["points"]) - BLOCK * (len(alone) - 1)
                    whole = np.column_stack([part["total"], sizes])[alone]
                    np.add.at(total, k * entries + listed[alone].argmax(1), whole)
                    if not alone.all():
                        open_ = ~np.repeat(alone, sizes)
                        points = part["points"][open_]
                        # Only the last block can be short, so blocks keep their size when others leave.
                        entry = nearest_entries(points, listed[~alone], books[k])[0]
                        np.add.at(total, k * entries + entry, np.column_stack([points, np.ones(len(points), np.int64)]))
        used = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width + 1)), pa.array(np.tile(np.arange(width + 1), len(used))), pa.array(total[used].ravel())],
            ["entry", "place", "total"])

    found = np.zeros((parts * entries, width + 1), object)
    # One row per component of the codebooks.
    for entry, place, total in chunks.mapInArrow(run, "entry long, place long, total long") \
            .groupBy("entry", "place").agg(F.sum("total")).collect():
        found[entry, place] = total
    counts = found[:, -1:]
    means = np.where(counts > 0, found[:, :-1] // np.maximum(counts, 1), books.reshape(-1, width))
    return means.astype(np.int64).reshape(books.shape)


def encode(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
           parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array of parts, entries and components.

    Returns per vector the id column, ``code`` (two hex digits a part), ``error`` (squared distance to what the code stands
    for) and the label column. Vectors that are null or hold nulls, NaN or infinity are left out; the others must have one
    common length, a multiple of ``parts``, or the job stops with an error. The codebooks start with the vectors of the
    smallest ids, fewer than ``entries`` if there are fewer; rows that repeat an id are ordered by their vectors. Null ids
    come last, null labels pass through. An empty table gives an empty result and empty codebooks.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")) \
        .where(finite("vector"))
    kinds = {field.name: field.dataType.simpleString() for field in rows.schema}
    first = rows.select("id", "vector").orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    books = np.floor(np.array([row.vector for row in first], np.float64) * SCALE).astype(np.int64)
    books = np.ascontiguousarray(books.reshape(len(first), parts, -1 if first else 1).transpose(1, 0, 2))
    chunks = rows.mapInArrow(lambda batches: _blocks(batches, parts), ", ".join(
        [*(f"{name} array<{kinds[name]}>" for name in ("id", "label")), *(f"{name} binary" for name in BINARY)]))
    chunks = saved(chunks)
    for _ in range(rounds if first else 0):
        books = refine(chunks, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                one = batch.slice(k, 1)
                ids = pc.list_flatten(one["id"])
                codes, error = np.zeros((len(ids), parts), np.uint8), np.zeros(len(ids), np.int64)
                row = {"id": ids} | {name: one[name][0].as_py() for name in BINARY}
                for p, part in enumerate(_read(row, parts)):
                    entry, distance = nearest_entries(part["points"], short_lists(part["low"], part["high"], books[p]), books[p])
                    codes[part["order"], p] = entry
                    error[part["order"]] += distance
                text = pa.py_buffer(codes.tobytes().hex().encode())
                offsets = pa.py_buffer((np.arange(len(ids) + 1) * 2 * parts).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.StringArray.from_buffers(len(ids), offsets, text), pa.array(error), pc.list_flatten(one["label"])],
                    ["id", "code", "error", "label"])

    found = chunks.mapInArrow(run, f"id {kinds['id']}, code string, error long, label {kinds['label']}")
    return found.withColumnsRenamed({"id": id_column, "label": label_column}), books


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Code of every vector, with its error, that of all vectors with its label, and a digest of the codebooks."""
    found, books = encode(spark.read.parquet(f"{tables.rstrip('/')}/embeddings.parquet"))
    found = saved(found)
    by_label = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return found.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
