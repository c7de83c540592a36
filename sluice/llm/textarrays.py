"""Vectorised views of Arrow text columns, shared by the operators.

Texts are handled as one flat byte array with row offsets, so that hashing and counting run in
numpy over a whole slice of rows at once. Rows are cut into slices of bounded size, which bounds
the memory of a task whatever the length of its texts (a single longer text forms its own slice).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2_000_000

WHITE = np.zeros(256, bool)
WHITE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RNG = np.random.default_rng(20240229)
_BYTE_CODES = _RNG.integers(0, 2**64, 256, dtype=np.uint64)[LOWER]
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_POWERS: dict[str, np.ndarray] = {}


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ``documents`` table under a folder."""
    return spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")


def id_remainder(doc_id: str | Column, divisor: int) -> Column:
    """Remainder of the CRC-32 of an id written as text: splits rows into stable folds."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(col.cast("string")) % divisor, F.lit(0))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of one piece hold ``limit`` bytes at most, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offsets of each text (null counts as empty)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                between: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of each text.

    A word is a run of bytes other than those marked in ``between``: blank and the control characters 9 to 13.
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~between[data]
    starts = np.flatnonzero(solid[1:-1] & (edge[:-1] | ~solid[:-2]))
    ends = np.flatnonzero(solid[1:-1] & (edge[1:] | ~solid[2:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < size:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every word with A to Z in lower case."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(max(len(data) + 1, SLICE_BYTES + 1))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def pack(values: np.ndarray, kind: type = np.int32) -> bytes:
    """Numbers as compressed bytes."""
    return pa.compress(values.astype(kind).tobytes(), "zstd", asbytes=True) if len(values) else b""


def unpack(data: bytes, size: int, kind: type = np.int32) -> np.ndarray:
    """The ``size`` numbers that ``pack`` has stored."""
    return np.frombuffer(pa.decompress(data, size * np.dtype(kind).itemsize, "zstd", asbytes=True) if size else b"", kind)


def pack_hashes(hashes: np.ndarray) -> bytes:
    """Ascending 64-bit hashes as compressed bytes: their differences, all first bytes before all second ones and so on."""
    steps = np.diff(hashes, prepend=np.uint64(0))
    return pack(steps.view(np.uint8).reshape(-1, 8).T.ravel(), np.uint8)


def unpack_hashes(data: bytes, size: int) -> np.ndarray:
    """The ``size`` hashes that ``pack_hashes`` has stored."""
    steps = np.ascontiguousarray(unpack(data, 8 * size, np.uint8).reshape(8, -1).T) if size else np.zeros((0, 8), np.uint8)
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def bucket_cuts(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where the hashes of each bucket begin, and where the last ends, in ascending hashes."""
    return np.searchsorted(hashes >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64) * np.uint64(2**32 // buckets + 1))


def ragged(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """List array whose rows are the stretches of ``values`` between the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a unique number to each row of a stored table, in a column whose name the table does not use."""
    name = "row_number"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()), name
