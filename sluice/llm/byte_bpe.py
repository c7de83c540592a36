"""Byte-level BPE: encode whole texts to token ids with character offsets, and decode ids to bytes.

Texts are cut by the split pattern of the vocabulary and each distinct piece is encoded once per task by the
``tokenizers`` library. A token is a run of bytes, so a character of several bytes can fall into more than one
token: offsets come from a map of bytes to characters, and such tokens all point at the whole character.
Decoding looks every id up in the byte table and joins the bytes before any text is made of them, which puts
split characters together again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.textarrays import documents, flat_bytes, ragged, slices

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_PIECES = 300_000


def rank_file(folder: str | None = None) -> str:
    """Path of the 50k rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> list[bytes]:
    """Bytes of every token in order of rank, from lines of base64 token and rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * (max(int(rank) for _, rank in pairs) + 1)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for the letters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def _merges(tokens: list[bytes]) -> list[tuple[bytes, bytes]]:
    """The pair of lower-ranked tokens that makes each longer token, in order of rank."""
    rank = {token: i for i, token in enumerate(tokens)}
    merges = []
    for i, token in enumerate(tokens):
        parts = [token[k:k + 1] for k in range(len(token))]
        while len(parts) > 2:
            joined = [rank.get(a + b, i) for a, b in zip(parts, parts[1:])]
            k = min(range(len(joined)), key=joined.__getitem__)
            if joined[k] >= i:
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        if len(parts) == 2:
            merges.append((parts[0], parts[1]))
    return merges


class Codec:
    """Encoder and decoder over Arrow columns, built from the token table inside each task."""

    def __init__(self, tokens: list[bytes]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import models

        letters = _byte_letters()
        spell = lambda token: "".join(map(letters.__getitem__, token))
        vocab = {spell(token): i for i, token in enumerate(tokens)}
        self.letters = {b: letter for b, letter in enumerate(letters)}
        self.model = models.BPE(vocab=vocab, merges=[(spell(a), spell(b)) for a, b in _merges(tokens)])
        self.table = pa.array(tokens, pa.large_binary())
        self.sizes = np.array([len(token) for token in tokens], np.int64)
        self.split = regex.compile(SPLIT)
        self.pieces: dict[str, tuple[int, ...]] = {}

    def ids(self, text: str) -> list[int]:
        """Token ids of one text; only pieces not met before run through the model."""
        found, known = self.split.findall(text), self.pieces
        if len(known) > CACHED_PIECES:
            known.clear()
        for piece in set(found).difference(known):
            spelled = piece.encode().decode("latin-1").translate(self.letters)
            known[piece] = tuple(token.id for token in self.model.tokenize(spelled))
        out: list[int] = []
        for piece in map(known.__getitem__, found):
            out += piece
        return out

    def encode(self, column: pa.Array, with_offsets: bool) -> list[pa.Array]:
        """Lists of ids, and with offsets lists of the first character and the end of each token."""
        rows = [np.array(self.ids(text or ""), np.int32) for text in column.to_pylist()]
        ends = np.concatenate([[0], np.cumsum([len(row) for row in rows])])
        ids = np.concatenate(rows) if rows else np.zeros(0, np.int32)
        out = [ragged(ids, ends)]
        if with_offsets:
            data, starts = flat_bytes(column)
            character = np.cumsum((data & 0xC0) != 0x80) - 1
            stop = np.cumsum(self.sizes[ids])
            first = character[starts[:-1].clip(max=max(len(data) - 1, 0))] if len(data) else np.zeros(len(rows), int)
            first = np.repeat(first, np.diff(ends))
            out += [ragged((character[at] - first + more).astype(np.int32), ends)
                    for at, more in ((stop - self.sizes[ids], 0), (stop - 1, 1))]
        return out

    def decode(self, column: pa.Array) -> pa.Array:
        """Bytes of each list of ids; a null list gives empty bytes."""
        lists = pc.fill_null(column, pa.scalar([], column.type)) if column.null_count else column
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
        tokens = self.table.take(lists.flatten())
        at = np.frombuffer(tokens.buffers()[1], np.int64)[tokens.offset:tokens.offset + len(tokens) + 1]
        ends = (at[ends] if len(tokens) else np.zeros(len(ends), np.int64)).astype(np.int64)
        data = tokens.buffers()[2] or pa.py_buffer(b"")
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends), data])


def encode(docs: DataFrame, tokens: list[bytes], id_column: str = "doc_id", text_column: str = "text",
           with_offsets: bool = True) -> DataFrame:
    """Ids of every text, one row per input row.

    Returns the id column, ``ids`` (array of int) and, with offsets, ``starts`` and ``ends``: the characters of
    the text that each token covers, end exclusive. A null or empty text gives empty arrays. Repeated rows and
    null ids pass through; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    names = ["ids", "starts", "ends"] if with_offsets else ["ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(tokens)
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part["id"], *codec.encode(part["text"], with_offsets)], ["id", *names])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, " + ", ".join(f"{name} array<int>" for name in names)) \
        .withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, tokens: list[bytes], ids_column: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that each array of ids stands for as binary column ``out``.

    A column already called ``out`` is replaced. A null array gives empty bytes.
    """
    rows = encoded.drop(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.__new__(Codec)
        codec.table = pa.array(tokens, pa.large_binary())
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                done = codec.decode(part[ids_column]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, done], [*part.schema.names, out])

    return rows.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema),
                                           f"`{out}` binary"]))


def token_digests(spark: SparkSession, tables: str, ranks: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts and digests of the ids and of the decoded bytes."""
    tokens = read_ranks(ranks or rank_file())
    coded = decode(encode(documents(spark, tables), tokens, with_offsets=False), tokens)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
