"""Byte-level BPE against the tiktoken library, round trips and offsets."""

from __future__ import annotations

import hashlib

import pytest
import tiktoken

from sluice.llm import byte_bpe


@pytest.fixture(scope="module")
def tokens():
    return byte_bpe.read_ranks(byte_bpe.rank_file())


@pytest.fixture(scope="module")
def reference(tokens):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, special_tokens={},
                             mergeable_ranks={token: rank for rank, token in enumerate(tokens)})


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_digests_match_reference_encoder(spark, data_dir, reference, tables):
    root = f"{data_dir}/{tables}"
    digest = lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for row in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect():
        ids = reference.encode_ordinary(row.text or "")
        want.append((str(row.doc_id), len(ids), digest(" ".join(map(str, ids)).encode()), digest((row.text or "").encode())))
    got = [(str(row[0]), *row[1:]) for row in byte_bpe.token_digests(spark, root).collect()]
    assert sorted(got) == sorted(want)


def test_offsets_and_round_trip(odd_docs, tokens, reference):
    coded = byte_bpe.decode(byte_bpe.encode(odd_docs, tokens), tokens).collect()
    texts = [row.text or "" for row in odd_docs.collect()]
    assert sorted(bytes(row.decoded).decode() for row in coded) == sorted(texts)
    for row in coded:
        text = bytes(row.decoded).decode()
        assert row.ids == reference.encode_ordinary(text)
        for token, start, end in [*zip(row.ids, row.starts, row.ends)][:2000]:
            assert tokens[token] in text[start:end].encode() and end - start <= len(tokens[token])


def test_empty_table(no_docs, tokens):
    assert byte_bpe.decode(byte_bpe.encode(no_docs, tokens), tokens).count() == 0
