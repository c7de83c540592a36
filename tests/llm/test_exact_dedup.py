"""Exact deduplication against its reference SQL, and on odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from sluice.llm import exact_dedup
from sluice.llm.perfect_hash import PerfectHash
from tests.compare import diff
from tests.llm.conftest import LONG


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    assert not diff(exact_dedup.document_copies(spark, root), root, exact_dedup.DOCUMENT_COPIES_SQL)


def test_longest_text_then_smallest_id_stays(odd_docs):
    rows = exact_dedup.deduplicate(odd_docs).collect()
    found = {row.doc_id: row for row in rows if row.doc_id is not None}
    assert len(rows) == odd_docs.count()
    assert found[5].keep_id is None and found[5].group_size == 5 and not found[5].kept
    assert found[8].keep_id == 9 and found[9].kept
    assert found[1].keep_id == 3 and found[2].group_size == 4  # null, empty and blank texts are one group
    assert sum(row.kept for row in rows) == len({bytes(row.digest) for row in rows})


@pytest.mark.parametrize("chunk, bucket", [(200_000, 200_000), (7, 30)])
def test_against_plain_groups(stored, monkeypatch, chunk, bucket):
    """Made-up texts of few words with white space put in at random, repeated ids and nulls."""
    monkeypatch.setattr(exact_dedup, "CHUNK_ROWS", chunk)
    monkeypatch.setattr(exact_dedup, "BUCKET_ROWS", bucket)
    rng = random.Random(chunk)
    rows = [(rng.choice([None, *range(60)]), rng.choice([None, "".join(
        rng.choice("ab") + rng.choice(["", " ", "\n\t"]) for _ in range(rng.randrange(6)))])) for _ in range(400)]
    bare = lambda text: "".join((text or "").split())
    groups = {}
    for key, text in rows:
        groups.setdefault(bare(text), []).append((-len(text or ""), key is not None, key or 0, key))
    want = Counter((key, min(groups[bare(text)])[3], len(groups[bare(text)]), hashlib.sha256(bare(text).encode()).digest()) for key, text in rows)
    got = exact_dedup.deduplicate(stored(rows)).collect()
    assert Counter((row.doc_id, row.keep_id, row.group_size, bytes(row.digest)) for row in got) == want
    kept = [row for row in got if row.kept]
    assert len(kept) == len(groups) == len({bytes(row.digest) for row in kept}) and all(row.doc_id == row.keep_id for row in kept)


def test_look_up_finds_repeats_and_groups_the_rest():
    rng = np.random.default_rng(4)
    digests = rng.integers(0, 2**64, (50, 4), dtype=np.uint64)[rng.integers(0, 50, 300)]
    for known in (0, 1, 150, 300):
        group = exact_dedup.look_up(digests, known)
        assert len(set(zip(group, map(bytes, digests)))) == len(set(group)) == len(set(map(bytes, digests)))


def test_filter_keeps_columns_and_one_row_of_each_group(odd_docs):
    kept = exact_dedup.without_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [row.text for row in kept.collect()]
    assert len(texts) == len({"".join((text or "").split(" ")) for text in texts}) == 8
    assert LONG + " " in texts and LONG not in texts


def test_empty_table(no_docs):
    assert exact_dedup.deduplicate(no_docs).count() == 0
    assert exact_dedup.without_copies(no_docs).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_perfect_hash_gives_each_key_its_own_slot(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 4), dtype=np.uint64)
    keys[: size // 2, 0] = 7  # keys that share a word still part
    finder = PerfectHash(keys)
    assert sorted(finder.slots) == list(range(size))
    assert (finder.lookup(keys) == finder.slots).all()
