"""The Jaccard join against comparing all pairs."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from sluice.llm import jaccard_join


def shingles(text: str | None, width: int = 4) -> frozenset:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in low).split(" ") if w]
    return frozenset(tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))) if words else frozenset()


def roots(sets: list[frozenset], percent: int = 85) -> list[int]:
    """Smallest place reachable by links, over all pairs."""
    root = list(range(len(sets)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return [find(k) for k in range(len(sets))]


def check(docs, width=4, percent=85):
    rows = sorted(docs.select("doc_id", "text").collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0))
    sets = [shingles(row.text, width) for row in rows]
    want = sorted((str(row.doc_id), len(one), str(rows[root].doc_id)) for row, one, root in zip(rows, sets, roots(sets, percent)))
    got = sorted((str(row.doc_id), row.n_shingles, str(row.component_id))
                 for row in jaccard_join.near_groups(docs, width=width, percent=percent).collect())
    assert got == want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_documents_against_all_pairs(spark, data_dir, tables):
    check(spark.read.parquet(f"{data_dir}/{tables}/documents.parquet"))


def test_odd_rows(odd_docs, no_docs):
    check(odd_docs)
    assert jaccard_join.near_groups(no_docs).count() == 0
    assert jaccard_join.one_of_each(no_docs).count() == 0


@pytest.mark.parametrize("block, width, percent", [(1500, 4, 85), (20, 4, 85), (1500, 5, 80)])
def test_near_the_threshold(stored, monkeypatch, block, width, percent):
    """Texts of all lengths with a few changed words, many of them just at or below the threshold."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    rng, rows = random.Random(block), []
    for size in (3, 4, 5, 8, 12, 20, 33, 60, 100, 180, 400):
        words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for _ in range(25):
            copy = list(words)
            for _ in range(rng.randrange(1 + max(1, size // 40))):
                copy[rng.randrange(size)] = f"x{rng.randrange(10**6)}"
            cut = rng.randrange(max(1, size // 8) + 1)
            rows.append((len(rows), " ".join(copy[cut // 2:size - cut + cut // 2])))
    check(stored(rows), width, percent)


def test_trie_joins_like_all_pairs():
    rng = np.random.default_rng(5)
    for _ in range(300):
        base = rng.integers(0, 40, 24)
        sets = [np.unique(np.where(rng.random(24) < rng.choice([0.02, 0.1, 0.3]), rng.integers(0, 60, 24), base)
                          [:rng.integers(1, 25)]).astype(np.uint64) for _ in range(12)]
        group = list(range(len(sets)))
        for a, b in jaccard_join.join_sets(sets):
            old, new = group[a], group[b]
            group = [new if g == old else g for g in group]
        want = roots([frozenset(one.tolist()) for one in sets])
        assert len(set(zip(group, want))) == len(set(group)) == len(set(want))


def test_unrelated_sets_that_share_a_passage_join_fast():
    rng = np.random.default_rng(6)
    passage = rng.integers(0, 2**63, 100, dtype=np.uint64)
    sets = [np.unique(np.append(passage, rng.integers(0, 2**63, 200, dtype=np.uint64))) for _ in range(3000)]
    began = time.perf_counter()
    assert not list(jaccard_join.join_sets(sets))
    assert time.perf_counter() - began < 10


def test_one_of_each_group_stays(odd_docs):
    kept = jaccard_join.one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    sets = [shingles(row.text) for row in kept.collect()]
    want = roots([shingles(row.text) for row in odd_docs.collect()])
    assert len(sets) == len(set(want)) == len(set(roots(sets)))
