"""Benchmark leaks against a plain edit-distance search."""

from __future__ import annotations

import random
import time
from functools import partial

import pytest

from sluice.llm import decontaminate


def plain(text: str) -> str:
    return " ".join("".join(c.lower() if c.isalnum() else " " for c in text).split())


def least_edits(item: str, text: str) -> int:
    """Least edits between an item and any stretch of a text."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j - 1] + (letter != other), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


@pytest.fixture(scope="module")
def items(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))
    texts = [" ".join(word() for _ in range(n)) for n in (4, 8, 15, 30, 60)]
    rows = [*enumerate(texts), (5, None), (6, ""), (7, "ab"), (8, texts[2]), (None, "x" * 40)]
    return spark.createDataFrame(rows, "item_id int, text string")


def test_finds_items_within_the_budget(stored, items):
    rng, rows, want = random.Random(4), [], set()
    texts = {row.item_id: row.text for row in items.collect() if len(row.text or "") > 8}
    for item, text in texts.items():
        for share in (0, 0.03, 0.06, 0.15, 0.4):
            changed = list(text)
            for _ in range(int(share * len(text))):
                at = rng.randrange(len(changed))
                changed[at:at + 1] = rng.choice(["", "q", changed[at] + "z"])
            rows.append((len(rows), "Some words before; " + "".join(changed).upper() + "\n\nand after."))
    for doc, body in rows:
        for item, text in texts.items():
            if least_edits(plain(text), plain(body)) <= int(decontaminate.EDIT_SHARE * len(plain(text))):
                want.add((doc, item))
    found = decontaminate.find_leaks(stored(rows), items).collect()
    got = {(row.doc_id, row.item_id) for row in found}
    assert got <= want
    assert want <= got
    for row in found:
        assert row.edits == 0 or row.edits <= decontaminate.EDIT_SHARE * len(texts[row.item_id])
        if row.edits == 0:
            assert plain(rows[row.doc_id][1][row.start:row.end]) == plain(texts[row.item_id])


def found_in(items: list[str], texts: list[str]) -> set[tuple[int, int]]:
    """Texts and items found in them, by the blocks that the items belong to."""
    out = set()
    bodies = [decontaminate.normalise([item])[0][:-1] for item in items]
    for kind, least, most in ((decontaminate.Words, 1, 8), (partial(decontaminate.Benchmark, gram=4), 8, 16),
                              (decontaminate.Benchmark, 16, 10**6)):
        some = [k for k, body in enumerate(bodies) if least <= len(body) < most]
        out |= {(found[0], some[found[1]]) for found in kind(None, [bodies[k] for k in some]).search(texts)}
    return out


def test_items_of_every_length():
    """Made-up items of 1 to 60 letters, whole and with as many edits as they may have, and one more."""
    rng = random.Random(5)
    items = ["".join(rng.choices("abcdefghij", k=size)) for size in range(1, 61)] + ["photosynthesis"]
    texts = ["Plant photosinthesis is studied", "", None]
    for item in items:
        for edits in range(int(decontaminate.EDIT_SHARE * len(item)) + 2):
            changed = list(item)
            for at in rng.sample(range(len(item)), min(edits, len(item))):
                changed[at] = rng.choice(["", "z", changed[at] + "y"])
            texts.append(f"zz {''.join(changed)}, zz")
    want = {(t, k) for t, text in enumerate(texts) for k, item in enumerate(items)
            if (f" {item} " in f" {plain(text or '')} " if len(item) < 8
                else least_edits(item, plain(text or "")) <= int(decontaminate.EDIT_SHARE * len(item)))}
    assert (0, 60) in want and found_in(items, texts) == want


def test_common_openings_and_ends_are_fast():
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))
    opening = " ".join(word() for _ in range(30))
    items = [f"{opening} {' '.join(word() for _ in range(25))}" for _ in range(1000)]
    text = ". ".join(f"{opening} {' '.join(word() for _ in range(25))}" for _ in range(100))
    benchmark = decontaminate.Benchmark(None, [decontaminate.normalise([item])[0][:-1] for item in items])
    began = time.perf_counter()
    assert not list(benchmark.search([text]))
    assert time.perf_counter() - began < 20
    assert {found[1] for found in benchmark.search([f"{text}. {items[7]}"])} == {7}


def test_blocks_one_after_another(stored, items, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARACTERS", 200)
    texts = [row.text for row in items.where("item_id < 5").collect()]
    docs = stored([*enumerate(texts), (9, None), (10, "clean text"), (10, "clean text")])
    assert [row.doc_id for row in decontaminate.without_leaks(docs, items).orderBy("doc_id").collect()] == [9, 10, 10]


def test_documents_that_hold_an_item(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    items = [(row.item_id, plain(row.text)) for row in decontaminate.benchmark(spark, root).collect()]
    want = {(row.doc_id, item) for row in spark.read.parquet(f"{root}/documents.parquet").collect()
            for body in [f" {plain(row.text or '')} "] for item, text in items if f" {text} " in body}
    got = {(row.doc_id, row.item_id) for row in decontaminate.document_leaks(spark, root).collect()}
    assert want and want <= got


def test_odd_rows(odd_docs, no_docs, items):
    assert decontaminate.find_leaks(odd_docs, items).count() == 0
    assert decontaminate.without_leaks(odd_docs, items).collect() == odd_docs.collect()
    assert decontaminate.find_leaks(no_docs, items).count() == 0
    assert decontaminate.find_leaks(odd_docs, items.limit(0)).count() == 0
    assert decontaminate.without_leaks(odd_docs, items.limit(0)).count() == odd_docs.count()


def test_repeated_items_and_rows(stored, items):
    text = items.where("item_id = 2").first().text
    docs = stored([(1, text), (1, text), (None, f"{text} {text}"), (3, "clean text that holds no item at all")])
    found = decontaminate.find_leaks(docs, items).collect()
    assert len(found) == 2 * (1 + 1 + 2) and {row.item_id for row in found} == {2, 8}
    assert [row.doc_id for row in decontaminate.without_leaks(docs, items).collect()] == [3]
