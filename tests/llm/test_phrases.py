"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sluice.llm import phrases


def brute(rows, least=30, top=2000):
    """Collocations of (lang, text) rows."""
    times, sizes = Counter(), Counter()
    for lang, text in rows:
        lang, low = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            times.update((lang, *words[k:k + size]) for size in range(1, 5) for k in range(len(words) - size + 1))
    found = {key: a for key, a in times.items() if len(key) > 2 and a >= least}
    around = {}
    for (lang, *words), a in found.items():
        for size in range(2, len(words)):
            for k in range(len(words) - size + 1):
                inside = (lang, *words[k:k + size])
                around[inside] = max(a, around.get(inside, 0))
    out = {}
    for key, a in found.items():
        lang, *words = key
        if 100 * around.get(key, 0) >= 80 * a:
            continue
        score, _, left, right = min((2000000 * a // (times[lang, *words[:k]] + times[lang, *words[k:]]), k, times[lang, *words[:k]],
                                     times[lang, *words[k:]]) for k in range(1, len(words)))
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score) for lang, rows in out.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1))


def check(docs, lang="lang", **limits):
    got = sorted(tuple(row) for row in phrases.collocations(docs, lang_column=lang, **limits).collect())
    assert got == brute([(row[lang], row.text) for row in docs.collect()], **limits)
    return got


@pytest.mark.parametrize("tables, limits", [("sf0.01", {}), ("odd", {}), ("sf0.01", {"least": 3, "top": 500})])
def test_documents(spark, data_dir, tables, limits):
    assert check(spark.read.parquet(f"{data_dir}/{tables}/documents.parquet"), **limits)


def test_odd_rows(odd_docs, no_docs):
    check(odd_docs, "label", least=2)
    check(no_docs, "label")


@pytest.mark.parametrize("bits", [2**26, 64])
def test_long_paths_ties_and_a_full_filter(spark, monkeypatch, bits):
    """Made-up texts of few words: pieces longer than a path, equal scores, and a filter that lets everything through."""
    monkeypatch.setattr(phrases, "FILTER_BITS", bits)
    monkeypatch.setattr(phrases, "CHUNK_WORDS", 300)
    monkeypatch.setattr(phrases, "CHUNK_PATHS", 100)
    rng = random.Random(2)
    rows = [(rng.choice(["en", "de", None]), "".join(
        rng.choice(["a", "B", "b", "é", "É", "new york", "x"]) + rng.choice([" "] * 30 + ["\t", "  ", ", ", "\n", " . "])
        for _ in range(size))) for size in (0, 1, 2, 3, 4, 5, 59, 60, 61, 62, 63, 64, 65, 66, 120, 123, 124, 500, 900) for _ in range(4)]
    rows += [("en", None), (None, None), ("en", "one two three " * 400)]
    assert check(spark.createDataFrame(rows, "lang string, text string"), least=5)


def test_chance_pairs_are_not_sent(spark, monkeypatch):
    """Made-up texts: 1,600 common pairs that meet by chance, and phrases that fill the list of one language of three."""
    sent = []

    def saved(rows):
        rows = phrases_saved(rows)
        if "path" in rows.columns:
            sent.append(rows.count())
        return rows

    phrases_saved = phrases.saved
    monkeypatch.setattr(phrases, "saved", saved)
    rng = random.Random(3)
    words = [f"w{k}" if rng.random() < .97 else f"new{k % 30} york{k % 30} city{k % 5}" for k in rng.choices(range(40), k=100_000)]
    rows = [("en", " ".join(words[k:k + 50])) for k in range(0, len(words), 50)]
    rows += [("de", "eins zwei drei vier"), ("de", "zwei eins, drei"), (None, "a b")] * 40
    assert len(check(spark.createDataFrame(rows, "lang string, text string"), top=25)) > 25
    assert sum(sent) < 1000
