"""Vector codes against comparing every part with every entry, in plain integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from sluice.llm import vector_codes as module


def brute(rows, parts=16, entries=64, rounds=2):
    """Codes, errors and codebooks of (id, vector) rows."""
    kept = sorted((key, vector) for key, vector in rows if vector is not None and all(
        x is not None and math.isfinite(x) for x in vector))
    whole = [[math.floor(256 * x) for x in vector] for _, vector in kept]
    width = len(whole[0]) // parts
    cut = [[tuple(v[p * width:(p + 1) * width]) for v in whole] for p in range(parts)]
    books = [list(some[:entries]) for some in cut]
    distance = lambda a, b: sum((x - y)**2 for x, y in zip(a, b))
    nearest = lambda point, book: min(range(len(book)), key=lambda k: (distance(point, book[k]), k))
    for _ in range(rounds):
        for some, book in zip(cut, books):
            at = [nearest(point, book) for point in some]
            for k in set(at):
                own = [point for point, a in zip(some, at) if a == k]
                book[k] = tuple(sum(column) // len(own) for column in zip(*own))
    out = []
    for n, (key, _) in enumerate(kept):
        at = [nearest(some[n], book) for some, book in zip(cut, books)]
        out.append((key, "".join(f"{a:02x}" for a in at), sum(distance(some[n], book[a]) for some, book, a in zip(cut, books, at))))
    return out, ",".join(str(x) for book in books for entry in book for x in entry)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_all_vectors(spark, data_dir, tables):
    rows = spark.read.parquet(f"{data_dir}/{tables}/embeddings.parquet").collect()
    want, books = brute([(row.vec_id, row.embedding) for row in rows])
    got = module.vector_codes(spark, f"{data_dir}/{tables}").collect()
    assert sorted((row.vec_id, row.code, row.error) for row in got) == want
    assert {row.codebooks_sha256 for row in got} == {hashlib.sha256(books.encode()).hexdigest()}
    label, error = {row.vec_id: row.label for row in rows}, {key: e for key, _, e in want}
    for row in got:
        assert row.label_error == sum(e for key, e in error.items() if label[key] == label[row.vec_id])


@pytest.mark.parametrize("chunk", [100, 1_000_000])
def test_repeated_rows_ties_and_bad_vectors(spark, monkeypatch, chunk):
    """Made-up vectors of a few values, so that many distances are equal; columns have names the operator uses."""
    monkeypatch.setattr(module, "CHUNK_VALUES", chunk)
    rng = np.random.default_rng(1)
    rows = [(k // 2, rng.integers(-2, 3, 6).tolist()) for k in range(300)]
    rows = [(key, [x / 256 for x in vector], "x", 1) for key, vector in rows]
    rows += [(-1, None, "x", 1), (-2, [0.0, None, 0.0, 0.0, 0.0, 0.0], "x", 1), (-3, [math.nan] * 6, "x", 1),
             (-4, [math.inf] * 6, None, 1), (5, rows[10][1], None, 1)]
    found, books = module.encode(spark.createDataFrame(rows, "id int, vector array<double>, label string, code int"),
                                 "id", "vector", parts=3, entries=7)
    want, text = brute([row[:2] for row in rows], 3, 7)
    assert sorted((row.id, row.code, row.error) for row in found.collect()) == sorted(want)
    assert ",".join(map(str, books.ravel().tolist())) == text


def test_empty_table_and_few_vectors(spark):
    kind = "vec_id long, embedding array<float>, label int"
    assert module.encode(spark.createDataFrame([], kind))[0].count() == 0
    assert module.encode(spark.createDataFrame([(1, None, 1)], kind))[0].count() == 0
    (row,) = module.encode(spark.createDataFrame([(1, [0.5] * 32, None)], kind))[0].collect()
    assert (row.code, row.error, row.label) == ("00" * 16, 0, None)


def test_hilbert_order_visits_neighbours():
    grid = np.array([(x, y) for x in range(16) for y in range(16)])
    path = grid[module.hilbert_order(grid, bits=4)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()
