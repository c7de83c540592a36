"""Small tables of odd rows, stored as Parquet, shared by the tests of the text operators."""

from __future__ import annotations

import pytest

SCHEMA = ("doc_id long, text string, id string, row int, size int, digest string, shard int, part int, ids string, "
          "score string, label string, node int, row_number int, chunk int")
EXTRA = ("x", 1, 2, "d", 3, 4, "i", "s", "l", 5, 6, 7)

LONG = " ".join(f"word{k % 977} número{k}" for k in range(60_000))
# Made up for the tests: null, empty and blank texts, repeated rows, a null id, odd characters and a very long text.
TEXTS = [
    (1, None), (2, ""), (3, " \t\n"), (4, "A b c"), (5, "Abc"), (6, "A b c"), (6, "A b c"), (None, "A b c"),
    (7, "naïve 😀 café au lait"), (8, LONG), (9, LONG + " "), (10, "\x01\x00 odd \x7f"), (11, "."),
    (12, "one two three"), (13, "ONE two\nthree"), (None, None),
]


@pytest.fixture(scope="session")
def stored(spark, tmp_path_factory):
    """Writes rows of ``doc_id`` and ``text``, with further columns of common names, and reads them again."""
    def store(rows):
        path = str(tmp_path_factory.mktemp("docs") / "docs.parquet")
        spark.createDataFrame([(*row, *EXTRA) for row in rows], SCHEMA).write.parquet(path)
        return spark.read.parquet(path)

    return store


@pytest.fixture(scope="session")
def odd_docs(stored):
    return stored(TEXTS)


@pytest.fixture(scope="session")
def no_docs(stored):
    return stored([])
