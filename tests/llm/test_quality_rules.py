"""Quality rules against counts in plain Python, and the promise that their thresholds keep."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.llm import quality_rules as rules


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {k + j for k, window in enumerate(windows) if times[window] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def check(docs):
    rows = [tuple(row) for row in rules.measure(docs, keep={"text": F.col("text")}).collect()]
    assert len(rows) == docs.count()
    for text, *got in rows:
        assert tuple(got) == counts(text)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_counts(spark, data_dir, tables):
    check(spark.read.parquet(f"{data_dir}/{tables}/documents.parquet"))
    got = rules.document_rules(spark, f"{data_dir}/{tables}").collect()
    assert len(got) == spark.read.parquet(f"{data_dir}/{tables}/documents.parquet").count()
    assert not any(row.kept and row.base_failed for row in got)


def test_odd_rows(odd_docs, no_docs, stored, spark):
    check(odd_docs)
    check(stored([(1, "a b c d e " * 3), (2, "a b c d e x a b c d e"), (3, "a a a a a a a"), (4, "x\ny\nx\n\n\nx \nx"),
                  (5, "a b c d e f g a b c d e f g h i j"), (6, "|" * 20), (7, "\n \n \n")]))
    marks = spark.createDataFrame([(4, 1), (4, 0), (None, 1), (5, None)], "doc_id long, quality int")
    assert rules.judge(odd_docs, marks, stratum_column="label").count() == odd_docs.count()
    assert rules.judge(odd_docs, marks.limit(0), stratum_column="label").count() == odd_docs.count()
    assert rules.judge(no_docs, marks, stratum_column="label").count() == 0


def test_binomial_tail(spark):
    cases = [(k, n) for n in (1, 7, 100, 3000) for k in (0, 1, 2, 5, 40) if k <= n]
    got = spark.createDataFrame(cases, "k long, n long").select("k", "n", rules.binomial_tail(F.col("k"), F.col("n"), 0.02)).collect()
    for k, n, tail in got:
        want = sum(math.comb(n, i) * 0.02**i * 0.98**(n - i) for i in range(k + 1))
        assert tail == (1 if k >= 0.02 * n else pytest.approx(want, rel=1e-9))


def test_thresholds_keep_good_texts(spark):
    """Made-up counts: bad texts have a symbol for every word, some good ones have one for every four."""
    def rows(stratum, good, bad, odd):
        base = {"stratum": stratum, "n_words": 100, "word_chars": 500, "n_dup_lines": 0, "base_failed": False}
        return [base | {"good": 1, "n_symbols": 25 if k < odd else 0} for k in range(good)] + \
            [base | {"good": 0, "n_symbols": 100} for _ in range(bad)]

    best, strata = rules.choose_thresholds(spark.createDataFrame(
        rows("few", 50, 50, 0) + rows("clean", 2000, 100, 0) + rows("mixed", 2000, 100, 500)))
    found = {row.stratum: row.symbols for row in best.collect()}
    assert strata == 3 and "few" not in found  # too few labels for any promise
    assert found["clean"] == found["mixed"] == 0.7  # the most lenient one that catches all bad texts


def test_rejects_most_bad_and_few_good_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = rules.document_rules(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("not base_failed")
    share = {row.quality: row.kept for row in got.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.98 and share[0] < 0.5
