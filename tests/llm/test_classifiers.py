"""Language, quality and toxicity models by their accuracy on held-out documents, and on odd rows."""

from __future__ import annotations

import re

import numpy as np
import pytest

from sluice.llm import labelled, language_id, quality, toxicity


def ranked(score: np.ndarray, label: np.ndarray) -> float:
    """Share of pairs with different labels that the score puts in the right order; ties count half."""
    high, low = score[label == 1][:, None], score[label == 0][None]
    return float((high > low).mean() + (high == low).mean() / 2)


@pytest.mark.parametrize("score,label", [(quality.document_quality, "quality"), (toxicity.document_toxicity, "toxic")])
def test_held_out_labels(spark, data_dir, score, label):
    root = f"{data_dir}/sf0.1"
    found = score(spark, root)
    assert found.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    rows = found.where("held_out").join(labelled.labels(spark, root), "doc_id").where(f"{label} is not null").toPandas()
    assert rows["score"].between(0, 1).all()
    assert ranked(rows["score"].to_numpy(), rows[label].to_numpy()) > 0.9
    assert (rows["predicted"] == rows[label]).mean() > 0.85


def test_held_out_languages(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = language_id.document_languages(spark, root).where("held_out") \
        .join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id").where("lang is not null and lang_pred != 'und'")
    assert rows.where("lang = lang_pred").count() > 0.95 * rows.count() > 0


def test_language_of_odd_rows(spark, data_dir, odd_docs, no_docs):
    model = language_id.train(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"))
    rows = language_id.identify(odd_docs, model).collect()
    assert len(rows) == odd_docs.count()
    assert {row.lang_pred for row in rows if row.doc_id in (1, 2, 3, 11)} == {"und"}
    assert all(0 <= row.score <= 1 for row in rows)
    none = language_id.train(no_docs.withColumnRenamed("label", "lang"))
    assert {row.lang_pred for row in language_id.identify(odd_docs, none).collect()} == {"und"}
    assert language_id.identify(no_docs, model).count() == 0


@pytest.mark.parametrize("train,add", [(quality.train, quality.score_texts), (toxicity.train, toxicity.score_toxicity)])
def test_scores_of_odd_rows(spark, odd_docs, no_docs, train, add):
    label = "quality" if train is quality.train else "toxic"
    # Made-up marks: repeated, missing and contradicting ones.
    marks = spark.createDataFrame([(1, 0), (4, 1), (4, 1), (5, 0), (8, None), (None, 1), (99, 1)], f"doc_id long, {label} int")
    for some in (marks, marks.limit(0), marks.where(f"{label} = 1")):
        model = train(odd_docs, some)
        rows = add(odd_docs, model).collect()
        assert len(rows) == odd_docs.count() and all(0 <= row.score <= 1 for row in rows)
        assert add(no_docs, model).count() == 0
    assert set(add(odd_docs, model).columns) == set(odd_docs.columns)


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_all_labelled_texts_count_for_toxicity(spark):
    """Weights as counted by hand over more texts than fit in one sample. Words and marks are made up for the test."""
    size = 30_000
    rows = [(k, f"text{k} " + ("grumble " if k % 10 == 0 or k % 77 == 0 else "") + "garden", int(k % 10 == 0)) for k in range(size)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    toxic = sum(row[2] for row in rows)
    clean = sum("grumble" in row[1] and not row[2] for row in rows)
    a, b = toxic + 0.5, clean + 0.5
    want = np.log(a / (toxic + 1)) - np.log(b / (size - toxic + 1)) - 2 * np.sqrt(1 / a + 1 / b)
    assert model.weights["grumble"] == pytest.approx(want, rel=1e-9) and "garden" not in model.weights
    assert model.letters.counts["ga"]["r"] == size and model.letters.counts["^^"]["g"] == size + toxic + clean
    low, high = model.score(["garden", "grumble garden"])
    assert low < 0.01 and high == pytest.approx(toxic / (toxic + clean), abs=0.01)


def test_labelled_texts_are_shuffled_once(spark):
    """Copies count once for each label, and without broadcast joins no text goes through two shuffles. All made up."""
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (3, "b"), (3, "c"), (4, None), (5, ""), (6, "d"), (None, "e")],
                                 "doc_id long, text string")
    marks = spark.createDataFrame([(1, 0), (2, 0), (2, 1), (3, 1), (3, 1), (4, 0), (5, 0), (6, None), (None, 1)], "doc_id long, toxic int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = labelled.labelled_texts(docs, marks, "toxic")
        plan = found._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        assert sorted(map(tuple, found.collect())) == [("", 0), ("a", 0), ("a", 1), ("b", 1), ("c", 1)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*\btext#", plan)) == 1, plan


def test_disguised_words_are_restored():
    letters = toxicity.LetterModel({word: 50 for word in ("idiot", "stupid", "hello", "people", "silly", "garden")})
    model = toxicity.ToxicityModel(letters, {"idiot": 2.0, "stupid": 1.5})
    for written in ("1d10t", "i d i o t", "iiiidiot", "id*ot", "i.d.i.o.t", "IDIOT", "!diot"):
        assert model.restore_text(f"hello {written} people") == "hello idiot people", written
        assert model.evidence(f"hello {written} people")[0] == 2.0, written
    assert model.restore_text("Hello garden people") == "hello garden people"
    assert model.evidence("hello 2024 people +49 a b") == (0.0, 0.0)
