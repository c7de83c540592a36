"""The corpus pipeline stage by stage."""

from __future__ import annotations

import corpus_pipeline
from sluice.llm import byte_bpe, decontaminate


def test_stages_feed_each_other(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, texts, left = docs.columns, {row.doc_id: row.text for row in docs.collect()}, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, root).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        left[name] = docs.count()
        if name != "tokens":
            assert docs.columns == columns, name
            assert decontaminate.find_leaks(docs, decontaminate.benchmark(spark, root)).count() == 0 or name != "decontamination"
    sizes = list(left.values())
    assert len(texts) > sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 0.2 * len(texts)
    tokens = byte_bpe.read_ranks(byte_bpe.rank_file())
    for row in docs.collect():
        assert b"".join(tokens[k] for k in row.ids).decode() == (texts[row.doc_id] or "")


def test_stages_on_odd_rows(spark, data_dir, odd_docs, no_docs):
    root = f"{data_dir}/sf0.001"
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_docs, root).count() <= odd_docs.count(), name
        assert stage(spark, no_docs, root).count() == 0, name


def test_near_duplicates_share_four_fifths_of_their_five_word_passages(spark, stored):
    """One changed word leaves 41 of 51 passages in common in a text of 50 words, and 31 of 41 in one of 40."""
    words = [f"w{k}" for k in range(90)]
    texts = [words[:50], [*words[:25], "new", *words[26:50]], words[50:], [*words[50:70], "new", *words[71:]]]
    docs = stored([(k, " ".join(text)) for k, text in enumerate(texts)])
    assert sorted(row.doc_id for row in corpus_pipeline.distinct_content(spark, docs, "").collect()) in ([0, 2, 3], [1, 2, 3])
