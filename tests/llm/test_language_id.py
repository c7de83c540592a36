"""Language identification against naive Bayes with plain dictionaries of n-grams."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from sluice.llm import language_id


def ngrams(text: str) -> list[str]:
    padded = "  " + "".join(c.lower() if c.isalpha() else " " for c in text) + "  "
    return [padded[k - size:k] for k in range(3, len(padded) + 1) for size in (1, 2, 3)]


def test_posterior_equals_plain_naive_bayes(spark):
    """Made-up sentences; so few n-grams seldom share a bucket."""
    learnt = [("en", "the cat sat on the mat"), ("en", "the end"), ("de", "die Katze saß auf der Matte"), ("fr", "le chat dort; là!")]
    counts, texts = {}, Counter(lang for lang, _ in learnt)
    for lang, text in learnt:
        counts.setdefault(lang, Counter()).update(ngrams(text))
    model = language_id.train(spark.createDataFrame([*learnt, (None, "no label"), ("en", None)], "lang string, text string"))
    for text in ("the mat", "Katze", "le chat", "der chat sat", "x", "là"):
        totals = {lang: math.log(texts[lang] / len(learnt)) + sum(
            math.log((found[gram] + 0.5) / (found.total() + 0.5 * language_id.BUCKETS)) for gram in ngrams(text))
            for lang, found in counts.items()}
        best = max(totals, key=totals.get)
        names, score = model.predict([text])
        assert names == [best]
        assert score[0] == pytest.approx(1 / sum(math.exp(total - totals[best]) for total in totals.values()), rel=1e-3)
    assert model.predict(["", None, "12 !"])[0] == [language_id.UNKNOWN] * 3
