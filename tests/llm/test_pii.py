"""Personal-data spans against patterns applied directly, and disguised data mapped back to the source."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def direct(text: str) -> list[tuple[int, str, int]]:
    spans = []
    for kind, pattern in PATTERNS.items():
        for found in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", found[0])
            twice = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            if kind == "email" or kind == "ip" and all(int(part) <= 255 for part in found[0].split(".")) \
                    or kind == "card" and 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in twice) % 10 == 0 \
                    or kind == "phone" and 10 <= len(digits) <= 15:
                spans.append((found.start(), kind, found.end()))
    return sorted(spans, key=lambda span: (span[0], list(PATTERNS).index(span[1])))


@settings(max_examples=1500, deadline=None)
@given(st.text("0123456789012345678901234567890.. -+()@ab%\n٣é", max_size=60))
def test_plain_spans_equal_direct_search(text):
    assert pii.plain_spans(text) == direct(text)


# Invented addresses and numbers; the card number is a public test number.
PIECES = st.sampled_from(["a.b@example.org", "x@y", "@example.org", "10.0.0.1", "1.2.3.4.5.6.7.8", "300.1.1.1", "+12 345 678 901",
                          "4111 1111 1111 1111", "4111-1111-1111-1112", "+", ".", " ", "-", "7", "é"])


@settings(max_examples=1500, deadline=None)
@given(st.lists(PIECES, max_size=8).map("".join))
def test_joined_pieces_equal_direct_search(text):
    assert pii.plain_spans(text) == direct(text)


def test_disguised_data_maps_back_to_the_source():
    cases = {  # invented
        "write to jane [at] example [dot] org today": ("email", "jane [at] example [dot] org"),
        "write to jane at example dot org today": ("email", "jane at example dot org"),
        "jane at example.com": ("email", "jane at example.com"),
        "ask jane at mail.example dot com today": ("email", "jane at mail.example dot com"),
        "call +44 20 seven 946 0958 now": ("phone", "+44 20 seven 946 0958"),
        "write to jаne@exаmple.org today": ("email", "jаne@exаmple.org"),
        "call +one two three four five six seven eight nine zero one now":
            ("phone", "+one two three four five six seven eight nine zero one"),
    }
    for text, (kind, part) in cases.items():
        found = pii.disguised_spans(text, pii.plain_spans(text)) + pii.plain_spans(text)
        assert (text.index(part), kind, text.index(part) + len(part)) in found, text


def test_plain_words_are_left_alone():
    for text in ("we met at noon in the dot com years", "one two buckle my shoe", "Привет, как дела", "naïve café",
                 "Look at example.com or visit us at shop.example.com.", "we arrived at noon.then left", "Chapter 5 one 3"):
        assert not pii.disguised_spans(text, [])


def test_odd_rows(odd_docs, no_docs):
    rows = pii.find_personal_data(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(row.spans == row.plain == "" for row in rows)
    assert pii.find_personal_data(no_docs).count() == 0


def test_counts_over_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{root}/documents.parquet").collect()}
    for row in pii.document_personal_data(spark, root).collect():
        want = direct(texts[row.doc_id])
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(
            sum(kind == span[1] for span in want) for kind in PATTERNS)
