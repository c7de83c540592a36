"""Personal data in texts, with spans in the characters of the source text.

Four kinds are found: e-mail addresses, IPv4 addresses, payment card numbers and phone numbers. Plain ones are read
from the text as it is. Disguised ones are found in a normalised copy: small transducers turn look-alike characters
into ASCII, spelled digits into digits, and bracketed or spelled "at" and "dot" into signs. Each character of the
copy knows the source characters it came from, so every match maps back to a span of the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.textarrays import documents, slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, str, int]  # start, kind, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is tried from its first digit only: from a later one the match would end the same way.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
# Cyrillic and Greek letters that look like ASCII ones, in pairs.
LOOK_ALIKES = dict(zip("авеорсухікмнтАВЕОРСХІКМНТУοαρνιΟΑΡΕΙΚΜΝΤΧ", "aBeopcyxikmHTABEOPCXIKMHTYoapviOAPEIKMNTX"))

_SIGN = r"\s*[\[({{<]\s*(?:{0})\s*[\])}}>]\s*"
_AT = re.compile(_SIGN.format("at|@") + r"|(?<=[\w]) at (?=[\w-]+(?:\.[\w-]+)*(?: dot |\s*[\[({<]\s*(?:dot|\.)|\.(?:com|org|net|edu|gov|info|io|co|eu|uk|de|fr|es)\b))", re.I)
# Words that stand before "at" and a site's name in plain prose, and so name no mailbox.
BEFORE_AT = frozenset(
    "a all and are arrive arrived article articles available be blog book buy call check code contact details directly docs download "
    "find found free get go had have he help her here him hosted i info information is it join learn live located look looked "
    "looking looks me meet met more music news now on one online only order out page people photos pictures post posted "
    "published read register released research see shop sign site sold started store story team them there these they this "
    "time today up us video videos visit was we website week were work worked working works year you".split())
_LAST_WORD = re.compile(r"\w+$")
_DOT = re.compile(_SIGN.format(r"dot|\.") + r"|(?<=[\w]) dot (?=[\w])", re.I)
_SPELLED = re.compile(r"\b(?:" + "|".join(DIGIT_WORDS) + r")\b(?:[ -]+(?:" + "|".join(DIGIT_WORDS) + r")\b)+|(?<=[0-9][ -])(?:"
                      + "|".join(DIGIT_WORDS) + r")(?=[ -][0-9])", re.I)
_DIGIT_WORD = re.compile("|".join(DIGIT_WORDS), re.I)
_HINT = re.compile(r"[\[({<]\s*(?:at|dot|@|\.)\s*[\])}>]| dot |\b(?:" + "|".join(DIGIT_WORDS) + r")[ -]+(?:"
                   + "|".join(DIGIT_WORDS) + r")\b|[0-9][ -](?:" + "|".join(DIGIT_WORDS) + r")[ -][0-9]| at [\w-]+\.[\w-]", re.I)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            free = found.end()
            yield start, free


def plain_spans(text: str) -> list[Span]:
    """Spans of undisguised personal data, leftmost and without overlap within a kind, by start and kind."""
    spans: list[Span] = []
    if "@" in text:
        spans += [(start, "email", end) for start, end in _emails(text)]
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            spans.append((found.start(), "ip", found.end()))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 14:
            digits = _NOT_DIGIT.sub("", found[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((found.start(), "card", found.end()))
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", found[0])) <= 15:
                spans.append((found.start(), "phone", found.end()))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[1])))


class Mapped:
    """A text under rewriting that knows for each of its characters the source span it stands for."""

    def __init__(self, text: str):
        self.text = text
        self.starts = np.arange(len(text))
        self.ends = self.starts + 1

    def rewrite(self, pattern: re.Pattern, replace) -> None:
        """Replace each match by ``replace(match)``, whose characters all stand for the whole match."""
        texts, starts, ends, done = [], [], [], 0
        for found in pattern.finditer(self.text):
            new, (a, b) = replace(found), found.span()
            texts += [self.text[done:a], new]
            starts += [self.starts[done:a], np.full(len(new), self.starts[a])]
            ends += [self.ends[done:a], np.full(len(new), self.ends[b - 1])]
            done = b
        if done:
            self.text = "".join([*texts, self.text[done:]])
            self.starts = np.concatenate([*starts, self.starts[done:]])
            self.ends = np.concatenate([*ends, self.ends[done:]])

    def letters(self, table: dict[int, str]) -> None:
        """Replace single characters by single characters."""
        self.text = self.text.translate(table)


def _plain_letter(char: str) -> str:
    """ASCII form of a look-alike or of a full-width or otherwise styled character; others stay."""
    if char in LOOK_ALIKES:
        return LOOK_ALIKES[char]
    folded = unicodedata.normalize("NFKC", char)
    return folded if len(folded) == 1 and folded.isascii() else char


def _at_sign(found: re.Match) -> str:
    """The sign for a written "at", unless the word before it is one of plain prose and a site's name follows."""
    before = _LAST_WORD.search(found.string, max(0, found.start() - 20), found.start()) if found[0] == " at " else None
    return found[0] if before and before[0].lower() in BEFORE_AT else "@"


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Spans found only after normalising the text; those that touch a plain span are left out."""
    odd = {} if text.isascii() else {ord(c): p for c in set(text) if not c.isascii() and (p := _plain_letter(c)) != c}
    if not odd and not _HINT.search(text):
        return []
    mapped = Mapped(text)
    mapped.letters(odd)
    mapped.rewrite(_SPELLED, lambda m: "".join(DIGIT_WORDS[w.lower()] for w in _DIGIT_WORD.findall(m[0])))
    mapped.rewrite(_AT, _at_sign)
    mapped.rewrite(_DOT, lambda m: ".")
    if mapped.text == text:
        return []
    taken = sorted((start, end) for start, _, end in plain)
    edges = np.array([edge for span in taken for edge in span] or [0, 0])
    tops, lows = np.maximum.accumulate(edges[1::2]), edges[::2]
    out = []
    for start, kind, end in plain_spans(mapped.text):
        a, b = int(mapped.starts[start]), int(mapped.ends[end - 1])
        before = int(np.searchsorted(lows, b)) if taken else 0
        if not before or tops[before - 1] <= a:
            out.append((a, kind, b))
    return out


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data of every whole text, one row per input row.

    Returns the id column, ``plain`` and ``spans``: lists of ``kind:start:end`` joined by commas, in order of start
    and then kind, in characters with the end exclusive. ``plain`` holds what the text shows as it is; ``spans``
    adds disguised data. Null and empty texts have no spans. Null ids and repeated rows pass through.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            plain, every = [], []
            for text in part["text"].to_pylist():
                base = plain_spans(text or "")
                more = disguised_spans(text or "", base)
                plain.append(_written(base))
                every.append(_written(sorted(base + more, key=lambda s: (s[0], KINDS.index(s[1])))) if more
                             else plain[-1])
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(plain, pa.string()), pa.array(every, pa.string())],
                                             ["id", "plain", "spans"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, plain string, spans string").withColumnRenamed("id", id_column)


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and spans of personal data in every document; the counts are those of undisguised data."""
    found = find_personal_data(documents(spark, tables))
    return found.select(
        "doc_id", *(F.regexp_count("plain", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.col("plain").cast("binary"), 256).alias("base_sha256"), "spans")
