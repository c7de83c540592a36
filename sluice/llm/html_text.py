"""Main text of web pages by text-to-tag ratios.

The standard library's HTML parser streams events; each stretch of text between block tags forms a line with its
characters and tags. The ratios of characters to tags are smoothed along the page by a Gaussian and a threshold
separates lines that belong to running text. The innermost element that holds these lines is the article. Its blocks are
returned in page order, short ones too, without parts that markup declares to be something else: navigation, forms, asides,
notices, adverts, comments. Headings and inline elements belong to the text around them, whatever their class or id.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.textarrays import slices

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset(
    "head title script style noscript template svg math canvas iframe object audio video select option datalist "
    "button textarea nav aside footer menu dialog".split())
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split())
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("ul ol dl table div section article main aside nav form body".split())
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Words in a class or role, or whole ids, that name parts which are not the article.
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promoted promotion cookie "
    "cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login "
    "signin share sharing social related recommended recommendations trending popular comment comments reply replies "
    "respond disqus sidebar aside widget widgets menu menubar nav navbar navigation topbar breadcrumb breadcrumbs pager "
    "pagination footer header masthead toolbar search copyright disclaimer tags complementary contentinfo dialog".split())
# Those that name texts of their own, which can be longer than the article.
OTHER_TEXTS = frozenset(
    "related recommended recommendations trending popular comment comments reply replies respond disqus".split())
PLAIN, NAMED, OTHER, HIDE = range(4)  # what an element's markup says: nothing, an aside, another text, not shown
_NAME_PARTS = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]+")
_MAIN = ("main", "article")
SENTENCE = 60  # characters from which a line without links counts as running text wherever it stands
LABEL = 25  # characters that the links of a menu have at most, on average
MENU, MENU_INSIDE = 3, 6  # links that a menu has at least; inside a declared article a few links may be a list of its own
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Lines(HTMLParser):
    """Collects lines of text with their number of tags, link characters and enclosing elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []  # tag, element number
        self.parents, self.tags, self.marks = [-1], ["page"], [PLAIN]
        self.lines: list[tuple[str, int, int, int]] = []  # text, tags, link characters, element
        self.pieces: list[str] = []
        self.count = self.linked = 0
        self.link = -1  # number of open elements around the open link

    def finish_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.lines.append((text, self.count, self.linked, self.open[-1][1] if self.open else 0))
            self.count = self.linked = 0
        self.pieces.clear()

    def _leave(self, depth: int) -> None:
        self.finish_line()
        if depth < self.link:
            self.link = -1  # the end of its block ends a link
        del self.open[depth:]

    def _implied_end(self, tag: str) -> None:
        """Close what an opening tag ends without saying so: a paragraph before a block, an item before the next."""
        ended = ("p",) if tag in CLOSES_PARAGRAPH else ENDED_BY.get(tag, ())
        for depth in range(len(self.open) - 1, -1, -1) if ended else ():
            if self.open[depth][0] in ended:
                return self._leave(depth)
            if self.open[depth][0] in SCOPES:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.count += 1
        aside = self._aside(tag, dict(attrs)) if attrs or tag in HIDDEN or tag in ("header", "form") else PLAIN
        if tag == "a":
            self.link = len(self.open) if any(name == "href" for name, _ in attrs) else -1
        if tag in INLINE and not aside:
            return
        self.finish_line()
        self._implied_end(tag)
        if tag in VOID:
            return
        self.parents.append(self.open[-1][1] if self.open else 0)
        self.tags.append(tag)
        self.marks.append(aside)
        self.open.append((tag, len(self.tags) - 1))

    def _aside(self, tag: str, attrs: dict[str, str | None]) -> int:
        if tag in HIDDEN or "hidden" in attrs or attrs.get("aria-hidden") == "true" \
                or _INVISIBLE.search(attrs.get("style") or ""):
            return HIDE
        if tag == "header":
            return PLAIN if any(name in _MAIN for name, _ in self.open) else HIDE
        if tag in ("html", "body", *_MAIN, *HEADINGS) or tag in INLINE:
            return PLAIN
        # Ids are often made from headings, so only a whole one says something.
        names = [_NAME_PARTS.findall(name) for name in f"{attrs.get('class') or ''} {attrs.get('role') or ''}".split()]
        words = {part.lower() for parts in names if len(parts) <= 3 for part in parts}
        words = (words | {(attrs.get("id") or "").strip().lower()}) & ASIDE_WORDS
        return OTHER if words & OTHER_TEXTS else NAMED if words or tag == "form" else PLAIN

    def handle_endtag(self, tag: str) -> None:
        self.count += 1
        if tag == "a":
            self.link = -1
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                return self._leave(depth)
            if tag in INLINE and self.open[depth][0] in SCOPES:
                return None
        return None

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)
        if self.link >= 0:
            self.linked += len(data.strip())


def smooth(ratios: np.ndarray, width: float = 1.0) -> np.ndarray:
    """Gaussian smoothing over neighbouring lines; the ends are weighted by what there is."""
    reach = int(3 * width)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    cut = slice(reach, reach + len(ratios))
    return np.convolve(ratios, kernel)[cut] / np.convolve(np.ones(len(ratios)), kernel)[cut]


def _inherited(parser: Lines, marks: list[int]) -> list[int]:
    """Marks of all elements with those of the elements around them."""
    found = marks[:1]
    for parent, mark in zip(parser.parents[1:], marks[1:]):
        found.append(max(found[parent], mark))
    return found


def asides(parser: Lines) -> list[int]:
    """What markup says of every element, itself or through the elements around it.

    A form or a class name may belong to the frame of the whole page, as in ``<div class="layout has-sidebar">``. An
    element that holds the article says nothing of what is inside.
    """
    found = _inherited(parser, parser.marks)
    if not any(found[line[3]] in (NAMED, OTHER) for line in parser.lines):
        return found
    ends = list(range(1, len(found) + 1))  # elements inside have the numbers up to here
    for element in range(len(found) - 1, 0, -1):
        ends[parser.parents[element]] = max(ends[parser.parents[element]], ends[element])
    held, plain = np.zeros(len(found) + 1), 0
    for text, _, linked, element in parser.lines:
        if found[element] < HIDE:
            held[element + 1] += max(0, len(text) - linked)
            if found[element] == PLAIN and parser.tags[element] not in ("h1", "h2", "h3"):
                plain += max(0, len(text) - linked)
    held = np.cumsum(held).tolist()
    full = {tag: [k for k, name in enumerate(parser.tags) if name == tag and found[k] < HIDE and held[ends[k]] > held[k]]
            for tag in (*_MAIN, "h1")}
    declared = any(found[k] == PLAIN for tag in _MAIN for k in full[tag])
    titled = declared or any(found[k] == PLAIN for k in full["h1"])

    def frames(element: int) -> bool:
        end, own = ends[element], held[ends[element]] - held[element]
        has = {tag: bisect(places, element) < bisect(places, end - 1) for tag, places in full.items()}
        other = parser.marks[element] == OTHER
        if has["main"] or has["article"] and not other and not declared:
            return True
        # With a title and text of its own outside, a long notice is still a notice.
        return 2 * own > held[-1] and (has["h1"] or not other and not (titled and 10 * plain >= own))

    return _inherited(parser, [PLAIN if mark in (NAMED, OTHER) and frames(k) else mark for k, mark in enumerate(parser.marks)])


def menus(lines: list[tuple[str, int, int, int]], linked: np.ndarray, least: int) -> np.ndarray:
    """Which lines belong to a menu: ``least`` or more in a row that are links with short labels."""
    found = np.zeros(len(lines), bool)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], linked, [0]])))
    for a, b in zip(edges[::2], edges[1::2]):
        found[a:b] = b - a >= least and sum(len(line[0]) for line in lines[a:b]) <= LABEL * (b - a)
    return found


def main_text(html: str | None, share: float = 0.8) -> str:
    """Text of the article of a page, blocks joined by a blank; empty if the page has none.

    ``share`` is how much of the running text an element must hold for the article to lie inside it.
    """
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    parser.finish_line()
    marks = asides(parser)
    lines = [line for line in parser.lines if marks[line[3]] < HIDE]
    lines = [line for line in lines if marks[line[3]] == PLAIN] or lines  # a page that names everything an aside keeps its text
    if not lines:
        return ""
    sizes = np.array([len(line[0]) for line in lines], float)
    linked = np.array([line[2] for line in lines]) > 0.5 * sizes
    ratio = smooth(np.where(linked, 0, sizes) / np.maximum([line[1] for line in lines], 1))
    running = (ratio >= 0.5 * ratio.std()) & ~linked
    running |= ~linked & (sizes >= SENTENCE)
    weight = np.where(running if running.any() else ~linked, sizes, 0)
    held = np.zeros(len(parser.tags))
    np.add.at(held, [line[3] for line in lines], weight)
    for element in range(len(held) - 1, 0, -1):  # children have larger numbers than their parents
        held[parser.parents[element]] += held[element]
    region = _article(parser, held, share)
    inside = np.zeros(len(held), bool)
    inside[region] = True
    for element in range(region + 1, len(held)):
        inside[element] = inside[parser.parents[element]]
    lines = [line for line in lines if inside[line[3]]]
    menu = menus(lines, np.array([line[2] > 0.5 * len(line[0]) for line in lines], int),
                 MENU_INSIDE if parser.tags[region] in _MAIN else MENU)
    return " ".join(line[0] for line, drop in zip(lines, menu)
                    if not drop or line[1] <= 4 and parser.tags[line[3]] in ("p", "h1", "h2", "h3"))


def _article(parser: Lines, held: np.ndarray, share: float) -> int:
    """Number of the element that forms the article: a declared one, else the innermost with all running text."""
    declared = [k for k, tag in enumerate(parser.tags) if tag == "article"] \
        or [k for k, tag in enumerate(parser.tags) if tag == "main"]
    best = max(declared, key=held.__getitem__, default=0)
    if best and held[best] >= 0.5 * sum(held[k] for k in declared if parser.tags[parser.parents[k]] != "article") > 0:
        return best
    region, headings = 0, [k for k, tag in enumerate(parser.tags) if tag == "h1"]
    for element in range(1, len(held)):
        if parser.parents[element] == region and held[element] >= share * held[0] > 0 \
                and held[region] - held[element] < SENTENCE \
                and parser.tags[element] in SCOPES | {"html", "td", "tr", "tbody", "center"}:
            above = [k for k in headings if _within(parser, k, region)]
            if not above or any(_within(parser, k, element) for k in above):
                region = element
    return region


def _within(parser: Lines, element: int, outer: int) -> bool:
    while element > outer:
        element = parser.parents[element]
    return element == outer


def extract(pages: DataFrame, html_column: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of every page as column ``out``; a column of that name is replaced.

    Every row stays, with all other columns. A null or empty page, and one without running text, gives an empty text.
    """
    rows = pages.select([name for name in pages.columns if name != out])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, html_column):
            texts = pa.array([main_text(html) for html in part[html_column].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, out])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), f"`{out}` string"])
    return rows.mapInArrow(run, schema)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    pages = spark.read.parquet(f"{tables.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
