"""Main-text extraction on made-up pages."""

from __future__ import annotations

import pytest

from sluice.llm.html_text import extract, main_text

LINE = "This sentence belongs to the article and is long enough to count as running text, more or less. "
MENU = "<nav><ul>" + "".join(f"<li><a href='/{k}'>Menu {k}</a></li>" for k in range(9)) + "</ul></nav>"


def page(body: str) -> str:
    return (f"<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style></head><body>{MENU}"
            f"<div class='cookie-notice'>We use cookies to make this page work as you expect it to work.</div>{body}"
            f"<div id='comments'><p>{LINE.replace('article', 'reader')}</p></div><footer>Imprint</footer></body></html>")


@pytest.mark.parametrize("tag", ["article", "main", "div", "section"])
def test_article_without_what_surrounds_it(tag):
    html = page(f"<{tag}><h1>A &amp; B</h1><p>{LINE}<b>bold</b>\n  text</p><p>Short.</p><p>{LINE}</p></{tag}>")
    assert main_text(html) == f"A & B {LINE}bold text Short. {LINE}".strip()


def test_unclosed_paragraphs_and_scripts():
    html = page(f"<article><p>{LINE}<p>{LINE}<script>var a = '<p>no</p>';</script><ul><li>one<li>two</ul></article>")
    assert main_text(html) == f"{LINE}{LINE}one two"


@pytest.mark.parametrize("html", [None, "", "<", "<html></html>", "<script>var a;</script>", MENU])
def test_pages_without_text(html):
    assert main_text(html).strip("<") == ""


@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize("frame", ["form id='aspnetForm'", "div class='layout has-sidebar'"])
def test_article_in_a_frame_that_looks_like_an_aside(frame, tag):
    html = (f"<body><p>Welcome</p><{frame}>{MENU}<{tag}><h1>Title</h1><p>{LINE}</p><p>{LINE}</p></{tag}>"
            f"<div class='sidebar'><p>Weather</p></div></{frame.split()[0]}></body>")
    assert main_text(html).removeprefix("Welcome ") == f"Title {LINE}{LINE}".strip()


def test_long_comments_are_not_the_article():
    html = f"<div><h1>Title</h1><p>{LINE}</p></div><div id='comments'>" + f"<article><p>{LINE}</p></article>" * 9 + "</div>"
    assert main_text(html) == f"Title {LINE}".strip()


def test_short_second_section_stays():
    html = page(f"<div><div><h2>One</h2>{f'<p>{LINE * 9}</p>' * 9}</div><div><h2>Two</h2><p>{LINE}</p></div></div>")
    assert main_text(html) == f"One {LINE * 81}Two {LINE}".strip()


def test_links_inside_the_article_stay_but_menus_go():
    links = ["Long title of the first work cited, 2001", "Long title of the second work cited, 2002", "And a third one, 2003"]
    items = "".join(f"<li><a href='/'>{link}</a></li>" for link in links)
    html = page(f"<article><p>{LINE}</p><ul>{items}</ul><p>{LINE}</p><table><tr><td><a href='/'>Source</a></td></tr></table>"
                f"<p>{LINE}</p>{MENU.replace('nav', 'div')}</article>")
    assert main_text(html) == f"{LINE}{' '.join(links)} {LINE}Source {LINE}".strip()


@pytest.mark.parametrize("tag", ["article", "div"])
def test_headings_and_inline_elements_stay_whatever_they_are_called(tag):
    html = page(f"<{tag}><h1>Title</h1><p>{LINE}</p><h2 id='related-work'>Related work</h2><p>{LINE}</p><h3 id='search' "
                f"class='search'>Search</h3><section id='comments-on-the-method'><p>We met <a class='social' href='/a'>Anna</a> "
                f"and <span class='popular'>Bob</span> there.</p><p>{LINE}</p></section></{tag}>")
    assert main_text(html) == f"Title {LINE}Related work {LINE}Search We met Anna and Bob there. {LINE}".strip()


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("anchor", ["<a name=top>", "<p><a href='#top'></p>", "<a name=top></a>"])
def test_unclosed_anchor_is_no_link(tag, anchor):
    parts = " ".join(f"{k} spoons" for k in range(4))
    items = "".join(f"<li>{k} spoons</li>" for k in range(4))
    html = (f"<html><body>{anchor}<div class='masthead'>Site name</div><{tag}><h1>Title</h1><ul>{items}</ul><p>{LINE}</p><p>{LINE}</p>"
            f"</{tag}><div class='footer'>Imprint</div></body></html>")
    assert main_text(html) == f"Title {parts} {LINE}{LINE}".strip()


def test_short_list_of_links_in_the_article_stays():
    items = "".join(f"<li><a href='/{name}'>{name}</a></li>" for name in ("Anna", "Bob", "Carl"))
    assert main_text(page(f"<article><p>{LINE}</p><ul>{items}</ul><p>{LINE}</p></article>")) == f"{LINE}Anna Bob Carl {LINE}".strip()


def test_deep_and_long_pages():
    assert main_text("<div>" * 20_000 + LINE) == LINE.strip()
    many = "<article>" + f"<p>{LINE}</p>" * 20_000 + "</article>"
    assert main_text(page(many)) == (LINE * 20_000).strip()


def test_rows_and_columns_stay(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, f"<p>{LINE}</p>", None), (2, "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = extract(pages).collect()
    assert sorted(row.text for row in got) == ["", "", "", LINE.strip()]
    assert extract(pages.limit(0)).count() == 0
