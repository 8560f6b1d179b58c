"""Tests that HTML extraction keeps the full article and drops boilerplate, on synthetic pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderhouse.llm.html_text import extract_main_text, main_text
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    generate_prose,
    collect_sorted_tuples,
)

FIRST = generate_prose(60, 1)
SECOND = generate_prose(50, 2)
OTHER = generate_prose(70, 3)
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
ARTICLE = f"<h1>Title</h1><p>{FIRST}<p>In short.</p><h2>More</h2><p>{SECOND}</p><p>The end.</p>"
EXPECTED = f"Title {FIRST} In short. More {SECOND} The end."
KEYWORDS = "cheap flights hotels cars deals offers tickets cruises insurance visas tours trains"
HTML_FRAGMENTS = [*"<>/![]-&#;=\"' ax", "<p>", "</p>", "<a href>", "<nav>", "<![", "<b"]

LAYOUTS = {
    "semantic tags": f"""<header><p>{OTHER}</p></header><nav><ul>{MENU}</ul></nav>
        <main><article>{ARTICLE}<footer>Filed under news</footer></article>
        <section id="comments"><article><p>{OTHER}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><form><p>{OTHER}</p></form><footer>{OTHER}</footer>""",
    "class names": f"""<div class="siteHeader">{OTHER}</div><div class="cookie-bar">{OTHER}</div>
        <div class="wrap has-sidebar"><div class="post-body">{ARTICLE}
        <div class="ad">Buy</div></div>
        <div id="sidebar"><p>{OTHER}</p></div></div><div class="comment"><p>{OTHER}</p></div>""",
    "no hints": f"""<div><ul>{MENU}</ul></div><div>{KEYWORDS}</div><div>{ARTICLE}</div>
        <div><h3>Read on</h3><ul>{MENU}</ul></div><div>© A publisher</div>""",
    "table": f"<table><tr><td><ul>{MENU}</ul><td>{ARTICLE}<tr><td>© A publisher</table>",
    "form around the page": f"<form><p class=menu>{OTHER}</p><article>{ARTICLE}</article></form>",
    "header and links inside": f"""<article><header><h1>Title</h1><p>By someone, today</p></header>
        {ARTICLE.removeprefix("<h1>Title</h1>")}<h3>See also</h3><ul>{MENU}</ul></article>""",
    "title before the article": f"""<div>{OTHER}</div><h1>Title</h1>
        <div id="content">{ARTICLE.removeprefix("<h1>Title</h1>")}</div>""",
    "text beside the article": f"<main><div>{OTHER}</div><article>{ARTICLE}</article></main>",
    "teasers as articles": f"""<main><div>{ARTICLE}</div></main>
        <div><article><a href="/x">Next story</a><p>A teaser of it.</p></article></div>""",
    "furniture's name around the page": f"""<div class="page ads-enabled"><nav>{MENU}</nav>
        <article>{ARTICLE}<div class="ad">{OTHER}</div></article></div><aside>{OTHER}</aside>""",
    "furniture's name on the article": f"""<article class="post comments-open">{ARTICLE}</article>
        <div class="comments"><p>{OTHER}</p></div>""",
    "comments without a name": f"""<div>{ARTICLE}</div>
        <div><h2>2 Comments</h2><div><h4>Kim</h4><p>{OTHER}</div><div><p>{OTHER}</div></div>""",
    "comments within the article": f"""<article>{ARTICLE}
        <section><h3>Kommentare (1)</h3><p>{OTHER}</p></section></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_same_article_from_every_layout(layout):
    head = '<title>Tab</title><style>p{}</style><script>var end = "</p>";</script>'
    assert (
        main_text(f"<!DOCTYPE html><html><head>{head}</head><body>{LAYOUTS[layout]}")
        == EXPECTED
    )


def test_keeps_article_section_titled_comments():
    page = f"<article><h1>Title</h1><p>{FIRST}</p><h2>Comments</h2><p>{SECOND}</p></article>"
    assert main_text(page) == f"Title {FIRST} Comments {SECOND}"


def test_boilerplate_only_page_returns_empty_text():
    assert (
        main_text(
            f"<aside><h1>Offers</h1><p>{OTHER}</p></aside><footer>{OTHER}</footer>"
        )
        == ""
    )


def test_handles_entities_whitespace_and_inline_markup():
    body = "<p> Caf&eacute; &amp;lt; <b>bo</b>ld<!-- no -->&#33;\n\tx<br>y&nbsp;z <i hidden>no</i>"
    assert (
        main_text(f"<article>{body}<p>1 < 2</article>") == "Café &lt; bold! x y z 1 < 2"
    )


def test_short_block_inherits_label_from_nearest_classified_neighbours():
    links = f"<ul>{MENU}</ul>"
    blocks = [
        "Above",
        links,
        "Between",
        FIRST,
        "One",
        "Two",
        SECOND,
        "After",
        links,
        "Below",
    ]
    assert (
        main_text("".join(f"<div>{block}</div>" for block in blocks))
        == f"{FIRST} One Two {SECOND}"
    )


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    text = main_text("<article>" + "".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    long_html = f"<p>{FIRST}</p>" * 3000
    nested_html = "<div>" * 20_000 + FIRST
    rows = [
        (1, None),
        (2, ""),
        (3, f"<ul>{MENU}"),
        (4, long_html),
        (None, nested_html),
        (None, nested_html),
    ]
    pages_df = create_documents_df(spark, rows, "page_id long, html string").selectExpr(
        "*", "1 AS text"
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, " ".join([FIRST] * 3000)),
        (None, FIRST),
        (None, FIRST),
    ]
    assert collect_sorted_tuples(
        extract_main_text(pages_df), "page_id", "text"
    ) == sort_rows(expected)
