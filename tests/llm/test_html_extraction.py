"""Tests for main-text extraction, using synthetic pages in several markup styles."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.html_extraction import extract_main_text, main_text
from blotter.llm.jobs import page_texts
from tests.llm.support import assert_columns_preserved, generate_text, records, stored
from tests.support import get_executed_plan

ONE, TWO, THREE, CHATTER = (
    " ".join(generate_text(seed, 60).split()) for seed in range(4)
)
ARTICLE_HTML = f"<h1>Headline</h1><p>{ONE}</p><p>Short.</p><h2>Part two</h2><p>{TWO}</p><p>{THREE}</p>"
EXPECTED = f"Headline {ONE} Short. Part two {TWO} {THREE}"
LINKS = "".join(f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(12))
BODY = ARTICLE_HTML.removeprefix("<h1>Headline</h1>")

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{ARTICLE_HTML}
        <aside>{CHATTER}</aside><footer>Filed under things.</footer></article>
        <section id="comments"><article><p>{CHATTER * 9}</p></article></section></main>""",
    "named boxes": f"""<div class="cookie-notice"><p>{CHATTER}</p></div><div id="content">
        <div class="post">{ARTICLE_HTML}<div class="adSlot">Buy now, or later.</div></div>
        <div class="comment-list"><p>{CHATTER * 9}</p></div></div><div id="footer">Rights.</div>""",
    "unnamed boxes": f"""<div class="a1"><ul>{LINKS}</ul></div><div class="b">We use cookies.</div>
        <div class="c"><div class="d">{ARTICLE_HTML}</div><div class="e"><h3>More</h3>
        <p>A teaser, brief.</p></div></div><div class="f"><p>Copyright, the site.</p></div>""",
    "unnamed comments": f"""<div class="c"><div class="d">{ARTICLE_HTML}</div><div class="e">
        {f'<div class="f"><b>someone</b><p>{CHATTER}</p></div>' * 6}</div></div>""",
    "bare boxes": f"""<div>We use cookies, sorry.</div><div>{ARTICLE_HTML}</div><div><p>{CHATTER}</p></div>
        <div><p>Copyright, the site.</p></div>""",
    "a box per paragraph": f"""<div><div><h1>Headline</h1></div>
        <div>{re.sub("p>|h2>", "div>", BODY)}</div></div><div>Copyright, the site.</div>""",
    "two parts": f"""<div id="main"><header><h1>Site</h1></header><div class="x">
        {ARTICLE_HTML.replace("<h2>", '</div><div class="promo">Buy it.</div><div class="y"><h2>')}
        </div></div><div>Copyright, the site.</div>""",
    "misleading name": f"""<div class="side-padding">{ARTICLE_HTML}</div><footer>{CHATTER}</footer>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<td>Our offer, today.
        <tr><td>Copyright, the site.</table>""",
    "headline apart": f"""<div><div class="x"><h1>Headline</h1><div class="y">{BODY}</div></div>
        </div><div class="z">Copyright, the site.</div>""",
    "article header": f"""<article><header><h1><a href="/">Headline</a></h1><p>By someone</p>
        </header><div>{BODY}</div><ul>{LINKS}</ul></article><div><p>{CHATTER * 9}</p></div>""",
    "body beside the article": f"""<article><h1>Headline</h1></article><div class="x">{BODY}</div>
        <div>Copyright, the site.</div>""",
    "unnamed advert in the article": f"""<article>{ARTICLE_HTML}<div class="x">Buy now, or later.</div>
        <div class="y"><p>Nice post!</p></div></article>""",
    "boxes in the article": f"""<article><h1>Headline</h1><div class="x"><p>{ONE}</p></div>
        <div class="y"><ul><li>Short.</ul></div><section><h2>Part two</h2><p>{TWO}</p>
        <p>{THREE}</p></section></article>""",
    "form around all": f"""<form><div class="layout-sidebar"><div class="main">{ARTICLE_HTML}</div>
        <div class="sidebar">{CHATTER}</div></div></form>""",
    "hidden things": f"""<head><title>Title</title><style>p {{}}</style></head><article>{ARTICLE_HTML}
        <script>var end = "</article>";</script><!-- note --><p hidden>{CHATTER}</p><form><p>Name:
        <input></p></form><div style="display: none">{CHATTER}</div>
        <button>Like</button></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == EXPECTED
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; b&#x1F600; &lt;i&gt;\n\t c&nbsp;</p>", "a &amp; b😀 <i> c"),
        (
            "<p>un<b>break</b>able<br>line<p><b>open<p>next",
            "unbreakable line open next",
        ),
        (
            "<article><p>See <a href=x>this</a>.<ul><li>one<li>two</ul></article>",
            "See this. one two",
        ),
        (f"<div class=ad>{CHATTER}</div><article><p>Tiny</p></article>", "Tiny"),
        ("<div><p>A table.</p><table><tr><td>1<td>2</table></div>", "A table. 1 2"),
        ("no markup </div> at all", "no markup at all"),
        (f"<nav>{LINKS}</nav><footer>{CHATTER}</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(8),
)
def test_strips_markup_and_normalizes_whitespace(page, text):
    assert main_text(page) == text


FRAGMENTS = (
    "< > </ <! <![ <? & &#x ; <p> </p> <a> </a> <li> <td> <tr> <h1> <header> <article> <br/> x"
).split()


@settings(max_examples=400, database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*FRAGMENTS, " ", "<script>", "<div class>", "</div>", "<button>"]
        )
    )
)
def test_arbitrary_markup_yields_normalized_whitespace(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = records(extract_main_text(odd_docs.withColumn("html", odd_docs.text)))
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert row["text"] == " ".join((row["html"] or "").split())
        assert row["n_chars"] == len(row["text"])
    assert_columns_preserved(rows, set())
    assert records(extract_main_text(no_docs, html_column="text")) == []


def test_job_extracts_article_from_each_page(spark, corpus):
    result_df = page_texts(spark, corpus)
    assert "Exchange" not in get_executed_plan(result_df)
    pages = sorted(stored(corpus, "pages"), key=lambda page: page["page_id"])
    for page, row in zip(pages, records(result_df, "page_id"), strict=True):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]+>", " ", article)).split())
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            text,
            len(text),
        )
