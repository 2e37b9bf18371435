"""Test main-text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rimewatch.llm import queries
from rimewatch.llm.page_layout import Page
from rimewatch.llm.site_templates import extract_main_text
from rimewatch.partitioning import joins
from tests.llm.corpora import (
    sort_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)

ARTICLE_TEXT = (
    "The cold store kept its temperature all night, and nobody had to come in."
)


def make_pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


@pytest.mark.parametrize(
    "markup, text",
    [
        ("", ""),
        ("no markup, 1 < 2 & 3 > 2", "no markup, 1 < 2 & 3 > 2"),
        (
            "<p>un<b>bro</b>ken<br>line<p> two\n\t words <li>a<li>b",
            "unbroken line two words a b",
        ),
        ("<p>&lt;i&gt; &amp;amp; &#233;&#x1F9CA; &am", "<i> &amp; é🧊 &am"),
        (
            '<head><title>T</title><SCRIPT>x="</p>"</Script><p title="a>b">in<!-- <p>no -->',
            "in",
        ),
        ("<p>kept<script>never closed <p>lost", "kept"),
        (
            "<header>Site</header><nav>Home</nav>body<aside>More</aside><footer>End",
            "body",
        ),
        (
            '<div class="cookie-notice">Yes?</div><p class="download headline">ok</p>',
            "ok",
        ),
        (
            '<div role="navigation">x</div><p hidden>x</p><p style="display: none">x</p>y',
            "y",
        ),
        (
            '<div class="has-sidebar"><h2 id="related-work">Related work</h2></div>',
            "Related work",
        ),
        (
            '<div class="page-with-menu"><pre>x <span class="comment">// y</span></pre>',
            "x // y",
        ),
        (
            "<div><h1>A rather long title</h1></div><p>Short.",
            "A rather long title Short.",
        ),
        (
            f"<form><h1>Title</h1><p>{ARTICLE_TEXT}</p></form><form>Search</form>",
            f"Title {ARTICLE_TEXT}",
        ),
        (
            f"<nav>never closed<article><h1>Title</h1><p>{ARTICLE_TEXT}</article>",
            f"Title {ARTICLE_TEXT}",
        ),
        (
            f"<article><header><h1>Title</h1>By us</header>{ARTICLE_TEXT}<div class=ad>Buy</div>End"
            '<section id="userComments"><article>First!</article></section></article>Other',
            f"Title {ARTICLE_TEXT} End",
        ),
        (
            f"<div><a href=/>Home</a> | <a href=/a>About us</a></div><p>{ARTICLE_TEXT}",
            ARTICLE_TEXT,
        ),
        (
            f"<div>Promo</div><div><h1>Title</h1><p>{ARTICLE_TEXT}</div><div>Later</div>",
            f"Title {ARTICLE_TEXT}",
        ),
    ],
)
def test_extracts_main_text_from_single_page(markup, text):
    assert Page(markup).main_text() == text


@pytest.mark.parametrize(
    "part", ["<div>", "<b><p>", "</x>", '<a b="', "<!--", "<", "&#1", "9"]
)
def test_handles_pathologically_repeated_markup(part):
    assert Page("<p>start&#" + part * 50_000).main_text().startswith("start")


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.from_regex(r"</?(p|div|b|li|ul|td|tr|table|br|h2)>|[xyz]", fullmatch=True)
    )
)
def test_misnested_tags_keep_all_text_in_order(parts):
    text = "".join(part for part in parts if len(part) == 1)
    assert Page("".join(parts)).main_text().replace(" ", "") == text


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, markup in read_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(
            split_words(html.unescape(re.sub("<[^>]*>", " ", article)), lower=False)
        )
        expected.append((page_id, url, text, len(text)))
    assert sort_rows(queries.page_texts(spark, medium_dir)) == sort_rows(expected)


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1])
def test_detects_unmarked_boilerplate_by_frequency(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    tagline, cases = "Cold news daily", []
    for n in range(10):
        body = generate_text(n, 20)
        boilerplate = f'<div data-page="{n}"><p>Cold <i>news</i> daily</p></div>'
        host = ("http://A.example", "https://user@a.example:8080")[n % 2]
        cases.append(
            (f"{host}/{n}", f"{boilerplate}<p>{body} <i>news</i></p>", f"{body} news")
        )
        quote = ("", "Often quoted")[n < 7]
        article_html = f"<article><p>{body}<p>{quote}<p>Please subscribe</article>"
        cases.append((f"http://b.example/{n}", article_html, f"{body} {quote}".strip()))
        cases.append(
            (
                f"http://mirror.example/{n}",
                f"<nav>{n}</nav><p>{ARTICLE_TEXT}",
                ARTICLE_TEXT,
            )
        )
    for url in ("http://other.example/", "no url", None):
        cases.append(
            (url, f"{boilerplate}<p>{ARTICLE_TEXT}", f"{tagline} {ARTICLE_TEXT}")
        )
    cases += [
        ("http://a.example/none", None, ""),
        ("http://a.example/🧊", "<p>🧊", "🧊"),
    ]

    rows = [(n or None, *case) for n, case in enumerate(cases)]
    rows += rows[:3]
    extracted_df = extract_main_text(
        with_conflicting_columns(make_pages(spark, [row[:3] for row in rows]))
    )
    assert sort_rows(extracted_df) == sort_rows(
        (n, url, text, len(text)) for n, url, _, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages(spark, [])).isEmpty()


def test_keeps_title_from_header_inside_main_element():
    site_header = "<header><h1>Site</h1></header>"
    main_element = (
        "<main><header><h1>Title</h1><p>Posted today</header><p>The story.</main>"
    )
    assert Page(site_header + main_element).main_text() == "Title The story."
