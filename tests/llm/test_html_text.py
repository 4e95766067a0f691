"""Tests for main-text extraction from HTML. All pages, comments and notices are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oxywarn.llm.html_text import (
    extract_page_text,
    extract_main_text,
    gaussian_smooth,
    upper_cluster_mask,
)
from tests.llm.corpora import make_documents, sorted_rows

FIRST = "The river rose through the night, and by morning the lower town stood in brown water."
LAST = "Engineers expect the bridge to open again within a week, if no more rain falls upstream."
ARTICLE = f"Flood\n{FIRST}\nYes.\n{LAST}"
BODY = f"<p>{FIRST}</p><p>Yes.</p><p>{LAST}</p>"
LINKS = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(6)) + "</ul>"
)
COMMENT = "I lived there for years and never saw anything like it, they should have built a dam."

PAGES = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><div class=ad>Buy boats today.</div>"
        f"<article><h1>Flood</h1>{BODY}</article><aside>{COMMENT}</aside><footer>Imprint</footer>"
    ),
    "unmarked": (
        f"<div class=a1>{LINKS}</div><div class=b2><span>We use cookies.</span></div>"
        f"<div class=c3><h1>Flood</h1>{BODY}</div><div class=d4>{LINKS}</div><div>© Site</div>"
    ),
    "unmarked comments": (
        f"<div class=c3><h1>Flood</h1>{BODY}</div><div class=e5>"
        + f"<div class=f6><div><a href=/u>sam</a></div><p>{COMMENT}</p></div>" * 3
    ),
    "long unmarked comments": (
        f"<div class=c3><h1>Flood</h1>{BODY}</div><div class=e5>"
        + f"<p>{COMMENT * 3}</p>" * 4
    ),
    "comments longer than the article": (
        f"<main><article><h1>Flood</h1>{BODY}<section id=readerComments>"
        + f"<article><p>{COMMENT * 4}</p></article>" * 5
    ),
    "furniture inside the article": (
        f"<article><header><h1>Flood</h1><p>By a reporter</p></header><p>{FIRST}</p>"
        f"<div class='ad-slot'>{COMMENT}</div><p>Yes.</p><script>var p = '<p>x</p>';</script>"
        f"<form><label>Your address</label></form><p hidden>x<p>{LAST}</p>{LINKS}</article>"
    ),
    "layout table": (
        f"<table><tr><td>{LINKS}<td><h1>Flood</h1>{FIRST}<br><br>Yes.<br>{LAST}"
        "<tr><td><a href=/>Home</a> | <a href=/c>Contact</a></table>"
    ),
    "title outside": f"{LINKS}<h1>Flood</h1><div class=share>Share</div><div>{BODY}</div>{LINKS}",
    "sections": (
        f"{LINKS}<section><h1>Flood</h1><p>{FIRST}<p>Yes.</section><section><p>{LAST}</section>"
    ),
    "divs as paragraphs": (
        f"{LINKS}<div id=x><h1>Flood</h1><div>{FIRST}</div><div>Yes.</div><div>{LAST}</div></div>"
    ),
    "wrapped in a form": (
        f"<body class=sidebar><form><div class='has-comments content-sidebar'><nav>{LINKS}</nav>"
        f"<div><h1>Flood</h1>{BODY}</div></div></form>"
    ),
    "broken": f"<title></title></div><article><h1>Flood</h1><p><b>{FIRST}<br><p>Yes.<p>{LAST}<a hr",
}

MARKUP_FRAGMENTS = (
    "<p> </p> <div> </div> <li> <td> <a href=x> </a> <br> <h1> <article> <nav> <form> <script> "
    "</script> <!-- --> <![ <![if]> <! <? </ < > &amp; &#x110000; &# &#0; text <span/>"
).split()


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_text(layout):
    assert extract_page_text(PAGES[layout]) == ARTICLE


@pytest.mark.parametrize("menu", ["", LINKS], ids=["bare", "menus"])
@pytest.mark.parametrize("sizes", [(2, 5), (5, 2)])
@pytest.mark.parametrize(
    "layout",
    [
        "<h1>Flood</h1><div class=intro>{}</div><div class=body>{}</div>",
        "<div class=intro><h1>Flood</h1>{}</div><div class=body>{}</div>",
        "<h1>Flood</h1><div>{}</div><div>{}</div>",
        "<div><h1>Flood</h1>{}</div><div>{}</div>",
        "<h1>Flood</h1><div class=a1>{}</div><div class=ad>Buy boats.</div><div class=b2>{}</div>",
        "<h1>Flood</h1><div class=a1><div>{}</div></div><section><div>{}</div></section>",
    ],
)
def test_extracts_full_article_split_across_containers(layout, sizes, menu):
    page = layout.format(f"<p>{FIRST}</p>" * sizes[0], f"<p>{LAST}</p>" * sizes[1])
    expected = ["Flood", *[FIRST] * sizes[0], *[LAST] * sizes[1]]
    assert extract_page_text(menu + page + menu).split("\n") == expected


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<p> Fish\n&amp;\t<i>chi</i>ps&nbsp;&#8364;5 &lt;b&gt; <a href=x>here</a></p><p>R&D"
    assert extract_page_text(page) == "Fish & chips €5 <b> here\nR&D"


def test_boilerplate_only_page_returns_empty_text():
    page = f"<div id=top class=header><h1>Site</h1><p>News</div>{LINKS}<form><p>{COMMENT}</form>"
    assert extract_page_text(page) == ""


def test_oversized_character_reference_decodes_to_replacement_character():
    assert extract_page_text(f"<p>a&#{'9' * 5000};b") == "a\ufffdb"


def test_smoothing_and_clustering():
    np.testing.assert_allclose(gaussian_smooth(np.full(3, 4.0), 1), 4)
    values = gaussian_smooth(np.array([0, 0, 0, 0, 9, 9, 0, 9, 9, 0, 0, 0, 0.0]), 1)
    assert list(np.flatnonzero(upper_cluster_mask(values))) == [4, 5, 6, 7, 8]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_arbitrary_markup_produces_trimmed_lines(page):
    text = extract_page_text(page)
    assert text == "" or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extract_main_text_handles_edge_cases(spark):
    large_page = "<div>" * 3000 + f"<p>{FIRST}</p>" * 5000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{FIRST}</nav>"),
        (None, BODY),
        (None, BODY),
        (4, large_page),
    ]
    expected = ["", "", "", ARTICLE[6:], ARTICLE[6:], "\n".join([FIRST] * 5000)]
    result_df = make_documents(spark, rows).select("doc_id", extract_main_text("text"))
    assert sorted_rows(result_df) == sorted_rows(
        (row[0], text) for row, text in zip(rows, expected)
    )
    assert make_documents(spark, []).select(extract_main_text("text")).isEmpty()
