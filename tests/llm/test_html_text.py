"""Tests for main-text extraction on synthetic HTML pages, some deliberately malformed."""

import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwatch.llm.html_text import (
    TextDensityConfig,
    extract,
    extract_main_text,
    find_content_spans,
)
from millwatch.llm.tables import PAGES
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_prose, table, add_clashing_columns

FIRST, SECOND, OTHER = (make_prose(seed, 60, 60) for seed in range(3))
MENU_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{i}'>Section {i}</a> |" for i in range(40))
    + "</ul>"
)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<p>Short.<p>{SECOND}<p>End."
ARTICLE_TEXT = f"Title\n\n{FIRST}\n\nShort.\n\n{SECOND}\n\nEnd."
TAG_SOUP = "<p> </p> <div> </div> <li> <td> <article> <nav> </nav> <a> <hr> <b> </b> x < '".split()

LAYOUTS = {
    "marked up": f"<header>{OTHER}</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{OTHER}</aside><p>{OTHER}",
    "named": f"""<body class="sidebar"><div id=siteHeader>{OTHER}</div><div class='cookie-notice'>{OTHER}</div>
        <div class="post has-sidebar">{ARTICLE_HTML}</div><section id="comments"><article>{OTHER}</article></section>
        <form><p>{OTHER}</p></form><div role="contentinfo">{OTHER}</div>""",
    "bare": f"<div><div>{MENU_HTML}</div><div>Buy it now</div><div>{ARTICLE_HTML}</div><div>All rights reserved</div></div>",
    "wordy": f"<div><p>{OTHER[:220]}</div>{MENU_HTML}<div>{ARTICLE_HTML}</div><div><div>Ann</div><p>{OTHER[:220]}</div>",
    "wrapped": f"<form><div class='sidebar-left'><article>{ARTICLE_HTML}</article><aside>{OTHER}</aside></div></form>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>Weather: fair</table>Contact us",
    "title apart": f"<div>{MENU_HTML}</div><div><h1>Title</h1></div><div><div>{ARTICLE_HTML.partition('</h1>')[2]}</div></div>",
    "interrupted": f"""<main><p>Back</p><article><header><h1><a href=#>Title</a></h1></header><section><p>{FIRST}</p>
        </section><div class=ad><p>{OTHER}</div><p>Short.<button>Like</button></p><p hidden>{OTHER}<blockquote>{SECOND}
        </blockquote><aside>{OTHER}</aside><div><div><p>End.</p></div></div><footer>Tags</footer></article></main>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_main_text(
            f"<!DOCTYPE html><head><title>{OTHER}</title>{LAYOUTS[layout]}"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x4E2D;\n\t c &lt;p&gt;", "a &lt; b é中 c <p>"),
        (
            "<P>un<b>broken</b><br>word</P><script>document.write('<p>no</p>')</SCRIPT>",
            "unbroken word",
        ),
        (
            "<p title='a > b'>1 < 2<!-- <p>no --><style>p {}</style></div></b><p>next<!-- cut off",
            "1 < 2\n\nnext",
        ),
        ("<p><svg><title/><path/></svg>icon<img src=x><a href='cut off", "icon"),
        (f"plain &#{'9' * 5000};", "plain �"),
        (f"<nav>{OTHER}</nav>{MENU_HTML}", ""),
    ],
    ids=[
        "references",
        "inline",
        "comments",
        "self-closing",
        "huge reference",
        "no article",
    ],
)
def test_strips_markup_and_decodes_entities(page, text):
    assert extract_main_text(page) == text


def test_content_spans_follow_text_density_peaks():
    lengths = np.array(
        [30, 0, 0, 0, 5, 0, 400, 3, 0, 0, 0, 9, 0, 0, 0, 150, 100, 4, 0, 0, 0, 90]
    )
    assert find_content_spans(lengths, TextDensityConfig()) == [(4, 8), (15, 18)]
    assert find_content_spans(lengths, TextDensityConfig(min_share=0.7)) == [(4, 8)]


@pytest.mark.parametrize(
    "piece",
    ["<div>", "</div>", "<a b='", '<a b="c', "<!--", "<script ", "<", "&", "<p><b>x"],
)
def test_pathological_markup_takes_linear_time(piece):
    start_time = time.process_time()
    extract_main_text(piece * 50_000)
    assert time.process_time() - start_time < 5


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(TAG_SOUP)))
def test_tag_soup_produces_whitespace_normalized_blocks(fragments):
    text = extract_main_text("".join(fragments))
    assert text == "\n\n".join(" ".join(block.split()) for block in text.split("\n\n"))


def test_extracts_text_for_every_row(spark):
    long_page = "<article>" + f"<p>{FIRST}</p>" * 3000
    rows = [
        (1, "a", LAYOUTS["bare"]),
        (1, "a", LAYOUTS["bare"]),
        (None, None, None),
        (2, "b", ""),
        (3, "c", long_page),
    ]
    expected_texts = [ARTICLE_TEXT, ARTICLE_TEXT, "", "", "\n\n".join([FIRST] * 3000)]
    actual = extract(add_clashing_columns(table(spark, PAGES, rows)))
    assert_same_rows(
        actual, [(*row[:2], text) for row, text in zip(rows, expected_texts)]
    )
    assert extract(table(spark, PAGES, [])).collect() == []
