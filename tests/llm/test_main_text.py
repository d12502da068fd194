"""Tests for extracting article text from HTML. All pages, including the malformed ones, are synthetic test data."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpus import add_conflicting_columns, prose, sample_rows
from tillbook.llm import jobs
from tillbook.llm.main_text import extract, main_text

FIRST = prose(1, 60)
SECOND = prose(2, 50)
NOISE = prose(3, 200)
LINKS = "".join(
    f'<li><a href="/{number}">{prose(number, 12)}</a>' for number in range(10, 30)
)
FRAGMENTS = (
    "<p> </p> <div> </div> <li> <a href=x> <article> <td> <nav> < > & ' x".split()
)

LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article><header><h1>Title</h1></header><p>{FIRST}<p>Ok."
    f"<aside>{NOISE}</aside><p>{SECOND}</p><footer>{NOISE}</footer></article><form><p>{NOISE}</form>",
    f'<div class="page has-sidebar"><div id="cookieNotice">{NOISE}</div><div class="post"><h1>Title</h1><p>{FIRST}</p>'
    f'<div class="ad">Buy</div><p>Ok.</p><p>{SECOND}</p></div>'
    f'<div id="comments"><article><p>{NOISE}</article></div></div>',
    f"<div><div><ul>{LINKS}</ul></div><div><h1>Title</h1><div><p>{FIRST}</p><p>Ok.</p><ul>{LINKS}</ul></div>"
    f"<p>{SECOND}</p></div><div>All rights reserved, for now.</div></div>",
    f"<table><tr><td><ul>{LINKS}</ul><td><h2>Title</h2>{FIRST}<br><br>Ok.<br>{SECOND}<tr><td>Imprint</table>",
    f"<article><h1>Title</h1><section><p>{FIRST}</section><section><p>Ok.</section><div><div>{SECOND}</div></div>",
    f"<form><main><h1>Title</h1><ul><li>{FIRST}<li>Ok.</ul><p hidden>{NOISE}<p style='display: none'>{NOISE}"
    f"<blockquote><p>{SECOND}</blockquote></main><p>{NOISE}</form>",
    f"<div><h1>Title</h1><div><p>{FIRST}</p></div><div><p>Ok.</p></div><div><p>{SECOND}</p></div></div>"
    f"<ul>{LINKS}</ul>",
    f"<div><h1>Title</h1><div>{FIRST}</div><div>Ok.</div><div>{SECOND}</div></div><div><ul>{LINKS}</ul></div>",
    f"<div><h1>Title</h1><p>{FIRST}<p>Ok.<p>{SECOND}</div><h2>Replies</h2><div>{f'<div><p>{SECOND}</div>' * 3}</div>",
    f"<form><p>{NOISE}</p><article><h1>Title</h1><p>{FIRST}<p>Ok.<form><p>{NOISE}</form><p>{SECOND}</article>"
    f"<div class=comments><article><p>{NOISE}</article></div></form>",
    f'<div class="content-sidebar-wrap"><div role="main" class="beside-sidebar"><h1>Title</h1><p>{FIRST}<p>Ok.'
    f'<p>{SECOND}</div><div data-role="main"><p>{NOISE}</div></div>',
]


@pytest.mark.parametrize("page", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_each_layout(page):
    head = "<!DOCTYPE html><html><head><title>Site</title></head><body>"
    assert extract(head + page) == f"Title\n{FIRST}\nOk.\n{SECOND}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;&#x1F600; &copy &bogus;</p>",
            "a &lt; b é😀 © &bogus;",
        ),
        (
            "<P>un<b>bro</B>ken \n\t words <a href=x title='1 > 0'>linked</a></P>",
            "unbroken words linked",
        ),
        (
            '<script>x = "<p>no</p>"</script><STYLE>p {}</STYLE><!-- <p>no</p> --><p>1 < 2 <3</p>',
            "1 < 2 <3",
        ),
        ("<p>kept</div></b><p>too<script>never closed", "kept\ntoo"),
        ("plain text", "plain text"),
        (f"<nav>{LINKS}</nav><div class=ad>Buy</div>", ""),
        (f"<ul>{LINKS}</ul>", ""),
    ],
)
def test_strips_markup_decodes_entities_and_normalises_whitespace(page, text):
    assert extract(page) == text


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b>", "</p>", "<li><i>", "<a b='", "<", "<!--", "&#1", "9", "<a "],
)
def test_parses_large_malformed_page_in_linear_time(piece):
    assert extract(f"<article><p>{FIRST}</p></article>&#" + piece * 60_000) == FIRST


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text()))
def test_normalises_whitespace_for_arbitrary_input(fragments):
    text = extract("".join(fragments))
    assert all(line == " ".join(line.split()) for line in text.split("\n"))


def test_handles_null_empty_and_duplicate_pages(spark):
    pages_df = add_conflicting_columns(
        spark.createDataFrame([(None,), ("",), ("<p>a",), ("<p>a",)], "html string")
    )
    assert_rows_equal(
        pages_df.select(main_text("html")), [("",), ("",), ("a",), ("a",)]
    )
    assert pages_df.limit(0).select(main_text("html")).isEmpty()


def test_extracts_full_article_from_sample_pages(spark, sample_dir):
    expected = []
    for page in sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block).split())
                    for block in re.split("<[^>]*>", article)
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(jobs.extract_main_text(spark, sample_dir), expected)
