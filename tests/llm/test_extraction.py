"""Test HTML block parsing and main text extraction on unseen layouts. All pages are synthetic."""

import time

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gustline.llm.decision_tree import Split, fit_tree
from gustline.llm.extraction import (
    load_example_pages,
    extract_main_text,
    fit_block_tree,
)
from gustline.llm.html_blocks import parse_text_blocks
from tests.llm.corpus import documents, with_conflicting_columns, words

FIRST, SECOND, CHATTER = (" ".join(words(n, 30)).capitalize() + "." for n in range(3))
MENU_HTML = '<ul><li><a href="/">Start</a><li><a href="/all">All stories</a></ul>'
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}<p>Short one.</p><p>{SECOND}</p>"
PAGE_LAYOUTS = [
    f"<nav>{MENU_HTML}</nav><div class=ad>{CHATTER}</div><article>{ARTICLE_HTML}</article><footer>{CHATTER}",
    f"<header><h1>Site</h1></header><main>{ARTICLE_HTML}<aside>{CHATTER}</aside></main><p>{CHATTER}",
    f'<div id="mainContent">{ARTICLE_HTML}<div class="userComments"><p>{CHATTER}</div></div>{MENU_HTML}',
    f'<form><div class="top-menu">Hello</div><div class="story">{ARTICLE_HTML}</div><button>Go</form>',
    f'<div class="page has-sidebar">{MENU_HTML}{ARTICLE_HTML}<div id=sidebar><div class=content>{CHATTER}',
    f"{MENU_HTML}<div>{ARTICLE_HTML}</div>{MENU_HTML}<div>&copy; 2020 Someone. All rights reserved.</div>",
    f"<article>{ARTICLE_HTML}<form><label>{CHATTER}</label></form><p hidden>{CHATTER}</p></article>",
    f'<article>{ARTICLE_HTML}</article><article id="comment-7"><p>{CHATTER}</p></article>',
    f'<div class="page nav-fixed">{MENU_HTML}<main>{ARTICLE_HTML}</main><p>{CHATTER}</p></div>',
    f"<nav>{MENU_HTML}<div role=main>{ARTICLE_HTML}</div><footer>{CHATTER}",
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(load_example_pages(spark))


def pages(spark, rows):
    return documents(spark, rows).toDF("page_id", "html")


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a &amp;amp; b&nbsp;&#233;&#x41; &lt;i&gt;</p>", ["a &amp; b éA <i>"]),
        (
            "<P>un<b>brok</b>en \n\t line<br>next<br> <br>new",
            ["unbroken line next", "new"],
        ),
        (
            '<script>x = "</p><p>no"</script><style>p{}</style><!-- <p>no -->yes',
            ["yes"],
        ),
        ('<p title="a > b">1 < 2</p><svg/>after', ["1 < 2", "after"]),
        (
            "<!DOCTYPE html><title>no</title></div>stray<![if x]><p>cut <a href=",
            ["stray", "cut"],
        ),
        ('<p>a <span style="display: none">x <span>y</span> <b>z</b></span>b', ["a b"]),
        ("<p>a <img hidden>b <i hidden>left open<p>next", ["a b", "next"]),
        (f"&#{'9' * 5000};", ["�"]),
    ],
)
def test_blocks_contain_only_visible_text(html, texts):
    assert [block.text for block in parse_text_blocks(html)] == texts


def test_link_density_is_fraction_of_words_in_links():
    (block,) = parse_text_blocks('one <a href="x">two three</a> <a name="y">four</a>')
    assert (block.words, block.link_density) == (4, 0.5)


@given(
    st.lists(
        st.sampled_from(
            ["<", ">", "/", "p", "a ", "td", "br", '"', "=", "!--", "&#", "x"]
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    assert all(block.text for block in parse_text_blocks("".join(fragments)))


@pytest.mark.parametrize(
    "part", ["<a ", "<!--", '<p x="', "<div>", "</p>", "<script", "<svg ", "<"]
)
def test_parses_pathological_markup_in_linear_time(part):
    start_time = time.process_time()
    parse_text_blocks(part * 100_000)
    assert time.process_time() - start_time < 5


def test_tree_splits_at_class_boundary():
    features = pd.DataFrame(
        {"noise": [0, 1] * 4, "words": [1, 2, 3, 4, 10, 11, 12, 13]}
    )
    labels = np.array([False] * 4 + [True] * 4)
    assert fit_tree(features, labels, max_depth=3) == Split("words", 7.0, False, True)


def test_extracts_article_from_unseen_layouts(spark, tree):
    actual = (
        extract_main_text(pages(spark, enumerate(PAGE_LAYOUTS)), tree)
        .orderBy("page_id")
        .collect()
    )
    expected = f"A title\n\n{FIRST}\n\nShort one.\n\n{SECOND}"
    assert [row.text for row in actual] == [expected] * len(PAGE_LAYOUTS)


def test_edge_case_pages_yield_empty_or_complete_text(spark, tree):
    long_html = f"<article>{'<p>😀 word.' * 20_000}"
    rows = [
        (None, None),
        (1, ""),
        (2, f"<nav>{MENU_HTML}"),
        (3, long_html),
        (3, long_html),
    ]
    edge_case_pages = with_conflicting_columns(pages(spark, rows)).withColumn(
        "TEXT", F.lit(7)
    )
    actual = extract_main_text(edge_case_pages, tree).orderBy("page_id").collect()
    assert [row.text for row in actual] == [
        "",
        "",
        "",
        *["\n\n".join(["😀 word."] * 20_000)] * 2,
    ]
    assert all(row.n_chars == len(row.text) and row.blocks == "mine" for row in actual)


def test_training_and_extraction_handle_empty_input(spark):
    tree = fit_block_tree(load_example_pages(spark).limit(0))
    assert tree is True and extract_main_text(pages(spark, []), tree).isEmpty()
