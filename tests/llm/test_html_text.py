"""Tests for HTML main text extraction. All pages defined here are synthetic."""

from __future__ import annotations

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_dataframe, stored
from tillhouse.llm.html_hints import BOILERPLATE_WORDS
from tillhouse.llm.html_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_weights,
    main_text,
)
from tillhouse.llm.jobs import page_texts
from tillhouse.llm.min_cut import minimum_cut
from tillhouse.llm.tables import SCHEMAS, read_corpus_table

ARTICLE_PARAGRAPH = "The harbour reopened on Monday after a winter of repairs, and the first boats went out before dawn."
COMMENT_PARAGRAPH = "I have lived here for forty years and never seen anything like it, so thank you all for the good work."
STORY = f"<h1>Harbour open</h1><p>{ARTICLE_PARAGRAPH}</p><p>Yes.</p><p>{ARTICLE_PARAGRAPH} {ARTICLE_PARAGRAPH}</p>"
STORY_TEXT = (
    f"Harbour open\n{ARTICLE_PARAGRAPH}\nYes.\n{ARTICLE_PARAGRAPH} {ARTICLE_PARAGRAPH}"
)
LINKS = "<ul>" + "<li><a href='/x'>Another page</a>" * 4 + "</ul>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{STORY}</article><aside>{COMMENT_PARAGRAPH}</aside>",
    "named": f"<div class='cookie-bar'>{COMMENT_PARAGRAPH}</div><div class='post'>{STORY}</div><div id='sideBar'>{LINKS}</div>",
    "bare": f"<div>{LINKS}</div><div><div>{STORY}</div><div>Call us today</div></div><div>Since 1901</div>",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>Since 1901</table>",
    "comments inside": f"<article>{STORY}<section id='comments'><article><p>{COMMENT_PARAGRAPH}</p></article></section></article>",
    "comments outweigh": f"<div>{STORY}</div><div class='comments'>{f'<p>{COMMENT_PARAGRAPH}</p>' * 20}</div>",
    "bare comments": f"<div><p>{COMMENT_PARAGRAPH}</p></div><div>{STORY}</div><div>{f'<div><p>{COMMENT_PARAGRAPH}</p></div>' * 12}</div>",
    "teasers": f"<main><article>{STORY}<article><p>{COMMENT_PARAGRAPH}</article></article><article><h2>More</h2><p>{COMMENT_PARAGRAPH * 9}",
    "bare sections": f"<div><p>{COMMENT_PARAGRAPH}</div><div><div><h1>Harbour open</h1></div><div><p>{ARTICLE_PARAGRAPH}<p>Yes.<p>{ARTICLE_PARAGRAPH} {ARTICLE_PARAGRAPH}",
    "advert inside": "<main>"
    + STORY.replace("<p>Yes", f"<div class='ad'>{COMMENT_PARAGRAPH}</div><p>Yes")
    + "</main>",
    "links inside": f"<article>{STORY}{LINKS}<form><label>Your name</label><button>Send</button></form></article>",
    "headline in header": "<article>"
    + re.sub("(<h1>.*</h1>)", r"<header>\1</header>", STORY)
    + "</article>",
    "all in a form": f"<form><div class='has-sidebar'><article>{STORY}</article></div><p>Sign in</p></form>",
    "named wrapper": f"<div class='content-sidebar-wrap'><article>{STORY}</article><div class='sidebar'>{COMMENT_PARAGRAPH}</div>",
    "state in class": f"<main><article class='post comments-open'>{STORY}</article></main><p>{COMMENT_PARAGRAPH}",
    "named body": "<article>"
    + STORY.replace("<p>", "<div class='share-enabled'><p>", 1)
    + "</div></article>",
    "comment list": f"<article>{STORY}<ol class='commentlist'>{f'<li><p>{COMMENT_PARAGRAPH}</p>' * 30}</ol></article>",
    "comment section": f"<article>{STORY}<section id='comments-section'><h2>Comments</h2><p>{COMMENT_PARAGRAPH}</section>",
    "inline advert": f"<article>{STORY}<p><span class='sponsored'>{COMMENT_PARAGRAPH}</span></p></article>",
    "unseen": f"<title>T</title><script>a='<p>x</p>'</script><style>p{{}}</style><!-- c -->{STORY}<p hidden>{COMMENT_PARAGRAPH}",
}


@pytest.fixture(scope="module")
def learned(spark, corpus):
    return fit_block_weights(read_corpus_table(spark, corpus, "pages"))


@settings(deadline=None)
@given(
    st.lists(st.integers(-6, 6), min_size=6, max_size=6),
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(1, 5)), max_size=12
    ),
)
def test_minimum_cut_finds_lowest_cost_labelling(node_scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels)
            if label != (score > 0)
        )
        return unary_cost + sum(
            weight for left, right, weight in edges if labels[left] != labels[right]
        ), sum(labels)

    assert compute_cost(minimum_cut(node_scores, edges)) == min(
        map(compute_cost, product([False, True], repeat=6))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout, learned):
    assert (
        main_text(LAYOUTS[layout]) == main_text(LAYOUTS[layout], learned) == STORY_TEXT
    )


@pytest.mark.parametrize(
    "page",
    [
        "<div class='{name}'><article>{story}</article></div><div class='ad'>{other}</div>",
        "<article class='{name}'>{story}</article><footer>{other}</footer>",
        "<div id='{name}'><div class='page-{name}'><div>{story}</div></div></div><div>Since 1901</div>",
        "<article><div class='{name}'>{story}</div></article>",
    ],
)
def test_keeps_article_when_wrapper_has_boilerplate_class_or_id(page, learned):
    pages = (
        page.format(name=name, story=STORY, other=COMMENT_PARAGRAPH)
        for name in BOILERPLATE_WORDS
    )
    assert {
        main_text(html, weights)
        for html in pages
        for weights in (PRIOR_WEIGHTS, learned)
    } == {STORY_TEXT}


@pytest.mark.parametrize(
    ("body", "text"),
    [
        (
            f"{STORY}<p>You <span class='alert'>must not</span> swim.",
            f"{STORY_TEXT}\nYou must not swim.",
        ),
        (
            f"{STORY}<section id='related-work'><p>{COMMENT_PARAGRAPH}</section>",
            f"{STORY_TEXT}\n{COMMENT_PARAGRAPH}",
        ),
        (
            f"{STORY}<div id='social-life'><h2>Social life</h2><p>{COMMENT_PARAGRAPH}</div>",
            f"{STORY_TEXT}\nSocial life\n{COMMENT_PARAGRAPH}",
        ),
        (
            f"<h1>Live</h1><article><p>{ARTICLE_PARAGRAPH}</article><article><p>{COMMENT_PARAGRAPH}</article>",
            f"Live\n{ARTICLE_PARAGRAPH}\n{COMMENT_PARAGRAPH}",
        ),
        (f"<p>&#{'0' * 5_000}65;", "A"),
    ],
    ids=[
        "inline name",
        "chapter",
        "chapter with its title",
        "entries",
        "padded reference",
    ],
)
def test_keeps_article_text_despite_misleading_boilerplate_hints(body, text, learned):
    page = f"<nav>{LINKS}</nav><article>{body}</article>"
    assert main_text(page) == main_text(page, learned) == text


def test_boilerplate_only_page_returns_empty_text():
    assert (
        main_text(
            f"<div class='ad'>{COMMENT_PARAGRAPH}</div><article></article><footer>{COMMENT_PARAGRAPH * 9}</footer>"
        )
        == ""
    )


def test_keeps_link_between_content_blocks_and_drops_standalone_link():
    link = "<p><a href='/map'>See the map</a></p>"
    assert (
        main_text(
            f"<article><p>{ARTICLE_PARAGRAPH}</p>{link}<p>{ARTICLE_PARAGRAPH}</p></article>"
        )
        == f"{ARTICLE_PARAGRAPH}\nSee the map\n{ARTICLE_PARAGRAPH}"
    )
    assert (
        main_text(f"<article><p>{ARTICLE_PARAGRAPH}</p></article>{link}")
        == ARTICLE_PARAGRAPH
    )


def test_handles_html_entities_whitespace_and_unclosed_tags():
    page = "<article><p><b>Fish &amp;\n\t chi<i>ps</i> &lt;3 &#x1F41F;&nbsp;<br><p> caf&eacute; &amp;lt;</div><p>end"
    assert main_text(page) == "Fish & chips <3 🐟\ncafé &lt;\nend"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "<![x",
                "<!--",
                "<p",
                "</p>",
                "<a href>",
                "&#",
                "9" * 30,
                "<svg>",
                "a ",
            ]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(main_text("".join(fragments)), str)


def test_job_extracts_articles_from_sample_data(spark, corpus):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in stored(corpus, "pages")
    ]
    assert sorted(map(tuple, page_texts(spark, corpus).collect())) == sorted(
        (*row, len(row[2])) for row in expected
    )


def test_handles_null_empty_large_and_duplicate_pages(spark):
    large_page = (
        "<div>" * 5_000
        + "<article>"
        + "<p>Line.</p><p><a href=x>More</a></p>" * 10_000
        + "<p>End."
    )
    html_pages = [
        None,
        "",
        f"<nav>{LINKS}</nav>",
        "<p>😀</p>",
        "<p>😀</p>",
        f"<p>&#{'9' * 5_000};</p>",
        large_page,
    ]
    pages_df = create_dataframe(
        spark, SCHEMAS["pages"], [(1, None, page) for page in html_pages]
    )
    actual = (
        extract_main_text(pages_df.selectExpr("*", "1 AS text", "2 AS value"))
        .drop("html")
        .collect()
    )
    assert [(row.text, row.n_chars) for row in actual[:6]] == [("", 0)] * 3 + [
        ("😀", 1)
    ] * 2 + [("�", 1)]
    assert actual[6].text == "Line.\nMore\n" * 10_000 + "End." and {
        row.value for row in actual
    } == {2}


def test_empty_input_returns_prior_weights_and_no_rows(spark):
    pages_df = create_dataframe(spark, SCHEMAS["pages"], [])
    assert (
        fit_block_weights(pages_df) == PRIOR_WEIGHTS
        and extract_main_text(pages_df).count() == 0
    )
