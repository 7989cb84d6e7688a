"""Tests for HTML main-content extraction and boilerplate removal. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import queries
from duebook.llm.html_text import extract_main_text, extract_page_text
from duebook.plans.sizing import create_local_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import run_duckdb, to_tuples

PROSE = " ".join(
    ["It was one of the best days that the town had seen in a long time."] * 4
)
NOISE = PROSE.replace("best", "worst")
KEYWORDS = " ".join(["cheap shoes discount sale"] * 12)
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a></ul>"
STORY = f"<h1>Title</h1><p>{PROSE}<p>Short.<p>{PROSE}"
STORY_TEXT = f"Title {PROSE} Short. {PROSE}"


@pytest.mark.parametrize(
    "page",
    [
        f"{LINKS}<p>Log in</p>{LINKS}{STORY}{LINKS}<p>Top</p><p>{KEYWORDS}</p><p>© {PROSE}",
        f"<div>{LINKS}</div><div>{STORY}</div><div>We use cookies.</div>",
        f"<header><h1>Site</h1></header><main>{STORY}<section id='userComments'>{NOISE}</section>",
        f"<article>{STORY}<div class='ad-slot'>{NOISE}</div><form>{NOISE}</form></article>{NOISE}",
        f"<body class='nav-open'><div class='has-sidebar'>{STORY}</div><aside>{NOISE}</aside>",
        f"<title>A</title><script>'</p>{NOISE}'</script><!--{NOISE}-->{STORY}<p hidden>{NOISE}",
        f"<article><header><h1>Title</h1>By</header>{STORY[14:]}<footer>{NOISE}</footer></article>",
        f"<main><div>Weather: fine</div><article>{STORY}</article><div><p>{NOISE}</div></main>",
        f"<div id='main'><div>{STORY}</div>{LINKS}<div>Log in</div></div>",
        f"<form><div class='sidebar-layout'><article>{STORY}</article><p>{NOISE}</div></form>",
        f"<div class='x1'>{STORY}</div><div class='x2'><b>Ann</b><p>{NOISE}</p></div>",
        f"<div>{STORY}</div><aside><article>{NOISE}</article></aside>",
        f"<div class='sidebar-right'><div>{STORY}</div><div class='sidebar'>{NOISE}</div></div>",
        f"<nav>{LINKS}<article>{STORY}</article><footer>{NOISE}</footer>",
        f"<div class='menu-open'><main>{STORY}</main><p>{NOISE}</div>",
        f"<article class='post comments-open'>{STORY}<div id=comments>{NOISE * 5}</div></article>",
        f"<article>{STORY}<article>{NOISE}</article></article><article>{NOISE}</article>",
        f"<div>{STORY}</div><section><article><h2>Next</h2>{NOISE[:120]}</article></section>",
        f"<div class='post-date'>1 May</div>{LINKS}<div>{STORY}</div>",
        f"<div><h1 class='entry-title'>Title</h1><div>{STORY[14:]}</div></div>",
        f"<article><h1 id='social-history'>Title</h1>{STORY[14:]}</article>",
    ],
)
def test_extracts_only_main_content(page):
    assert extract_page_text(page) == STORY_TEXT


@pytest.mark.parametrize("article", ["", "A short note."])
def test_short_or_empty_article_does_not_fall_back_to_boilerplate(article):
    header = f"<header><h1>Site</h1><p>{NOISE[:120]}</header>"
    comments = f"<div id=comments><article>{NOISE}</article></div>"
    assert (
        extract_page_text(
            f"{header}<main><article>{article}</article>{comments}</main>"
        )
        == article
    )


@pytest.mark.parametrize("lead", ["By Ann", PROSE[:133], PROSE])
@pytest.mark.parametrize(
    "body", [f"<div>{PROSE}</div>" * 4, f"<div>{('<p>' + PROSE) * 4}</div>"]
)
def test_keeps_body_outside_article_with_only_title_and_lead(lead, body):
    page = f"{LINKS}<article><h1>T</h1><p>{lead}</p></article>{body}{LINKS}<footer>{NOISE}</footer>"
    assert extract_page_text(page) == " ".join(["T", lead, *[PROSE] * 4])


@pytest.mark.parametrize("body", ["<div>", "<div class='post-body'>", "<article>"])
def test_byline_is_not_misclassified_as_body(body):
    page = f"<article><h1>T</h1><p>By Ann</p></article>{body}{PROSE}"
    assert extract_page_text(page) == f"T By Ann {PROSE}"


def test_keeps_article_blocks_that_are_short_or_lack_stop_words():
    assert (
        extract_page_text(f"<article><p>A.<p>{KEYWORDS}<div class=ad>B.</div>C.")
        == f"A. {KEYWORDS} C."
    )
    non_semantic_page = f"{LINKS}<div><p>{PROSE}</p><p>The end.</p></div>{LINKS}"
    assert extract_page_text(non_semantic_page) == f"{PROSE} The end."


def test_keeps_lists_tables_and_blockquotes_without_article_tag():
    blocks = "<ul><li>One<li>Two</ul><table><tr><td>3</table><blockquote><p>Four</blockquote>"
    page = f"{LINKS}<div><p>{PROSE}{blocks}<div><p>Buy!</div>{LINKS}<p>{PROSE}</div><ul><li>Top"
    assert extract_page_text(page) == f"{PROSE} One Two 3 Four {PROSE}"


def test_normalises_entities_whitespace_and_inline_markup():
    inner_html = (
        "<p> caf&eacute;&nbsp;&#x26;\n<b>b</b>ar<br>&amp;lt; <a href=x>it</a></p>x"
    )
    assert (
        extract_page_text(f"<article>{inner_html}</article>") == "café & bar &lt; it x"
    )


@given(
    st.lists(
        st.sampled_from(
            [*"<>&#;'\"/![]- =a", "<p>", "</p>", "<main ", "<script>", "<!["]
        )
    )
)
@settings(deadline=None)
def test_handles_malformed_html(fragments):
    text = extract_page_text("<article>" + "".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = to_tuples(run_duckdb(sample_dir, "FROM pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert sorted(to_tuples(queries.page_texts(spark, sample_dir))) == expected


def test_handles_edge_cases_and_very_long_pages(spark):
    long_page = "<div>" * 20_000 + f"<p>{PROSE}" * 2_000
    rows = [(1, None), (None, ""), *[(2, "<article>\U0001f3e0")] * 2, (3, long_page)]
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, html string")
    ).selectExpr("*", "0 text")
    extracted_df = extract_main_text(pages_df).select("page_id", "n_chars", "result")
    expected_lengths = [0, 0, 1, 1, 2_000 * (len(PROSE) + 1) - 1]
    assert to_tuples(extracted_df) == [
        (row[0], length, "mine")
        for row, length in zip(rows, expected_lengths, strict=True)
    ]
    assert to_tuples(extract_main_text(pages_df.limit(0))) == []
