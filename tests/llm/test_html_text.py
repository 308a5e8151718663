"""Tests for article extraction and boilerplate removal across layouts. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.html_text import extract_main_text, main_text
from footfall.llm.queries import page_texts
from footfall.operators.frames import create_local_df
from tests.llm import corpus
from tests.support import assert_same_rows

TEXT_BLOCKS = [
    "A title",
    "The first paragraph is long enough, and has a comma or two, to earn some points.",
    "Short.",
    "The last paragraph, too, goes on for a while, and it ends the article with a full stop.",
]
TITLE, FIRST, SHORT, LAST = f"<h1>{TEXT_BLOCKS[0]}</h1>", *(
    f"<p>{text}</p>" for text in TEXT_BLOCKS[1:]
)
BODY = TITLE + FIRST + SHORT + LAST
LINKS = (
    "<ul>"
    + '<li><a href="/">Another page, which is worth a look</a></li>' * 6
    + "</ul>"
)
COMMENT_PARAGRAPH = "<p>Well, I think, all in all, that this is wrong, and I will say why, at length.</p>"
COMMENTS = f'<section id="comments">{f"<article>{COMMENT_PARAGRAPH * 3}</article>" * 5}</section>'

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{LINKS}</header>"
    f"<main><article>{BODY}</article>{COMMENTS}</main>"
    f"<aside>{COMMENT_PARAGRAPH * 9}</aside><footer>{COMMENT_PARAGRAPH}</footer>",
    "named divs": f'<div class="cookie-notice">{COMMENT_PARAGRAPH}</div><div id="content">{BODY}</div>'
    f'<div class="leftSidebar">{COMMENT_PARAGRAPH * 9}</div>',
    "unnamed divs": f"<div>{LINKS}</div><div><div>{BODY}</div></div>"
    "<div><p>All rights reserved.</p></div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Imprint</table>",
    "split by an advert": f'<div><div class="part">{TITLE}{FIRST}</div>'
    f'<div class="ad-slot">{COMMENT_PARAGRAPH}</div>'
    f'{SHORT}<div class="part">{LAST}</div></div>',
    "sections": f"<article><header>{TITLE}</header><section>{FIRST}{SHORT}</section>"
    f"<section>{LAST}</section></article>",
    "clutter inside": f"<article>{TITLE}{FIRST}<div>{LINKS}</div><form>{COMMENT_PARAGRAPH}</form>{SHORT}"
    '<!-- note --><script>x="</p>"</script><p hidden>no</p><p style="display: none">no</p>'
    f"{LAST}{COMMENTS}</article>",
    "wrapped in a form": f'<form><div class="page has-sidebar"><nav>{LINKS}</nav>'
    f"<div>{BODY}</div></div></form>",
    "title beside the body": f'<div>{TITLE}<div class="entry">{FIRST}{SHORT}{LAST}</div>{LINKS}',
    "unclosed tags": f"<title>x</title><div><h1>{TEXT_BLOCKS[0]}</h1>"
    f"<p><b>{TEXT_BLOCKS[1]}<br><p>{TEXT_BLOCKS[2]}</i><p>{TEXT_BLOCKS[3]}",
    "no container": f"<nav>{LINKS}</nav>{BODY}",
    "very deep": "<div>" * 5000 + BODY,
    "header of the post": f'<div class="post"><div class="post-header">{TITLE}</div>'
    f'<div class="post-body">{FIRST}{SHORT}{LAST}</div></div>',
    "header of the main part": "<header><h1>Site</h1></header>"
    f"<main><header>{TITLE}</header>{FIRST}{SHORT}{LAST}</main>",
    "site name beside the article": f"<h1>Site</h1><article>{BODY}</article>",
    "wrapped paragraphs": f"<div>{LINKS}</div><div><div>{TITLE}</div><div>{FIRST}</div>"
    f"<div>{SHORT}</div><div>{LAST}</div></div><div><p>All rights reserved.</p></div>",
    "divs for paragraphs": f"<div>{LINKS}</div><div>{BODY.replace('p>', 'div>')}</div>"
    "<div>Imprint</div>",
    "breaks for paragraphs": f"<div>{TITLE}{'<br> <br/>'.join(TEXT_BLOCKS[1:])}</div>",
    "comments in the article": f"<article>{BODY}<section><h2>Comments</h2>{COMMENT_PARAGRAPH * 3}",
    "comments known by their heading": f"<div>{BODY}</div><div><h3>3 Comments</h3>{COMMENT_PARAGRAPH * 6}",
    "compound names": f'<div class="cookiebar">{COMMENT_PARAGRAPH * 3}</div><div>{BODY}</div>'
    f'<ol class="commentlist"><li>{COMMENT_PARAGRAPH * 6}</ol><div id="sitefooter">{COMMENT_PARAGRAPH * 3}</div>',
    "longer text beside": f"<article>{BODY}</article><div>{COMMENT_PARAGRAPH * 12}</div>",
    "longer text outside the main part": f"<main>{BODY}</main><div>{COMMENT_PARAGRAPH * 12}</div>",
    "longer teasers": f"<article>{BODY}</article><div><article>{COMMENT_PARAGRAPH * 4}</article></div>",
    "named after its comments": f'<div class="post comments-open">{BODY}</div>{COMMENTS}',
    "named after its sidebar": f'<div class="sidebar-right"><div>{BODY}</div></div>{COMMENTS}',
    "unclosed anchor": f'<div><a name="top">{BODY}</div>',
}

MALFORMED_PAGES = {
    "unknown marked section": ("<p>a<![foo[ x ]]>b", "ab"),
    "unclosed marked section": ("<p>a<![ b", "a"),
    "huge reference": (f"<p>a&#{'9' * 5000};b", "a\ufffdb"),
    "padded reference": (f"<p title='&#{'9' * 5000};'>&#{'0' * 5000}65;", "A"),
    "endless tags": ("<p>a" + "<a " * 200_000, "a"),
    "endless comments": ("<p>a" + "<!--" * 200_000, "a"),
    "unclosed script": ("<p>a<script>if (1 < 2) '<p>b'", "a"),
    "brackets as text": ('<p title="a > b">1 < 2 > 0', "1 < 2 > 0"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == "\n\n".join(
        TEXT_BLOCKS
    )


@pytest.mark.parametrize("fault", MALFORMED_PAGES)
def test_parses_malformed_html_like_a_browser(fault):
    page, expected = MALFORMED_PAGES[fault]
    assert main_text(page) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/!-[]&#;='\" 9x", *re.findall("<[^>]*>", BODY + COMMENTS)])
    )
)
def test_normalizes_block_whitespace_for_arbitrary_markup(fragments):
    blocks = main_text("".join(fragments)).split("\n\n")
    assert blocks == [" ".join(block.split()) for block in blocks]


def test_handles_entities_whitespace_and_inline_markup():
    page = "<article><p> Fish &amp;\n\t<i>chi</i>ps&#33;<br>See <a href=/>this</a> &lt;b&gt;</p>"
    page += "<ul><li>one<li>two</ul><blockquote>three</blockquote>loose</article>"
    assert (
        main_text(page) == "Fish & chips! See this <b>\n\none\n\ntwo\n\nthree\n\nloose"
    )


def test_handles_edge_case_rows_and_preserves_other_columns(small):
    pages = [
        None,
        "",
        "</p></div>",
        f'<nav>{LINKS}</nav><div class="ad">{COMMENT_PARAGRAPH}</div>',
        SHORT,
        SHORT,
    ]
    pages_df = create_local_df(
        small,
        [(None, page) for page in [*pages, FIRST * 20_000]],
        "text string, html string",
    )
    actual = extract_main_text(corpus.with_colliding_columns(pages_df)).collect()
    corpus.assert_colliding_columns_preserved(actual)
    assert [row.text for row in actual] == [""] * 4 + ["Short."] * 2 + [
        "\n\n".join([TEXT_BLOCKS[1]] * 20_000)
    ]


def test_query_extracts_article_from_each_generated_page(spark, generated_corpus):
    expected = []
    for row in corpus.read_table_rows(generated_corpus, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(page_texts(spark, generated_corpus).collect(), expected)
