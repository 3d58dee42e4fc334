"""Tests for main-text extraction. The HTML pages are synthetic, and some are deliberately malformed."""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from candlewick.llm.extraction import extract_main_text, extract_page_text
from candlewick.llm.queries import page_texts, read_table
from tests.llm.building import index_by_id, make_dataframe

ARTICLE_TEXT = " ".join(
    ["The river rose in the night and it was at the door of the mill by dawn."] * 4
)
COMMENT_TEXT = " ".join(
    ["I think that this is the best of the stories that we have had in a year."] * 4
)
MEDIUM_PARAGRAPH = "It was the third time in a decade that the water had come as far as the old bridge."
KEYWORD_SPAM = "flood insurance cheap quotes pumps sandbags waders boats dryers repairs loans deals offers"
NAV_LINKS_HTML = (
    '<ul><li><a href="/">Home</a><li><a href="/news">News and weather</a></ul>'
)


def test_removes_boilerplate_anywhere_in_page():
    page = f"""<html><head><title>Title</title><style>p {{}}</style><script>x = "</p><p>{COMMENT_TEXT}"</script></head>
        <body class="has-sidebar"><header><h1>Site</h1><p>{COMMENT_TEXT}</p></header><nav>{NAV_LINKS_HTML}</nav>
        <div id="cookieBanner">{COMMENT_TEXT}</div><main><article><header><h1>Flood</h1><p>By someone</p></header>
        <p>{ARTICLE_TEXT}<div class="ad-slot">{COMMENT_TEXT}</div><p>Brief.<!-- <p>hidden</p> --><p hidden>{COMMENT_TEXT}
        <form><label>Mail</label><p>{COMMENT_TEXT}</p></form><p>{KEYWORD_SPAM}<span class="share">Share</span></p>{NAV_LINKS_HTML}
        <section class="comments"><p>{COMMENT_TEXT}</p></section><article>{COMMENT_TEXT}</article></article>
        <div>{COMMENT_TEXT}</div></main><aside>{COMMENT_TEXT}</aside><footer>{COMMENT_TEXT}</footer>"""
    assert extract_page_text(page) == f"Flood {ARTICLE_TEXT} Brief. {KEYWORD_SPAM}"


def test_classifies_short_blocks_by_neighbours_without_semantic_markup():
    page = f"""<div>{NAV_LINKS_HTML}</div><div>Log in</div><div>{NAV_LINKS_HTML}</div><div><h2>Flood</h2></div><div>{ARTICLE_TEXT}</div>
        <div>Between.</div><div><p>{ARTICLE_TEXT}</p><p>The end.</p></div><div>{MEDIUM_PARAGRAPH}</div><div>{NAV_LINKS_HTML}</div>
        <div>{MEDIUM_PARAGRAPH}</div><div>&copy; 2020 Someone</div><h3>2 Comments</h3><div>{COMMENT_TEXT}</div>"""
    assert (
        extract_page_text(page)
        == f"Flood {ARTICLE_TEXT} Between. {ARTICLE_TEXT} The end. {MEDIUM_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="a">{other}</div><div class="b">{links}</div><div class="c">{title}{text}</div>{comments}',
        '<div id="a">{other}</div><div id="b">{title}<div id="c">{text}</div>{comments}</div><div id="e">{other}</div>',
        '<main><div class="c">{title}{text}</div><div class="s"><h3>More</h3>{other}</div>{comments}</main>',
        "<table><tr><td>{links}<td>{title}{text}<td>{other}<tr><td>Imprint</table>",
    ],
)
@pytest.mark.parametrize(
    "paragraph", [ARTICLE_TEXT, KEYWORD_SPAM], ids=["prose", "list"]
)
def test_drops_prose_outside_main_content_without_class_or_id_hints(layout, paragraph):
    parts = {
        "title": "<h1>Flood</h1>",
        "text": f"<p>{paragraph}<p>The end.",
        "links": NAV_LINKS_HTML,
        "other": f"<p>{COMMENT_TEXT}",
    }
    page = layout.format(
        **parts,
        comments=f'<div class="d"><b>Someone</b><p>{COMMENT_TEXT}</p></div>' * 5,
    )
    assert extract_page_text(page) == f"Flood {paragraph} The end."


def test_keeps_article_split_across_containers():
    part = f'<div class="part"><p>{ARTICLE_TEXT}</p></div>'
    page = f'<h1>Flood</h1><div class="lead">{MEDIUM_PARAGRAPH}</div>{part}<div class="quote">Quoted.</div>{part}{NAV_LINKS_HTML}'
    assert (
        extract_page_text(page)
        == f"Flood {MEDIUM_PARAGRAPH} {ARTICLE_TEXT} Quoted. {ARTICLE_TEXT}"
    )


@pytest.mark.parametrize(
    "wrapper",
    ["<form>", '<div class="sidebar-left">', '<article class="comments-open">'],
)
def test_keeps_article_despite_misleading_markup(wrapper):
    body = f'<h1>Flood</h1><p>{ARTICLE_TEXT}<h2 id="related-work">Work</h2><pre><span class="comment"># note</span></pre>'
    assert (
        extract_page_text(f'{wrapper}{body}<div class="sidebar">{COMMENT_TEXT}</div>')
        == f"Flood {ARTICLE_TEXT} Work # note"
    )


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_page_text(
            f'<header><h1>Site</h1><p>{COMMENT_TEXT}</header>{NAV_LINKS_HTML}<div class="footer">{COMMENT_TEXT}</div>'
        )
        == ""
    )


def test_classifies_trailing_block_by_stop_words():
    assert (
        extract_page_text(f"<div>{ARTICLE_TEXT}</div><div>{MEDIUM_PARAGRAPH}</div>")
        == f"{ARTICLE_TEXT} {MEDIUM_PARAGRAPH}"
    )
    assert (
        extract_page_text(f"<div>{ARTICLE_TEXT}</div><div>{KEYWORD_SPAM}</div>")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("body", "text"),
    [
        ("<p> a\n\t<b>b</b>c<br>d&nbsp;e </p><p></p><p>f", "a bc d e f"),
        (
            "&lt;p&gt; &amp;amp; &#x1F600; &#233; &eacute; &unknown; 1 < 2",
            "<p> &amp; 😀 é é &unknown; 1 < 2",
        ),
        (
            '<P title="a > b">see <A HREF=/x>this</A> page</P></div></b>',
            "see this page",
        ),
        ("<table><tr><td>a<td>b</table><ul><li>c<li>d</ul>", "a b c d"),
        ("kept<script>never closed <p>lost", "kept"),
        ("kept<!-- never closed <p>lost", "kept"),
        ('kept<a href="cut', "kept"),
        (f"&#{'9' * 5_000}; &#{'0' * 5_000}65;", "� A"),
    ],
    ids=range(8),
)
def test_converts_article_html_to_plain_text(body, text):
    assert extract_page_text(f"<article>{body}</article>") == text


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "p",
                "a",
                "article",
                "script",
                " ",
                '"',
                "=",
                "<!--",
                "&",
                "/",
                "é",
            ]
        )
    )
)
def test_normalises_whitespace_for_arbitrary_markup(parts):
    text = extract_page_text("".join(parts))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>x", "</p>", "<a ", '<i x="', "<!--", "<", "<p>word "]
)
def test_pathological_pages_parse_in_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(unit * 50_000)
    assert time.process_time() - start_time < 5


def test_edge_case_rows(spark):
    long_html = f"<p>{ARTICLE_TEXT}</p>" * 5_000
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", "<p>😀</p>"),
        (3, "u", long_html),
        *[(4, "u", f"<nav>{ARTICLE_TEXT}")] * 2,
    ]
    schema = "page_id long, url string, html string"
    long_text = " ".join([ARTICLE_TEXT] * 5_000)
    expected = [
        (1, "u", "", 0),
        (2, None, "", 0),
        (None, "u", "😀", 1),
        (3, "u", long_text, len(long_text)),
    ]
    assert extract_main_text(make_dataframe(spark, rows, schema)).collect() == [
        *expected,
        *[(4, "u", "", 0)] * 2,
    ]
    assert extract_main_text(make_dataframe(spark, [], schema)).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = {}
    for page_id, url, page in read_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id] = (url, text, len(text))
    assert index_by_id(page_texts(spark, sample_dir)) == expected
