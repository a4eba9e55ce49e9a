"""Test main-text extraction on pages with known article text. All sites and pages are synthetic."""

import html
import re

import pytest

from stumpline.llm import queries
from stumpline.llm.html_extraction import extract_main_text
from stumpline.llm.html_outline import Outline
from tests.llm.corpus import frame, prose, read_table_rows
from tests.support.compare import assert_same_rows

SCHEMA = "page_id long, url string, html string"
BOILERPLATE_PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p>a{}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div id="cookie-notice">We use cookies</div>
<div class="sidebar-layout"><main><article class="post tag-social">
<h1>The  headline</h1><script>var end = "</article>";</script><p>One <b>bo</b>ld&nbsp;&amp;
<a href="/x?a>b" title='>'>linked</a> line<br>and the next<!-- <p>hidden</p> --><div class="ad-slot">Buy</div>
<ul><li>first<li>second</ul><ul><li><a href=1>Older</a><li><a href=2>Newer</a></ul>
<p hidden>gone<p>1 < 2 &lt;b&gt; &#233;
<form><label>Mail</label><button>Join</button></form><footer>Filed under</footer>
<section id="comments"><article><p>A reader's remark that goes on far longer than the whole article does, and on, and
on, and on, and on, and on.</p></article></section></article></main><aside>More</aside></div><footer>Imprint</footer>"""


def extract_single_page(page):
    outline = Outline(page)
    container = outline.best_container()
    return outline.blocks([container]) if container else []


def make_page_without_class_hints(page_number, article, sidebar):
    """Build a page whose class names do not distinguish the article from the sidebar."""
    return f'<div class="w"><div class="c1 p-{page_number + 100}"><p>{article}</div><div class="c2"><p>{sidebar}</div></div>'


def test_removes_boilerplate_and_preserves_content():
    blocks = [
        "The headline",
        "One bold & linked line",
        "and the next",
        "first",
        "second",
        "1 < 2 <b> é",
    ]
    assert extract_single_page(BOILERPLATE_PAGE) == blocks


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("just text &amp;amp; more", ["just text &amp; more"]),
        ("<nav>only a menu</nav>", []),
        ("</div></p><P>cut <B>off<a href='x", ["cut off"]),
        ("<p>before<script>never closed<p>after", ["before"]),
        ("<form><div><h1>Title</h1><p>In a form</div></form>", ["Title", "In a form"]),
        (
            "<div class=sidebar-wrap><div class=post><h1>Title</h1>In a wrapper</div></div>",
            ["Title", "In a wrapper"],
        ),
        (
            "<div><h1>Title</h1><p>Short</div><div><p>Longer remark</div>",
            ["Title", "Short"],
        ),
        ("<table><tr><td class=menu>Menu<td><p>Cell</table>", ["Cell"]),
        (
            "<article><svg/><p>a<div><p>a much longer part</div></article>",
            ["a", "a much longer part"],
        ),
        pytest.param("<div>" * 50_000 + "deep" + "</i>" * 50_000, ["deep"], id="deep"),
        pytest.param(
            "<p>x" + "<" * 100_000 + "<a " + "b='" * 100_000,
            ["x" + "<" * 100_000],
            id="unclosed",
        ),
    ],
)
def test_malformed_and_unusual_markup(page, blocks):
    assert extract_single_page(page) == blocks


def test_host_template_overrides_page_level_sidebar_selection(spark, as_if_large):
    long_sidebar_page = make_page_without_class_hints(7, "Short.", prose(0, 80))
    cases = [
        (
            f"https://www.big.example/{n}",
            make_page_without_class_hints(n, prose(n, 60), prose(0, 20)),
            prose(n, 60),
        )
        for n in range(400)
    ]
    cases += [
        (f"https://big.example/news/{n}", f"<section><p>{n}</section>", str(n))
        for n in range(100)
    ]
    cases += [
        ("HTTP://user@BIG.example:80?short", long_sidebar_page, "Short."),
        (
            "https://big.example/empty",
            make_page_without_class_hints(8, "", prose(0, 80)),
            "",
        ),
        (
            "https://big.example/other",
            "<article>Another template</article>",
            "Another template",
        ),
        ("https://lonely.example/", long_sidebar_page, prose(0, 80)),
        (None, long_sidebar_page, prose(0, 80)),
    ]
    pages_df = frame(
        spark, [(n, url, page) for n, (url, page, _) in enumerate(cases)], SCHEMA
    )
    assert_same_rows(
        extract_main_text(pages_df).drop("path"),
        [(n, url, text) for n, (url, _, text) in enumerate(cases)],
    )


def test_edge_cases_and_empty_input(spark):
    long_page = "<article>" + "<p>word</p>" * 50_000
    rows = [
        (1, "", None),
        (2, "::", ""),
        *[(None, None, "<p>a<p>b")] * 2,
        (3, "x.example", long_page),
    ]
    expected_texts = ["", "", "a\nb", "a\nb", "\n".join(["word"] * 50_000)]
    extracted_df = extract_main_text(frame(spark, rows, SCHEMA), separator="\n").drop(
        "path"
    )
    assert_same_rows(
        extracted_df, [(*row[:2], text) for row, text in zip(rows, expected_texts)]
    )
    assert extract_main_text(frame(spark, [], SCHEMA)).collect() == []


def test_query_matches_reference_on_sample(spark, sample):
    def extract_article(page):
        inner_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_table_rows(sample, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.main_texts(spark, sample).drop("path"), expected)
