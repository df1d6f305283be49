"""Tests for main text extraction. All pages and URLs are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, records, collect_sorted
from wattledger.llm import queries
from wattledger.llm.html_outline import Outline
from wattledger.llm.main_text import extract_main_text, extract_page_text

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    "markup, expected",
    [
        ("", ""),
        ("just  text\n1 < 2", "just text 1 < 2"),
        (
            "<p>a&amp;b &lt;i&gt; &#233;&nbsp; <b>x</b>y<br>z<P>next",
            "a&b <i> é xy\nz\nnext",
        ),
        (
            "<title>t</title><script>x='</p>'</script><!-- <p>c --><p title='a>b'>kept",
            "kept",
        ),
        ("<p>kept<script>never closed", "kept"),
        (
            "<ul><li>one<li class=ad>buy<li>two</ul><table><tr><td>a<td>b</table>",
            "one\ntwo\na\nb",
        ),
        (
            "<header>site</header><article><header><h1>a</h1></header>b</article>",
            "a\nb",
        ),
        (
            "<p>teaser</p><article>a<aside>x</aside><form>y</form><footer>z</footer></article>",
            "a",
        ),
        ("<article>a</article><div id=comments><article>first!</article></div>", "a"),
        ("<div class='cookieBanner'>ok?</div><div class='road map'>kept</div>", "kept"),
        ("<p>a <span class=ad>b <span>c</span> d</span> e<button>f</p><p>g", "a e\ng"),
        ("<p hidden>a</p><p style='display: none'>b</p><svg/><p>c", "c"),
        (
            "<form><div class=sidebar-layout><main>kept</main><p>beside</div></form>",
            "kept",
        ),
        (
            "<div><a href=/>Home</a> | <a>Blog</a></div><p><a>Link</a> in prose",
            "Link in prose",
        ),
        (
            "<div class=sidebar-left><h1>Title</h1><p>story</div><p class=ad>x",
            "Title\nstory",
        ),
        (
            "<article><h1>Title</h1>story</article><article>Read on</article>",
            "Title\nstory",
        ),
        (
            "<h1>Title</h1><article>story</article><article><a>More</a></article>",
            "Title\nstory",
        ),
        ("</div></p>stray ends<div>", "stray ends"),
    ],
)
def test_extracts_text_from_single_page(markup, expected):
    assert extract_page_text(Outline(markup)) == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from('< > / p a div nav li main svg = " ! -- & x'.split() + [" "])
    )
)
def test_blocks_are_non_empty_and_whitespace_normalized(fragments):
    for block in extract_page_text(Outline("".join(fragments))).splitlines():
        assert block == " ".join(block.split()) != ""


def test_large_and_deeply_nested_pages():
    assert extract_page_text(
        Outline("<div>x" * 50_000 + "</table>" * 50_000)
    ) == "\n".join("x" * 50_000)
    assert extract_page_text(Outline("kept" + '<a b="' * 100_000)) == "kept"


def test_templates_are_learned_per_host(spark):
    def make_story_html(number: int) -> str:
        return f"<div class=k{number}><p>Our shop<p>is open</div><div><p>Story {number}</div>"

    def make_article_html(number: int) -> str:
        motto = "<p>A motto" if number < 4 else ""
        return f"<article><p>Post {number}{motto}<p>Follow us</article>"

    same_host_urls = [
        "http://a.example/",
        "HTTPS://A.example:443/?q",
        "//me@a.example#x",
        "//a.example",
    ]
    cases = [
        (url, make_story_html(i), f"Story {i}") for i, url in enumerate(same_host_urls)
    ]
    cases += [
        ("http://b.example/", make_story_html(9), "Our shop\nis open\nStory 9")
    ] * 6
    cases += [
        (None, make_story_html(i), f"Our shop\nis open\nStory {i}") for i in range(5)
    ]
    cases += [
        ("//c.example", make_article_html(i), f"Post {i}" + "\nA motto" * (i < 4))
        for i in range(6)
    ]
    cases += [("http://a.example/gone", None, ""), ("not an address", "", "")]
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        *((i, url, markup) for i, (url, markup, _) in enumerate(cases)),
    )
    result = extract_main_text(
        with_conflicting_columns(pages_df, "host text page around")
    )
    assert result.columns == ["page_id", "url", "host", "page", "around", "text"]
    assert collect_sorted(result, "page_id", "text") == list(
        enumerate(text for *_, text in cases)
    )


def test_empty_table(spark):
    assert extract_main_text(create_df(spark, PAGES_SCHEMA)).collect() == []


def test_query_extracts_article_text(spark, sample_dir):
    expected = []
    for page in records(sample_dir, "FROM pages ORDER BY page_id"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted(queries.page_main_text(spark, sample_dir)) == expected
