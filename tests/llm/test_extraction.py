"""Tests for main content extraction across HTML layouts. All pages are synthetic."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrisk.llm.corpus import PAGES
from tallyrisk.llm.extraction import SubtreeCounts, extract_main_text, main_text
from tests.llm.samples import (
    assert_clashing_columns_preserved,
    generate_prose,
    with_clashing_columns,
)
from tests.support import make_df

A, B, C, OTHER = (
    " ".join(generate_prose(size, size).split()) for size in (90, 60, 70, 400)
)
LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
ARTICLE_HTML = f"<h1>Title</h1><p>{A}<p>Yes.<p>{B}</p><p>{C}</p>"
TAG_FRAGMENTS = [
    template % tag
    for tag in "a b p li td h1 br nav form main script".split()
    for template in ("<%s>", "</%s>", "<%s/>")
]
TAG_FRAGMENTS += [
    *'<>&"',
    "<!--",
    "<![",
    "<?",
    "&#",
    "<div class",
    "<div hidden>",
    '<div id="ad">',
    "text",
]

LAYOUTS = {
    "marked": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{OTHER}</footer>",
    "unmarked": f"<div>{LINKS_HTML}</div><div>Buy our things today</div><div>{ARTICLE_HTML}</div><div>All rights reserved</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>{LINKS_HTML}<tr><td>Imprint</table>",
    "bare": ARTICLE_HTML,
    "long comments": f'<div>{ARTICLE_HTML}</div><div id="userComments">{f"<article><p>{OTHER}</article>" * 5}</div>',
    "unmarked comments": f"<article>{ARTICLE_HTML}</article><div>{f'<div>{OTHER}</div>' * 5}</div>",
    "unmarked sidebar": f"<div><div>{ARTICLE_HTML}</div><div><p>{B}<p>{C}</div><p>All rights reserved</div>",
    "furniture inside": f'<article>{ARTICLE_HTML}<div class="ad">{OTHER}</div><form>Name <input></form>{LINKS_HTML}</article>',
    "wrapped in a form": f'<form><div class="has-sidebar"><div>{ARTICLE_HTML}</div><aside>More</aside></div></form>',
    "sections": f"<article><header><h1>Title</h1></header><section><p>{A}<p>Yes.</section><section><p>{B}<p>{C}",
    "split by an advert": (
        f'<div>{LINKS_HTML}</div><div><h1>Title</h1><div class="x"><p>{A}<p>Yes.<p>{B}</div>'
        f'<div class="sponsored">{OTHER}</div><div class="x"><p>{C}</div></div>'
    ),
    "line breaks": f"<div>{LINKS_HTML}</div><div><b>Title</b><br><br>{A}<br>\n<br>Yes.<br><br>{B}<br><br>{C}</div>",
    "unseen": (
        f'<title>{OTHER}</title><script>"</p>{OTHER}"</script><style>p {{}}</style><!-- {OTHER} --><main>{ARTICLE_HTML}'
        f'<p hidden>{OTHER}<div style="display: none">{OTHER}</div><noscript><p>{OTHER}</noscript></main>'
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}").split("\n\n") == [
        "Title",
        A,
        "Yes.",
        B,
        C,
    ]


@pytest.mark.parametrize(
    "source, text",
    [
        ("<p> a &amp;lt;\n\t b&#33;&nbsp;&eacute; </p>", "a &lt; b! é"),
        (
            "<p>un<b>bro</b>ken<br>line <a>with</a> <a>links</a></p>",
            "unbroken line with links",
        ),
        ("</div></b>stray <![odd[ x ]]>ends</p>1 < 2 &amp", "stray ends\n\n1 < 2 &"),
        ('<p>cut off<a href="/x', "cut off"),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        ("<b><p>one</b> block</p>", "one block"),
        pytest.param(
            f"a &#{'9' * 5000}; b",
            "a \N{REPLACEMENT CHARACTER} b",
            id="endless reference",
        ),
        ("plain text", "plain text"),
        (f"<nav>{LINKS_HTML}</nav>", ""),
        (LINKS_HTML, ""),
    ],
)
def test_handles_small_and_malformed_pages(source, text):
    assert main_text(source) == text


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(TAG_FRAGMENTS) | st.text(max_size=4), max_size=40).map(
        "".join
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(source):
    text = main_text(source)
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_density_matches_hand_computed_value():
    expected = (
        100
        / 4
        * math.log(100 / 20 * 4 / 2)
        / math.log(math.log(100 / 80 * 20 + 0.1 * 100 + math.e))
    )
    assert SubtreeCounts(chars=100, link_chars=20, tags=4, link_tags=2).density(
        0.1
    ) == pytest.approx(expected)
    assert (
        SubtreeCounts(chars=100, link_chars=100, tags=2, link_tags=2).density(0.1) == 0
    )


def test_handles_null_duplicate_deeply_nested_and_long_pages(spark):
    pages = [
        (None, ""),
        ("", ""),
        ("😀", "😀"),
        ("😀", "😀"),
        ("<div><b>" * 20_000 + "deep", "deep"),
    ]
    pages += [(f"<p>{A}" * 5000, "\n\n".join([A] * 5000))]
    rows = extract_main_text(
        with_clashing_columns(make_df(spark, "html string, wanted string", pages))
    ).collect()
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for _, text in pages
    ]
    assert_clashing_columns_preserved(rows)


def test_extracts_sample_pages_with_and_without_semantic_markup(spark, data_root):
    sources = [row.html for row in PAGES.read(spark, data_root / "sf0.01").collect()]
    n_correct_by_density = 0
    for source in sources:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        article = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert main_text(source) == article
        n_correct_by_density += (
            main_text(
                re.sub("<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", source)
            )
            == article
        )
    assert n_correct_by_density >= 0.95 * len(sources)
