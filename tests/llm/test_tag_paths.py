"""Tests for main text extraction from HTML with and without semantic markup. All pages and comments are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditmill.llm.tag_paths import extract_main_text, main_text
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples

PARAGRAPHS = [
    f"Part {n} of the story, which goes on for a while. It has commas, stops and several clauses."
    for n in range(4)
]
ARTICLE_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(9))
    + "</ul>"
)
LONG_COMMENT = (
    "I have a great deal to say about this, and I will say it at length. " * 9
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article><header><h1>Title</h1>
        <p>By a writer</p></header>{ARTICLE_HTML}<aside>{LONG_COMMENT}</aside><footer>Filed under news.</footer></article>
        <section id="comments"><article><p>{LONG_COMMENT}</p></article></section></main><form>{LONG_COMMENT}</form>""",
    "class names": f"""<div class="page has-sidebar"><div id="cookieNotice">{LONG_COMMENT}</div><div class="post"><h1>Title</h1>
        <div class="body">{ARTICLE_HTML}<div class="ad-slot">{LONG_COMMENT}</div></div></div>
        <div class="comment-list"><h3>Replies</h3><p>{LONG_COMMENT}</p></div></div>""",
    "misleading frame": f"""<div id="header"><h1>Site</h1>News, daily.</div><div class="sidebar-left"><div class="post">
        <div class="post-header"><h1>Title</h1>May 1</div>{ARTICLE_HTML}<h3>Read on</h3>{NAV_LINKS_HTML}</div>
        <div class="comments">{LONG_COMMENT * 3}</div></div>""",
    "long unmarked comments": f"""<div class="p"><h1>Title</h1>{ARTICLE_HTML}</div>
        <div class="q">{f"<div><div>someone</div><p>{LONG_COMMENT}</p></div>" * 6}</div><div class="r"><p>{LONG_COMMENT[:250]}</div>""",
    "bare boxes": f"""<div class="a">{NAV_LINKS_HTML}</div><div class="b"><h1>Title</h1>{ARTICLE_HTML}<div>Buy now!</div></div>
        <div class="c"><h3>Opinions</h3>{"<div><p>Nice one, thanks for writing it up. I agree.</p></div>" * 12}</div>
        <div class="d">All rights reserved, 2020.</div>""",
    "no classes": f"<div><div><h2>Title</h2>{ARTICLE_HTML}</div><div><p>About us, in brief.</p>{NAV_LINKS_HTML}</div></div>",
    "layout table": f"<table><tr><td>{NAV_LINKS_HTML}<p>Call us.<td><h1>Title</h1>{ARTICLE_HTML}<tr><td><p>Imprint</table>",
    "form around all": f"<form><div>{NAV_LINKS_HTML}</div><div id=x><h1>Title</h1>{ARTICLE_HTML}</div><button>Send it.</button></form>",
}


@pytest.mark.parametrize("html", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_only_article_text(html):
    assert main_text(html).split("\n") == ["Title", *PARAGRAPHS]


def test_keeps_short_blocks_within_article():
    short_blocks = "<h2>More</h2><ul><li>eggs<li>milk</ul><blockquote><p>Hi</blockquote><table><tr><td>1<td>2</table>"
    assert main_text(
        f"<div>{ARTICLE_HTML}{short_blocks}</div><div id=z>Top</div>"
    ).split("\n") == [*PARAGRAPHS, *"More eggs milk Hi 1 2".split()]


@pytest.mark.parametrize("lead", ["<p>{}</p>", "{}", "<div><p>{}</p></div>"])
def test_keeps_lead_paragraph_in_separate_container(lead):
    containers = f"<div class=lead>{lead.format(PARAGRAPHS[0])}</div><div class=body>{ARTICLE_HTML * 2}</div>"
    comments = f"<div class=q><h3>Opinions</h3>{'<div><p>Nice one, thanks.</p></div>' * 6}</div>"
    teaser = "<article><p>Elsewhere, another story.</p></article>"
    html = f"<main><article><h1>Title</h1>{containers}{comments}{teaser}<div>{NAV_LINKS_HTML}</div></article><div><p>About us.</div>"
    assert main_text(html).split("\n") == ["Title", PARAGRAPHS[0], *PARAGRAPHS * 2]


def test_prefers_one_word_article_over_long_boilerplate():
    assert (
        main_text(
            f"<div class=ad>{LONG_COMMENT}</div><article><p>Hi</article><footer>{LONG_COMMENT}"
        )
        == "Hi"
    )


def test_strips_markup_and_decodes_html_entities():
    html = """<title>No</title><script>x = "</p>no";</script><style>p{}</style><!-- no --><![no]>
        <p><b>A &amp;\n &lt;b&gt;<i>c</i>&#x1F600;<br>d<span hidden>no</span></div><p>e<br> <br>f</b></p>"""
    assert main_text(html) == "A & <b>c😀 d\ne\nf"


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> <b> </b> <div> </div> <svg> </svg> <![ <!-- & < a. <br>".split()
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_blocks(fragments):
    assert all(
        block and block == block.strip()
        for block in main_text("".join(fragments)).splitlines()
    )


def test_extracts_main_text_for_every_row(spark):
    nested_html = "<div>" * 20_000 + "<p>Long 𝒳.</p>" * 20_000
    rows = [
        (1, "u", None),
        (2, None, f"<nav>{LONG_COMMENT}</nav>{NAV_LINKS_HTML}"),
        (None, "u", "é"),
        (None, "u", "é"),
        (3, "u", nested_html),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, {"page_id": "bigint", "url": "string", "html": "string"}, rows)
    )
    assert collect_sorted_tuples(extract_main_text(pages_df)) == [
        *[(None, "u", "é", 1)] * 2,
        (1, "u", "", 0),
        (2, None, "", 0),
        (3, "u", "\n".join(["Long 𝒳."] * 20_000), 159_999),
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
