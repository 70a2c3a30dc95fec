"""Test main-text extraction on synthetic HTML pages, including deliberately malformed ones."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import column, prose, records
from tickstrata.literals import create_local_dataframe
from tickstrata.llm.main_text import Page, extract_main_text, select_content_paths
from tickstrata.llm.tables import SCHEMAS

MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>News</a><li><a href=/c>About</a></ul>"
TEMPLATES = [
    "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>"
    "<section><p>{first}</section><aside>{other}</aside><section><p>{second}</section>"
    "<footer>Share</footer></article><section id=comments><article>{other}</article></section></main>",
    "<body class='has-sidebar'><div class=cookieBanner>{other}</div><div class='content-sidebar-wrap'>"
    "<div class='post post-{number} tag-ads'><h1>{title}</h1><div class=entry><p>{first}</p>"
    "<div class='ad-slot'>Buy</div><p>{second}</p></div></div><div id=sidebar>{other}</div></div>",
    "<form id=page><table><tr><td>{menu}<td class=c{number}><h1>{title}</h1><p>{first}<br>{second}"
    "<form><label>Name</label><input><button>Send</button></form></table><p>Imprint</p></form>",
]


def pages(spark, rows):
    return create_local_dataframe(
        spark, [(page_id, *row) for page_id, row in enumerate(rows)], SCHEMAS["pages"]
    )


def make_non_semantic_page(seed, n_comment_words):
    """Build a page with no semantic markup to distinguish the article from the comments."""
    article = prose(seed)
    comments = prose(-seed - 1, n_comment_words)
    return f"<div class='k s-{seed}'><p>{article}</div><div><div class=q><p>{comments}</div></div>"


@pytest.mark.parametrize(
    ("body", "text"),
    [
        (
            "<h1>A &amp; B</h1><p>caf&eacute;&nbsp; &#x41;&#66; &lt;p&gt;\n x",
            "A & B café AB <p> x",
        ),
        (
            "<p>in<b>line</b> <a href='a>b'>link</a><br>next<p><b>open<p>on</b>e",
            "inline link next open one",
        ),
        (
            "a<script>x='</p></article>'</script><style>p{}</style><!-- <p>b --> c",
            "a c",
        ),
        (
            "<P>1 < 2</P></div></span><ul><li>x<li>y</ul><table><tr><td>a<td>b</table>",
            "1 < 2 x y a b",
        ),
        (
            "a <svg><text>b</text></svg><svg/><p hidden>c<p style='display: none'>d</p>e",
            "a e",
        ),
        (
            "a <span class=ad>b</span><code><span class=comment># c</span></code>",
            "a # c",
        ),
        ("a<div class=ad><div>b</div><p>c</div>d<noscript>e</noscript>", "a d"),
        ("a &#" + "9" * 5000 + "; &#0000000065;", "a \N{REPLACEMENT CHARACTER} A"),
    ],
)
def test_converts_html_to_plain_text(body, text):
    html = f"<!DOCTYPE html><title>T</title><nav>{MENU}</nav><article>{body}</article><footer>F"
    assert Page(html).extract([]) == (text, "body/article", False)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["<", "</", ">", ">x", " ", "'", *"p a b li td h1 div svg nav".split()]
        )
    )
)
def test_voted_path_matches_default_extraction_on_malformed_html(fragments):
    page = Page("".join(fragments))
    path, _, _ = page.vote()
    assert page.extract([path] if path else [])[:2] == page.extract([])[:2]


def test_supports_multiple_templates_per_host(strained):
    rows, expected = [], []
    for page_id in range(12):
        title = prose(page_id, 5)
        first = prose(page_id + 100)
        second = prose(page_id + 200, 30)
        fields = {
            "title": title,
            "first": first,
            "second": second,
            "other": prose(0, 25),
        }
        html = TEMPLATES[page_id % 3].format(menu=MENU, number=page_id, **fields)
        rows.append((f"https://news.example/{page_id}", html))
        expected.append(f"{title} {first} {second}")
    actual = records(extract_main_text(pages(strained, rows)), "page_id")
    assert [row["text"] for row in actual] == expected
    assert all(row["by_consensus"] for row in actual)


def test_host_consensus_selects_article_over_longer_comments(spark):
    rows = [
        (f"http://blog.example/{n}", make_non_semantic_page(n, 10)) for n in range(5)
    ]
    outlier_html = make_non_semantic_page(9, 400)
    rows += [("HTTPS://user@Blog.example:8080?x", outlier_html)] * 8 + [
        ("http://other.example", outlier_html)
    ]
    texts = column(extract_main_text(pages(spark, rows)), "text", "page_id")
    assert texts == [*map(prose, range(5)), *[prose(9)] * 8, prose(-10, 400)]
    assert select_content_paths(pages(spark, rows)).collect() == [
        ("blog.example", ["body/div.k.s"])
    ]


def test_handles_null_empty_tied_deeply_nested_and_long_pages(spark):
    long_text = prose(1, 200_000)
    html_cases = [
        None,
        "",
        f"<nav>{MENU}</nav>",
        "bare text",
        "<div class=a>x</div><nav>y</nav><!-- cut",
    ]
    html_cases += ["<article class=a>one</article><article class=b>two</article>"]
    html_cases += [
        "<div>" * 50_000 + "deep",
        "<p>" + long_text.replace(" ", "<p>"),
        "<a b='" * 50_000,
    ]
    rows = [(url, html) for url in (None, "not a url") for html in html_cases]
    texts = column(
        extract_main_text(pages(spark, rows), min_votes=5), "text", "page_id"
    )
    assert texts == ["", "", "", "bare text", "x", "one", "deep", long_text, ""] * 2
