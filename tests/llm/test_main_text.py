"""Test the min-cut solver against exhaustive search, and main text extraction on synthetic pages."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crowdtopics.llm import queries
from crowdtopics.llm.corpus import read_corpus_table
from crowdtopics.llm.webpages.blocks import extract_text_blocks
from crowdtopics.llm.webpages.classifier import BlockClassifier
from crowdtopics.llm.webpages.extraction import (
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from crowdtopics.llm.webpages.min_cut import solve_min_cut
from tests.builders import make_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import sort_rows, generate_text, with_conflicting_columns

FIRST, SECOND, OTHER = (" ".join(generate_text(seed, 40).split()) for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Yes</p><h2>More</h2><p>{SECOND}</p>"
ARTICLE_TEXT = f"Title\n\n{FIRST}\n\nYes\n\nMore\n\n{SECOND}"
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(5)) + "</ul>"
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{OTHER}</aside></main><footer><p>{OTHER}</footer>",
    "named": f'<div id="cookieNotice"><p>{OTHER}</div><div class="has-sidebar"><div class="entry-content">{ARTICLE_HTML}</div>'
    f'<div class="side_bar"><p>{OTHER}</div></div><div id="comments"><article><p>{OTHER}</article></div>',
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<h2>",
        f'<div class="ad"><p>{OTHER}</div><form><p>{OTHER}</form><p hidden>{OTHER}<h2>',
    )
    + f'<section class="comments"><p>{OTHER}</section>{MENU_HTML}</article>',
    "wrapped in a form": f'<form><div class="sidebar-layout">{MENU_HTML}{ARTICLE_HTML}<div class="widget"><p>{OTHER}</div></form>',
    "unnamed": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div><div>© 2024. All rights reserved.</div></div>",
    "unnamed with comments": f'<div class="a1"><h1>Site</h1></div><div class="a2"><p>{OTHER}</div>'
    f'<div class="a3">{ARTICLE_HTML}</div><div class="a4">'
    + f"<div><b>Reader</b><p>{OTHER}</div>" * 6,
    "sections": f"<div>{OTHER}</div><div><section>{ARTICLE_HTML.replace('<h2>', '</section><section><h2>')}</section></div>",
    "line breaks": f"<div>{MENU_HTML}</div><h1>Title</h1><div>{FIRST}<br><br>Yes<h2>More</h2>{SECOND}</div><div>{OTHER}",
    "table": f'<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td><a href="/">Home</a> | <a href="/about">About</a></table>',
}


@st.composite
def graphs(draw):
    node_scores = draw(st.lists(st.integers(-9, 9), min_size=2, max_size=8))
    node_pairs = st.lists(
        st.integers(0, len(node_scores) - 1), min_size=2, max_size=2, unique=True
    )
    return node_scores, [
        (*endpoints, draw(st.integers(0, 9)))
        for endpoints in draw(st.lists(node_pairs, max_size=16))
    ]


@given(graphs())
@settings(max_examples=300, deadline=None)
def test_min_cut_returns_lowest_cost_labelling(graph):
    node_scores, edges = graph

    def cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels)
            if (score > 0) != label
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(solve_min_cut(node_scores, edges)) == min(
        product([False, True], repeat=len(node_scores)), key=cost
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a &amp;lt; <b>b</b>c&#x1F600;&nbsp; \n d<P>e", ["a &lt; bc😀 d", "e"]),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', ["x = 1 # one"]),
        ("a<br>b<br> <br/>c", ["a b", "c"]),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><title>no</title>a<!-- <p>no -->b',
            ["ab"],
        ),
        (
            '<p title="a > b">1 < 2</i></div> <span class="share">no</span>3',
            ["1 < 2 3"],
        ),
        ("<div><b>a</div>b<svg><text>no</text></svg><svg/>c<a href='x", ["a", "bc"]),
    ],
)
def test_extracts_text_blocks_from_irregular_html(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


@given(
    st.lists(
        st.sampled_from(
            [
                *'<>="x',
                "</",
                "<p",
                "<li>",
                "<h1>",
                "<a ",
                "<!--",
                "<script",
                "&#",
                "9" * 5000,
            ]
        )
    )
)
@settings(deadline=None)
def test_extraction_does_not_raise_on_malformed_html(fragments):
    assert isinstance(extract_page_text("".join(fragments)), str)


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    return fit_block_classifier(read_corpus_table(spark, data_dir, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(fitted, layout):
    assert fitted != BlockClassifier()
    assert (
        extract_page_text(LAYOUTS[layout])
        == extract_page_text(LAYOUTS[layout], fitted)
        == ARTICLE_TEXT
    )


def test_neighbouring_blocks_override_classifier_prediction():
    page = LAYOUTS["unnamed"].replace("Yes", '<a href="/">Yes</a>')
    blocks = extract_text_blocks(page)
    classifier_texts = [
        block.text
        for block, log_odds in zip(blocks, BlockClassifier().log_odds(blocks))
        if log_odds > 0
    ]
    assert "Yes" not in classifier_texts and extract_page_text(page) == ARTICLE_TEXT


EDGE_CASE_PAGES = [
    *((1, None, None, ""), (2, "u", "", ""), (3, "u", f"<nav>{MENU_HTML}</nav>", "")),
    *[(None, "u", LAYOUTS["semantic"], ARTICLE_TEXT)] * 2,
    (
        4,
        "long and deep",
        "<article>" + f"<div><p>{FIRST}" * 5000,
        "\n\n".join([FIRST] * 5000),
    ),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "none"])
def test_extracts_main_text_for_every_row(spark, rows):
    pages_df = with_conflicting_columns(
        make_dataframe(
            spark, "page_id bigint, url string, html string, text string", rows
        )
    )
    actual = collect_sorted_rows(
        extract_main_text(pages_df, fit_block_classifier(pages_df))
    )
    assert sort_rows(actual) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in rows
    )


def test_extracts_articles_from_sample_pages(spark, data_dir):
    expected = []
    for page_id, url, page in collect_sorted_rows(
        read_corpus_table(spark, data_dir, "pages")
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        )
        expected.append(
            (page_id, url, text := "\n\n".join(filter(None, blocks)), len(text))
        )
    assert collect_sorted_rows(queries.page_texts(spark, data_dir)) == expected
