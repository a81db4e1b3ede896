"""Tests for main-text extraction, using handwritten HTML pages and held-out layouts."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pagetide.llm import plans
from pagetide.llm.boosting import fit_boosted_trees
from pagetide.llm.main_text.dom import parse_html
from pagetide.llm.main_text.extraction import (
    generate_synthetic_pages,
    decode,
    extract_main_texts,
    train_extractor,
    with_main_text,
)
from pagetide.llm.main_text.features import node_features
from pagetide.llm.main_text.layouts import generate_synthetic_page
from pagetide.llm.tables import read_corpus_table
from pagetide.sources.tables import literal_table
from tests.comparison import assert_rows
from tests.llm import corpus

TITLE = "The tide mill turns again"
FIRST_PARAGRAPH = (
    "After forty years of silence, the wheel moved on Sunday, watched by half the village. "
    * 2
)
SECOND_PARAGRAPH = "Volunteers rebuilt the sluice from old drawings, and the first flour is due in May."
ARTICLE_HTML = (
    f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>Slowly.</p><p>{SECOND_PARAGRAPH}</p>"
)
EXPECTED_BLOCKS = [TITLE, FIRST_PARAGRAPH.strip(), "Slowly.", SECOND_PARAGRAPH]
LINKS_HTML = "<ul>" + '<li><a href="/x">Another page</a></li>' * 5 + "</ul>"
READER_COMMENT = (
    "I remember that mill from my youth, and my uncle, who worked there, would be proud. "
    * 3
)
LAYOUTS = {
    "bare": ARTICLE_HTML,
    "semantic": (
        f"<header><h1>Coast News</h1><nav>{LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
        f"<aside><p>{READER_COMMENT}</p></aside></main><footer><p>Made on the coast.</p></footer>"
    ),
    "named": (
        f'<div id="cookieNotice">We use cookies, as you might expect.</div><div class="top-menu">'
        f'{LINKS_HTML}</div><div class="post">{ARTICLE_HTML}</div><div class="sidebar">{READER_COMMENT}</div>'
    ),
    "anonymous": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div></div><div>©Us</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a href='/'>Home</a></table>",
    "comments that outweigh the article": (
        f'<article>{ARTICLE_HTML}<section id="comments">'
        + f"<article><b>A reader</b><p>{READER_COMMENT}</p></article>" * 9
        + "</section></article>"
    ),
    "clutter inside the article": "<article>"
    + ARTICLE_HTML.replace(
        "<p>Slowly", f'<div class="ad-slot">{READER_COMMENT}</div><p>Slowly'
    )
    + "<form><p>Get our letter every week.</p><input><button>Join</button></form></article>",
    "misleading wrapper": (
        f'<form id="page"><div class="has-sidebar"><nav>{LINKS_HTML}</nav>'
        f'<div class="content">{ARTICLE_HTML}</div><div class="footer">Small print.</div></div></form>'
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_synthetic_pages(spark))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a\n <b>b</b>c<br>d&nbsp;&amp;lt;&#x41;<p>e", ["a bc d &lt;A", "e"]),
        ('<script>x("</p><p>no")</SCRIPT >a<style>p{}</style><!-- <p>no -->b', ["ab"]),
        ('<div title="a>b">1 < 2<ul><li>x<li>y</ul>z', ["1 < 2", "x", "y", "z"]),
        (
            '<p>a<span hidden><span>no</span>no</span>b<svg/><i style="display: none">no',
            ["ab"],
        ),
        (
            "<title>no</title><p>a<select><option>no</select></p></div>b<!-- no",
            ["a", "b"],
        ),
        ("&#" + "9" * 5000 + ";<a href='", ["\ufffd"]),
    ],
    ids=range(6),
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert list(filter(None, parse_html(page).texts)) == blocks


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <a/href> </a> <svg> <hr> < ' = x".split()
        )
    )
)
def test_arbitrary_html_yields_valid_tree_and_batch_independent_features(fragments):
    dom = parse_html("".join(fragments))
    assert all(
        parent < i < dom.ends[i] <= dom.ends[parent]
        for i, parent in enumerate(dom.parents)
        if i
    )
    features = node_features([dom])
    assert np.isfinite(features).all()
    assert (
        node_features([parse_html(LAYOUTS["named"]), dom])[-len(features) :] == features
    ).all()


def test_decode_matches_brute_force_optimum():
    rng = np.random.default_rng(0)
    for _ in range(100):
        parents, log_odds = [
            0,
            *(rng.integers(node) for node in range(1, 8)),
        ], rng.normal(size=8)
        valid_masks = [
            mask
            for mask in product([0, 1], repeat=8)
            if all(mask[parent] >= x for parent, x in zip(parents, mask))
        ]
        assert decode(parents, list(log_odds)) == list(
            max(valid_masks, key=log_odds.dot)
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 5)).astype(np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 3] > -0.5)
    trees = fit_boosted_trees(features[:4000], labels[:4000], 30, 3, 0.3)
    assert np.mean((trees.log_odds(features[4000:]) > 0) == labels[4000:]) > 0.96


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_pages(model, layout):
    assert (
        extract_main_texts(model, [LAYOUTS[layout].encode()])[0].split("\n\n")
        == EXPECTED_BLOCKS
    )


def test_extraction_accuracy_on_held_out_layouts(model):
    pages = [generate_synthetic_page(seed) for seed in range(10**6, 10**6 + 400)]
    expected = [
        "\n\n".join(dom.texts[i] for i in dom.annotated)
        for dom in map(parse_html, pages)
    ]
    actual = extract_main_texts(model, [page.encode() for page in pages])
    assert np.mean([a == b for a, b in zip(expected, actual)]) >= 0.9


def test_handles_edge_case_rows_large_pages_and_column_name_collisions(spark, model):
    long_html = f"<nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}{f'<p>{SECOND_PARAGRAPH}' * 20_000}</article>"
    nested_html = "<div>" * 5000 + f"<article>{ARTICLE_HTML}"
    rows = [(1, None), (None, ""), (2, "<nav>" + LINKS_HTML), (3, long_html)] + [
        (4, nested_html)
    ] * 2
    pages = corpus.with_clashing_columns(
        literal_table(spark, rows, "page_id bigint, html string")
    )
    result = with_main_text(pages, model)
    article_text = "\n\n".join(EXPECTED_BLOCKS)
    corpus.assert_clashing_columns_survive(result)
    assert_rows(
        result.select("page_id", "text"),
        [
            (1, ""),
            (None, ""),
            (2, ""),
            (3, article_text + f"\n\n{SECOND_PARAGRAPH}" * 20_000),
            (4, article_text),
            (4, article_text),
        ],
    )
    assert with_main_text(pages.limit(0), model).collect() == []
    with pytest.raises(ValueError, match="no pages"):
        train_extractor(pages.limit(0))


def test_extracts_article_element_from_standard_corpus_pages(spark, data_dir):
    expected = []
    for page in read_corpus_table(spark, data_dir, "pages").collect():
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page.html, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        main_text = "\n\n".join(filter(None, texts))
        expected.append((page.page_id, page.url, main_text, len(main_text)))
    assert_rows(plans.page_texts(spark, data_dir), expected)
