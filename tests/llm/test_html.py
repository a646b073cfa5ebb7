"""Tests for HTML parsing and main text extraction on synthetic pages."""

import html
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bibliomart.llm import queries
from bibliomart.llm.html.boosting import fit_trees
from bibliomart.llm.html.dom import parse_pages
from bibliomart.llm.html.extraction import (
    select_best_subtrees,
    extract_main_text,
    fit_extractor,
    extract_batch_texts,
    train_extractor,
)
from bibliomart.llm.html.layouts import MAIN_TEXT_MARKER, compose_page
from bibliomart.operators.frames import create_literal_df
from tests.llm.corpora import collect_by_id, prose

TITLE = "Ferry service returns to the lake"
BODY_PARAGRAPHS = [
    "After a pause of six years, the ferry between the two shores is running again, and the town is glad of it.",
    "Yes, really.",
    "The crossing takes twenty minutes. Bicycles travel free, as do children, dogs and anyone who helps "
    "with the ropes.",
]
ARTICLE = f"<h1>{TITLE}</h1>" + "".join(f"<p>{text}</p>" for text in BODY_PARAGRAPHS)
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>Local news</a><li><a href='/about'>About us</a></ul>"
COMMENT_HTML = """<p>I took it on Sunday, and I must say that it was cold, wet, slow and altogether
    the best part of my week.</p>"""
COPYRIGHT_HTML = (
    "<p>&copy; 2020 Lakeside Herald. No part of this site may be copied.</p>"
)

LAYOUTS = {
    "semantic": f"""<header><h1>Lakeside Herald</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE}
        <aside>{COMMENT_HTML}</aside><footer>Filed under boats</footer></article><section id="comments"><h2>Comments</h2>
        <article>{COMMENT_HTML * 3}</article><form><label>Name</label><input><button>Send</button></form></section></main>
        <aside><h3>Popular</h3>{NAV_LINKS_HTML}</aside><footer>{COPYRIGHT_HTML}</footer>""",
    "named": f"""<div class="cookieNotice"><p>We use cookies to count our visitors, and for nothing else.</p></div>
        <div id="top-menu">{NAV_LINKS_HTML}</div><div class="wrap"><div class="sidebar">{COMMENT_HTML}{NAV_LINKS_HTML}</div><div class="post">
        {ARTICLE}<div class="ad-slot">Buy a boat today, and pay for it next spring.</div></div>
        <div class="comment-list">
        {COMMENT_HTML * 6}</div></div><div class="site-footer">{COPYRIGHT_HTML}</div>""",
    "anonymous": f"""<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div></div>
        <div>{NAV_LINKS_HTML}{COPYRIGHT_HTML}</div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE}</table><div>{NAV_LINKS_HTML}{COPYRIGHT_HTML}</div>",
    "inside a form": f"<body class='no-sidebar'><form><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE}</div><footer>{COPYRIGHT_HTML}</footer>",
    "hidden until a script runs": f"<html class='menu-open'><body hidden><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE}</div>",
    "after an open anchor": f"<nav>{NAV_LINKS_HTML}</nav><a name='top'><div>{ARTICLE}</div><footer>{COPYRIGHT_HTML}</footer>",
    "bare": ARTICLE,
}


@pytest.fixture(scope="module")
def extractor():
    return fit_extractor([])


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<P>a <b>b</B>c\n &amp;&nbsp;&#233;&lt;i&gt;<p>d<br>e",
            ["a bc & é<i>", "d", "e"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>x -->1 < 2",
            ["1 < 2"],
        ),
        (
            "<p title='a>b'>c</div></b>d<svg><text>e</text></svg><span hidden>f</span>g",
            ["cdg"],
        ),
        (
            "<div style='display: none'><p>a</div>b<select><option>c</select><li>d<li>e<script>f",
            ["b", "d", "e"],
        ),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["�A"]),
    ],
)
def test_visible_text_is_parsed_into_blocks(page, blocks):
    assert list(filter(None, parse_pages([page]).text)) == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<p> </p> <a> </a> <li> <td> <div> </div> <input> < > = ' x &".split()
            )
        )
    )
)
def test_malformed_html_returns_one_text_per_page(extractor, pages):
    assert (
        len(extract_batch_texts(extractor, ["", *map("".join, pages)]))
        == len(pages) + 1
    )


@pytest.mark.parametrize("seed", range(20))
def test_subtree_selection_matches_brute_force(seed):
    forest = parse_pages(["<div>a<p>b</p><hr></div><ul><li>c</ul>"])
    log_odds = np.random.default_rng(seed).normal(size=len(forest.text))
    nodes = range(len(forest.text))

    def is_consistent(selected: tuple[bool, ...]) -> bool:
        has_text = [
            bool(forest.text[node]) or any(selected[node + 1 : forest.end[node]])
            for node in nodes
        ]
        return all(
            selected[forest.parent[node]] and has_text[node]
            for node in nodes
            if selected[node]
        )

    candidates = filter(is_consistent, product([False, True], repeat=len(nodes)))
    assert tuple(select_best_subtrees(forest, log_odds)) == max(
        candidates, key=log_odds.dot
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4, 6000)).astype(np.float32)
    labels = (features[0] > 0.5) ^ (features[2] > -0.3)
    trees = fit_trees(np.ascontiguousarray(features[:, :4000]), labels[:4000], trees=15)
    assert ((trees.log_odds(features) > 0) == labels)[4000:].mean() > 0.96


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(extractor, layout):
    assert extract_batch_texts(extractor, [LAYOUTS[layout]]) == [
        "\n".join([TITLE, *BODY_PARAGRAPHS])
    ]


def test_accuracy_on_held_out_synthetic_pages(extractor):
    pages = [compose_page(seed) for seed in range(10_000, 10_200)]
    expected = [
        "\n".join(
            text
            for text in parse_pages([page]).text
            if text.startswith(MAIN_TEXT_MARKER)
        )
        for page in pages
    ]
    assert np.mean(np.array(extract_batch_texts(extractor, pages)) == expected) > 0.9


def test_handles_edge_case_pages(spark, extractor):
    paragraphs = [f"{prose(n, 40)}." for n in range(5000)]
    expected = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav>": "",
        f"<nav>{NAV_LINKS_HTML}</nav><article><p>{'<p>'.join(paragraphs)}": "\n".join(
            paragraphs
        ),
        f"{'<div>' * 20_000}<article>{ARTICLE}": "\n".join([TITLE, *BODY_PARAGRAPHS]),
    }
    pages = create_literal_df(
        spark, [(None, page) for page in expected] * 2, "url string, html string"
    )
    rows = extract_main_text(pages.withColumn("text", F.lit(0)), extractor).collect()
    assert len(rows) == 2 * len(expected) and all(
        row.text == expected[row.html] for row in rows
    )
    assert (
        extract_main_text(pages.limit(0), train_extractor(pages.limit(0))).collect()
        == []
    )


def test_extracts_articles_from_supplied_pages(spark, supplied):
    rows_by_id = collect_by_id(queries.html_extraction(spark, supplied), "page_id")
    for page in pq.read_table(f"{supplied}/pages.parquet").to_pylist():
        blocks = re.split(
            "<h1>|<p>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, block_texts))
        assert rows_by_id[page["page_id"]] == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )
