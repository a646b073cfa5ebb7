"""Train and apply boosted trees that extract the main text of a page by classifying its DOM nodes.

The model predicts the log odds that each node contains main text. Nodes are then selected jointly: a selected
node's parent must be selected, and a selected element must have a selected child. This retains short lines inside
a high-scoring container and drops article-like comments along with their comment section.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomart.llm.batches import with_arrow_columns, sanitize_text
from bibliomart.llm.html.boosting import BoostedTrees, fit_trees
from bibliomart.llm.html.dom import Forest, Role, parse_pages
from bibliomart.llm.html.features import is_boilerplate, node_features
from bibliomart.llm.html.layouts import MAIN_TEXT_MARKER, compose_page
from bibliomart.llm.sampling import sample_excerpts_by_label

MAX_TRAINING_PAGES = 150
MAX_TRAINING_CHARS = 200_000
SYNTHETIC_PAGES = 1_000


def train_extractor(
    pages: DataFrame,
    html_column: str = "html",
    max_pages: int = MAX_TRAINING_PAGES,
    max_chars: int = MAX_TRAINING_CHARS,
) -> BoostedTrees:
    """Train on up to ``max_pages`` pages that have an ``article`` element and at most ``max_chars`` characters.

    Labels are derived from the markup. If no page qualifies, training uses only synthetic pages.
    """
    html = sanitize_text(html_column)
    eligible_pages = pages.filter(
        (F.length(html) <= max_chars) & html.contains("<article")
    )
    unlabelled_pages = eligible_pages.select(
        html.alias("html"), F.lit("").alias("label")
    )
    sample = sample_excerpts_by_label(
        unlabelled_pages, "html", "label", max_pages, max_chars
    )
    return fit_extractor(sample.get("", []))


def extract_main_text(
    pages: DataFrame, extractor: BoostedTrees, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's main text, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines
    in document order. The text is empty for null pages and pages without an article. Pages are parsed in full
    regardless of length, depth or missing end tags. No other column is read, so duplicate rows and nulls in
    other columns pass through. An empty input produces an empty result.
    """

    def extract_batch(batch: pa.Array) -> list:
        return [extract_batch_texts(extractor, batch.to_pylist())]

    return with_arrow_columns(
        pages, extract_batch, [sanitize_text(html_column)], "text string"
    )


def fit_extractor(
    crawled_pages: Sequence[str], num_synthetic_pages: int = SYNTHETIC_PAGES
) -> BoostedTrees:
    """Fit the trees on synthetic pages and on the ``crawled_pages`` that mark up exactly one article."""
    synthetic = parse_pages(map(compose_page, range(num_synthetic_pages)))
    crawled = parse_pages(crawled_pages)
    features = [node_features(synthetic)]
    labels = [
        synthetic.subtree_sums(
            [text.startswith(MAIN_TEXT_MARKER) for text in synthetic.text]
        )
        > 0
    ]
    if crawled_pages:
        is_main, is_reliable = _derive_weak_labels(crawled)
        features.append(node_features(crawled)[:, is_reliable])
        labels.append(crawled.subtree_sums(is_main)[is_reliable] > 0)
    return fit_trees(np.ascontiguousarray(np.hstack(features)), np.concatenate(labels))


def extract_batch_texts(extractor: BoostedTrees, pages: Sequence[str]) -> list[str]:
    forest = parse_pages(pages)
    selected = np.flatnonzero(
        select_best_subtrees(forest, extractor.log_odds(node_features(forest)))
    )
    blocks = [[] for _ in pages]
    for node, page in zip(
        selected.tolist(), forest.page[selected].tolist(), strict=True
    ):
        blocks[page].append(forest.text[node])
    return ["\n".join(filter(None, texts)) for texts in blocks]


def select_best_subtrees(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Find the valid node selection with the highest total log odds by dynamic programming over the tree.

    A node's gain is the best score of its subtree given that the node is selected. It includes all children with
    positive gain or, if there are none, the child with the highest gain.
    """
    parents = forest.parent.tolist()
    gains = log_odds.tolist()
    child_gains = [0.0] * len(gains)
    best_child = [None] * len(gains)
    for node in reversed(range(len(gains))):
        if not forest.text[node]:
            gains[node] += child_gains[node] or (
                -np.inf if best_child[node] is None else gains[best_child[node]]
            )
        if (parent := parents[node]) != node:
            child_gains[parent] += max(gains[node], 0.0)
            if best_child[parent] is None or gains[node] >= gains[best_child[parent]]:
                best_child[parent] = node

    is_selected = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        is_selected[node] = is_selected[parent] and (
            is_selected[node] or best_child[parent] == node
        )
    return np.array(is_selected, bool)


def _derive_weak_labels(forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for article text outside boilerplate and for nodes on pages with exactly one such article."""
    outside_boilerplate = (
        forest.role[forest.nearest(is_boilerplate(forest))] == Role.PAGE
    )
    is_article = (forest.role == Role.ARTICLE) & outside_boilerplate
    is_title = forest.role[forest.parent] == Role.TITLE
    is_main = (
        np.array(list(map(bool, forest.text)))
        & is_article[forest.nearest(is_article)]
        & (outside_boilerplate | is_title)
    )
    return is_main, np.bincount(forest.page, is_article)[forest.page] == 1
