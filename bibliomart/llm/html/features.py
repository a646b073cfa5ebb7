"""Compute features for each DOM node from its subtree, attributes, ancestors and siblings.

The features do not depend on vocabulary, so one model serves all languages.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bibliomart.llm.arrays import mark_run_starts, flatten
from bibliomart.llm.html.dom import Forest, Role

_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))

# Sentinel distance used when there is no matching ancestor.
_NO_ANCESTOR = 99


def node_features(forest: Forest) -> np.ndarray:
    """Build a feature matrix with one row per feature and one column per node."""
    texts = pa.array(forest.text, pa.string())
    node_chars = pc.utf8_length(texts).to_numpy().astype(np.int64)
    subtree_chars = forest.subtree_sums(node_chars)
    link_density = _safe_ratio(forest.subtree_sums(forest.link_chars), subtree_chars)
    # Text nodes use the role and hint of their parent element.
    element = np.where(
        forest.role == Role.TEXT, forest.parent, np.arange(len(subtree_chars))
    )
    outermost = forest.nearest(subtree_chars[forest.parent] > subtree_chars)

    subtree_features = _subtree_features(forest, texts, subtree_chars)
    sibling_features = _sibling_features(forest, subtree_chars, link_density)
    features = [
        forest.depth,
        forest.role == Role.TEXT,
        *(forest.role[element] == role for role in Role if role != Role.TEXT),
        forest.hint[element],
        subtree_chars,
        link_density,
        *subtree_features,
        *(values[outermost] for values in sibling_features),
        *(
            values[forest.parent[outermost]]
            for values in (link_density, *subtree_features[:3])
        ),
        *_context_features(forest, node_chars, subtree_chars),
    ]
    return np.array(features, np.float32)


def is_boilerplate(forest: Forest) -> np.ndarray:
    """Return a mask of the elements whose tag or attributes mark them as boilerplate."""
    return np.isin(forest.role, [Role.FURNITURE, Role.FORM]) | (forest.hint < 0)


def _subtree_features(
    forest: Forest, texts: pa.Array, subtree_chars: np.ndarray
) -> list[np.ndarray]:
    data, offsets = flatten(texts)
    punctuation_counts = np.diff(
        np.searchsorted(np.flatnonzero(_IS_PUNCTUATION[data]), offsets)
    )
    block_counts = forest.subtree_sums(forest.role == Role.TEXT)
    return [
        _safe_ratio(subtree_chars, forest.subtree_sums(forest.tags)),
        _safe_ratio(subtree_chars, block_counts),
        _safe_ratio(forest.subtree_sums(forest.controls), block_counts),
        block_counts,
        _safe_ratio(forest.subtree_sums(punctuation_counts), subtree_chars),
        _safe_ratio(forest.subtree_sums(forest.furniture_chars), subtree_chars),
    ]


def _sibling_features(
    forest: Forest, subtree_chars: np.ndarray, link_density: np.ndarray
) -> list[np.ndarray]:
    nodes = np.arange(len(subtree_chars))
    group_key = np.where(forest.role == Role.PAGE, -1 - nodes, forest.parent)
    order = np.argsort(group_key, kind="stable")
    inverse_order = np.argsort(order)
    is_first_child = mark_run_starts(group_key[order])
    features = [
        (nodes - np.maximum.accumulate(nodes * is_first_child))[inverse_order],
        np.bincount(forest.parent)[forest.parent],
        _safe_ratio(subtree_chars, subtree_chars[forest.parent]),
    ]
    for shift, is_missing in ((1, is_first_child), (-1, np.roll(is_first_child, -1))):
        sibling = np.roll(order, shift)[inverse_order]
        sibling_values = (
            subtree_chars[sibling],
            link_density[sibling],
            forest.role[sibling] == forest.role,
        )
        features += [
            np.where(is_missing[inverse_order], -1, values) for values in sibling_values
        ]
    return features


def _context_features(
    forest: Forest, node_chars: np.ndarray, subtree_chars: np.ndarray
) -> list[np.ndarray]:
    """Compute features from ancestor markup and from position relative to the title and the densest container."""
    nodes = np.arange(len(subtree_chars))
    page = forest.page
    roots = np.flatnonzero(forest.role == Role.PAGE)
    root = roots[page]
    page_fraction = _safe_ratio(subtree_chars, subtree_chars[root])
    is_landmark = np.isin(forest.role, [Role.ARTICLE, Role.MAIN])
    landmark_counts = forest.subtree_sums(is_landmark)
    title_counts = forest.subtree_sums(forest.role == Role.TITLE)

    # A form or a class like "has-comments" that wraps the title and article does not make them boilerplate.
    is_wrapper = (page_fraction > 0.95) | (
        (title_counts > 0) & (is_landmark | (page_fraction > 0.5))
    )
    boilerplate_ancestor = forest.nearest(is_boilerplate(forest) & ~is_wrapper)
    content_ancestor = forest.nearest(is_landmark | (forest.hint > 0))
    article_ancestor = forest.nearest(forest.role == Role.ARTICLE)
    in_boilerplate = boilerplate_ancestor != root

    container = forest.nearest(forest.subtree_sums(forest.role == Role.TEXT) > 1)
    prose = np.maximum(
        node_chars - forest.link_chars - forest.furniture_chars, 0
    ) * np.where(in_boilerplate, 0.01, 1)
    densest = np.lexsort([-np.bincount(container, prose, len(nodes)), page])[roots][
        page
    ]
    contains_densest = (nodes <= densest) & (densest < forest.end)
    common_ancestor = forest.nearest(contains_densest)

    def distance_to(ancestor: np.ndarray) -> np.ndarray:
        return np.where(
            ancestor == root, _NO_ANCESTOR, forest.depth - forest.depth[ancestor]
        )

    def sum_preceding(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[root]

    return [
        page_fraction,
        _safe_ratio(forest.subtree_sums(prose), forest.subtree_sums(prose)[root]),
        _safe_ratio(sum_preceding(node_chars), subtree_chars[root]),
        sum_preceding(forest.role == Role.TITLE),
        title_counts,
        title_counts[root] - sum_preceding(forest.role == Role.TITLE),
        landmark_counts,
        forest.subtree_sums((forest.role == Role.ARTICLE) & ~in_boilerplate)[root],
        is_wrapper,
        *map(distance_to, (boilerplate_ancestor, content_ancestor, article_ancestor)),
        np.sign(boilerplate_ancestor - content_ancestor),
        np.where(in_boilerplate, page_fraction[boilerplate_ancestor], -1),
        np.where(in_boilerplate, title_counts[boilerplate_ancestor], -1),
        contains_densest,
        np.sign(nodes - densest),
        forest.depth - forest.depth[common_ancestor],
        forest.depth[densest] - forest.depth[common_ancestor],
    ]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
