"""Test that co-author edges are exact for author lists of any length and are never shuffled as individual pairs."""

import re
from collections import Counter
from itertools import permutations

import pytest

from bibliomart.models.collaborators import build_coauthor_edges
from bibliomart.operators import overlap
from bibliomart.operators.frames import create_literal_df


def test_author_lists_are_exploded_into_edges_only_after_the_last_shuffle(
    spark, monkeypatch, plans_of
):
    monkeypatch.setattr(overlap, "TILE_SIZE", 4)
    author_lists = [range(30), range(25, 34), range(4), range(2), [50]]
    expected = Counter()
    for authors in author_lists:
        expected.update(
            {pair: 1 / (len(authors) - 1) for pair in permutations(authors, 2)}
        )
    rows = [
        (author, f"W{work}", -work)
        for work, authors in enumerate(author_lists)
        for author in authors
    ]
    authorships = create_literal_df(spark, rows, "author int, work_id string, work int")
    edges = build_coauthor_edges(
        *overlap.build_cooccurrence_tiles(authorships, "author", "work_id", "work")
    ).drop("work")
    assert re.search(
        r"Generate explode\(fellows.*\n.*Exchange hashpartitioning\(a#\d+, \d+\)",
        plans_of(edges),
    )
    assert {(a, b): weight for a, b, weight in edges.collect()} == pytest.approx(
        dict(expected)
    )
