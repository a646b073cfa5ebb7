"""Tests for graph algorithms on worst-case topologies: long chains, hubs and cycles."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from bibliomart.analytics.authors import coauthor_pairs
from bibliomart.graph import influence, messages, sql
from bibliomart.graph.collaboration import (
    symmetrize_edges,
    coauthor_core,
    detect_communities,
    k_core,
    research_communities,
)
from bibliomart.graph.components import connected_components
from bibliomart.operators.frames import create_literal_df
from tests.building import work
from tests.comparing import assert_matches_sql, collect_sorted_rows


def make_undirected_edges(spark, pairs):
    return symmetrize_edges(create_literal_df(spark, pairs, "a int, b int"))


def compute_reference_components(nodes, pairs) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in pairs:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize("edges_in_memory", [5, 1_000_000])
def test_connected_components_on_chain_star_and_random_edges(
    spark, configure, edges_in_memory
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    rng = random.Random(5)
    pairs = [*pairwise(range(400)), *((400, leaf) for leaf in range(400, 500))]
    pairs += [tuple(rng.choices(range(500, 700), k=2)) for _ in range(90)]
    nodes_df = create_literal_df(spark, [(node,) for node in range(700)], "node int")
    components_df = connected_components(
        create_literal_df(spark, pairs, "a int, b int"), nodes_df, edges_in_memory
    )
    expected = compute_reference_components(range(700), pairs)
    assert collect_sorted_rows(components_df) == [
        (node, min(component), len(component)) for node, component in expected.items()
    ]


def test_k_core_prunes_long_chain(spark):
    edges_df = make_undirected_edges(
        spark, [*combinations(range(3), 2), *pairwise(range(2, 12))]
    )
    assert collect_sorted_rows(k_core(edges_df, 2)) == [(0, 2, 2), (1, 2, 2), (2, 2, 3)]
    assert k_core(edges_df, 3).isEmpty()


def test_hub_does_not_merge_adjacent_communities(spark):
    cliques = [range(start, start + 6) for start in range(0, 60, 6)] + [range(70, 72)]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)] + [
        (99, node) for node in range(0, 60, 2)
    ]
    community_by_node = {
        node: community
        for node, community, _ in collect_sorted_rows(
            detect_communities(make_undirected_edges(spark, pairs))
        )
    }
    assert [{community_by_node[node] for node in clique} for clique in cliques] == [
        {clique[0]} for clique in cliques
    ]


def test_research_communities_are_modular_and_stay_within_components(
    spark, any_tables, supplied
):
    pairs = [row[:2] for row in coauthor_pairs(spark, any_tables).collect()]
    rows = collect_sorted_rows(research_communities(spark, any_tables))
    community_by_author = {author: label for author, label, _ in rows}
    members = defaultdict(set)
    for author, label in community_by_author.items():
        members[label].add(author)
    assert set(community_by_author) == {author for pair in pairs for author in pair}
    assert all(
        (label, size) == (min(members[label]), len(members[label]))
        for _, label, size in rows
    )
    components = compute_reference_components(community_by_author, pairs)
    assert all(authors <= components[label] for label, authors in members.items())

    internal_edge_count = sum(
        community_by_author[a] == community_by_author[b] for a, b in pairs
    )
    degree_by_community = Counter(
        community_by_author[author] for pair in pairs for author in pair
    )
    modularity = internal_edge_count / len(pairs) - sum(
        (degree / (2 * len(pairs))) ** 2 for degree in degree_by_community.values()
    )
    assert modularity >= (0.8 if any_tables == supplied else 0)


def test_citation_generations_traverse_entire_long_cycle(spark, tables):
    work_ids = [f"W{i:02}" for i in range(25)]
    works = [work(work_id, cited=int(work_id == "W00")) for work_id in work_ids]
    source = tables(
        fact_works=works,
        bridge_work_citations=[(b, a) for a, b in pairwise([*work_ids, "W00"])],
    )
    generations_df = influence.citation_generations(spark, source, origins=1)
    assert collect_sorted_rows(generations_df) == [
        ("W00", work_id, generation) for generation, work_id in enumerate(work_ids)
    ]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (influence.citation_pagerank, sql.CITATION_PAGERANK),
        (influence.citation_generations, sql.CITATION_GENERATIONS),
        (coauthor_core, sql.COAUTHOR_CORE),
    ],
    ids=["pagerank", "generations", "core"],
)
def test_results_are_the_same_when_hubs_are_sharded(
    spark, odd, monkeypatch, job, statement
):
    monkeypatch.setattr(messages, "SHARD_SIZE", 3)
    assert_matches_sql(job(spark, odd), statement, odd)
