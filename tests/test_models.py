"""Tests that models beat their baselines on held-out data, avoid data leakage and handle edge cases."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest

from bibliomart.analytics.sql import AUTHORSHIPS
from bibliomart.models import identities
from bibliomart.models.clusters import cluster_authors_by_field
from bibliomart.models.collaborators import recommend_collaborators
from bibliomart.models.identities import resolve_author_identities
from bibliomart.models.prediction import (
    predict_citation_count,
    predict_work_type,
    tag_work_fields,
)
from bibliomart.sources.tables import open_tables
from tests.building import make_authorship_tables, version, work
from tests.comparing import connect_duckdb, collect_sorted_rows
from tests.odd_corpus import generate_edge_case_corpus

WORK_TYPES_SQL = "SELECT work_id, type FROM fact_works WHERE type <> ''"
WORK_FIELDS_SQL = """SELECT work_id, concept_id FROM fact_works JOIN bridge_work_concepts USING (work_id)
            JOIN dim_concepts USING (concept_id) WHERE level = 0"""


def is_held_out(work_id: str) -> bool:
    return work_id[-1] in "05"


def query_sets_by_key(folder: str, statement: str) -> dict[str, set]:
    values_by_key = defaultdict(set)
    for key, value in connect_duckdb(folder).sql(statement).fetchall():
        values_by_key[key].add(value)
    return dict(values_by_key)


def get_coauthors(folder: str, year_filter: str) -> dict[str, set]:
    return query_sets_by_key(
        folder,
        f"""WITH {AUTHORSHIPS} SELECT a.author_id, b.author_id FROM authorships a JOIN authorships b USING (work_id)
        WHERE a.author_id <> b.author_id AND a.publication_year {year_filter}""",
    )


@pytest.mark.parametrize(
    ("classify", "labels", "margin"),
    [
        (predict_work_type, WORK_TYPES_SQL, 0.05),
        (tag_work_fields, WORK_FIELDS_SQL, 0.1),
    ],
)
def test_classifiers_beat_majority_class_baseline(
    spark, supplied, tmp_path, classify, labels, margin
):
    labels_by_work = query_sets_by_key(supplied, labels)
    train_label_counts = Counter(
        label
        for work_id, true_labels in labels_by_work.items()
        if not is_held_out(work_id)
        for label in true_labels
    )
    rows = collect_sorted_rows(classify(spark, supplied, str(tmp_path)))
    assert all(
        held_out == is_held_out(work_id) and label in train_label_counts
        for work_id, held_out, label in rows
    )
    eval_pairs = [
        (label, labels_by_work[work_id])
        for work_id, held_out, label in rows
        if held_out and work_id in labels_by_work
    ]
    hit_rate = fmean(label in true_labels for label, true_labels in eval_pairs)
    baseline = fmean(
        train_label_counts.most_common(1)[0][0] in true_labels
        for _, true_labels in eval_pairs
    )
    assert hit_rate >= baseline + margin
    (metrics,) = open_tables(spark, tmp_path).progress.values()
    assert metrics == pytest.approx(
        {
            "held_out_works": len(eval_pairs),
            "hit_rate": hit_rate,
            "baseline_hit_rate": baseline,
        }
    )


def test_citation_predictions_beat_mean_baseline(spark, supplied, tmp_path):
    rows = predict_citation_count(spark, supplied, str(tmp_path)).collect()
    train_mean = fmean(row.actual_log for row in rows if not row.held_out)
    held_out_rows = [row for row in rows if row.held_out]
    rmse = math.sqrt(
        fmean((row.predicted_log - row.actual_log) ** 2 for row in held_out_rows)
    )
    baseline = math.sqrt(
        fmean((train_mean - row.actual_log) ** 2 for row in held_out_rows)
    )
    assert rmse <= 0.7 * baseline
    (metrics,) = open_tables(spark, tmp_path).progress.values()
    assert metrics == pytest.approx(
        {"held_out_works": len(held_out_rows), "rmse": rmse, "baseline_rmse": baseline}
    )


@pytest.mark.parametrize(
    "predict", [predict_work_type, predict_citation_count, tag_work_fields]
)
def test_predicts_all_edge_case_works_without_label_leakage(
    spark, odd, tables, predict
):
    table_rows = generate_edge_case_corpus()
    works = table_rows["fact_works"]
    concept_links = table_rows["bridge_work_concepts"]
    works_with_changed_type = [
        (*row[:4], "poem") if is_held_out(row[0]) else row for row in works
    ]
    works_with_changed_citations = [
        (*row[:3], 77, row[4]) if is_held_out(row[0]) else row for row in works
    ]
    overrides_by_model = {
        predict_work_type: {"fact_works": works_with_changed_type},
        predict_citation_count: {"fact_works": works_with_changed_citations},
        tag_work_fields: {
            "bridge_work_concepts": [
                row for row in concept_links if not is_held_out(row[0])
            ]
        },
    }
    predictions = [row[-1] for row in collect_sorted_rows(predict(spark, odd))]
    assert len(predictions) == len(works) and None not in predictions
    assert all(isinstance(value, str) or 0 <= value < math.inf for value in predictions)
    relabelled_predictions = [
        row[-1]
        for row in collect_sorted_rows(
            predict(spark, tables(**table_rows | overrides_by_model[predict]))
        )
    ]
    assert relabelled_predictions == pytest.approx(predictions, abs=1e-6)


def test_models_handle_empty_or_minimal_training_data(spark, tables):
    held_out_only_source = tables(fact_works=[work("W5", kind="book")])
    assert collect_sorted_rows(predict_work_type(spark, held_out_only_source)) == [
        ("W5", True, None)
    ]
    assert collect_sorted_rows(tag_work_fields(spark, held_out_only_source)) == [
        ("W5", True, None)
    ]
    assert collect_sorted_rows(predict_citation_count(spark, held_out_only_source)) == [
        ("W5", True, 0.0, 0.0)
    ]
    no_tokens_source = tables(
        fact_works=[work("W1", title="", cited=3), work("W5", title="?")],
        dim_concepts=[("C1", None, 0), ("C2", None, 0)],
        bridge_work_concepts=[("W1", "C1"), ("W1", "C2")],
    )
    assert collect_sorted_rows(tag_work_fields(spark, no_tokens_source)) == [
        ("W1", False, "C1"),
        ("W5", True, "C1"),
    ]
    assert [
        row[-1]
        for row in collect_sorted_rows(predict_citation_count(spark, no_tokens_source))
    ] == pytest.approx([math.log(4)] * 2)


def test_clusters_are_compact_and_centroid_distances_are_exact(spark, any_tables):
    counts = connect_duckdb(any_tables).sql(
        f"WITH {AUTHORSHIPS} SELECT author_id, concept_id, count(*) AS works FROM authorships "
        f"JOIN ({WORK_FIELDS_SQL}) USING (work_id) GROUP BY ALL"
    )
    counts = (
        counts.df()
        .pivot(index="author_id", columns="concept_id", values="works")
        .fillna(0)
    )
    profiles = counts.to_numpy(float) / counts.to_numpy(float).sum(
        axis=1, keepdims=True
    )
    authors, cluster_ids, distances = map(
        np.array,
        zip(
            *collect_sorted_rows(cluster_authors_by_field(spark, any_tables)),
            strict=True,
        ),
    )
    assert list(authors) == list(counts.index) and set(cluster_ids) <= set(range(16))
    assignments = {
        (*profile, cluster_id)
        for profile, cluster_id in zip(profiles, cluster_ids, strict=True)
    }
    assert len(assignments) == len(np.unique(profiles, axis=0))

    centroids = {
        cluster_id: profiles[cluster_ids == cluster_id].mean(axis=0)
        for cluster_id in set(cluster_ids)
    }
    squared_distances = {
        cluster_id: ((profiles - centroid) ** 2).sum(axis=1)
        for cluster_id, centroid in centroids.items()
    }
    assert distances == pytest.approx(
        [squared_distances[cluster_id][i] for i, cluster_id in enumerate(cluster_ids)],
        abs=1e-12,
    )
    assert (
        np.mean(distances <= np.min(list(squared_distances.values()), axis=0) + 1e-12)
        >= 0.95
    )
    assert distances.sum() <= 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_recommendations_are_new_eligible_and_meet_recall_threshold(
    spark, any_tables, supplied, tmp_path
):
    past_coauthors = get_coauthors(any_tables, "<= 2020")
    future_coauthors = get_coauthors(any_tables, "> 2020")
    recommendations = defaultdict(list)
    for author, rank, candidate in collect_sorted_rows(
        recommend_collaborators(spark, any_tables, str(tmp_path))
    ):
        assert candidate in past_coauthors and candidate not in {
            author,
            *past_coauthors[author],
            *recommendations[author],
        }
        recommendations[author].append(candidate)
        assert rank == len(recommendations[author]) <= 10
    new_coauthors = {
        author: (future_coauthors.get(author, set()) & set(past_coauthors)) - existing
        for author, existing in past_coauthors.items()
    }
    recalls = [
        len(coauthors.intersection(recommendations[author])) / len(coauthors)
        for author, coauthors in new_coauthors.items()
        if coauthors
    ]
    (metrics,) = open_tables(spark, tmp_path).progress.values()
    assert metrics == pytest.approx(
        {"authors_with_new_partners": len(recalls), "mean_recall": fmean(recalls)}
    )
    assert any_tables != supplied or fmean(recalls) >= 0.2


def test_recommendations_match_brute_force_ranking(spark, tables):
    rng = random.Random(5)
    authors = [f"A{i:02}" for i in range(40)]
    author_lists = [rng.sample(authors, rng.choice([2, 3, 5])) for _ in range(40)] + [
        ["Hub", author_id] for author_id in authors
    ]
    edge_weights = defaultdict(Counter)
    for work_authors in author_lists:
        for src, dst in permutations(work_authors, 2):
            edge_weights[src][dst] += 1 / (len(work_authors) - 1)

    def score(author: str, candidate: str) -> float:
        return max(
            weight / edge_weights[coauthor].total() * edge_weights[coauthor][candidate]
            for coauthor, weight in edge_weights[author].items()
        )

    expected = []
    for author in authors:
        ranked_candidates = sorted(
            (-score(author, candidate), candidate)
            for candidate in authors
            if candidate not in {author, *edge_weights[author]}
        )
        expected += [
            (author, rank, candidate)
            for rank, (_, candidate) in enumerate(ranked_candidates[:3], 1)
        ]
    source = tables(
        **make_authorship_tables(
            {f"W{i}": work_authors for i, work_authors in enumerate(author_lists)}
        )
    )
    assert (
        collect_sorted_rows(recommend_collaborators(spark, source, limit=3)) == expected
    )


def test_recall_is_exact_for_an_author_with_thousands_of_coauthors(
    spark, tables, tmp_path
):
    authors_by_work = {f"W{i}": ["Hub", f"A{i:04}"] for i in range(3000)}
    authors_by_work |= {
        "near": ["A0007", "Near"],
        "far": ["Far", "Away"],
        "hit": ["Hub", "Near"],
        "miss": ["Hub", "Far"],
    }
    recommend_collaborators(
        spark,
        tables(**make_authorship_tables(authors_by_work, {"hit": 2021, "miss": 2022})),
        str(tmp_path / "model"),
    )
    (metrics,) = open_tables(spark, tmp_path / "model").progress.values()
    assert metrics == {"authors_with_new_partners": 3, "mean_recall": (0.5 + 1 + 0) / 3}


def test_rare_tokens_are_used_as_features(spark, tables):
    train_works = [
        work(f"W{n}1", title=f"word{n}", kind="book" if n % 2 else "map")
        for n in range(200)
    ]
    held_out_works = [work("W0", title="word7"), work("W5", title="word8")]
    predictions_df = predict_work_type(
        spark, tables(fact_works=train_works + held_out_works)
    )
    assert collect_sorted_rows(predictions_df.filter("held_out")) == [
        ("W0", True, "book"),
        ("W5", True, "map"),
    ]


def test_clustering_raises_if_not_converged(spark, supplied):
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_authors_by_field(spark, supplied, max_passes=1)


def test_least_prolific_coauthor_can_determine_identity_match(spark, tables):
    authors_by_work = {
        "W1": ["A1", "P1", "P2", "shy"],
        "W2": ["A2", "P3", "P4", "shy"],
        "W3": ["A3", "A4", "P5"],
    }
    table_rows = make_authorship_tables(
        authors_by_work
        | {
            f"solo {author_id} {n}": [author_id]
            for author_id in ("P1", "P2", "P3", "P4")
            for n in range(3)
        }
    )
    table_rows["dim_authors"] = [
        (
            version(key, author_id, "I1", "Ana Ito")
            if author_id.startswith("A")
            else version(key, author_id)
        )
        for key, author_id, *_ in table_rows["dim_authors"]
    ] + [version(key, f"B{key}") for key in range(100, 500)]
    matched_df = resolve_author_identities(spark, tables(**table_rows)).dropna()
    assert [row[:5] for row in collect_sorted_rows(matched_df)] == [
        ("A1", "A1", 2, "A2", "coauthor+institution")
    ]


def test_large_name_block_compares_only_pairs_sharing_second_attribute(
    spark, tables, monkeypatch
):
    same_name_authors = [
        version(key, f"A{key:02}", "I1" if key < 40 else None, "Ana Ito")
        for key in range(80)
    ]
    source = tables(
        dim_authors=same_name_authors
        + [version(key, f"B{key}") for key in range(100, 3000)],
        bridge_work_authors=[(f"W{key}", key) for key in range(80)],
        bridge_work_concepts=[
            ("W1", "C1"),
            ("W2", "C1"),
            *((f"W{key}", "C2") for key in range(40, 80)),
        ],
    )
    pair_counts = []
    original_common_elements = identities.common_elements

    def common_elements_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_common_elements(pairs, *args)

    monkeypatch.setattr(identities, "common_elements", common_elements_spy)
    expected_score = pytest.approx(math.log(2980 / 40 * 2980 / 2 / 80))
    matched_df = resolve_author_identities(spark, source).dropna()
    assert collect_sorted_rows(matched_df) == [
        ("A01", "A01", 2, "A02", "institution+topic", expected_score)
    ] and set(pair_counts) == {1}


def test_resolves_abbreviated_name_without_merging_distinct_same_name_authors(
    spark, tables
):
    author_attributes = {
        "A1": ("Ana Ito", "I1", "mentor"),
        "A2": ("A. Ito", "I1", "mentor"),
        "A3": ("Ito, Ana", "I1", "mentor"),
        "A4": ("Ana Ito", "I2", "other"),
        "A5": ("Aki Ito", "I2", "other"),
        "A6": ("A. Ito", "I2", "other"),
        "A7": (None, "I1", "mentor"),
    }
    table_rows = make_authorship_tables(
        {
            f"W{author_id}": [author_id, coauthor]
            for author_id, (_, _, coauthor) in author_attributes.items()
        }
    )
    table_rows["dim_authors"] = [
        version(
            key,
            author_id,
            *reversed(author_attributes.get(author_id, (None, None))[:2]),
        )
        for key, author_id, *_ in table_rows["dim_authors"]
    ] + [version(key, f"B{key}") for key in range(100, 500)]
    resolved_df = resolve_author_identities(spark, tables(**table_rows))
    assert resolved_df.count() == len(table_rows["dim_authors"])
    merged_df = resolved_df.filter("ids > 1").select("author_id", "person_id", "ids")
    assert collect_sorted_rows(merged_df) == [
        ("A1", "A1", 3),
        ("A2", "A1", 3),
        ("A3", "A1", 3),
    ]


def test_synthetic_duplicate_authors_resolve_to_same_person(spark, supplied, tables):
    table_names = ("dim_authors", "bridge_work_authors", "bridge_work_concepts")
    table_rows = {
        name: pq.read_table(Path(supplied, f"{name}.parquet")).to_pylist()
        for name in table_names
    }
    links_by_author = defaultdict(list)
    for link in table_rows["bridge_work_authors"]:
        links_by_author[link["author_key"]].append(link)
    prolific_authors = [
        row
        for row in table_rows["dim_authors"]
        if row["display_name"] and len(links_by_author[row["author_key"]]) >= 6
    ]
    split_authors = {row["author_id"]: row for row in prolific_authors[::5]}
    for author_id, row in split_authors.items():
        table_rows["dim_authors"].append(
            row | {"author_key": -row["author_key"], "author_id": f"{author_id}-twin"}
        )
        for link in links_by_author[row["author_key"]][::2]:
            link["author_key"] = -row["author_key"]
    person_by_author = dict(
        resolve_author_identities(spark, tables(**table_rows))
        .select("author_id", "person_id")
        .collect()
    )
    assert (
        fmean(
            person_by_author[author_id] == person_by_author[f"{author_id}-twin"]
            for author_id in split_authors
        )
        >= 0.8
    )
    assert (
        fmean(
            person_by_author[author_id] != author_id
            for author_id in person_by_author
            if not author_id.endswith("-twin")
        )
        <= 0.02
    )
