"""Test analytics queries on small datasets against hand-computed results."""

from datetime import date

import pytest

from bibliomart.analytics import authors, citations, concepts, institutions, works
from bibliomart.quality.incoming import load_progress
from tests.building import authorship, record, version, work, write_tables
from tests.comparing import collect_sorted_rows


def make_affiliation_row(
    author_key: int, author_id: str, institution_id: str | None, start_date: date
) -> tuple:
    return author_key, author_id, None, institution_id, start_date, None, False


@pytest.fixture(scope="module")
def library(tmp_path_factory) -> str:
    """Ana moves from I1 to I2 and back. Ben moves from I1 to I2 after an unaffiliated year. Cy has no publications."""
    return write_tables(
        tmp_path_factory.mktemp("library"),
        fact_works=[
            *[work("W1", 2010, 12), work("W2", 2019, 3), work("W3", 2020, 3)],
            *[work("W4", 2020, 9), work("W5", None)],
        ],
        dim_institutions=[("I1", "One", None, "DE"), ("I2", "Two", None, "FR")],
        dim_authors=[
            make_affiliation_row(1, "Ana", "I1", date(2001, 1, 1)),
            make_affiliation_row(2, "Ana", "I1", date(2026, 12, 31)),
            make_affiliation_row(3, "Ana", "I2", date(2007, 5, 1)),
            make_affiliation_row(4, "Ben", "I9", date(1900, 1, 1)),
            make_affiliation_row(5, "Ben", "I1", date(2006, 1, 1)),
            make_affiliation_row(6, "Ben", None, date(2007, 1, 1)),
            make_affiliation_row(7, "Ben", "I2", date(2008, 1, 1)),
            make_affiliation_row(8, "Cy", None, date(2020, 1, 1)),
        ],
        dim_concepts=[("F1", "Art", 0), ("F2", "Law", 0), ("C3", "Ink", 2)],
        bridge_work_authors=[
            ("W1", 1),
            ("W1", 3),
            ("W2", 3),
            ("W2", 6),
            ("W3", 7),
            ("W4", 3),
            ("W4", 7),
            ("W9", 8),
        ],
        bridge_work_concepts=[
            ("W1", "F1"),
            ("W2", "F1"),
            ("W3", "F1"),
            ("W4", "F1"),
            ("W4", "F2"),
            ("W5", "C3"),
        ],
        bridge_work_citations=[
            *[
                ("W2", "W1"),
                ("W3", "W2"),
                ("W3", "W1"),
                ("W4", "W2"),
                ("W5", "W2"),
                ("W1", "W4"),
            ],
            *[("W2", "W2"), ("W9", "W1")],
        ],
    )


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row) for row in rows]


def test_author_impact(spark, library):
    assert collect_sorted_rows(authors.author_impact(spark, library)) == [
        ("Ana", 3, 24, 3, 1, 2010, 2020),
        ("Ben", 3, 15, 3, 0, 2019, 2020),
        ("Cy", 0, 0, 0, 0, None, None),
    ]


def test_author_self_citations(spark, library):
    expected = [("Ana", 7, 4, 4 / 7), ("Ben", 5, 3, 0.6)]
    assert collect_sorted_rows(
        authors.author_self_citations(spark, library)
    ) == approx_rows(expected)


def test_disruption_index(spark, library):
    expected = [("W1", 2, 0, 1), ("W2", 2, 1, 1 / 3), ("W4", 1, 0, 1)]
    assert collect_sorted_rows(
        citations.disruption_index(spark, library)
    ) == approx_rows(expected)


def test_citation_age_profile(spark, library):
    expected = [
        (2010, 0, 1, None, None, None),
        (2019, 1, 0, 9, 9, 0),
        (2020, 3, 0, 4, 1, 2 / 3),
    ]
    assert collect_sorted_rows(
        citations.citation_age_profile(spark, library)
    ) == approx_rows(expected)


def test_field_citation_flows(spark, library):
    expected = [
        ("F1", "F1", 5, 4, 8 / 9),
        ("F1", "F2", 1, 0.5, 1 / 9),
        ("F2", "F1", 1, 0.5, 1),
    ]
    assert collect_sorted_rows(
        citations.field_citation_flows(spark, library)
    ) == approx_rows(expected)


def test_normalized_citation_impact(spark, library):
    assert collect_sorted_rows(works.normalized_citation_impact(spark, library)) == [
        ("W1", "F1", 2010, 1, 1, 0),
        ("W2", "F1", 2019, 1, 1, 0),
        ("W3", "F1", 2020, 2, 0.5, 0),
        ("W4", "F1", 2020, 2, 1.5, 50),
        ("W4", "F2", 2020, 1, 1, 0),
    ]


def test_concept_growth(spark, library):
    assert collect_sorted_rows(concepts.concept_growth(spark, library)) == [
        ("F1", 2010, 1, 1, 0, None),
        ("F1", 2019, 1, 1, 0, None),
        ("F1", 2020, 2, 1, 1, 1),
        ("F2", 2020, 1, 0.5, 0, None),
    ]


def test_affiliation_flows(spark, library):
    expected = [("I1", "I2", 2, 2, True), ("I2", "I1", 1, 1, True)]
    assert (
        collect_sorted_rows(institutions.affiliation_flows(spark, library)) == expected
    )


def test_institution_headcount_by_year(spark, library):
    assert collect_sorted_rows(
        institutions.institution_headcount_by_year(spark, library)
    ) == [
        *[
            ("I1", 2006, 2, 1),
            ("I1", 2026, 1, 1),
            ("I2", 2007, 1, 1),
            ("I2", 2008, 2, 1),
        ],
        *[("I2", year, 2, 0) for year in range(2009, 2026)],
        ("I2", 2026, 1, 0),
    ]


def test_institution_year_output(spark, library):
    assert collect_sorted_rows(
        institutions.institution_year_output(spark, library)
    ) == [
        ("I1", 2010, 1, 12, 0.5, 6),
        ("I2", 2010, 1, 12, 0.5, 6),
        ("I2", 2019, 1, 3, 0.5, 1.5),
        ("I2", 2020, 2, 12, 2, 12),
    ]


def test_load_progress(spark, tables):
    pages = [(1, "Old"), (1, "W1"), (1, " W1"), (2, None), (5, "W1"), (5, "W2")]
    records = [
        record(batch_id, seq, work_id) for seq, (batch_id, work_id) in enumerate(pages)
    ]
    progress = load_progress(
        spark, tables(raw_works=records * 2, fact_works=[work("Old")]), target=2
    )
    assert collect_sorted_rows(progress) == [
        (1, 3, 0, 3, 1, 2, 100),
        (2, 1, 1, 0, 0, 2, 100),
        (5, 2, 0, 2, 1, 3, 150),
    ]


# Sorted by code point: uppercase comes first and numbers compare lexicographically.
TIED_IDS = ["A", *(f"N{number}" for number in sorted(map(str, range(22)))), "a", "é"]


@pytest.fixture(scope="module")
def all_tied(tmp_path_factory) -> str:
    names = TIED_IDS[::-1]
    return write_tables(
        tmp_path_factory.mktemp("tied"),
        fact_works=[work(name) for name in names],
        dim_institutions=[("unnamed",), *((name, name, None, name) for name in names)],
        dim_authors=[
            version(key, name or "ü", name or "unnamed")
            for key, name in enumerate([None, *names] * 2)
        ],
        dim_concepts=[("unnamed",), *((name, name, 1) for name in names)],
        bridge_work_authors=[(name, 1) for name in names],
        bridge_work_concepts=[("A", name) for name in ["unnamed", *names]],
        bridge_work_citations=[("A", name) for name in names],
    )


@pytest.mark.parametrize(
    ("report", "places"),
    [
        (works.top_cited_works, 10),
        (works.most_coauthored_works, 10),
        (works.top_inbound_citations, 10),
        (concepts.top_concepts, 20),
        (institutions.top_institutions, 10),
        (institutions.institutions_by_country, 20),
        (authors.author_affiliation_changes, 10),
    ],
)
def test_ties_break_by_ascending_code_point_with_nulls_last(
    spark, all_tied, report, places
):
    assert [row[0] for row in report(spark, all_tied).collect()] == TIED_IDS[:places]
