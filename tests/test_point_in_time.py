"""Tests for point-in-time affiliation lookups when a late-arriving work leaves author versions out of date order."""

from datetime import date

import pytest

from bibliomart.analytics.point_in_time import affiliations_as_of, misattributed_works
from tests.building import work
from tests.comparing import collect_sorted_rows

AUTHOR_VERSIONS = [
    (1, "A1", "Ana", "I1", date(2015, 6, 1), date(2020, 6, 1), False),
    (2, "A1", "Ana", "I2", date(2020, 6, 1), date(2010, 6, 1), False),
    (3, "A1", "Ana", None, date(2010, 6, 1), None, True),
]


@pytest.mark.parametrize(
    ("day", "found"),
    [
        (date(2010, 5, 31), []),
        (date(2010, 6, 1), [(3, None)]),
        (date(2020, 5, 31), [(1, "First Institute")]),
        (date(2026, 1, 1), [(2, None)]),
    ],
)
def test_as_of_lookup_returns_latest_version_starting_on_or_before_date(
    spark, tables, day, found
):
    source = tables(
        dim_authors=AUTHOR_VERSIONS, dim_institutions=[("I1", "First Institute")]
    )
    assert (
        collect_sorted_rows(
            affiliations_as_of(spark, source, day).select(
                "author_key", "institution_name"
            )
        )
        == found
    )


def test_only_links_contradicting_affiliation_history_are_reported(spark, tables):
    years = {
        "before": 2009,
        "unaffiliated": 2012,
        "elsewhere": 2016,
        "on arrival": 2020,
        "later": 2024,
        "none": None,
    }
    source = tables(
        dim_authors=AUTHOR_VERSIONS,
        fact_works=[work(work_id, year) for work_id, year in years.items()],
        bridge_work_authors=[(work_id, 2) for work_id in years],
    )
    assert collect_sorted_rows(misattributed_works(spark, source)) == [
        ("elsewhere", 2, "A1", 2016, "I2", "I1"),
        ("unaffiliated", 2, "A1", 2012, "I2", None),
    ]


def test_link_is_valid_if_affiliation_overlaps_publication_year_or_institution_is_null(
    spark, tables
):
    history = [
        ("I1", date(2018, 3, 1)),
        ("I2", date(2020, 12, 31)),
        (None, date(2022, 1, 1)),
        ("I3", date(2023, 5, 1)),
    ]
    history += [("I1", date(2023, 5, 1))]
    source = tables(
        dim_authors=[
            (key, "A1", None, inst_id, start, None, False)
            for key, (inst_id, start) in enumerate(history, 1)
        ],
        fact_works=[work(f"W{year}", year) for year in range(2020, 2024)],
        bridge_work_authors=[
            (f"W{year}", key) for year in range(2020, 2024) for key in (1, 2, 3)
        ]
        + [("W2023", 4)],
    )
    assert collect_sorted_rows(
        misattributed_works(spark, source).select(
            "work_id", "institution_id", "institution_id_then"
        )
    ) == [
        ("W2021", "I1", "I2"),
        ("W2022", "I1", None),
        ("W2022", "I2", None),
        ("W2023", "I2", "I1"),
        ("W2023", "I3", "I1"),
    ]
