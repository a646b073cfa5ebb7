"""Tests for audits, deletions, repairs and reports on valid and corrupted warehouses."""

import pytest

from bibliomart.plans.consolidation import merge_duplicate_works
from bibliomart.plans.deletion import REFUSED_REQUESTS, cascade_delete
from bibliomart.plans.repair import repair_warehouse
from bibliomart.plans.report import analysis_report
from bibliomart.quality.stored import check_history_intervals, duplicate_works
from bibliomart.quality.verification import verification_report
from bibliomart.sources.tables import open_tables
from tests.building import NOON, make_authorship_tables, record, version, work
from tests.comparing import collect_tables, collect_sorted_rows

VALID_TABLES = {
    "dim_institutions": [("I1",), ("I2",)],
    "dim_authors": [version(1, "A1", "I1"), version(2, "A2", "I2"), version(3, "A3")],
    "dim_concepts": [("C1",)],
    "fact_works": [work("W1"), work("W2")],
    "bridge_work_authors": [("W1", 1), ("W2", 2), ("W2", 3)],
    "bridge_work_concepts": [("W1", "C1"), ("W2", "C1")],
    "bridge_work_citations": [("W1", "W2"), ("W2", "W1"), ("W2", "W2")],
}


def with_extra_rows(**extra_rows) -> dict:
    return {
        name: rows + extra_rows.get(name, []) for name, rows in VALID_TABLES.items()
    }


def test_verification_warns_on_low_volume_and_fails_on_integrity_violations(
    spark, tables
):
    def run_verification(table_rows: dict, target_volume: int) -> tuple:
        checks = verification_report(
            spark, tables(**table_rows), target_volume
        ).collect()
        assert len(checks) == 10
        findings = {
            row.check_name: (row.observed, row.status)
            for row in checks
            if row.status != "PASS"
        }
        return findings, checks[0].succeeded

    assert run_verification(VALID_TABLES, 2) == ({}, True)
    assert run_verification(VALID_TABLES, 3) == ({"target_volume": (2, "WARN")}, True)
    invalid_tables = with_extra_rows(
        dim_authors=[version(4, "A1", "I9"), version(5, "A1")]
    ) | {"dim_concepts": []}
    expected_failures = {
        "single_current": (1, "FAIL"),
        "institution_fk": (1, "FAIL"),
        "nonempty_dim_concepts": (0, "FAIL"),
    }
    assert run_verification(invalid_tables, 2) == (expected_failures, False)


def test_deletions_cascade_and_are_idempotent(spark, tables, tmp_path):
    targets = [
        ("work", "W1", None),
        ("work", "W9", None),
        ("author_version", None, 2),
        ("journal", "W2", None),
    ]
    targets += [
        ("institution", "I1", None),
        ("institution", "I1", None),
        ("institution", "I2", None),
    ]
    requests = [
        (request_id, *target, NOON) for request_id, target in enumerate(targets)
    ]
    source = tables(
        **with_extra_rows(bridge_work_citations=[("W2", "W9"), ("W1", "W9")]),
        delete_requests=requests,
    )
    output_path = str(tmp_path / "copy")
    cascade_delete(spark, source, output_path)
    output_tables = open_tables(spark, output_path)
    assert collect_tables(output_tables) == {
        "dim_institutions": [("I1", None, None, None, None)],
        "dim_authors": [version(1, "A1", "I1"), version(3, "A3")],
        "dim_concepts": [("C1", None, None)],
        "fact_works": [work("W2")],
        "bridge_work_authors": [("W2", 3)],
        "bridge_work_concepts": [("W2", "C1")],
        "bridge_work_citations": [("W2", "W2"), ("W2", "W9")],
    }
    assert collect_sorted_rows(
        output_tables[REFUSED_REQUESTS].select("request_id")
    ) == [(4,), (5,)]
    assert {
        row.rows_deleted for row in cascade_delete(spark, source, output_path).collect()
    } == {0}


def test_merge_duplicate_works_is_transitive_and_idempotent(spark, tables, tmp_path):
    table_rows = make_authorship_tables(
        {"W1": ["A"], "W2": ["A", "B"], "W3": ["B"], "W4": ["C"]}
    )
    citations = [("W2", "W1"), ("W3", "W3"), ("W4", "W2"), ("W4", "W3"), ("W2", "W9")]
    source = tables(**table_rows, bridge_work_citations=citations)
    output_path = str(tmp_path / "copy")
    for _ in range(2):
        assert collect_sorted_rows(
            merge_duplicate_works(spark, source, output_path)
        ) == [("W1", 3, 2, 0, 2, 2), ("W4", 1, 1, 0, 1, 0)]
        assert collect_sorted_rows(open_tables(spark, output_path)["merged_works"]) == [
            ("W2", "W1"),
            ("W3", "W1"),
        ]


def test_report_overwrites_previous_output_and_lists_empty_results(
    spark, tables, tmp_path
):
    reports_path = str(tmp_path / "reports")
    analysis_report(spark, tables(**VALID_TABLES), reports_path)
    assert open_tables(spark, reports_path)["top_cited_works"].count() == 2
    summary = {
        name: rest
        for name, *rest in collect_sorted_rows(
            analysis_report(spark, tables(), reports_path)
        )
    }
    assert (
        len(summary),
        summary["top_cited_works"],
        summary["avg_authors_per_work"],
    ) == (12, [0, None], [1, None])
    assert open_tables(spark, reports_path)["top_cited_works"].isEmpty()


def test_duplicate_detection_requires_shared_author_and_is_not_transitive(
    spark, tables
):
    table_rows = make_authorship_tables(
        {
            "W1": ["A"],
            "W2": ["A", "B"],
            "W3": ["B"],
            "W4": ["C"],
            "W5": ["A"],
            "W6": ["A"],
        }
    )
    titles = ["On tides", "ON, TIDES!", "on tides", "On tides", "?", "!"]
    table_rows["fact_works"] = [
        work(f"W{i}", title=title) for i, title in enumerate(titles, start=1)
    ]
    assert collect_sorted_rows(duplicate_works(spark, tables(**table_rows))) == [
        ("W2", "W1"),
        ("W3", "W2"),
    ]
