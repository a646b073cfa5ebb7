"""Tests for load output and its guarantees across batch splits, replays and failures."""

import json
import re
import shutil

import pytest

from bibliomart.plans import sql
from bibliomart.plans.backfill import backfill_citations
from bibliomart.plans.ingest import create_warehouse, ingest_work_pages, load_batch
from bibliomart.schemas import WAREHOUSE_TABLES
from bibliomart.sources.store import TableStore
from tests.building import to_api_record, authorship, body, page, record, work
from tests.comparing import collect_sorted_rows

EXPECTED_SQL_BY_TABLE = {
    "dim_institutions": sql.MERGE_INSTITUTIONS,
    "dim_authors": sql.SCD2_AUTHORS,
    "dim_concepts": sql.MERGE_CONCEPTS,
    "fact_works": sql.UPSERT_WORKS,
    "bridge_work_authors": sql.LINK_WORK_AUTHORS,
    "bridge_work_concepts": sql.LINK_WORK_CONCEPTS,
    "bridge_work_citations": sql.BRIDGE_CITATIONS_WAREHOUSE,
}

CITING_RECORDS = [
    record(0, 0, "W1", referenced_works=["W2", "W3"]),
    record(0, 1, "W2"),
    record(1, 2, "W3", referenced_works=["W1", "W3", "W9"]),
]


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "warehouse"))


def make_author_record(
    batch_id: int, seq: int, institution: str | None, year: int, name: str = "Ana"
) -> dict:
    return record(
        batch_id,
        seq,
        f"W{seq}",
        publication_year=year,
        authorships=[authorship("A1", institution, name)],
    )


def test_citation_backfill_is_idempotent(spark, tables, store):
    source = tables(raw_works=CITING_RECORDS)
    assert collect_sorted_rows(backfill_citations(spark, source, store.location)) == [
        ("W1", "W3", 0, 1)
    ]
    assert backfill_citations(spark, source, store.location).isEmpty()
    assert collect_sorted_rows(store.snapshot()["bridge_work_citations"]) == [
        ("W1", "W3")
    ]


def test_harvests_with_overlapping_batch_ids_load_into_same_warehouse(
    spark, tables, store
):
    landed_pages = [page(5, body([to_api_record(record(5, 0, "W1"))]))]
    source = tables(
        work_pages=landed_pages, raw_works=[record(4, 0, "W2"), record(5, 1, "W3")]
    )
    ingest_work_pages(spark, source, store.location)
    load_batch(spark, source, store.location)
    assert [row[0] for row in collect_sorted_rows(store.snapshot()["fact_works"])] == [
        "W1",
        "W2",
        "W3",
    ]
    assert store.snapshot()["quarantine"].isEmpty()


@pytest.mark.parametrize("present", [[], ["fact_works"]])
def test_create_warehouse_handles_missing_source_tables(
    spark, tables, tmp_path, store, present
):
    full_source = tables(fact_works=[work("W1")])
    source = tmp_path / "source"
    source.mkdir()
    for table_name in present:
        shutil.copy(f"{full_source}/{table_name}.parquet", source)
    for _ in range(2):
        row_counts = dict(create_warehouse(spark, source, store.location).collect())
        assert row_counts == {
            spec.name: present.count(spec.name) for spec in WAREHOUSE_TABLES
        }
        assert store.snapshot().version == 1
