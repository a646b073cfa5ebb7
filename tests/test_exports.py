"""Test that exports round-trip without changes. The database runs in memory inside the Spark process."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest
from bibliomart.sources.documents import get_documents_folder, export_work_documents
from tests.building import record, work
from tests.comparing import collect_sorted_rows


def test_document_export_partitions_by_year_and_overwrites_previous_output(
    spark, tables, tmp_path
):
    destination = str(tmp_path / "documents")
    export_work_documents(spark, tables(fact_works=[work("Old", 1990)]), destination)
    works = [
        work("W1", None, title='"\n\r \\𝒳\0', kind=""),
        work("W2", -5, title=""),
        work("W3", 2020),
    ]
    documents = export_work_documents(spark, tables(fact_works=works), destination)
    assert collect_sorted_rows(documents) == [(*row, [], [], [], []) for row in works]
    files = Path(urlparse(get_documents_folder(spark, destination)).path).glob(
        "*/*.json"
    )
    assert {
        path.parent.name: json.loads(path.read_bytes())["publication_year"]
        for path in files
    } == {
        "year=__HIVE_DEFAULT_PARTITION__": None,
        "year=-5": -5,
        "year=2020": 2020,
    }
