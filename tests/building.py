"""Builders for small input tables. All IDs, names and titles in the tests are synthetic."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bibliomart.schemas import INCOMING_TABLES, WAREHOUSE_TABLES, WORK_FIELDS, TableSpec

NOON = datetime(2026, 9, 7, 12, tzinfo=UTC)


def make_arrow_table(spec: TableSpec, rows) -> pa.Table:
    """Build an Arrow table from dicts or from tuples in column order. Omitted values default to null."""
    records = [
        row if isinstance(row, dict) else dict(zip(spec.columns, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(spec.ddl)))


def make_df(spark: SparkSession, spec: TableSpec, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def write_tables(folder: Path, **rows_by_table) -> str:
    folder.mkdir(exist_ok=True)
    for spec in (*INCOMING_TABLES, *WAREHOUSE_TABLES):
        pq.write_table(
            make_arrow_table(spec, rows_by_table.pop(spec.name, [])),
            folder / f"{spec.name}.parquet",
        )
    assert not rows_by_table, f"unknown tables {list(rows_by_table)}"
    return str(folder)


def record(batch_id: int, seq: int, work_id: str | None, **fields) -> dict:
    return {
        "batch_id": batch_id,
        "seq": seq,
        "fetched_at": NOON,
        "id": work_id,
        "title": "A title",
        **fields,
    }


def authorship(
    author_id: str | None, institution_id: str | None = None, name: str | None = None
) -> dict:
    institutions = [{"id": institution_id}] if institution_id else []
    return {
        "author": {"id": author_id, "display_name": name},
        "institutions": institutions,
    }


def body(results: list, next_cursor: str | None = None) -> str:
    return json.dumps({"meta": {"next_cursor": next_cursor}, "results": results})


def page(
    batch_id: int, text: str | None, slice_name: str = "all", cursor: str = "*"
) -> dict:
    return {
        "batch_id": batch_id,
        "slice_name": slice_name,
        "request_cursor": cursor,
        "fetched_at": NOON,
        "body": text,
    }


def to_api_record(raw_record: dict) -> dict:
    """Convert a raw record to the API response format by dropping its ingestion metadata."""
    return {name: value for name, value in raw_record.items() if name in WORK_FIELDS}


def work(
    work_id: str,
    year: int | None = 2020,
    cited: int = 0,
    title: str = "A title",
    kind: str | None = None,
) -> tuple:
    return work_id, title, year, cited, kind


def version(
    author_key: int,
    author_id: str,
    institution_id: str | None = None,
    name: str | None = None,
) -> tuple:
    return author_key, author_id, name, institution_id, date(2020, 1, 1), None, True


def make_authorship_tables(
    authors_by_work: dict[str, list[str]], years: dict[str, int] | None = None
) -> dict[str, list]:
    """Build rows for the works fact, author dimension and bridge tables, with one version per author."""
    author_keys = {
        author_id: key
        for key, author_id in enumerate(
            sorted({a for ids in authors_by_work.values() for a in ids})
        )
    }
    return {
        "fact_works": [
            work(work_id, (years or {}).get(work_id, 2020))
            for work_id in authors_by_work
        ],
        "dim_authors": [
            version(key, author_id) for author_id, key in author_keys.items()
        ],
        "bridge_work_authors": [
            (work_id, author_keys[author_id])
            for work_id, ids in authors_by_work.items()
            for author_id in ids
        ],
    }
