"""Helpers for comparing Spark results with equivalent DuckDB queries and checking physical plans for scalability."""

import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from bibliomart.schemas import INCOMING_TABLES, WAREHOUSE_TABLES

UNSCALABLE_PLAN_PATTERNS = {
    "a join without a key": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a Python call per row": r"BatchEvalPython",
    "a window over the whole table": r"Window \[.*\n(.*Sort \[.*\n)?.*Exchange SinglePartition",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for spec in (*INCOMING_TABLES, *WAREHOUSE_TABLES):
        path = Path(data_dir, f"{spec.name}.parquet")
        connection.execute(
            f"CREATE VIEW {spec.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def collect_tables(
    tables, names: Iterable[str] = tuple(spec.name for spec in WAREHOUSE_TABLES)
) -> dict[str, list]:
    return {name: collect_sorted_rows(tables[name]) for name in names}


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str | Path, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the DuckDB query result, within floating-point tolerance."""
    actual = _normalize_types(df.toArrow())
    expected = _normalize_types(connect_duckdb(data_dir).sql(sql).to_arrow_table())
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n--- differs from ---\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _to_tuples(actual, ordered), _to_tuples(expected, ordered), strict=True
    ):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_scalable(plans: str) -> None:
    assert [
        issue
        for issue, pattern in UNSCALABLE_PLAN_PATTERNS.items()
        if re.search(pattern, plans)
    ] == []


def _normalize_types(table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return table.cast(
        pa.schema((field.name, normalize_type(field.type)) for field in table.schema)
    )


def _to_tuples(table: pa.Table, ordered: bool) -> list[tuple]:
    rows = list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    return rows if ordered else sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )
