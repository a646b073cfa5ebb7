"""JDBC access to a relational database: table management, transactions and partitioned reads."""

import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext
from dataclasses import dataclass, field
from itertools import pairwise
from math import ceil
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from bibliomart.operators.frames import create_literal_df
from bibliomart.schemas import TableSpec
from bibliomart.session import is_local_mode

log = logging.getLogger(__name__)

URL_SETTING = "spark.bibliomart.jdbc.url"

ROWS_PER_CONNECTION = 50_000

_MYSQL_URL_PREFIXES = ("jdbc:mysql", "jdbc:mariadb")


class DatabaseError(RuntimeError):
    """The database is unreachable, a statement was rejected, or a transfer failed its integrity check."""


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` are Spark JDBC options, such as the user; ``connections`` is a per-table limit."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @property
    def options(self) -> dict[str, str]:
        """JDBC options for batched reads and writes. Some databases would otherwise send a whole result set at once."""
        return {"batchsize": "10000", "fetchsize": "10000", **self.properties}

    def quoted(self, column: str) -> str:
        return (
            f"`{column}`" if self.url.startswith(_MYSQL_URL_PREFIXES) else f'"{column}"'
        )

    def check_connection(self, spark: SparkSession) -> None:
        """Raise ``DatabaseError`` unless both the driver and an executor can query the database."""
        dummy_table = (
            "DUAL"
            if self.url.startswith((*_MYSQL_URL_PREFIXES, "jdbc:oracle"))
            else "(VALUES (1)) AS probe (one)"
        )
        try:
            self.value(spark, f"SELECT 1 AS one FROM {dummy_table}")
        except (Py4JJavaError, PySparkException) as error:
            raise DatabaseError("cannot connect to the database") from error

    def value(self, spark: SparkSession, query: str):
        """Run a scalar query in the database and return its result."""
        ((result,),) = spark.read.jdbc(
            self.url, f"({query}) answer", properties=self.options
        ).collect()
        return result

    def count(self, spark: SparkSession, table: str) -> int:
        return int(self.value(spark, f"SELECT COUNT(*) AS total FROM {table}"))

    def execute(self, spark: SparkSession, statements: Iterable[str]) -> None:
        """Run the statements in a single transaction."""
        with self._connection(spark) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Py4JJavaError as error:
                connection.rollback()
                raise DatabaseError(error.java_exception.getMessage()) from error

    def primary_key(self, spark: SparkSession, table: str) -> set[str] | None:
        """Return the table's primary key columns in lowercase, or None if the table does not exist."""
        with self._connection(spark) as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            table_identifier = (connection.getCatalog(), connection.getSchema(), name)
            if name not in _fetch_column(
                metadata.getTables(*table_identifier, None), "TABLE_NAME"
            ):
                return None
            return {
                column.lower()
                for column in _fetch_column(
                    metadata.getPrimaryKeys(*table_identifier), "COLUMN_NAME"
                )
            }

    def create(
        self,
        spark: SparkSession,
        spec: TableSpec,
        varchar_lengths: Mapping[str, int],
        with_constraints: bool,
    ) -> None:
        """Create a table, adding primary key and NOT NULL constraints if ``with_constraints`` is true.

        String columns in ``varchar_lengths`` become VARCHAR, and the others use the database's default text type.
        """
        column_types = ", ".join(
            f"{name} VARCHAR({length})" for name, length in varchar_lengths.items()
        )
        options = self.options | (
            {"createTableColumnTypes": column_types} if column_types else {}
        )
        required = (*spec.key, *spec.required) if with_constraints else ()
        ddl = ", ".join(
            f"{name} {data_type}{' NOT NULL' * (name in required)}"
            for name, data_type in spec.columns.items()
        )
        create_literal_df(spark, [], ddl).write.jdbc(
            self.url, spec.name, "errorifexists", options
        )
        if with_constraints and spec.key:
            self.execute(
                spark,
                [
                    f"ALTER TABLE {spec.name} ADD PRIMARY KEY ({', '.join(map(self.quoted, spec.key))})"
                ],
            )

    def append(self, df: DataFrame, table: str) -> None:
        df.write.jdbc(
            self.url,
            table,
            "append",
            {**self.options, "numPartitions": str(self.connections)},
        )

    def read(self, spark: SparkSession, spec: TableSpec, row_count: int) -> DataFrame:
        """Read a table of ``row_count`` rows, range-partitioned on its first column so that reads can use an index.

        The database picks the bounds, so they are sorted by its own collation. A bound that would need
        escaping is skipped, which only merges two adjacent partitions.
        """
        partition_col = self.quoted(next(iter(spec.columns)))
        num_partitions = min(self.connections, ceil(row_count / ROWS_PER_CONNECTION))
        ordered_query = (
            f"SELECT {partition_col} FROM {spec.name} ORDER BY {partition_col}"
        )
        candidate_bounds = (
            self.value(
                spark,
                f"{ordered_query} OFFSET {row_count * i // num_partitions} ROWS FETCH FIRST 1 ROWS ONLY",
            )
            for i in range(1, num_partitions if spec.key else 0)
        )
        bounds = [
            repr(bound)
            for bound in candidate_bounds
            if bound is not None and str(bound).isascii() and str(bound).isalnum()
        ]
        inner_predicates = (
            f"{partition_col} >= {low} AND {partition_col} < {high}"
            for low, high in pairwise(bounds)
        )
        predicates = (
            [
                f"{partition_col} < {bounds[0]} OR {partition_col} IS NULL",
                *inner_predicates,
                f"{partition_col} >= {bounds[-1]}",
            ]
            if bounds
            else None
        )
        return spec.conform(
            spark.read.jdbc(
                self.url, spec.name, predicates=predicates, properties=self.options
            )
        )

    def _connection(self, spark: SparkSession) -> closing:
        jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jdbc.JDBCOptions(
            self.url, "none", spark._jvm.PythonUtils.toScalaMap(self.options)
        )
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return closing(dialect.createConnectionFactory(options).apply(-1))


def resolve_database(
    spark: SparkSession, database: Database | None
) -> AbstractContextManager[Database]:
    """Return a context manager for ``database``, falling back to ``spark.bibliomart.jdbc.url``, then in-memory Derby."""
    if database is None and (url := spark.conf.get(URL_SETTING, None)):
        database = Database(url)
    return nullcontext(database) if database else rehearsal_database(spark)


@contextmanager
def rehearsal_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an in-memory database using Derby, which ships with Spark, and drop it on exit."""
    if not is_local_mode(spark) or spark.sparkContext.master.startswith(
        "local-cluster"
    ):
        raise DatabaseError(
            f"executors cannot reach an in-memory database; pass one or set {URL_SETTING}"
        )
    url = f"jdbc:derby:memory:bibliomart-{uuid4().hex}"
    try:
        yield Database(f"{url};create=true")
    finally:
        try:
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            log.debug("Derby reports even a successful drop as an error: %s", error)


def _fetch_column(result_set: Any, column: str) -> list[str]:
    return [result_set.getString(column) for _ in iter(result_set.next, False)]
