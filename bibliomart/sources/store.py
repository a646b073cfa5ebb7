"""Versioned Parquet tables with atomic multi-table commits.

A table is a list of folders. An append adds a folder, while updates and deletes are copy-on-write and
rewrite only the folders that contain the affected rows.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.operators.frames import create_literal_df
from bibliomart.operators.joins import key_table
from bibliomart.schemas import TableSpec
from bibliomart.session import job_defaults
from bibliomart.sources.commits import CommitLog

# The column added by ``Snapshot.located`` that holds each row's source file path.
FILE_COLUMN = "_file"


@dataclass(frozen=True)
class TableFiles:
    ddl: str
    folders: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Snapshot:
    """An immutable version of a set of tables; ``snapshot[name]`` reads one of them.

    ``progress`` holds metadata that the writer committed with the tables, such as its resume position.
    """

    store: "TableStore"
    version: int = 0
    tables: Mapping[str, TableFiles] = field(default_factory=dict)
    progress: Mapping[str, Any] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.store.scan(self.tables[name].ddl, self.tables[name].folders)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def located(self, name: str) -> DataFrame:
        """Read a table with each row's source file path in ``FILE_COLUMN``, as required by ``Draft.remove``."""
        has_files = bool(self.tables[name].folders)
        return self[name].withColumn(
            FILE_COLUMN, F.col("_metadata.file_path") if has_files else F.lit("")
        )

    def matching(self, name: str, keys: DataFrame) -> DataFrame:
        """Semi-join a table with ``keys`` on all columns of ``keys``. The result includes ``FILE_COLUMN``."""
        df = self.located(name)
        return (
            df.join(key_table(keys)[0], keys.columns, "left_semi")
            if self.tables[name].folders
            else df
        )


class TableStore:
    """A versioned set of tables stored at one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.commits = CommitLog(spark, location)

    @property
    def location(self) -> str:
        return self.commits.root

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a published snapshot, by default the latest. It has no tables if nothing was published yet."""
        version = self.commits.latest_version() if version is None else version
        if version == 0:
            return Snapshot(self)
        commit = self.commits.read(version)
        tables = {
            name: TableFiles(table["ddl"], table["folders"])
            for name, table in commit["tables"].items()
        }
        return Snapshot(self, version, tables, commit["progress"])

    def begin(self) -> "Draft":
        return Draft(self.snapshot())

    def create(self, specs: Iterable[TableSpec]) -> Snapshot:
        """Create and publish empty tables if they do not exist. This is idempotent."""
        draft = self.begin()
        draft.create(specs)
        return draft.publish()

    def scan(self, ddl: str, folders: list[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], ddl)
        return self.spark.read.schema(ddl).parquet(*map(self.commits.locate, folders))

    def write_folder(self, name: str, df: DataFrame) -> str:
        folder = self.commits.new_folder(name)
        with job_defaults(df.sparkSession):
            df.write.parquet(self.commits.locate(folder))
        return folder


class Draft:
    """A transaction on the ``base`` snapshot. Its changes are invisible to readers until ``publish``.

    Different tables may be modified from different threads.
    """

    def __init__(self, base: Snapshot):
        self.store = base.store
        self.base = base
        self._tables = dict(base.tables)

    def create(self, specs: Iterable[TableSpec]) -> None:
        """Create empty tables if they do not exist."""
        for spec in specs:
            self._tables.setdefault(spec.name, TableFiles(spec.ddl))

    def adopt(self, source: Snapshot, specs: Iterable[TableSpec]) -> None:
        """Shallow-clone tables from ``source``, skipping existing ones. Files are shared, never copied or modified."""
        for spec in specs:
            table = source.tables[spec.name]
            clone = replace(
                table, folders=list(map(source.store.commits.locate, table.folders))
            )
            self._tables.setdefault(spec.name, clone)

    def put(self, name: str, df: DataFrame) -> None:
        """Create or overwrite a table with ``df``."""
        self._tables[name] = TableFiles(
            df.schema.toDDL(), [self.store.write_folder(name, df)]
        )

    def append(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return the appended rows, read back from storage."""
        folder = self.store.write_folder(spec.name, spec.conform(df))
        self._tables[spec.name] = TableFiles(
            spec.ddl, [*self._tables[spec.name].folders, folder]
        )
        return self.store.scan(spec.ddl, [folder])

    def remove(self, spec: TableSpec, rows_to_delete: DataFrame) -> None:
        """Delete the given rows, read from ``base.located``, by key. Rows appended since ``base`` are kept."""
        if spec.name not in self.base or not self.base.tables[spec.name].folders:
            return
        keys, stats = key_table(
            rows_to_delete.select(*spec.key, FILE_COLUMN),
            spec.key,
            files=F.collect_set(FILE_COLUMN),
        )
        file_paths = [_normalize_path(unquote(uri)) for uri in stats["files"]]
        affected_paths = {
            path for file_path in file_paths for path in (file_path, *file_path.parents)
        }
        folders = self._tables[spec.name].folders
        if to_rewrite := [
            folder
            for folder in folders
            if _normalize_path(self.store.commits.locate(folder)) in affected_paths
        ]:
            remaining = self.store.scan(spec.ddl, to_rewrite).join(
                keys, list(spec.key), "left_anti"
            )
            self._tables[spec.name] = TableFiles(
                spec.ddl, [folder for folder in folders if folder not in to_rewrite]
            )
            self.append(spec, remaining)

    def preview(self) -> Snapshot:
        """Return a snapshot that includes the uncommitted changes."""
        return replace(self.base, tables=dict(self._tables))

    def publish(self, progress: Mapping[str, Any] | None = None) -> Snapshot:
        """Atomically commit all changes and the ``progress`` entries. No version is created if nothing changed."""
        snapshot = replace(
            self.preview(), progress={**self.base.progress, **(progress or {})}
        )
        if snapshot == self.base:
            return self.base
        tables = {name: vars(table) for name, table in snapshot.tables.items()}
        self.store.commits.publish(
            snapshot.version + 1, {"tables": tables, "progress": snapshot.progress}
        )
        return replace(snapshot, version=snapshot.version + 1)


def _normalize_path(location: str) -> PurePosixPath:
    """Strip the URI scheme and host, which Spark and Hadoop format differently."""
    return PurePosixPath(re.sub(r"^[\w+.-]+:(//[^/]*)?", "", location))
