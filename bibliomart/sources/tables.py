"""Helpers for opening a job's input tables and output store."""

from collections.abc import Iterable
from os import PathLike, fspath

from pyspark.sql import SparkSession

from bibliomart import files
from bibliomart.schemas import INCOMING_TABLES, WAREHOUSE_TABLES, TableSpec
from bibliomart.scratch import new_folder
from bibliomart.sources.store import Snapshot, TableFiles, TableStore

Source = str | PathLike | Snapshot


def open_tables(spark: SparkSession, source: Source) -> Snapshot:
    """Return a snapshot of the tables in ``source``.

    ``source`` is the location of a published warehouse, a folder with one ``<table>.parquet`` per table, or
    a previously opened snapshot, which lets several jobs read the same version.
    """
    if isinstance(source, Snapshot):
        return source
    store = TableStore(spark, fspath(source))
    snapshot = store.snapshot()
    if snapshot.version:
        return snapshot
    unversioned_tables = {
        spec.name: TableFiles(spec.ddl, [f"{store.location}/{spec.name}.parquet"])
        for spec in (*WAREHOUSE_TABLES, *INCOMING_TABLES)
    }
    return Snapshot(store, tables=unversioned_tables)


def open_output_store(spark: SparkSession, destination: str | None) -> TableStore:
    """Open the store at ``destination``, defaulting to a temporary store in the shared checkpoint folder."""
    return TableStore(spark, destination or new_folder(spark, "store"))


def create_working_copy(
    spark: SparkSession,
    snapshot: Snapshot,
    specs: Iterable[TableSpec],
    destination: str | None,
) -> TableStore:
    """Return a store with shallow clones of the ``specs`` tables. Tables already at ``destination`` are kept."""
    specs, existing = list(specs), list_existing_tables(snapshot)
    if missing := [spec.name for spec in specs if spec.name not in existing]:
        raise FileNotFoundError(
            f"{snapshot.store.location} lacks the tables {', '.join(missing)}"
        )
    store = open_output_store(spark, destination)
    draft = store.begin()
    draft.adopt(snapshot, specs)
    draft.publish()
    return store


def list_existing_tables(snapshot: Snapshot) -> list[str]:
    """Return the names of the tables that exist. An unversioned folder may be missing some tables."""
    return [
        name
        for name, table in snapshot.tables.items()
        if snapshot.version
        or all(files.exists(snapshot.store.spark, folder) for folder in table.folders)
    ]


def register_views(spark: SparkSession, source: Source) -> list[str]:
    """Register the tables of one snapshot as temporary views and return their names."""
    snapshot = open_tables(spark, source)
    names = list_existing_tables(snapshot)
    for name in names:
        snapshot[name].createOrReplaceTempView(name)
    return names
