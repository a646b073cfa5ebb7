"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, and gives the optimizer accurate size
statistics. All tables are stored in one subdirectory that this process creates and deletes on exit.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from bibliomart import files
from bibliomart.session import job_defaults, is_local_mode

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temp_tables: ContextVar[list[DataFrame] | None] = ContextVar(
    "temporary_tables", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bibliomart-"))
    return spark.sparkContext.getCheckpointDir()


@cache
def _get_run_dir(context_id: str, shared: str) -> str:
    run_dir = f"{shared.rstrip('/')}/bibliomart-{context_id}-{uuid4().hex[:8]}"
    file_system, path = files.resolve_path(SparkSession.active(), run_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return run_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is deleted when the application exits."""
    return f"{_get_run_dir(spark.sparkContext.applicationId, get_checkpoint_dir(spark))}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame that reads it back."""
    table_dir = new_folder(df.sparkSession, "table")
    with job_defaults(df.sparkSession):
        df.write.parquet(table_dir)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(table_dir)
    _materialized_paths[materialized_df] = table_dir
    if (tracked_tables := _temp_tables.get()) is not None:
        tracked_tables.append(materialized_df)
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and also return aggregate metrics observed during the write, with no extra scan."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Other DataFrames are ignored."""
    for table in tables:
        if table_dir := _materialized_paths.pop(table, None):
            file_system, path = files.resolve_path(table.sparkSession, table_dir)
            file_system.delete(path, True)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Drop tables materialized inside the block on exit, so a long-running stream does not accumulate files."""
    tables: list[DataFrame] = []
    token = _temp_tables.set(tables)
    try:
        yield
    finally:
        _temp_tables.reset(token)
        drop_materialized(*tables)
