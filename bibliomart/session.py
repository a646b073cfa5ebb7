"""Spark session configuration and concurrent submission of independent jobs."""

import os
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The next three groups apply only while a job runs, and only to keys the session has not already set.
JOIN_SETTINGS = {
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side fits this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}

# A response page can reach a megabyte. The default of thousands of rows per buffer would exhaust executor memory.
PAGE_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "parquet.page.size.row.check.max": "256",
}

# Streaming state grows with the input, so store it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Takes effect only without spark-submit, when one process runs a task on every core.
    "spark.driver.memory": f"{max(os.cpu_count() or 1, 4)}g",
    # One load compiles more classes than the default cache holds; a stream would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the call site of every column expression dominates the time spent building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_override_ref_counts: WeakKeyDictionary[SparkSession, Counter] = WeakKeyDictionary()
_override_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the warehouse jobs. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("bibliomart").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in JOIN_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def job_defaults(
    spark: SparkSession, settings: Mapping[str, str] = JOIN_SETTINGS
) -> Iterator[None]:
    """Apply ``settings`` as defaults for unset config keys until the last block using them exits."""
    with _override_lock:
        ref_counts = _override_ref_counts.setdefault(spark, Counter())
        keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        ref_counts.update(keys)
        for key in keys:
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _override_lock:
            ref_counts.subtract(keys)
            for key in keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override settings for the duration of a block. A streaming query started inside it keeps the overrides."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently, so that straggler tasks do not leave the cluster idle.

    Returns their results in order. An error is raised only after every action has finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
