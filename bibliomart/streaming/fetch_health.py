"""Hourly health metrics for monitoring a running harvest."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bibliomart.operators.dedup import deduplicate_within_batches
from bibliomart.schemas import FETCH_ATTEMPTS, TableSpec
from bibliomart.sources.service import MAX_CALLS, RETRYABLE_STATUSES
from bibliomart.sources.store import TableStore
from bibliomart.sources.tables import Source, open_tables, open_output_store
from bibliomart.streaming.running import replay, start_stream

_OUTCOMES = ("succeeded", "rate_limited", "server_errors", "no_response", "fatal")

FETCH_HEALTH = TableSpec(
    "fetch_health",
    {
        "hour_start": "timestamp",
        **dict.fromkeys(("calls", *_OUTCOMES, "exhausted"), "bigint"),
        "mean_elapsed_ms": "double",
    },
    key=("hour_start",),
)


def aggregate_hourly_health(attempts: DataFrame) -> DataFrame:
    """Aggregate calls by outcome for each UTC hour, from a batch or streaming DataFrame.

    The watermark is deliberately omitted so that each call counts once, even if it is late or redelivered.
    """
    status = F.col("http_status")
    outcome = (
        F.when(status.isNull(), "no_response")
        .when(status == 200, "succeeded")
        .when(status == 429, "rate_limited")
        .when(status.isin(*RETRYABLE_STATUSES), "server_errors")
        .otherwise("fatal")
    )
    retries_exhausted = (status.isNull() | status.isin(*RETRYABLE_STATUSES)) & (
        F.col("attempt_no") >= MAX_CALLS
    )
    hour_start = F.timestamp_seconds(
        F.floor(F.unix_seconds("requested_at") / 3600) * 3600
    )
    return (
        deduplicate_within_batches(
            attempts.select(
                "attempt_id", "attempt_no", "requested_at", "http_status", "elapsed_ms"
            )
        )
        .dropDuplicates(["attempt_id"])
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("calls"),
            *(F.count_if(outcome == name).alias(name) for name in _OUTCOMES),
            F.count_if(retries_exhausted).alias("exhausted"),
            F.avg(F.when(outcome == "succeeded", F.col("elapsed_ms"))).alias(
                "mean_elapsed_ms"
            ),
        )
    )


def start_fetch_health(
    attempts: DataFrame,
    store: TableStore,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain ``fetch_health``. It has only one row per hour, so every micro-batch overwrites it in full.

    ``state_partitions`` defaults to one partition per core.
    """
    store.create([FETCH_HEALTH])
    hourly_df = aggregate_hourly_health(attempts)
    num_partitions = state_partitions or store.spark.sparkContext.defaultParallelism
    return start_stream(
        hourly_df,
        store,
        "fetch-health",
        partial(_upsert_hourly_health, store),
        interval,
        num_partitions,
        "complete",
    )


def stream_fetch_health(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Stream ``fetch_attempts`` and return hourly rate-limit, error and response-time metrics."""
    tables = open_tables(spark, source)
    store = open_output_store(spark, destination)
    return replay(tables, FETCH_ATTEMPTS, "attempt_id", store, start_fetch_health)[
        FETCH_HEALTH.name
    ]


def _upsert_hourly_health(store: TableStore, hours: DataFrame, _increment: int) -> None:
    txn = store.begin()
    txn.put(FETCH_HEALTH.name, hours)
    txn.publish()
