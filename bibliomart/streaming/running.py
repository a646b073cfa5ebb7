"""Start streaming queries that write to a table store, and replay stored tables through them."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bibliomart.operators.splitting import split_by_range
from bibliomart.schemas import RAW_WORKS, TableSpec
from bibliomart.scratch import temporary_tables
from bibliomart.session import PAGE_SETTINGS, STATE_SETTINGS, job_defaults, overridden
from bibliomart.sources.landing import write_to_landing, read_landing_stream
from bibliomart.sources.store import Snapshot, TableStore
from bibliomart.staging.records import get_accepted_records

REPLAY_MICRO_BATCHES = 3

StreamStarter = Callable[[DataFrame, TableStore], StreamingQuery]


def start_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    batch_handler: Callable[[DataFrame, int], object],
    interval: str | None = None,
    state_partitions: int | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and its epoch id.

    The query triggers every ``interval``; without one, it processes all available input and stops.

    Checkpoints are kept inside the store. Spark replays the last micro-batch after a failure, so
    ``batch_handler`` must be idempotent. A stateful query's ``state_partitions`` cannot change after its
    first run, and every micro-batch commits all of them regardless of its size.
    """

    def process_micro_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with temporary_tables():
            batch_handler(batch_df, epoch_id)

    spark = stream_df.sparkSession
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_micro_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    # A streaming query copies the session config when it starts.
    with job_defaults(spark, PAGE_SETTINGS | STATE_SETTINGS), overridden(
        spark, shuffle_conf
    ):
        return writer.option(
            "checkpointLocation", f"{store.location}/streams/{name}"
        ).start()


def replay(
    tables: Snapshot,
    spec: TableSpec,
    order_by: str,
    store: TableStore,
    start_query: StreamStarter,
) -> Snapshot:
    """Backfill a stream from one of the stored ``tables`` and return the resulting snapshot.

    All rows are written to the landing directory in ascending ranges of the ``order_by`` column. The query
    stops after each range and restarts from its checkpoint, like a scheduled job.
    """
    landing_path = f"{store.location}/landing"
    for range_df in split_by_range(tables[spec.name], order_by, REPLAY_MICRO_BATCHES):
        write_to_landing(range_df, landing_path)
        start_query(
            read_landing_stream(store.spark, landing_path, spec), store
        ).awaitTermination()
    return store.snapshot()


def replay_records(
    tables: Snapshot, order_by: str, store: TableStore, start_query: StreamStarter
) -> Snapshot:
    """Run ``replay`` for a stream that consumes the accepted records of ``raw_works``."""
    return replay(
        tables,
        RAW_WORKS,
        order_by,
        store,
        lambda raw_df, sink: start_query(get_accepted_records(raw_df), sink),
    )
