"""Incrementally load landed pages into the warehouse."""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bibliomart.plans.intake import LoadOptions
from bibliomart.plans.load import create_tables, load_in_commits
from bibliomart.schemas import WORK_PAGES
from bibliomart.scratch import materialize_with_metrics
from bibliomart.sources.store import TableStore
from bibliomart.sources.tables import Source, open_tables, open_output_store
from bibliomart.streaming.running import replay, start_stream

# At 200 records per page, a commit holds up to ten million records.
PAGES_PER_COMMIT = 50_000


def start_ingest(
    pages: DataFrame,
    store: TableStore,
    options: LoadOptions | None = None,
    interval: str | None = None,
    pages_per_commit: int = PAGES_PER_COMMIT,
) -> StreamingQuery:
    """Load each micro-batch of a page stream, with the same guarantees as ``load``.

    A backlog is loaded in page order, in commits of about ``pages_per_commit`` pages, so a failure loses
    only the commit in progress.
    """
    options = options or LoadOptions()
    if options.target is not None:
        raise ValueError(
            "a stream cannot stop at a target: it would never see the remaining pages again"
        )
    create_tables(store)

    def load_micro_batch(batch_df: DataFrame, _epoch_id: int) -> None:
        # Spark would rescan the whole micro-batch on every read. Materializing it allows column and page-range pruning.
        pages_df, metrics = materialize_with_metrics(batch_df, pages=F.count("*"))
        load_in_commits(
            store, pages_df, ceil(metrics["pages"] / pages_per_commit), options
        )

    return start_stream(
        pages, store, f"ingest-{options.harvest}", load_micro_batch, interval
    )


def stream_ingest(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    harvest: str = WORK_PAGES.name,
) -> DataFrame:
    """Stream ``work_pages`` into a new warehouse under the given ``harvest`` name and return its author history."""
    tables = open_tables(spark, source)
    store = open_output_store(spark, destination)
    start_query = partial(start_ingest, options=LoadOptions(harvest))
    return replay(tables, WORK_PAGES, "batch_id", store, start_query)["dim_authors"]
