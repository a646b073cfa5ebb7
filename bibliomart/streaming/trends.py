"""Incrementally maintain yearly totals, handling out-of-order records and updates.

Each micro-batch appends its earliest and latest record per work to a narrow, append-only table. The existing
rows for those works determine what to retract from the totals, so they never need to be rewritten.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bibliomart.analytics.works import AS_OF_YEAR, get_recent_trends
from bibliomart.operators.frames import union_all
from bibliomart.schemas import TableSpec
from bibliomart.sources.store import FILE_COLUMN, TableStore
from bibliomart.sources.tables import Source, open_tables, open_output_store
from bibliomart.staging.records import ARRIVAL_ORDER
from bibliomart.streaming.running import replay_records, start_stream

YEARLY_TOTALS = TableSpec(
    "yearly_totals",
    {"publication_year": "int", "total_works": "bigint", "total_citations": "bigint"},
    key=("publication_year",),
)
WORK_FIRST_LAST_RECORDS = TableSpec(
    "work_ends",
    {
        "work_id": "string",
        "earliest": "struct<batch_id: bigint, seq: bigint, publication_year: int>",
        "latest": "struct<batch_id: bigint, seq: bigint, cited_by_count: int>",
    },
)

_STREAM_NAME = "publication-trends"


def start_publication_trends(
    records: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``yearly_totals`` from a stream of accepted records.

    A work's publication year comes from its earliest record and its citation count from its latest.
    """
    snapshot = store.snapshot()
    if (
        _STREAM_NAME in snapshot.progress
        and WORK_FIRST_LAST_RECORDS.name not in snapshot
    ):
        raise ValueError(
            f"{store.location} has totals without {WORK_FIRST_LAST_RECORDS.name}; start the stream in a new location"
        )
    store.create([YEARLY_TOTALS, WORK_FIRST_LAST_RECORDS])
    first_last_columns = (
        F.struct(*ARRIVAL_ORDER, name)
        for name in ("publication_year", "cited_by_count")
    )
    projected_df = records.select("work_id", *first_last_columns).toDF(
        *WORK_FIRST_LAST_RECORDS.columns
    )
    return start_stream(
        projected_df,
        store,
        _STREAM_NAME,
        partial(_update_yearly_totals, store),
        interval,
    )


def stream_publication_trends(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Stream ``raw_works`` and return the final totals for recent years."""
    store = open_output_store(spark, destination)
    snapshot = replay_records(
        open_tables(spark, source), "seq", store, start_publication_trends
    )
    return get_recent_trends(snapshot[YEARLY_TOTALS.name], as_of_year)


def _update_yearly_totals(
    store: TableStore, records: DataFrame, increment: int
) -> None:
    """Apply a micro-batch to the yearly totals idempotently, skipping it if it was already committed."""
    txn = store.begin()
    if increment <= txn.base.progress.get(_STREAM_NAME, -1):
        return
    first_last_df = records.groupBy("work_id").agg(
        F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
    )
    incoming_df = txn.append(WORK_FIRST_LAST_RECORDS, first_last_df)
    existing_df = txn.base.matching(
        WORK_FIRST_LAST_RECORDS.name, incoming_df.select("work_id")
    )
    by_year = (
        txn.base[YEARLY_TOTALS.name]
        .unionByName(_compute_deltas(existing_df, incoming_df))
        .groupBy("publication_year")
    )
    totals_df = by_year.agg(
        *(F.sum(name).alias(name) for name in ("total_works", "total_citations"))
    )
    txn.put(YEARLY_TOTALS.name, totals_df.filter(F.col("total_works") != 0))
    txn.publish({_STREAM_NAME: increment})


def _compute_deltas(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return delta rows that retract each work's old contribution to the totals and add its new one."""
    is_existing = F.col(FILE_COLUMN).isNotNull()
    works_df = (
        union_all([existing_df, incoming_df])
        .groupBy("work_id")
        .agg(
            F.min("earliest")["publication_year"].alias("new_year"),
            F.max("latest")["cited_by_count"].cast("bigint").alias("new_citations"),
            F.min(F.when(is_existing, F.col("earliest")))["publication_year"].alias(
                "old_year"
            ),
            F.max(F.when(is_existing, F.col("latest")))["cited_by_count"]
            .cast("bigint")
            .alias("old_citations"),
        )
    )
    deltas_df = works_df.selectExpr(
        "stack(2, new_year, 1L, new_citations, old_year, -1L, -old_citations)"
    )
    return deltas_df.toDF(*YEARLY_TOTALS.columns).dropna(subset="total_citations")
