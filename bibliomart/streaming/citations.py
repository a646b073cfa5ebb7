"""Resolve each citation as soon as both the citing and the cited work have arrived, in either order.

State is kept in tables so that Spark can distribute the citations of a highly cited work across partitions. In the
state store they would form a single hot key. Pending citations are stored separately from resolved ones.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bibliomart.operators.frames import union_all
from bibliomart.operators.joins import lookup_join
from bibliomart.schemas import TableSpec
from bibliomart.scratch import materialize, materialize_with_metrics
from bibliomart.session import run_concurrently
from bibliomart.sources.store import FILE_COLUMN, Snapshot, TableStore
from bibliomart.sources.tables import Source, open_tables, open_output_store
from bibliomart.staging.changes import CITATION_KEY
from bibliomart.staging.entities import explode_references
from bibliomart.streaming.running import replay_records, start_stream

ARRIVALS = TableSpec(
    "arrivals",
    {"cited_work_id": "string", "arrived_at": "timestamp"},
    key=("cited_work_id",),
)
PENDING = TableSpec(
    "pending",
    {**dict.fromkeys(CITATION_KEY, "string"), "referenced_at": "timestamp"},
    key=tuple(CITATION_KEY),
)
CITATIONS = TableSpec(
    "citations",
    {**PENDING.columns, "resolved_at": "timestamp"},
    key=tuple(CITATION_KEY),
)


def start_resolve_citations(
    records: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``citations``, buffering every reference in ``pending`` until its cited work arrives.

    The accepted ``records`` may arrive out of order: an earlier fetch time corrects timestamps already committed.
    """
    store.create([ARRIVALS, PENDING, CITATIONS])
    references_df = records.select("work_id", "fetched_at", "cited_work_ids")
    return start_stream(
        references_df,
        store,
        "resolve-citations",
        partial(_resolve_citations, store),
        interval,
    )


def stream_resolve_citations(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Stream ``raw_works`` and return the citations between its works, with reference and resolution timestamps."""
    store = open_output_store(spark, destination)
    return replay_records(
        open_tables(spark, source), "seq", store, start_resolve_citations
    )[CITATIONS.name]


def _resolve_citations(store: TableStore, increment: DataFrame, _number: int) -> None:
    txn = store.begin()
    batch_df = materialize(increment)
    references_df = explode_references(batch_df, "fetched_at").withColumnRenamed(
        "fetched_at", "referenced_at"
    )
    is_new = F.isnull("known_at")
    is_earlier = F.col("arrived_at") < F.col("known_at")
    arrivals_df, metrics = materialize_with_metrics(
        _get_first_arrivals(batch_df, references_df, txn.base),
        earlier=F.count_if(is_earlier),
    )
    targets_df = arrivals_df.select("cited_work_id", "arrived_at")

    # A stored citation can only change if its citing work arrives again or its cited work gets an earlier arrival time.
    repeated_df = arrivals_df.filter(F.col("arrives") & ~is_new).select(
        F.col("cited_work_id").alias("citing_work_id")
    )
    affected_keys = (
        [repeated_df, arrivals_df.filter(is_earlier).select("cited_work_id")]
        if metrics["earlier"]
        else [repeated_df]
    )
    resolvable_df, existing_df = run_concurrently(
        store.spark,
        lambda: materialize(
            txn.base.matching(
                PENDING.name, arrivals_df.filter(is_new).select("cited_work_id")
            )
        ),
        lambda: union_all(
            txn.base.matching(CITATIONS.name, keys_df) for keys_df in affected_keys
        ),
    )

    def upsert_arrivals() -> None:
        txn.append(ARRIVALS, arrivals_df.filter(is_new | is_earlier))
        if metrics["earlier"]:
            txn.remove(ARRIVALS, arrivals_df.filter(is_earlier))

    def update_pending() -> None:
        unresolved_df = references_df.join(targets_df, "cited_work_id", "left_anti")
        txn.append(
            PENDING,
            unresolved_df.groupBy(*CITATION_KEY).agg(
                F.min("referenced_at").alias("referenced_at")
            ),
        )
        txn.remove(PENDING, resolvable_df)

    def upsert_citations() -> None:
        changed_df = materialize(
            _get_changed_citations(
                union_all([references_df, resolvable_df.drop(FILE_COLUMN)]),
                existing_df,
                targets_df,
            )
        )
        txn.append(CITATIONS, changed_df)
        txn.remove(CITATIONS, changed_df.dropna(subset=FILE_COLUMN))

    run_concurrently(store.spark, upsert_arrivals, update_pending, upsert_citations)
    txn.publish()


def _get_first_arrivals(
    records: DataFrame, references_df: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Return the first arrival time of each work in or cited by a micro-batch, with its prior value in ``known_at``."""
    incoming_df = records.select("work_id", "fetched_at").toDF(*ARRIVALS.columns)
    existing_df = snapshot.matching(
        ARRIVALS.name, union_all([incoming_df, references_df]).select("cited_work_id")
    )
    return (
        union_all(
            [incoming_df, existing_df.withColumn("known_at", F.col("arrived_at"))]
        )
        .groupBy("cited_work_id")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("arrived_at", "known_at", FILE_COLUMN)
            ),
            F.bool_or(F.isnull(FILE_COLUMN)).alias("arrives"),
        )
    )


def _get_changed_citations(
    references_df: DataFrame, existing_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Return citations of the arrived works in ``targets_df`` that are new or have updated timestamps.

    Updated rows include the file that holds the existing row.
    """
    timestamps = F.struct("referenced_at", "resolved_at")
    by_citation = union_all(
        [references_df, existing_df.withColumn("before", timestamps)]
    ).groupBy(*CITATION_KEY)
    earliest_df = by_citation.agg(
        *(F.min(name).alias(name) for name in ("referenced_at", "before", FILE_COLUMN))
    )
    resolved_at = F.greatest("referenced_at", "arrived_at")
    resolved_df = lookup_join(earliest_df, targets_df, "cited_work_id").withColumn(
        "resolved_at", resolved_at
    )
    return resolved_df.filter(~timestamps.eqNullSafe(F.col("before")))
