"""Emit a change event whenever an incoming record changes an author's institution.

Current affiliations are kept in a table rather than the state store to avoid skew: keyed state would send all
occurrences of a prolific author to a single task for sorting.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bibliomart.schemas import TableSpec
from bibliomart.scratch import materialize, materialize_with_metrics
from bibliomart.session import run_concurrently
from bibliomart.sources.store import FILE_COLUMN, TableStore
from bibliomart.sources.tables import Source, open_tables, open_output_store
from bibliomart.staging import history
from bibliomart.streaming.running import replay_records, start_stream

AFFILIATIONS = TableSpec(
    "affiliations",
    {"author_id": "string", "institution_id": "string"},
    key=("author_id",),
)
AFFILIATION_CHANGES = TableSpec(
    "affiliation_changes",
    {
        "author_id": "string",
        "batch_id": "bigint",
        "from_institution_id": "string",
        "to_institution_id": "string",
        "work_id": "string",
        "changed_on": "date",
    },
    key=("author_id", "batch_id"),
)
SEEN_PAGES = TableSpec(
    "seen_pages", {"batch_id": "bigint", "late": "boolean"}, key=("batch_id",)
)


def start_affiliation_changes(
    records: DataFrame,
    store: TableStore,
    versions: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each change to ``affiliation_changes`` exactly once.

    The accepted ``records`` must arrive as complete pages in ascending order. The first run seeds the current
    affiliations from the author ``versions``. A late-arriving page emits no events and is marked ``late``
    in ``seen_pages``.
    """
    txn = store.begin()
    if AFFILIATIONS.name not in txn.base:
        txn.create([AFFILIATIONS, AFFILIATION_CHANGES, SEEN_PAGES])
        if versions is not None:
            txn.append(AFFILIATIONS, history.current_versions(versions))
        txn.publish()
    authorships_df = records.select(*history.BYLINE_COLUMNS)
    return start_stream(
        authorships_df,
        store,
        "affiliation-changes",
        partial(_emit_affiliation_changes, store),
        interval,
    )


def stream_affiliation_changes(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Stream ``raw_works`` against the stored author history and return all change events."""
    tables = open_tables(spark, source)
    start_query = partial(start_affiliation_changes, versions=tables["dim_authors"])
    snapshot = replay_records(
        tables, "batch_id", open_output_store(spark, destination), start_query
    )
    return snapshot[AFFILIATION_CHANGES.name]


def _emit_affiliation_changes(
    store: TableStore, increment: DataFrame, _number: int
) -> None:
    txn = store.begin()
    batch_df, page_range = materialize_with_metrics(
        increment, first=F.min("batch_id"), last=F.max("batch_id")
    )
    if page_range["last"] is None:
        return
    high_watermark = txn.base.progress.get("last_page")
    is_late = (
        F.lit(False) if high_watermark is None else F.col("batch_id") <= high_watermark
    )

    def process_new_pages() -> None:
        new_df = batch_df.filter(~is_late)
        is_latest = F.col("next").isNull()
        existing_df = materialize(
            txn.base.matching(AFFILIATIONS.name, history.named_authors(new_df))
        )
        order = history.page_order(page_range["first"], page_range["last"])
        timeline_df = history.affiliation_timeline(
            history.page_sightings(new_df), existing_df.drop(FILE_COLUMN), order
        )
        timeline_df = materialize(timeline_df.filter(F.col("opens") | is_latest))
        events_df = timeline_df.filter(
            F.col("opens") & F.col("previous").isNotNull()
        ).select(
            "author_id",
            "batch_id",
            "previous.institution_id",
            "institution_id",
            "work_id",
            "pub_date",
        )
        upserts_df = (
            timeline_df.filter(is_latest)
            .select(*AFFILIATIONS.columns)
            .subtract(existing_df.drop(FILE_COLUMN))
        )
        _, changed_df = run_concurrently(
            store.spark,
            partial(
                txn.append,
                AFFILIATION_CHANGES,
                events_df.toDF(*AFFILIATION_CHANGES.columns),
            ),
            partial(txn.append, AFFILIATIONS, upserts_df),
        )
        txn.remove(AFFILIATIONS, existing_df.join(changed_df, "author_id", "left_semi"))

    def record_seen_pages() -> None:
        unseen_df = (
            batch_df.select("batch_id")
            .distinct()
            .join(txn.base[SEEN_PAGES.name], "batch_id", "left_anti")
        )
        txn.append(SEEN_PAGES, unseen_df.withColumn("late", is_late))

    run_concurrently(store.spark, process_new_pages, record_seen_pages)
    txn.publish(
        {
            "last_page": (
                page_range["last"]
                if high_watermark is None
                else max(high_watermark, page_range["last"])
            )
        }
    )
