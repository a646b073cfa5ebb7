"""Backfill citations that a load drops because the cited work arrives late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.functions.ids import ID_PREFIX
from bibliomart.operators.frames import union_all
from bibliomart.operators.joins import key_table, lookup_join
from bibliomart.plans.intake import LoadOptions
from bibliomart.plans.load import load
from bibliomart.schemas import (
    BRIDGE_WORK_CITATIONS,
    FACT_WORKS,
    RAW_WORKS,
    WAREHOUSE_TABLES,
    WORK_PAGES,
    TableSpec,
)
from bibliomart.scratch import materialize, temporary_tables
from bibliomart.session import run_concurrently
from bibliomart.sources.pages import materialize_page_query
from bibliomart.sources.store import FILE_COLUMN, Snapshot, TableStore
from bibliomart.sources.tables import Source, open_tables, create_working_copy
from bibliomart.staging.changes import (
    CITATION_KEY,
    find_late_citations,
    extract_page_citations,
)
from bibliomart.staging.records import get_accepted_records, read_accepted_records

_LISTED_CITATION_COLUMNS = {
    **BRIDGE_WORK_CITATIONS.columns,
    "listed_load": "int",
    "listed_batch_id": "bigint",
}

PENDING_CITATIONS = TableSpec(
    "pending_citations", _LISTED_CITATION_COLUMNS, key=tuple(CITATION_KEY)
)
COMPLETED_CITATIONS = TableSpec(
    "completed_citations",
    {**_LISTED_CITATION_COLUMNS, "resolved_load": "int", "resolved_batch_id": "bigint"},
    key=tuple(CITATION_KEY),
)

_COMPLETED_LOADS_KEY = "completed loads"


def backfill_citations(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Append the citations that a load of ``raw_works`` would drop to a copy of the bridge table, and return them.

    Each row includes the last page that lists the citation and the first page that contains the cited work.
    Rerunning with the same ``destination`` adds no rows.
    """
    tables = open_tables(spark, source)
    draft = create_working_copy(spark, tables, WAREHOUSE_TABLES, destination).begin()
    late_citations_df = materialize(
        find_late_citations(read_accepted_records(spark, tables), tables, draft.base)
    )
    if not late_citations_df.isEmpty():
        draft.append(BRIDGE_WORK_CITATIONS, late_citations_df)
        draft.publish()
    return late_citations_df


def complete_citations(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Load ``work_pages``, then ``raw_works``, into a copy of the warehouse, resolving pending citations after each.

    Returns every citation added by resolution, with the load and page that first listed it and the load and
    page in which the cited work arrived.
    """
    tables = open_tables(spark, source)
    store = create_working_copy(spark, tables, WAREHOUSE_TABLES, destination)
    for harvest in (WORK_PAGES.name, RAW_WORKS.name):
        load(store, tables[harvest], LoadOptions(harvest))
        resolve_pending_citations(store, tables[harvest])
    return store.snapshot()[COMPLETED_CITATIONS.name]


def resolve_pending_citations(
    store: TableStore, pages_df: DataFrame, id_prefix: str = ID_PREFIX
) -> DataFrame:
    """Append the citations resolved by the newly loaded ``pages_df`` in one commit, and return them.

    Citations whose cited work is still missing are kept in ``pending_citations``, so each call only needs the
    pages loaded since the previous call. Each call gets a load number, starting at 1, and records the added
    citations in ``completed_citations``. Repeating a call adds no rows.
    """
    draft = store.begin()
    draft.create([PENDING_CITATIONS, COMPLETED_CITATIONS])
    base = draft.preview()
    load_number = draft.base.progress.get(_COMPLETED_LOADS_KEY, 0) + 1
    with temporary_tables():
        records_df = materialize_page_query(
            get_accepted_records(pages_df, id_prefix).select(
                "batch_id", "seq", "work_id", "cited_work_ids"
            )
        )
        candidates_df = materialize(
            _get_candidate_citations(records_df, base, load_number)
        )
        is_resolved = F.col("resolved_load").isNotNull()
        was_pending = F.col(FILE_COLUMN).isNotNull()
        added_df = draft.append(
            COMPLETED_CITATIONS, candidates_df.filter(is_resolved & F.col("missing"))
        )

        def update_pending() -> None:
            draft.append(
                PENDING_CITATIONS,
                candidates_df.filter(~is_resolved & ~was_pending & F.col("missing")),
            )
            draft.remove(
                PENDING_CITATIONS, candidates_df.filter(is_resolved & was_pending)
            )

        run_concurrently(
            store.spark,
            update_pending,
            lambda: draft.append(BRIDGE_WORK_CITATIONS, added_df),
        )
    draft.publish({_COMPLETED_LOADS_KEY: load_number})
    return added_df


def _get_candidate_citations(
    records_df: DataFrame, base: Snapshot, load_number: int
) -> DataFrame:
    """Return incoming and pending citations from or to the works in ``records_df``, each with its first listing.

    ``resolved_load`` is null unless the cited work exists. A citation is ``missing`` if its citing work exists
    but the citation is not in the bridge table. Citations that are neither missing nor pending are excluded.
    """
    first_batches_df = records_df.groupBy("work_id").agg(
        F.min("batch_id").alias("resolved_batch_id")
    )
    incoming_df = (
        extract_page_citations(records_df)
        .select(*CITATION_KEY, F.lit(load_number), "batch_id")
        .toDF(*_LISTED_CITATION_COLUMNS)
    )
    loaded_ids_df = key_table(records_df.select("work_id"))[0]
    pending_df = base.located(PENDING_CITATIONS.name)
    matched_pending_df = materialize(
        union_all(
            pending_df.join(loaded_ids_df.toDF(column), column, "left_semi")
            for column in CITATION_KEY
        )
    )

    citing_ids_df = key_table(
        matched_pending_df.select("citing_work_id").union(records_df.select("work_id"))
    )[0]
    existing_df = base[BRIDGE_WORK_CITATIONS.name].join(
        citing_ids_df, "citing_work_id", "left_semi"
    )
    works_df = base[FACT_WORKS.name].selectExpr(
        "work_id AS citing_work_id", "true AS citer_stored"
    )
    is_in_bridge = F.isnull("listed_load")
    listing_cols = ["listed_load", "listed_batch_id"]
    first_listing = F.min_by(
        F.struct(*listing_cols, FILE_COLUMN),
        F.when(~is_in_bridge, F.struct(*listing_cols)),
    )
    # Repartition by citing work so the aggregation and the following join share one shuffle.
    by_citation = (
        union_all([matched_pending_df, incoming_df, existing_df])
        .repartition("citing_work_id")
        .groupBy(*CITATION_KEY)
    )
    deduplicated_df = by_citation.agg(
        first_listing.alias("first"), F.bool_or(is_in_bridge).alias("held")
    )
    flagged_df = deduplicated_df.join(
        works_df.join(citing_ids_df, "citing_work_id", "left_semi"),
        "citing_work_id",
        "left",
    ).select(
        *CITATION_KEY,
        "first.*",
        (~F.col("held") & F.isnotnull("citer_stored")).alias("missing")
    )
    candidates_df = materialize(
        flagged_df.filter(F.col("missing") | F.isnotnull(FILE_COLUMN))
    )

    cited_works_df = base.matching(
        FACT_WORKS.name, candidates_df.select(F.col("cited_work_id").alias("work_id"))
    )
    targets_df = cited_works_df.select(
        "work_id", F.lit(load_number).alias("resolved_load")
    ).join(first_batches_df, "work_id", "left")
    return lookup_join(
        candidates_df,
        targets_df.withColumnRenamed("work_id", "cited_work_id"),
        "cited_work_id",
        "left",
    )
