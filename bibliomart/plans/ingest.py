"""End-to-end ingestion jobs. Each returns a summary read back from its published output.

``harvest`` identifies a sequence of page numbers. It defaults to the source table's name, so both tables can be
loaded into one warehouse. Use a new name for each harvest that restarts page numbering.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.analytics.overview import row_counts
from bibliomart.operators.frames import create_literal_df
from bibliomart.operators.joins import with_counts
from bibliomart.plans.intake import LoadOptions
from bibliomart.plans.load import create_tables, load
from bibliomart.plans.summaries import table_changes
from bibliomart.schemas import (
    RAW_WORKS,
    TARGET_WORKS,
    TRIAL_WORKS,
    WAREHOUSE_TABLES,
    WORK_PAGES,
)
from bibliomart.sources.store import Snapshot
from bibliomart.sources.tables import (
    Source,
    open_tables,
    open_output_store,
    create_working_copy,
)

log = logging.getLogger(__name__)


def create_warehouse(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Initialize a versioned warehouse and return its row counts per table. Idempotent.

    Tables present in ``source`` are registered without copying their data. The rest are created empty.
    """
    return row_counts(create_tables(open_output_store(spark, destination), source))


def ingest_work_pages(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    harvest: str = WORK_PAGES.name,
) -> DataFrame:
    """Build a warehouse from the landed ``work_pages`` and return each work with its link counts."""
    pages_df = open_tables(spark, source)["work_pages"]
    return count_work_links(
        load(
            open_output_store(spark, destination), pages_df, LoadOptions(harvest)
        ).snapshot
    )


def load_batch(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    harvest: str = RAW_WORKS.name,
) -> DataFrame:
    """Upsert ``raw_works`` into a copy of the warehouse and return change counts per table."""
    tables = open_tables(spark, source)
    store = create_working_copy(spark, tables, WAREHOUSE_TABLES, destination)
    before = store.snapshot()
    result = load(store, tables["raw_works"], LoadOptions(harvest))
    changes_df = table_changes(before, result.snapshot, result.written)
    rows_inserted = F.col("rows_after") - F.col("rows_before")
    return changes_df.select(
        "table_name",
        "rows_before",
        rows_inserted.alias("rows_inserted"),
        "rows_updated",
        "rows_after",
    )


def run_to_target(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    targets: Sequence[int] = (TRIAL_WORKS, TRIAL_WORKS, TARGET_WORKS),
    harvest: str = RAW_WORKS.name,
) -> DataFrame:
    """Load ``raw_works`` up to each target work count in turn, resuming where the previous run stopped.

    The defaults run a small trial, a rerun of the trial that must be a no-op, and then the full load.
    """
    raw_df = open_tables(spark, source)["raw_works"]
    store = open_output_store(spark, destination)
    run_summaries = []
    for run_no, target in enumerate(targets, start=1):
        result = load(store, raw_df, LoadOptions(harvest, target))
        work_count, total_citations = (
            result.snapshot["fact_works"]
            .agg(F.count("*"), F.sum("cited_by_count"))
            .first()
        )
        if work_count < target:
            log.warning("the input ended at %d of %d works", work_count, target)
        run_summaries.append(
            (
                run_no,
                target,
                result.records_consumed,
                work_count,
                total_citations or 0,
                work_count >= target,
            )
        )
    return create_literal_df(
        spark,
        run_summaries,
        "run_no int, target bigint, records_consumed bigint, works_after bigint, total_citations bigint, "
        "target_met boolean",
    )


def count_work_links(snapshot: Snapshot) -> DataFrame:
    """Return each work with its counts of distinct authors, concepts, references and citing works."""
    authors_df = snapshot["bridge_work_authors"].join(
        snapshot["dim_authors"], "author_key"
    )
    citations_df = snapshot["bridge_work_citations"]
    link_dfs = {
        "author_count": authors_df.select("work_id", "author_id").distinct(),
        "concept_count": snapshot["bridge_work_concepts"],
        "reference_count": citations_df.select(
            F.col("citing_work_id").alias("work_id")
        ),
        "inbound_count": citations_df.select(F.col("cited_work_id").alias("work_id")),
    }
    return with_counts(snapshot["fact_works"], link_dfs, "work_id")
