"""Repair integrity violations that the quality checks report and that have an unambiguous fix.

A load never introduces these violations, but imported tables may contain them. Values that exceed their
maximum length and versions that end before they start are left for manual review.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.operators.sequences import GroupOrder, with_neighbours
from bibliomart.plans.summaries import table_changes
from bibliomart.schemas import (
    BRIDGES,
    DIM_AUTHORS,
    DIM_INSTITUTIONS,
    WAREHOUSE_TABLES,
    TableSpec,
)
from bibliomart.session import run_concurrently
from bibliomart.sources.store import Snapshot, TableStore
from bibliomart.sources.tables import Source, open_tables, create_working_copy


def repair(store: TableStore) -> Snapshot:
    """Restore referential integrity and make each author's SCD2 intervals contiguous, in one commit.

    Institutions referenced by author versions but missing from the dimension are inserted with only their id.
    Each version ends when the author's next one starts, and only the latest is current. Duplicate and orphaned
    links are dropped; they remain available in the pre-repair snapshot.
    """
    draft = store.begin()
    base = draft.base
    run_concurrently(
        store.spark,
        partial(draft.append, DIM_INSTITUTIONS, _find_missing_institutions(base)),
        partial(draft.put, DIM_AUTHORS.name, _rebuild_version_intervals(base)),
        *(
            partial(draft.put, bridge.name, _filter_valid_links(base, bridge))
            for bridge in BRIDGES
        ),
    )
    return draft.publish()


def repair_warehouse(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Repair a copy of the warehouse and return a summary of the changes to each table."""
    store = create_working_copy(
        spark, open_tables(spark, source), WAREHOUSE_TABLES, destination
    )
    before, after = store.snapshot(), repair(store)
    return table_changes(before, after, {DIM_AUTHORS.name: after[DIM_AUTHORS.name]})


def _find_missing_institutions(tables: Snapshot) -> DataFrame:
    referenced_ids = (
        tables[DIM_AUTHORS.name].select("institution_id").dropna().distinct()
    )
    null_columns = {
        name: F.lit(None)
        for name in DIM_INSTITUTIONS.columns
        if name != "institution_id"
    }
    return referenced_ids.join(
        tables[DIM_INSTITUTIONS.name], "institution_id", "left_anti"
    ).withColumns(null_columns)


def _rebuild_version_intervals(tables: Snapshot) -> DataFrame:
    versions = with_neighbours(
        tables[DIM_AUTHORS.name],
        GroupOrder.by_number("author_id", "author_key"),
        "start_date",
    )
    validity_columns = {
        "end_date": F.col("next.start_date"),
        "is_current": F.col("next").isNull(),
    }
    return versions.withColumns(validity_columns).select(*DIM_AUTHORS.columns)


def _filter_valid_links(tables: Snapshot, bridge: TableSpec) -> DataFrame:
    links = tables[bridge.name]
    for column, parent in bridge.references.items():
        links = links.join(
            tables[parent.name].select(*parent.key).toDF(column), column, "left_semi"
        )
    return links.select(*bridge.columns).distinct()
