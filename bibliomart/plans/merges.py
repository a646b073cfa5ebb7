"""Per-table merge steps used by a load, and jobs that run a single step on its own.

A step writes to a draft and returns its inserted or updated rows, keyed by table name, for validation. A job
commits its step to a copy of the warehouse at ``destination`` and returns the table read back from that copy.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.schemas import (
    BRIDGE_WORK_AUTHORS,
    BRIDGE_WORK_CITATIONS,
    BRIDGE_WORK_CONCEPTS,
    DIM_AUTHORS,
    DIM_CONCEPTS,
    DIM_INSTITUTIONS,
    FACT_WORKS,
    WAREHOUSE_TABLES,
    TableSpec,
)
from bibliomart.scratch import temporary_tables
from bibliomart.session import run_concurrently
from bibliomart.sources.store import Draft, Snapshot
from bibliomart.sources.tables import Source, open_tables, create_working_copy
from bibliomart.staging import changes
from bibliomart.staging.history import extend_history, stage_bylines
from bibliomart.staging.records import read_accepted_records
from bibliomart.staging.stored import StoredSubset

TableChanges = dict[str, DataFrame]
MergeStep = Callable[[Draft, DataFrame, StoredSubset], TableChanges]


def add_institutions(
    draft: Draft, records: DataFrame, stored: StoredSubset
) -> TableChanges:
    return _append(
        draft, DIM_INSTITUTIONS, changes.find_new_institutions(records, stored)
    )


def add_concepts(
    draft: Draft, records: DataFrame, stored: StoredSubset
) -> TableChanges:
    return _append(draft, DIM_CONCEPTS, changes.find_new_concepts(records, stored))


def add_works(draft: Draft, records: DataFrame, stored: StoredSubset) -> TableChanges:
    return _upsert(
        draft, FACT_WORKS, changes.find_work_upserts(records, stored), stored
    )


def add_author_versions(
    draft: Draft, records: DataFrame, stored: StoredSubset
) -> TableChanges:
    return _upsert(
        draft, DIM_AUTHORS, extend_history(records, stored).revisions(), stored
    )


def add_author_versions_and_links(
    draft: Draft, records: DataFrame, stored: StoredSubset
) -> TableChanges:
    history, _ = run_concurrently(
        records.sparkSession,
        partial(extend_history, records, stored),
        lambda: stored[BRIDGE_WORK_AUTHORS.name],
    )
    version_changes, link_changes = run_concurrently(
        records.sparkSession,
        lambda: _upsert(draft, DIM_AUTHORS, history.revisions(), stored),
        lambda: _append_links(
            draft,
            BRIDGE_WORK_AUTHORS,
            changes.find_new_author_links(records, history.page_keys(), stored),
        ),
    )
    return version_changes | link_changes


def add_concept_links(
    draft: Draft, records: DataFrame, stored: StoredSubset
) -> TableChanges:
    return _append_links(
        draft, BRIDGE_WORK_CONCEPTS, changes.find_new_concept_links(records, stored)
    )


def add_citations(
    draft: Draft,
    records: DataFrame,
    stored: StoredSubset,
    scope: changes.CitationScope = "warehouse",
) -> TableChanges:
    return _append_links(
        draft, BRIDGE_WORK_CITATIONS, changes.new_citations(records, stored, scope)
    )


def merge_institutions(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Insert new institutions from ``raw_works`` into ``dim_institutions``, keeping the first row seen per id."""
    return _merge_into_copy(spark, source, destination, add_institutions)[
        "dim_institutions"
    ]


def merge_concepts(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Insert new concepts from ``raw_works`` into ``dim_concepts``, keeping the first row seen per id."""
    return _merge_into_copy(spark, source, destination, add_concepts)["dim_concepts"]


def upsert_works(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Upsert ``raw_works`` into ``fact_works``, updating the citation count and type of existing works."""
    return _merge_into_copy(spark, source, destination, add_works, _without_references)[
        "fact_works"
    ]


def scd2_authors(spark: SparkSession, source: Source) -> DataFrame:
    """Add an SCD Type 2 version to ``dim_authors`` for each new author and each affiliation change.

    Always uses a temporary copy: without a load's resume position, a rerun would create duplicate versions.
    """
    return _merge_into_copy(spark, source, None, add_author_versions, stage_bylines)[
        "dim_authors"
    ]


def link_work_authors(spark: SparkSession, source: Source) -> DataFrame:
    """Link each incoming work in ``bridge_work_authors`` to the author versions current at the end of its page."""
    merged = _merge_into_copy(
        spark, source, None, add_author_versions_and_links, stage_bylines
    )
    return _deduplicate_links(merged, BRIDGE_WORK_AUTHORS)


def link_work_concepts(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Append the concept links of incoming works to ``bridge_work_concepts``. Existing links are never removed."""
    return _deduplicate_links(
        _merge_into_copy(spark, source, destination, add_concept_links),
        BRIDGE_WORK_CONCEPTS,
    )


def bridge_citations_batch(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Append incoming citations to ``bridge_work_citations`` if the cited work is on the same page."""
    merged = _merge_into_copy(
        spark, source, destination, partial(add_citations, scope="batch")
    )
    return _deduplicate_links(merged, BRIDGE_WORK_CITATIONS)


def bridge_citations_warehouse(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Append incoming citations to ``bridge_work_citations`` if the cited work is stored by the end of their page."""
    return _deduplicate_links(
        _merge_into_copy(spark, source, destination, add_citations),
        BRIDGE_WORK_CITATIONS,
    )


def _merge_into_copy(
    spark: SparkSession,
    source: Source,
    destination: str | None,
    step: MergeStep,
    preprocess: Callable[[DataFrame], DataFrame] = lambda records: records,
) -> Snapshot:
    tables = open_tables(spark, source)
    draft = create_working_copy(spark, tables, WAREHOUSE_TABLES, destination).begin()
    with temporary_tables():
        records = preprocess(read_accepted_records(spark, tables))
        step(draft, records, StoredSubset(draft.base, records))
    return draft.publish()


def _without_references(records: DataFrame) -> DataFrame:
    """Clear ``cited_work_ids`` so that steps that write no citations skip the lookup of cited works."""
    return records.withColumn("cited_work_ids", F.array().cast("array<string>"))


def _deduplicate_links(tables: Snapshot, bridge: TableSpec) -> DataFrame:
    """Deduplicate a bridge table on read, since a merge never removes duplicates that are already stored."""
    return tables[bridge.name].distinct()


def _append(draft: Draft, spec: TableSpec, df: DataFrame) -> TableChanges:
    return {spec.name: draft.append(spec, df)}


def _append_links(draft: Draft, bridge: TableSpec, links: DataFrame) -> TableChanges:
    """Append links sorted by work within partitions, so they compress well and readers can count them per task."""
    return _append(draft, bridge, links.sortWithinPartitions(bridge.key[0]))


def _upsert(
    draft: Draft, spec: TableSpec, df: DataFrame, stored: StoredSubset
) -> TableChanges:
    written = draft.append(spec, df)
    draft.remove(spec, stored[spec.name].join(written, list(spec.key), "left_semi"))
    return {spec.name: written}
