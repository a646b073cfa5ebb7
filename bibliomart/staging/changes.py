"""Compute inserts and updates for the dimension, fact and bridge tables from cleaned records.

Every function returns only the delta against the ``stored`` tables. The result is the same whether the
pages are processed in one call or one at a time in ascending order.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomart.operators.dedup import keep_first_per_key
from bibliomart.operators.frames import union_all
from bibliomart.operators.joins import lookup_join, matching
from bibliomart.schemas import (
    BRIDGE_WORK_AUTHORS,
    BRIDGE_WORK_CITATIONS,
    BRIDGE_WORK_CONCEPTS,
    DIM_CONCEPTS,
    DIM_INSTITUTIONS,
    FACT_WORKS,
    TableSpec,
)
from bibliomart.staging.entities import (
    MENTION_ORDER,
    extract_concept_mentions,
    extract_institution_mentions,
    explode_references,
)
from bibliomart.staging.records import ARRIVAL_ORDER, deduplicate_works_per_page
from bibliomart.staging.stored import StoredTables

# Where a cited work must exist for the citation to be loaded with the citing page.
CitationScope = Literal["warehouse", "batch"]

CITATION_KEY = ["citing_work_id", "cited_work_id"]


def find_new_institutions(records: DataFrame, stored: StoredTables) -> DataFrame:
    return _find_new_dimension_rows(
        extract_institution_mentions(records), DIM_INSTITUTIONS, stored
    )


def find_new_concepts(records: DataFrame, stored: StoredTables) -> DataFrame:
    return _find_new_dimension_rows(
        extract_concept_mentions(records), DIM_CONCEPTS, stored
    )


def find_work_upserts(records: DataFrame, stored: StoredTables) -> DataFrame:
    """Return new or changed fact rows, each with the row it replaces in the ``stored`` struct column.

    A work keeps its first title and year, and takes its latest citation count and latest non-null type.
    """
    arrival_order = F.struct(*ARRIVAL_ORDER)
    incoming = records.groupBy("work_id").agg(
        F.min_by(F.struct("title", "publication_year"), arrival_order).alias("first"),
        F.max_by("cited_by_count", arrival_order).alias("cited_by_count"),
        F.max_by("type", F.when(F.col("type").isNotNull(), arrival_order)).alias(
            "type"
        ),
    )
    row_struct = F.struct(*FACT_WORKS.columns)
    existing = stored[FACT_WORKS.name].select("work_id", row_struct.alias("stored"))
    initial_values = F.when(F.col("stored").isNull(), F.col("first")).otherwise(
        F.struct("stored.title", "stored.publication_year")
    )
    merged = incoming.join(existing, "work_id", "left").select(
        "work_id",
        initial_values["title"].alias("title"),
        initial_values["publication_year"].alias("publication_year"),
        "cited_by_count",
        F.coalesce("type", "stored.type").alias("type"),
        "stored",
    )
    return merged.filter(~row_struct.eqNullSafe(F.col("stored")))


def find_new_work_positions(records: DataFrame, stored: StoredTables) -> DataFrame:
    """Return the ``batch_id`` and ``seq`` of the first record of each work that is not stored yet."""
    first_records = keep_first_per_key(
        records.select("work_id", *ARRIVAL_ORDER), "work_id", ARRIVAL_ORDER
    )
    return first_records.join(stored[FACT_WORKS.name], "work_id", "left_anti")


def find_new_author_links(
    records: DataFrame, author_keys: DataFrame, stored: StoredTables
) -> DataFrame:
    """Return new work-author links, looking up each author version in ``author_keys`` by author and page."""
    works = deduplicate_works_per_page(
        records, F.col("authors.author_id").alias("author_ids")
    )
    links = works.select(
        "batch_id", "work_id", F.explode("author_ids").alias("author_id")
    )
    return _find_new_links(
        lookup_join(links, author_keys, ["author_id", "batch_id"]),
        BRIDGE_WORK_AUTHORS,
        stored,
    )


def find_new_concept_links(records: DataFrame, stored: StoredTables) -> DataFrame:
    works = deduplicate_works_per_page(
        records, F.col("concepts.concept_id").alias("concept_ids")
    )
    links = works.select(
        "work_id", F.explode("concept_ids").alias("concept_id")
    ).dropna()
    return _find_new_links(links, BRIDGE_WORK_CONCEPTS, stored)


def new_citations(
    records: DataFrame, stored: StoredTables, scope: CitationScope = "warehouse"
) -> DataFrame:
    """Return new citations whose cited work exists when the citing page is loaded.

    With scope 'warehouse', the cited work must be stored or appear in the same or an earlier page. With
    'batch', it must appear in the same page.
    """
    if scope == "batch":
        page_works = records.select("batch_id", F.col("work_id").alias("cited_work_id"))
        edges = matching(
            extract_page_citations(records), page_works, page_works.columns
        )
    elif scope == "warehouse":
        is_on_time = F.col("resolved_batch_id") <= F.col("batch_id")
        edges = _join_cited_works(
            extract_page_citations(records), records, stored
        ).filter(F.col("target_stored") | is_on_time)
    else:
        raise ValueError(f"unknown citation scope {scope!r}")
    return _find_new_links(edges, BRIDGE_WORK_CITATIONS, stored)


def find_late_citations(
    records: DataFrame, pre_load_tables: StoredTables, stored: StoredTables
) -> DataFrame:
    """Return citations that a load into ``pre_load_tables`` drops because the cited work arrives in a later page."""
    edges = (
        extract_page_citations(records)
        .groupBy(*CITATION_KEY)
        .agg(F.max("batch_id").alias("citing_batch_id"))
    )
    is_late = ~F.col("target_stored") & (
        F.col("resolved_batch_id") > F.col("citing_batch_id")
    )
    late_edges = (
        _join_cited_works(edges, records, pre_load_tables)
        .filter(is_late)
        .drop("target_stored")
    )
    return late_edges.join(
        stored[BRIDGE_WORK_CITATIONS.name], CITATION_KEY, "left_anti"
    )


def extract_page_citations(records: DataFrame) -> DataFrame:
    """Return each page's citations, taken from the last record of each work in that page."""
    return explode_references(
        deduplicate_works_per_page(records, "cited_work_ids"), "batch_id"
    )


def _find_new_links(
    links: DataFrame, bridge: TableSpec, stored: StoredTables
) -> DataFrame:
    """Return the distinct ``links`` not yet stored, partitioned by work. A page lists a work's links only once.

    A single shuffle deduplicates the links, excludes stored ones and co-locates each work's links for writing.
    """
    inputs = (links, False), (stored[bridge.name], True)
    flagged = union_all(
        df.select(*bridge.key, F.lit(is_stored).alias("is_stored"))
        for df, is_stored in inputs
    )
    deduped = (
        flagged.repartition(bridge.key[0])
        .groupBy(*bridge.key)
        .agg(F.bool_or("is_stored").alias("is_stored"))
    )
    return deduped.filter("NOT is_stored").drop("is_stored")


def _find_new_dimension_rows(
    mentions: DataFrame, spec: TableSpec, stored: StoredTables
) -> DataFrame:
    first_mentions = keep_first_per_key(
        mentions.select(*spec.columns, *MENTION_ORDER), spec.key, MENTION_ORDER
    )
    return first_mentions.join(stored[spec.name], list(spec.key), "left_anti").select(
        *spec.columns
    )


def _join_cited_works(
    edges: DataFrame, records: DataFrame, stored: StoredTables
) -> DataFrame:
    """Join edges to stored or incoming works, adding whether the cited work is stored and its first incoming page."""
    incoming = records.select(F.col("work_id").alias("cited_work_id"), "batch_id")
    targets = (
        union_all(
            [
                stored[FACT_WORKS.name].select(F.col("work_id").alias("cited_work_id")),
                incoming,
            ]
        )
        .groupBy("cited_work_id")
        .agg(
            F.bool_or(F.col("batch_id").isNull()).alias("target_stored"),
            F.min("batch_id").alias("resolved_batch_id"),
        )
    )
    return lookup_join(edges, targets, "cited_work_id")
