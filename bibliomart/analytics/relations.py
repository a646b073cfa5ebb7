"""Bridge table views for analytics that resolve links to authors and fields and filter out orphaned links.

Deduplication runs after the join with ``fact_works`` to reuse its partitioning and avoid an extra shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomart.scratch import materialize
from bibliomart.sources.store import Snapshot

FIELD_LEVEL = 0


def get_author_version_links(tables: Snapshot) -> DataFrame:
    """Return ``work_id``, ``author_id`` and ``institution_id`` for each link to a stored author version."""
    links = tables["bridge_work_authors"].join(tables["dim_authors"], "author_key")
    return links.select("work_id", "author_id", "institution_id")


def authorships(tables: Snapshot, *work_columns: str) -> DataFrame:
    """Return one row per stored work and author, deduplicated across author versions."""
    pairs = get_author_version_links(tables).select("work_id", "author_id")
    return pairs.join(
        tables["fact_works"].select("work_id", *work_columns), "work_id"
    ).distinct()


def concept_links(tables: Snapshot, *work_columns: str) -> DataFrame:
    """Return the distinct links between stored works and stored concepts."""
    valid_links = tables["bridge_work_concepts"].join(
        tables["dim_concepts"], "concept_id", "left_semi"
    )
    return valid_links.join(
        tables["fact_works"].select("work_id", *work_columns), "work_id"
    ).distinct()


def get_field_links(tables: Snapshot) -> DataFrame:
    """Return distinct ``work_id`` and ``field_id`` pairs, where a field is a top-level concept."""
    fields = tables["dim_concepts"].filter(F.col("level") == FIELD_LEVEL)
    links = tables["bridge_work_concepts"].join(fields, "concept_id", "left_semi")
    return links.select("work_id", F.col("concept_id").alias("field_id")).distinct()


def get_non_self_citations(tables: Snapshot) -> DataFrame:
    """Return citations between two different works, whether or not they exist in ``fact_works``."""
    return tables["bridge_work_citations"].filter(
        F.col("citing_work_id") != F.col("cited_work_id")
    )


def get_citation_edges(tables: Snapshot) -> DataFrame:
    """Return citations between two different works that both exist in ``fact_works``."""
    edges = get_non_self_citations(tables)
    for join_key in ("cited_work_id", "citing_work_id"):
        edges = edges.join(
            tables["fact_works"].select(F.col("work_id").alias(join_key)),
            join_key,
            "left_semi",
        )
    return edges.select("citing_work_id", "cited_work_id")


def build_indexed_citation_graph(tables: Snapshot) -> tuple[DataFrame, DataFrame]:
    """Return the vertices and edges of the citation graph, keyed by numeric node ids.

    Vertices map each ``work_id`` to an arbitrary ``node`` id. Edges are those of ``get_citation_edges``, as
    ``citing`` and ``cited`` node ids. The joins that drop orphaned citations also replace work ids with node ids,
    which are much cheaper to shuffle.
    """
    works = materialize(
        tables["fact_works"].select(
            "work_id", F.monotonically_increasing_id().alias("node")
        )
    )
    edges = get_non_self_citations(tables)
    for side in ("cited", "citing"):
        edges = edges.join(works.toDF(f"{side}_work_id", side), f"{side}_work_id")
    return works, edges.select("citing", "cited")
