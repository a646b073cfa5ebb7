"""Citation analytics for stored works: citation age, flows between fields, similarity and disruption."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibliomart.analytics.relations import (
    get_non_self_citations,
    get_field_links,
    build_indexed_citation_graph,
)
from bibliomart.functions.dates import is_calendar_year
from bibliomart.operators.joins import count_by_key, lookup_join
from bibliomart.operators.overlap import (
    common_elements,
    cosine_similarity,
    find_overlapping_pairs,
)
from bibliomart.scratch import materialize
from bibliomart.sources.store import Snapshot
from bibliomart.sources.tables import Source, open_tables

RECENT_YEARS = 5


def citation_age_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute age statistics of the cited works for each citing year.

    Citations of later works are counted separately. The exact median is derived from a histogram of ages.
    """
    tables = open_tables(spark, source)
    work_years = tables["fact_works"].select("work_id", "publication_year")
    work_years = work_years.filter(is_calendar_year(F.col("publication_year")))
    citation_counts = (
        get_non_self_citations(tables)
        .join(work_years.toDF("citing_work_id", "citing_year"), "citing_work_id")
        .groupBy("cited_work_id", "citing_year")
        .count()
    )
    histogram = (
        citation_counts.join(
            work_years.toDF("cited_work_id", "cited_year"), "cited_work_id"
        )
        .groupBy(
            "citing_year", (F.col("citing_year") - F.col("cited_year")).alias("age")
        )
        .agg(F.sum("count").alias("count"))
    )
    age, backward = F.col("age"), F.col("backward")
    year_window = Window.partitionBy("citing_year")
    reaches_median = 2 * F.sum(backward).over(year_window.orderBy("age")) >= F.sum(
        backward
    ).over(year_window)
    recent_count = F.when(age <= RECENT_YEARS, backward).otherwise(0)
    return (
        histogram.withColumn("backward", F.when(age >= 0, F.col("count")).otherwise(0))
        .withColumn("covers_half", reaches_median)
        .groupBy("citing_year")
        .agg(
            F.sum(backward).alias("citations"),
            F.sum(F.col("count") - backward).alias("forward_citations"),
            F.try_divide(F.sum(backward * age), F.sum(backward)).alias("mean_age"),
            F.min(F.when((age >= 0) & F.col("covers_half"), age)).alias("median_age"),
            F.try_divide(F.sum(recent_count), F.sum(backward)).alias("recent_share"),
        )
    )


def field_citation_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Compute citation flows between fields. Each citation's weight of 1 is split evenly across its field pairs.

    Citations are pre-aggregated by their citing and cited field sets, so few rows need to be exploded.
    """
    tables = open_tables(spark, source)
    # A work has at most one row per field, so array size is bounded by the number of top-level concepts.
    work_fields = (
        get_field_links(tables)
        .join(tables["fact_works"], "work_id", "left_semi")
        .groupBy("work_id")
        .agg(F.sort_array(F.collect_list("field_id")))
    )
    citation_counts = (
        lookup_join(
            get_non_self_citations(tables),
            work_fields.toDF("citing_work_id", "citing_fields"),
            "citing_work_id",
        )
        .groupBy("cited_work_id", "citing_fields")
        .count()
    )
    weight = (
        F.col("count") / F.array_size("citing_fields") / F.array_size("cited_fields")
    )
    flows = (
        lookup_join(
            citation_counts,
            work_fields.toDF("cited_work_id", "cited_fields"),
            "cited_work_id",
        )
        .groupBy("citing_fields", "cited_fields")
        .agg(F.sum("count").alias("count"))
        .withColumn("citing_field_id", F.explode("citing_fields"))
        .withColumn("cited_field_id", F.explode("cited_fields"))
        .groupBy("citing_field_id", "cited_field_id")
        .agg(F.sum("count").alias("citations"), F.sum(weight).alias("weight"))
    )
    outgoing_weight = F.sum("weight").over(Window.partitionBy("citing_field_id"))
    return flows.withColumn("share", F.col("weight") / outgoing_weight)


def cocitation_pairs(
    spark: SparkSession, source: Source, min_citers: int = 3
) -> DataFrame:
    """Return pairs of co-cited works, with the cosine similarity of their sets of citing works."""
    pairs = _get_related_work_pairs(
        open_tables(spark, source), "cited", "citing", min_citers
    )
    similarity = cosine_similarity().alias("similarity")
    return pairs.select(
        "work_a", "work_b", F.col("shared").alias("cocitations"), similarity
    )


def bibliographic_coupling(
    spark: SparkSession, source: Source, min_references: int = 3
) -> DataFrame:
    """Return pairs of works that share references, with the Jaccard similarity of their reference lists."""
    pairs = _get_related_work_pairs(
        open_tables(spark, source), "citing", "cited", min_references
    )
    similarity = (
        F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    ).alias("similarity")
    return pairs.select(
        "work_a", "work_b", F.col("shared").alias("shared_references"), similarity
    )


def disruption_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the disruption index of each work that has both citations and references.

    Ranges from -1 (every citing work also cites one of the work's references) to 1 (none does).
    """
    works, citations = build_indexed_citation_graph(open_tables(spark, source))
    edges = materialize(citations.distinct()).toDF("citer", "node")
    references = edges.toDF("node", "source")
    consolidating_edges = (
        common_elements(edges, references, "node", "source")
        .select("citer", "node")
        .distinct()
    )
    counts = count_by_key(
        {"citers": edges, "sources": references, "consolidating": consolidating_edges},
        "node",
    )
    disrupting = F.col("citers") - F.col("consolidating")
    return (
        counts.filter("citers > 0 AND sources > 0")
        .join(works, "node")
        .select(
            "work_id",
            disrupting.alias("disrupting"),
            "consolidating",
            ((disrupting - F.col("consolidating")) / F.col("citers")).alias(
                "disruption"
            ),
        )
    )


def _get_related_work_pairs(
    tables: Snapshot, node_col: str, neighbour_col: str, min_shared: int
) -> DataFrame:
    """Return pairs ``work_a < work_b`` with at least ``min_shared`` common neighbours in the citation graph.

    ``shared`` is the number of common neighbours; ``size_a`` and ``size_b`` are the two neighbour set sizes.
    """
    works, citations = build_indexed_citation_graph(tables)
    edges = materialize(citations.distinct())
    degrees = edges.groupBy(F.col(node_col).alias("node")).count().join(works, "node")
    pairs = find_overlapping_pairs(edges, node_col, neighbour_col, min_shared)
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, degrees.toDF(side, f"size_{side}", f"id_{side}"), side
        )
    return pairs.withColumns(
        {"work_a": F.least("id_a", "id_b"), "work_b": F.greatest("id_a", "id_b")}
    )
