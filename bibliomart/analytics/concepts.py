"""Concept analytics: usage, growth and co-occurrence of research topics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibliomart.analytics.relations import concept_links
from bibliomart.functions.text import title_preview
from bibliomart.operators.joins import lookup_join
from bibliomart.operators.overlap import find_overlapping_pairs, with_set_sizes
from bibliomart.scratch import materialize
from bibliomart.sources.store import Snapshot
from bibliomart.sources.tables import Source, open_tables


def top_concepts(spark: SparkSession, source: Source, limit: int = 20) -> DataFrame:
    """Return the most used topics. Concepts with the same name and level count as one topic."""
    topics = (
        _get_concept_usage(open_tables(spark, source))
        .groupBy("display_name", "level")
        .agg(F.sum("links").alias("usage_count"))
    )
    sort_order = [
        F.desc("usage_count"),
        F.asc_nulls_last("display_name"),
        F.asc_nulls_last("level"),
    ]
    return topics.orderBy(*sort_order).limit(limit)


def concept_level_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count the concepts in use and their assignments per taxonomy level, from broadest to narrowest."""
    return (
        _get_concept_usage(open_tables(spark, source))
        .groupBy("level")
        .agg(
            F.count("*").alias("unique_concepts"),
            F.sum("links").alias("total_assignments"),
        )
        .orderBy(F.asc_nulls_last("level"))
    )


def concept_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each concept's yearly work count, share of that year's works and year-over-year growth."""
    tables = open_tables(spark, source)
    yearly_totals = (
        tables["fact_works"]
        .groupBy("publication_year")
        .agg(F.count("*").alias("all_works"))
    )
    usage = (
        concept_links(tables, "publication_year")
        .filter(F.col("publication_year").isNotNull())
        .groupBy("concept_id", "publication_year")
        .agg(F.count("*").alias("works"))
    )
    concept_window = Window.partitionBy("concept_id").orderBy("publication_year")
    is_consecutive_year = F.lag("publication_year").over(concept_window) + 1 == F.col(
        "publication_year"
    )
    previous_works = F.when(
        is_consecutive_year, F.lag("works").over(concept_window)
    ).otherwise(0)
    return lookup_join(usage, yearly_totals, "publication_year").select(
        "concept_id",
        "publication_year",
        "works",
        (F.col("works") / F.col("all_works")).alias("share"),
        previous_works.alias("previous_works"),
        F.try_divide(F.col("works") - previous_works, previous_works).alias("growth"),
    )


def concept_cooccurrence(
    spark: SparkSession, source: Source, min_works: int = 2
) -> DataFrame:
    """Return pairs of concepts that share works; ``lift`` is the ratio of observed to expected co-occurrence."""
    links = materialize(concept_links(open_tables(spark, source)))
    tagged_work_count = links.select("work_id").distinct().count()
    pairs = with_set_sizes(
        find_overlapping_pairs(links, "concept_id", "work_id", min_works),
        links,
        "concept_id",
    )
    size_product = F.col("size_a").cast("double") * F.col("size_b")
    return pairs.select(
        F.col("a").alias("concept_a"),
        F.col("b").alias("concept_b"),
        F.col("shared").alias("joint_works"),
        F.col("size_a").alias("works_a"),
        F.col("size_b").alias("works_b"),
        (F.col("shared") * float(tagged_work_count) / size_product).alias("lift"),
    )


def top_works_per_concept(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return the most cited works for each concept.

    Spark applies the limit within each task before the shuffle, so even a broad concept shuffles few rows.
    Titles are joined only to the top-ranked works.
    """
    tables = open_tables(spark, source)
    rank_window = Window.partitionBy("concept_id").orderBy(
        F.desc("cited_by_count"), "work_id"
    )
    ranked = concept_links(tables, "cited_by_count").withColumn(
        "place", F.row_number().over(rank_window)
    )
    titles = tables["fact_works"].select("work_id", title_preview(80))
    top_works = ranked.filter(F.col("place") <= limit).join(titles, "work_id")
    return top_works.select(
        "concept_id", "place", "work_id", "title_preview", "cited_by_count"
    )


def _get_concept_usage(tables: Snapshot) -> DataFrame:
    """Return stored concepts with their link counts. Aggregating first leaves one row per concept to join."""
    usage = (
        tables["bridge_work_concepts"]
        .groupBy("concept_id")
        .agg(F.count("*").alias("links"))
    )
    return usage.join(tables["dim_concepts"], "concept_id")
