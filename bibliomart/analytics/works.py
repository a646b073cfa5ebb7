"""Yearly publication and citation trends, and rankings of works. Ties are broken by ascending id."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibliomart.analytics.relations import get_field_links
from bibliomart.functions.numbers import percent_of, rounded_mean
from bibliomart.functions.text import title_preview
from bibliomart.operators.joins import lookup_join
from bibliomart.sources.tables import Source, open_tables

# Use an explicit reference year instead of the current date to keep reports reproducible.
AS_OF_YEAR = 2026
YEARS_BACK = 20


def get_recent_trends(yearly_totals: DataFrame, as_of_year: int) -> DataFrame:
    """Filter yearly ``total_works`` and ``total_citations`` to recent years and add the mean citations per work."""
    avg_citations = rounded_mean(F.col("total_citations"), F.col("total_works"))
    return (
        yearly_totals.filter(F.col("publication_year") >= as_of_year - YEARS_BACK)
        .withColumn("avg_citations_per_work", avg_citations)
        .orderBy(F.desc("publication_year"))
    )


def publication_trends(
    spark: SparkSession, source: Source, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Return work and citation totals per publication year since ``as_of_year - YEARS_BACK``, newest first."""
    works = open_tables(spark, source)["fact_works"]
    yearly_totals = works.groupBy("publication_year").agg(
        F.count("*").alias("total_works"),
        F.sum("cited_by_count").alias("total_citations"),
    )
    return get_recent_trends(yearly_totals, as_of_year)


def top_cited_works(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return the works with the highest source-reported citation counts."""
    works = open_tables(spark, source)["fact_works"]
    work_summaries = works.select(
        "work_id", title_preview(80), "publication_year", "type", "cited_by_count"
    )
    return work_summaries.orderBy(F.desc("cited_by_count"), "work_id").limit(limit)


def top_inbound_citations(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return the works with the most inbound citations stored in the warehouse."""
    tables = open_tables(spark, source)
    inbound_counts = (
        tables["bridge_work_citations"]
        .groupBy(F.col("cited_work_id").alias("work_id"))
        .agg(F.count("*").alias("inbound_citations"))
    )
    cited_works = (
        tables["fact_works"]
        .select("work_id", title_preview(60))
        .join(inbound_counts, "work_id")
    )
    return cited_works.orderBy(F.desc("inbound_citations"), "work_id").limit(limit)


def most_coauthored_works(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return the works with the most author links."""
    tables = open_tables(spark, source)
    author_counts = (
        tables["bridge_work_authors"]
        .groupBy("work_id")
        .agg(F.count("*").alias("co_author_count"))
    )
    works = tables["fact_works"].select(
        "work_id", title_preview(60), "publication_year"
    )
    return (
        works.join(author_counts, "work_id")
        .orderBy(F.desc("co_author_count"), "work_id")
        .limit(limit)
    )


def avg_authors_per_work(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean number of author links per work, excluding works with none."""
    author_links = open_tables(spark, source)["bridge_work_authors"]
    return author_links.agg(
        rounded_mean(F.count("*"), F.count_distinct("work_id")).alias(
            "avg_authors_per_work"
        )
    )


def normalized_citation_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize each work's citation count within its cohorts (works with the same field and year).

    ``impact`` is the ratio to the cohort mean; ``percentile`` is the percentage of the cohort with fewer citations.
    Ranks are computed from each cohort's citation count histogram to avoid windowing over individual works.
    """
    tables = open_tables(spark, source)
    works_with_year = tables["fact_works"].filter(F.col("publication_year").isNotNull())
    cohort_works = get_field_links(tables).join(works_with_year, "work_id")
    histogram_keys = ["field_id", "publication_year", "cited_by_count"]
    cohort_window = Window.partitionBy("field_id", "publication_year")
    cohort_size = F.sum("count").over(cohort_window)
    cohort_mean = (
        F.sum(F.col("count") * F.col("cited_by_count")).over(cohort_window)
        / cohort_size
    )
    less_cited_count = F.sum("count").over(
        cohort_window.orderBy("cited_by_count")
    ) - F.col("count")
    scores = (
        cohort_works.groupBy(*histogram_keys)
        .count()
        .select(
            *histogram_keys,
            cohort_size.alias("cohort_size"),
            F.try_divide("cited_by_count", cohort_mean).alias("impact"),
            percent_of(less_cited_count, cohort_size).alias("percentile"),
        )
    )
    return lookup_join(cohort_works, scores, histogram_keys).select(
        "work_id", "field_id", "publication_year", "cohort_size", "impact", "percentile"
    )
