"""Author analytics across all dimension versions: affiliation history, impact and collaboration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibliomart.analytics.relations import authorships
from bibliomart.operators.joins import lookup_join
from bibliomart.operators.overlap import common_elements, find_overlapping_pairs
from bibliomart.operators.sequences import block_id_expr
from bibliomart.scratch import materialize
from bibliomart.sources.store import Snapshot
from bibliomart.sources.tables import Source, open_tables

# Minimum number of joint works for two authors to count as regular collaborators.
MIN_JOINT_WORKS = 2


def author_affiliation_changes(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return the authors with the most versions, with their earliest and latest version start dates."""
    version_stats = _get_author_version_stats(open_tables(spark, source))
    return version_stats.orderBy(F.desc("version_count"), "author_id").limit(limit)


def authors_with_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the version count of each author whose affiliation has changed."""
    version_stats = _get_author_version_stats(open_tables(spark, source))
    return version_stats.select(
        "author_id", F.col("version_count").alias("total_versions")
    )


def author_career_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return the institution sequence of each author with multiple versions; '-' marks no affiliation.

    Aggregates per block and then per author, so a long history is spread across tasks and the final
    stage only concatenates the partial paths.
    """
    versions = open_tables(spark, source)["dim_authors"]
    affiliations = versions.select(
        "author_id",
        "author_key",
        "display_name",
        F.coalesce("institution_id", F.lit("-")).alias("career"),
    ).withColumn("total_versions", F.lit(1))
    sorted_segments = F.sort_array(F.collect_list(F.struct("author_key", "career")))
    agg_exprs = [
        F.max("author_key").alias("author_key"),
        F.max_by("display_name", "author_key").alias("display_name"),
        F.array_join(sorted_segments["career"], ">").alias("career"),
        F.sum("total_versions").alias("total_versions"),
    ]
    careers = (
        affiliations.groupBy("author_id", block_id_expr("author_key"))
        .agg(*agg_exprs)
        .groupBy("author_id")
        .agg(*agg_exprs)
    )
    institution_counts = versions.groupBy("author_id").agg(
        F.count_distinct("institution_id").alias("institutions")
    )
    return (
        careers.filter(F.col("total_versions") > 1)
        .join(institution_counts, "author_id")
        .select(
            "author_id",
            "total_versions",
            "institutions",
            "career",
            F.col("display_name").alias("latest_name"),
        )
    )


def works_by_affiliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the works each author published at each institution, based on the linked author version."""
    tables = open_tables(spark, source)
    institutions = tables["dim_institutions"].withColumnRenamed(
        "display_name", "institution_name"
    )
    return (
        tables["bridge_work_authors"]
        .join(tables["dim_authors"].join(institutions, "institution_id"), "author_key")
        .join(tables["fact_works"], "work_id")
        .select(
            "author_id",
            "institution_id",
            "work_id",
            "institution_name",
            "title",
            "publication_year",
        )
        .distinct()
    )


def author_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each author's work count, citation count, h-index, i10-index and active years.

    The h-index is derived from a per-author histogram of citation counts to avoid ranking individual works.
    """
    tables = open_tables(spark, source)
    citation_count = F.col("cited_by_count")
    histogram = (
        authorships(tables, "cited_by_count", "publication_year")
        .groupBy("author_id", "cited_by_count")
        .agg(
            F.count("*").alias("works"),
            F.min("publication_year").alias("first_year"),
            F.max("publication_year").alias("last_year"),
        )
    )
    cumulative_works = F.sum("works").over(
        Window.partitionBy("author_id").orderBy(citation_count.desc())
    )
    metrics = (
        histogram.withColumn("h", F.least(citation_count, cumulative_works))
        .groupBy("author_id")
        .agg(
            F.sum("works").alias("works"),
            F.sum(F.col("works") * citation_count).alias("citations"),
            F.greatest(F.max("h"), F.lit(0)).alias("h_index"),
            F.sum(F.when(citation_count >= 10, F.col("works"))).alias("i10_index"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
    )
    all_authors = tables["dim_authors"].select("author_id").distinct()
    return all_authors.join(metrics, "author_id", "left").fillna(
        0, ["works", "citations", "h_index", "i10_index"]
    )


def author_self_citations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count and share of each author's received citations that come from their own works."""
    tables = open_tables(spark, source)
    work_authors = materialize(authorships(tables))
    citing_works = tables["fact_works"].select(F.col("work_id").alias("citing_work_id"))
    edges = tables["bridge_work_citations"].join(
        citing_works, "citing_work_id", "left_semi"
    )
    in_degrees = edges.groupBy(F.col("cited_work_id").alias("work_id")).count()
    received = (
        lookup_join(work_authors, in_degrees, "work_id")
        .groupBy("author_id")
        .agg(F.sum("count").alias("received"))
    )
    shared_authors = common_elements(
        tables["bridge_work_citations"], work_authors, "work_id", "author_id"
    )
    self_citations = shared_authors.groupBy("author_id").agg(
        F.count("*").alias("self_citations")
    )
    return (
        received.join(self_citations, "author_id", "left")
        .fillna({"self_citations": 0})
        .withColumn("self_share", F.col("self_citations") / F.col("received"))
    )


def coauthor_pairs(
    spark: SparkSession, source: Source, min_works: int = MIN_JOINT_WORKS
) -> DataFrame:
    """Return author pairs with at least ``min_works`` joint works, and the first and last year of those works."""
    work_authors = materialize(
        authorships(open_tables(spark, source), "publication_year")
    )
    pairs = find_overlapping_pairs(
        work_authors, "author_id", "work_id", min_works, span="publication_year"
    )
    return pairs.toDF("author_a", "author_b", "joint_works", "first_year", "last_year")


def _get_author_version_stats(tables: Snapshot) -> DataFrame:
    return (
        tables["dim_authors"]
        .groupBy("author_id")
        .agg(
            F.count("*").alias("version_count"),
            F.min("start_date").alias("first_seen"),
            F.max("start_date").alias("latest_change"),
        )
        .filter(F.col("version_count") > 1)
    )
