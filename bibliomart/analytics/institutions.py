"""Institution and country analytics: headcount, output, mobility and collaboration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibliomart.analytics.relations import get_author_version_links
from bibliomart.analytics.works import AS_OF_YEAR, YEARS_BACK
from bibliomart.functions.dates import UNKNOWN_DATE
from bibliomart.operators.dedup import keep_last_per_key
from bibliomart.operators.joins import lookup_join
from bibliomart.operators.overlap import (
    cosine_similarity,
    find_overlapping_pairs,
    with_set_sizes,
)
from bibliomart.operators.sequences import GroupOrder, block_id_expr, with_neighbours
from bibliomart.scratch import materialize
from bibliomart.sources.tables import Source, open_tables


def top_institutions(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return the institutions with the most current authors, grouped by name, country and type."""
    tables = open_tables(spark, source)
    author_counts = (
        tables["dim_authors"].filter("is_current").groupBy("institution_id").count()
    )
    group_keys = ["display_name", "country_code", "type"]
    return (
        author_counts.join(tables["dim_institutions"], "institution_id")
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("author_count"))
        .orderBy(F.desc("author_count"), *map(F.asc_nulls_last, group_keys))
        .limit(limit)
    )


def institutions_by_country(
    spark: SparkSession, source: Source, limit: int = 20
) -> DataFrame:
    """Return the countries with the most institutions."""
    return (
        open_tables(spark, source)["dim_institutions"]
        .filter(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(F.count("*").alias("institution_count"))
        .orderBy(F.desc("institution_count"), "country_code")
        .limit(limit)
    )


def affiliation_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Count author moves between institutions, ordering versions by start date, and flag cross-border moves."""
    tables = open_tables(spark, source)
    dated_versions = tables["dim_authors"].filter(
        F.col("institution_id").isNotNull()
        & (F.col("start_date") != F.lit(UNKNOWN_DATE))
    )
    date_order = GroupOrder(
        "author_id",
        ["start_date", "author_key"],
        [F.col("start_date"), block_id_expr("author_key")],
    )
    flows = (
        with_neighbours(dated_versions, date_order, "institution_id")
        .filter(F.col("previous.institution_id") != F.col("institution_id"))
        .groupBy(
            F.col("previous.institution_id").alias("from_institution_id"),
            F.col("institution_id").alias("to_institution_id"),
        )
        .agg(
            F.count("*").alias("moves"), F.count_distinct("author_id").alias("authors")
        )
    )
    countries = tables["dim_institutions"].select("institution_id", "country_code")
    for side in ("from", "to"):
        join_key = f"{side}_institution_id"
        flows = flows.join(
            countries.toDF(join_key, f"{side}_country"), join_key, "left"
        )
    is_cross_border = F.col("from_country") != F.col("to_country")
    return flows.select(
        "from_institution_id",
        "to_institution_id",
        "moves",
        "authors",
        is_cross_border.alias("cross_border"),
    )


def institution_headcount_by_year(
    spark: SparkSession, source: Source, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Count each institution's total and newly affiliated authors at the end of each recent year.

    Only start dates are used, because stored validity intervals may be inverted.
    """
    first_year = as_of_year - YEARS_BACK
    # Clamp all earlier years to the year before the reporting period, leaving few rows per author after deduplication.
    versions = (
        open_tables(spark, source)["dim_authors"]
        .select("author_id", "author_key", "institution_id", "start_date")
        .withColumn("since", F.greatest(F.year("start_date"), F.lit(first_year - 1)))
        .filter(F.col("since") <= as_of_year)
    )
    author_window = Window.partitionBy("author_id").orderBy("since")
    affiliation_periods = keep_last_per_key(
        versions, ["author_id", "since"], ["start_date", "author_key"]
    ).select(
        "institution_id",
        "since",
        (F.lead("since", 1, as_of_year + 1).over(author_window) - 1).alias("until"),
        (
            ~F.lag("institution_id")
            .over(author_window)
            .eqNullSafe(F.col("institution_id"))
        ).alias("moved"),
    )
    return (
        affiliation_periods.filter(F.col("institution_id").isNotNull())
        .withColumn("census_year", F.explode(F.sequence("since", "until")))
        .filter(F.col("census_year") >= first_year)
        .groupBy("institution_id", "census_year")
        .agg(
            F.count("*").alias("headcount"),
            F.count_if(F.col("moved") & (F.col("census_year") == F.col("since"))).alias(
                "newcomers"
            ),
        )
    )


def institution_year_output(spark: SparkSession, source: Source) -> DataFrame:
    """Compute full and fractional work and citation counts per institution and year.

    Fractional counts are weighted by the institution's share of each work's author links.
    """
    tables = open_tables(spark, source)
    institution_link_counts = (
        get_author_version_links(tables)
        .groupBy("work_id", "institution_id")
        .agg(F.count("*").alias("links"))
    )
    work_link_counts = institution_link_counts.groupBy("work_id").agg(
        F.sum("links").alias("byline")
    )
    works = tables["fact_works"].join(work_link_counts, "work_id")
    share = F.col("links") / F.col("byline")
    return (
        lookup_join(institution_link_counts, works, "work_id")
        .filter(F.col("institution_id").isNotNull())
        .groupBy("institution_id", "publication_year")
        .agg(
            F.count("*").alias("works"),
            F.sum("cited_by_count").alias("citations"),
            F.sum(share).alias("fractional_works"),
            F.sum(share * F.col("cited_by_count")).alias("fractional_citations"),
        )
    )


def country_collaboration(spark: SparkSession, source: Source) -> DataFrame:
    """Count joint works per country pair; ``strength`` is the cosine similarity of their sets of works."""
    tables = open_tables(spark, source)
    institutions_with_country = tables["dim_institutions"].filter(
        F.col("country_code").isNotNull()
    )
    links = materialize(
        tables["bridge_work_authors"]
        .join(
            tables["dim_authors"].join(institutions_with_country, "institution_id"),
            "author_key",
        )
        .join(tables["fact_works"], "work_id")
        .select("work_id", "country_code")
        .distinct()
    )
    pairs = with_set_sizes(
        find_overlapping_pairs(links, "country_code", "work_id", 1),
        links,
        "country_code",
    )
    return pairs.select(
        F.col("a").alias("country_a"),
        F.col("b").alias("country_b"),
        F.col("shared").alias("joint_works"),
        F.col("size_a").alias("works_a"),
        F.col("size_b").alias("works_b"),
        cosine_similarity().alias("strength"),
    )
