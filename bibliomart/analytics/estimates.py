"""Sketch-based approximate aggregations. Memory per group is bounded regardless of row count."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.analytics.relations import concept_links, get_author_version_links
from bibliomart.operators.joins import lookup_join
from bibliomart.sources.tables import Source, open_tables
from bibliomart.staging.records import read_accepted_records

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Per-partition sketches are first merged into this many groups, so that no single task merges all of them.
_MERGE_GROUPS = 256


def approx_authors_per_concept(
    spark: SparkSession, source: Source, precision: int = 12
) -> DataFrame:
    """Estimate the distinct author count per concept and year. Rows with a null year cover all years.

    Each work's authors are aggregated into one HyperLogLog sketch before the join with its concepts, which
    avoids an author-by-concept fan-out. The default ``precision`` has a standard error of 1.6%.
    """
    tables = open_tables(spark, source)
    work_sketches = (
        get_author_version_links(tables)
        .groupBy("work_id")
        .agg(F.hll_sketch_agg("author_id", precision).alias("sketch"))
    )
    yearly_sketches = (
        lookup_join(concept_links(tables, "publication_year"), work_sketches, "work_id")
        .groupBy("concept_id", "publication_year")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    rollup_years = F.explode(F.array_distinct(F.array("publication_year", F.lit(None))))
    return (
        yearly_sketches.withColumn("publication_year", rollup_years)
        .groupBy("concept_id", "publication_year")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors"))
    )


def approx_citation_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of citation counts per publication year.

    Each estimate is an observed value, with a relative rank error of at most about ``1 / accuracy``.
    """
    yearly_stats = (
        open_tables(spark, source)["fact_works"]
        .groupBy("publication_year")
        .agg(
            F.count("*").alias("works"),
            F.percentile_approx(
                "cited_by_count", list(QUANTILES.values()), accuracy
            ).alias("counts"),
        )
    )
    quantiles = (
        F.get("counts", index).alias(name) for index, name in enumerate(QUANTILES)
    )
    return yearly_stats.select("publication_year", "works", *quantiles)


def approx_frequent_entities(
    spark: SparkSession, source: Source, min_share: float = 0.001
) -> DataFrame:
    """Find the heavy hitters among the authors, institutions, concepts and cited works in ``raw_works``.

    Reports every id with at least ``min_share`` of its entity kind's mentions, and none below half that share.
    Frequent-item sketches count mentions in bounded memory, with an error of at most ``min_share / 4`` of the total.
    """
    id_columns = {
        "author": "authors.author_id",
        "institution": "authors.institution.institution_id",
        "concept": "concepts.concept_id",
        "reference": "cited_work_ids",
    }
    records = read_accepted_records(spark, source).select(
        "seq",
        *(F.array_distinct(column).alias(kind) for kind, column in id_columns.items()),
    )
    mentions = (
        records.dropDuplicates(["seq"])
        .unpivot([], list(id_columns), "entity_kind", "ids")
        .select("entity_kind", F.explode("ids").alias("entity_id"))
        .filter(F.col("entity_id").isNotNull())
    )
    # The sketch's error bound is 3.5 * total mentions / number of slots.
    max_tracked = ceil(4 * 3.5 / min_share)
    top_k = ceil(2 / min_share)
    frequent_items = (
        mentions.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("entity_kind", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(entity_id, {max_tracked}) AS sketch"),
            F.count("*").alias("total"),
        )
        .groupBy("entity_kind")
        .agg(
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k}) AS items"
            ),
            F.sum("total").alias("total"),
        )
    )
    return (
        frequent_items.select("entity_kind", "total", F.inline("items"))
        .filter(F.col("count") >= 0.75 * min_share * F.col("total"))
        .select(
            "entity_kind",
            F.col("item").alias("entity_id"),
            F.col("count").alias("mentions"),
        )
    )
