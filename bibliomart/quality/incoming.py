"""Data quality checks and profiling for a harvest before, during and after its load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.functions.numbers import percent_of
from bibliomart.operators.frames import create_literal_df, union_all
from bibliomart.operators.numbering import with_running_total
from bibliomart.schemas import TARGET_WORKS, WORK_FIELDS
from bibliomart.sources.pages import (
    explode_page_results,
    materialize_page_query,
    with_envelope,
)
from bibliomart.sources.service import FIRST_CURSOR
from bibliomart.sources.tables import Source, open_tables
from bibliomart.staging.changes import find_new_work_positions, find_work_upserts
from bibliomart.staging.entities import (
    MENTION_ORDER,
    extract_institution_mentions,
    explode_references,
)
from bibliomart.staging.records import ACCEPTED, read_accepted_records, with_verdict

INSTITUTION_ATTRIBUTES = ("display_name", "ror", "country_code", "type")


def audit_cursor_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether cursor pagination is complete for each slice of ``work_pages``.

    A broken link is a page whose next cursor was never requested. Pages and links are matched by
    grouping on the cursor, which avoids traversing or collecting any cursor chain.
    """
    result_count = F.array_size("results")
    pages = with_envelope(open_tables(spark, source)["work_pages"]).select(
        "batch_id",
        "slice_name",
        "request_cursor",
        result_count.isNotNull().alias("readable"),
        F.when(result_count > 0, F.col("next_cursor")).alias("next_cursor"),
    )
    cursors = materialize_page_query(pages.distinct()).select(
        "*",
        F.posexplode(F.array("request_cursor", "next_cursor")).alias("end", "cursor"),
    )
    is_request_cursor = F.col("end") == 0
    cursor_stats = (
        cursors.filter(F.col("cursor").isNotNull())
        .groupBy("slice_name", "cursor")
        .agg(
            F.count_if(is_request_cursor).alias("pages"),
            F.count_if(~is_request_cursor).alias("links"),
            F.count_if(~F.col("readable")).alias("unreadable"),
            F.bool_or(F.col("readable") & F.col("next_cursor").isNull()).alias("final"),
        )
    )
    was_requested = F.col("pages") > 0
    return cursor_stats.groupBy("slice_name").agg(
        F.sum("pages").alias("pages"),
        F.sum("unreadable").alias("unreadable_pages"),
        F.sum(F.when(was_requested, 0).otherwise(F.col("links"))).alias("broken_links"),
        (F.sum("pages") - F.count_if(was_requested)).alias("refetched_pages"),
        F.bool_or(was_requested & (F.col("cursor") == FIRST_CURSOR)).alias("has_start"),
        F.bool_or("final").alias("has_end"),
    )


def profile_page_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Count the landed records that have each top-level field, with the first and last page where it occurs.

    A load ignores unknown fields and reads missing ones as null, so only this profile reveals upstream schema
    drift (added, renamed or dropped fields). Fields marked ``is_loaded`` are listed even if no record has them.
    """
    elements = explode_page_results(open_tables(spark, source)["work_pages"])
    records = elements.select(
        "batch_id", "place", F.json_object_keys("text").alias("fields")
    ).distinct()
    observed_fields = records.select(
        "batch_id", F.explode(F.array_distinct("fields")).alias("field")
    )
    expected_fields = create_literal_df(
        spark, [(name,) for name in WORK_FIELDS], "field string"
    )
    return materialize_page_query(
        union_all([observed_fields, expected_fields])
        .groupBy("field", F.col("field").isin(*WORK_FIELDS).alias("is_loaded"))
        .agg(
            F.count("batch_id").alias("records"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
    )


def load_progress(
    spark: SparkSession, source: Source, target: int = TARGET_WORKS
) -> DataFrame:
    """Count fetched, skipped and loaded records per ``raw_works`` page, with cumulative progress toward ``target``."""
    tables = open_tables(spark, source)
    record_statuses = (
        with_verdict(tables["raw_works"])
        .select("batch_id", "seq", "verdict")
        .distinct()
    )
    counts = record_statuses.groupBy("batch_id").agg(
        F.count("*").alias("fetched"),
        F.count_if(F.col("verdict") != ACCEPTED).alias("skipped"),
        F.count_if(F.col("verdict") == ACCEPTED).alias("loaded"),
    )
    new_work_positions = find_new_work_positions(
        read_accepted_records(spark, tables), tables
    )
    new_work_counts = new_work_positions.groupBy("batch_id").agg(
        F.count("*").alias("new_works")
    )
    page_stats = counts.join(new_work_counts, "batch_id", "left").fillna(
        {"new_works": 0}
    )
    return (
        with_running_total(page_stats, ["batch_id"], "new_works", "total_works")
        .withColumn("total_works", F.col("total_works") + tables["fact_works"].count())
        .withColumn("percent_of_target", percent_of(F.col("total_works"), target))
    )


def institution_attribute_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report incoming institution attributes that differ from the stored values, which a load never updates."""
    tables = open_tables(spark, source)
    mentions = (
        extract_institution_mentions(read_accepted_records(spark, tables))
        .drop("work_id")
        .distinct()
    )
    variants = mentions.groupBy("institution_id", *INSTITUTION_ATTRIBUTES).agg(
        F.count("*").alias("sightings"),
        F.max(F.struct(*MENTION_ORDER)).alias("last_seen"),
    )
    stored = tables["dim_institutions"].select(
        "institution_id", F.struct(*INSTITUTION_ATTRIBUTES).alias("stored")
    )
    comparisons = (
        F.struct(
            F.lit(name).alias("attribute"),
            F.col(f"stored.{name}").alias("stored_value"),
            F.col(name).alias("value"),
        )
        for name in INSTITUTION_ATTRIBUTES
    )
    matches_stored = F.col("value").eqNullSafe(F.col("stored_value"))
    return (
        variants.join(stored, "institution_id")
        .select(
            "institution_id", "sightings", "last_seen", F.inline(F.array(*comparisons))
        )
        .filter(F.col("value").isNotNull())
        .groupBy("institution_id", "attribute", "stored_value")
        .agg(
            F.max_by("value", "last_seen").alias("latest_value"),
            F.sum("sightings").alias("sightings"),
            F.sum(F.when(~matches_stored, F.col("sightings"))).alias("differing"),
        )
        .filter(F.col("differing") > 0)
    )


def work_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Preview how a load of ``raw_works`` would update stored works, before the old values are overwritten.

    Citation counts rarely decrease, so ``count_fell`` suggests a stale record or a missing count.
    """
    tables = open_tables(spark, source)
    updates = find_work_upserts(read_accepted_records(spark, tables), tables).filter(
        F.col("stored").isNotNull()
    )
    return updates.select(
        "work_id",
        F.col("stored.cited_by_count").alias("stored_count"),
        F.col("cited_by_count").alias("new_count"),
        F.col("stored.type").alias("stored_type"),
        F.col("type").alias("new_type"),
        (F.col("cited_by_count") < F.col("stored.cited_by_count")).alias("count_fell"),
    )


def unresolved_references(spark: SparkSession, source: Source) -> DataFrame:
    """List the cited works that are neither stored nor incoming, as a backlog for the next harvest."""
    tables = open_tables(spark, source)
    records = read_accepted_records(spark, tables)
    cited_works = (
        explode_references(records, "batch_id")
        .groupBy("cited_work_id")
        .agg(
            F.count_distinct("citing_work_id").alias("citing_works"),
            F.min("batch_id").alias("first_batch_id"),
        )
    )
    known_ids = (
        tables["fact_works"]
        .select("work_id")
        .union(records.select("work_id").distinct())
    )
    return cited_works.join(
        known_ids.withColumnRenamed("work_id", "cited_work_id"),
        "cited_work_id",
        "left_anti",
    )
