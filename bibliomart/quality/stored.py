"""Data quality checks on stored tables that go beyond the declared constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.functions.text import match_key, null_if_empty
from bibliomart.operators.joins import lookup_join
from bibliomart.operators.sequences import GroupOrder, with_neighbours
from bibliomart.scratch import materialize
from bibliomart.sources.store import Snapshot
from bibliomart.sources.tables import Source, open_tables


def check_history_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Return author versions whose dates or flags make a point-in-time lookup unsafe, one row per problem."""
    versions = open_tables(spark, source)["dim_authors"]
    versions_with_next = with_neighbours(
        versions, GroupOrder.by_number("author_id", "author_key"), "start_date"
    )
    end_date = F.col("end_date")
    is_current = F.col("is_current")
    next_start = F.col("next.start_date")
    has_next = F.col("next").isNotNull()
    conditions = {
        "inverted": end_date < F.col("start_date"),
        "gap": end_date < next_start,
        "overlap": has_next & (end_date.isNull() | (end_date > next_start)),
        "flag_mismatch": is_current == end_date.isNotNull(),
        "stale_current": is_current & has_next,
        "no_current": ~is_current & ~has_next,
    }
    problem = F.explode(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    return versions_with_next.select(
        "author_key", problem.alias("problem"), "author_id"
    ).dropna(subset="problem")


def duplicate_works(spark: SparkSession, source: Source) -> DataFrame:
    """Find works with different ids that share an author and a title, ignoring case and punctuation.

    Each work is mapped to the lowest id among its duplicates.
    """
    return (
        find_duplicate_work_pairs(open_tables(spark, source))
        .groupBy("work_id")
        .agg(F.min("original").alias("duplicate_of"))
    )


def find_duplicate_work_pairs(tables: Snapshot) -> DataFrame:
    """Pair each duplicate ``work_id`` with ``original``, the lowest id with the same title, once per shared author.

    Taking the minimum per title and author avoids a quadratic self-join, even if a third of all works share a title.
    """
    # Hash the titles to avoid shuffling strings of up to 5,000 characters.
    title_hash = F.unhex(F.sha2(null_if_empty(match_key(F.col("title"))), 256))
    titles = materialize(
        tables["fact_works"].select("work_id", title_hash.alias("title"))
    ).dropna()
    duplicate_titles = titles.groupBy("title").count().filter(F.col("count") > 1)
    candidates = (
        lookup_join(titles, duplicate_titles, "title", "left_semi")
        .join(tables["bridge_work_authors"], "work_id")
        .join(tables["dim_authors"], "author_key")
        .select("title", "author_id", "work_id")
    )
    originals = candidates.groupBy("title", "author_id").agg(
        F.min("work_id").alias("original")
    )
    duplicates = lookup_join(candidates, originals, ["title", "author_id"]).filter(
        F.col("original") < F.col("work_id")
    )
    return duplicates.select("work_id", "original")
