"""Point-in-time queries over author affiliation history.

The effective version for a date is the latest one starting on or before it, with ties broken by highest key.
End dates are not used, because versions are created in arrival order and may therefore end before they start.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibliomart.analytics.works import AS_OF_YEAR
from bibliomart.functions.dates import is_calendar_year
from bibliomart.operators.dedup import keep_last_per_key
from bibliomart.operators.frames import union_all
from bibliomart.operators.joins import lookup_join
from bibliomart.scratch import materialize
from bibliomart.sources.tables import Source, open_tables

_VERSION_ORDER_COLUMNS = ["start_date", "author_key"]
_AUTHOR_YEAR_KEYS = ["author_id", "publication_year"]


def affiliations_as_of(
    spark: SparkSession, source: Source, day: date = date(AS_OF_YEAR, 1, 1)
) -> DataFrame:
    """Return each author's version effective on ``day``, with its institution's name and country."""
    tables = open_tables(spark, source)
    candidate_versions = (
        tables["dim_authors"]
        .filter(F.col("start_date") <= F.lit(day))
        .drop("end_date", "is_current")
    )
    institutions = tables["dim_institutions"].withColumnRenamed(
        "display_name", "institution_name"
    )
    return (
        keep_last_per_key(candidate_versions, "author_id", _VERSION_ORDER_COLUMNS)
        .join(institutions, "institution_id", "left")
        .select(*candidate_versions.columns, "institution_name", "country_code")
    )


def misattributed_works(spark: SparkSession, source: Source) -> DataFrame:
    """Return work-author links whose institution matches none of the author's affiliations in the publication year.

    A work is linked to the author version that is current at load time. A link to a version with an
    institution is returned if the author had effective versions during the publication year, but none at that
    institution on any day of the year. ``institution_id_then`` is the author's institution at year end.
    """
    tables = open_tables(spark, source)
    links = materialize(
        tables["bridge_work_authors"]
        .join(
            tables["fact_works"].filter(is_calendar_year(F.col("publication_year"))),
            "work_id",
        )
        .join(tables["dim_authors"].dropna(subset="institution_id"), "author_key")
        .select("work_id", "author_key", *_AUTHOR_YEAR_KEYS, "institution_id")
    )
    versions = tables["dim_authors"].select(
        "author_id", *_VERSION_ORDER_COLUMNS, "institution_id"
    )
    effective_versions = keep_last_per_key(
        versions, ["author_id", "start_date"], "author_key"
    )
    version_starts = materialize(
        effective_versions.withColumn("publication_year", F.year("start_date"))
    )
    return (
        lookup_join(
            links.join(
                version_starts, [*_AUTHOR_YEAR_KEYS, "institution_id"], "left_anti"
            ),
            _resolve_versions_by_year(version_starts, links),
            _AUTHOR_YEAR_KEYS,
        )
        .filter(~F.equal_null("institution_id", "carried_over.institution_id"))
        .select(
            *links.columns, F.col("at_end.institution_id").alias("institution_id_then")
        )
    )


def _resolve_versions_by_year(
    version_starts: DataFrame, lookup_keys: DataFrame
) -> DataFrame:
    """Resolve the version effective at year end (``at_end``) for each author and year in ``lookup_keys``.

    Keys with no effective version are dropped, and the result also includes the keys of ``version_starts``.
    ``carried_over`` is the version from an earlier year that was still effective on 1 January. This is an as-of
    join. Both sides are first aggregated to one row per author and year, which bounds the window partition size.
    """
    versions = version_starts.select(
        *_AUTHOR_YEAR_KEYS, F.struct("start_date", "institution_id").alias("version")
    )
    grouped = union_all([versions, lookup_keys.select(*_AUTHOR_YEAR_KEYS)]).groupBy(
        *_AUTHOR_YEAR_KEYS
    )
    author_years = grouped.agg(
        F.max("version").alias("last"),
        F.min(F.dayofyear("version.start_date")).alias("first_day"),
    )
    author_window = Window.partitionBy("author_id").orderBy("publication_year")
    previous_version = F.max("last").over(
        author_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_over = F.when(~F.col("first_day").eqNullSafe(1), previous_version).alias(
        "carried_over"
    )
    year_end_version = F.max("last").over(author_window).alias("at_end")
    return author_years.select(
        *_AUTHOR_YEAR_KEYS, carried_over, year_end_version
    ).dropna(subset="at_end")
