"""Publishing the standard analyses as a set of report tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.analytics import authors, concepts, institutions, overview, works
from bibliomart.operators.frames import union_all
from bibliomart.session import run_concurrently
from bibliomart.sources.tables import Source, open_tables, open_output_store

# Each report, with the column whose sum serves as its control total.
REPORTS = {
    overview.table_row_counts: "row_count",
    works.publication_trends: "total_works",
    works.top_cited_works: "cited_by_count",
    concepts.top_concepts: "usage_count",
    concepts.concept_level_distribution: "total_assignments",
    institutions.top_institutions: "author_count",
    institutions.institutions_by_country: "institution_count",
    authors.author_affiliation_changes: "version_count",
    works.most_coauthored_works: "co_author_count",
    works.avg_authors_per_work: "avg_authors_per_work",
    works.top_inbound_citations: "inbound_citations",
    overview.data_quality_counts: "uncited_works",
}


def analysis_report(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    as_of_year: int = works.AS_OF_YEAR,
) -> DataFrame:
    """Compute all reports from one state of the warehouse and publish them in place of earlier ones.

    Returns each report's number of rows and control total, read back from the published tables.
    """
    tables = open_tables(spark, source)
    draft = open_output_store(spark, destination).begin()
    options = {works.publication_trends: {"as_of_year": as_of_year}}

    def write(report: Callable[..., DataFrame]) -> None:
        draft.put(report.__name__, report(spark, tables, **options.get(report, {})))

    run_concurrently(spark, *(partial(write, report) for report in REPORTS))
    published = draft.publish({"warehouse_version": tables.version})
    return union_all(
        published[report.__name__].select(
            F.lit(report.__name__).alias("report_name"),
            F.count("*").alias("row_count"),
            F.sum(column).cast("double").alias("total"),
        )
        for report, column in REPORTS.items()
    )
