"""CLI command handlers. Handlers that can fail without raising an exception return an exit code."""

import logging
import os
from argparse import Namespace
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.analytics.overview import table_row_counts
from bibliomart.operators.frames import create_literal_df
from bibliomart.plans.backfill import resolve_pending_citations
from bibliomart.plans.consolidation import MERGED_WORKS, merge_duplicate_groups
from bibliomart.plans.deletion import REFUSED_REQUESTS, delete_rows
from bibliomart.plans.intake import LoadOptions
from bibliomart.plans.load import create_tables, load_in_commits
from bibliomart.plans.refresh import refresh
from bibliomart.plans.repair import repair_warehouse
from bibliomart.plans.report import analysis_report
from bibliomart.plans.sync import sync
from bibliomart.quality.verification import verification_report
from bibliomart.schemas import (
    DELETE_REQUESTS,
    FETCH_ATTEMPTS,
    RAW_WORKS,
    WORK_PAGES,
    TableSpec,
)
from bibliomart.sources.database import Database
from bibliomart.sources.documents import get_documents_folder, export_work_documents
from bibliomart.sources.harvest import Harvester
from bibliomart.sources.jdbc import export_jdbc, import_tables
from bibliomart.sources.landing import read_landing, read_landing_stream
from bibliomart.sources.service import SUCCESS_OUTCOMES, FetchPolicy, HttpService
from bibliomart.sources.store import TableStore
from bibliomart.sources.tables import open_tables, register_views
from bibliomart.staging.records import get_accepted_records
from bibliomart.streaming.affiliations import start_affiliation_changes
from bibliomart.streaming.citations import start_resolve_citations
from bibliomart.streaming.fetch_health import start_fetch_health
from bibliomart.streaming.ingest import start_ingest
from bibliomart.streaming.trends import start_publication_trends

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "BIBLIOMART_JDBC_PASSWORD"
PREVIEW_ROWS = 50

STREAMS = {
    "publication-trends": start_publication_trends,
    "affiliation-changes": start_affiliation_changes,
    "citations": start_resolve_citations,
    "fetch-health": start_fetch_health,
}


def harvest_and_load(spark: SparkSession, arguments: Namespace) -> int:
    """Harvest and load until the warehouse contains the target number of works."""
    store = TableStore(spark, arguments.warehouse)
    result = sync(
        store,
        _build_harvester(arguments),
        _read_slices(spark, arguments),
        _build_load_options(arguments),
    )
    _report_load(
        result.records_loaded,
        result.records_consumed,
        result.works_after,
        arguments.target,
    )
    if result.failed_slices:
        log.warning("%d slices ended early", result.failed_slices)
    return 1 if result.failed_slices and not result.target_met else 0


def harvest(spark: SparkSession, arguments: Namespace) -> int:
    """Fetch catalog slices into a landing folder, resuming from the previous harvest."""
    summary = _build_harvester(arguments).fetch(_read_slices(spark, arguments))
    _show(
        summary.groupBy("outcome").agg(
            F.count("*").alias("slices"), F.sum("records").alias("records")
        )
    )
    return (
        0 if summary.filter(~F.col("outcome").isin(*SUCCESS_OUTCOMES)).isEmpty() else 1
    )


def load(spark: SparkSession, arguments: Namespace) -> None:
    """Load landed pages into a warehouse, resuming from the previous load."""
    store = TableStore(spark, arguments.warehouse)
    result = load_in_commits(
        store,
        _read_batch_input(spark, arguments),
        arguments.commits,
        _build_load_options(arguments),
    )
    work_count = result.snapshot["fact_works"].count()
    _report_load(
        result.records_loaded, result.records_consumed, work_count, arguments.target
    )


def follow(spark: SparkSession, arguments: Namespace) -> None:
    """Stream pages from the landing folder into the warehouse."""
    pages = _read_stream_input(spark, arguments, WORK_PAGES)
    store = TableStore(spark, arguments.warehouse)
    start_ingest(
        pages, store, _build_load_options(arguments), arguments.interval
    ).awaitTermination()


def watch(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain streaming tables from landed pages or, for fetch-health, from a call log."""
    start_query = STREAMS[arguments.stream]
    options = {"interval": arguments.interval}
    if start_query is start_fetch_health:
        stream = _read_stream_input(spark, arguments, FETCH_ATTEMPTS)
    else:
        stream = get_accepted_records(
            _read_stream_input(spark, arguments, WORK_PAGES), arguments.id_prefix
        )
    if start_query is start_affiliation_changes and arguments.warehouse:
        options["versions"] = open_tables(spark, arguments.warehouse)["dim_authors"]
    start_query(
        stream, TableStore(spark, arguments.output), **options
    ).awaitTermination()


def backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Backfill citations from previously loaded pages that reference late-arriving works."""
    new_citations = resolve_pending_citations(
        _open_warehouse(spark, arguments),
        _read_batch_input(spark, arguments),
        arguments.id_prefix,
    )
    print(f"{new_citations.count()} citations added")


def repair_faults(spark: SparkSession, arguments: Namespace) -> None:
    """Drop orphaned links, add missing institutions and repair each author's version history."""
    _show(repair_warehouse(spark, arguments.warehouse, arguments.warehouse))


def delete(spark: SparkSession, arguments: Namespace) -> None:
    """Apply a table of delete requests."""
    snapshot = delete_rows(
        _open_warehouse(spark, arguments),
        read_landing(spark, arguments.requests, DELETE_REQUESTS),
    )
    print(f"{snapshot[REFUSED_REQUESTS].count()} requests refused")


def merge_duplicates(spark: SparkSession, arguments: Namespace) -> None:
    """Merge duplicate works stored under different ids."""
    print(
        f"{merge_duplicate_groups(_open_warehouse(spark, arguments))[MERGED_WORKS.name].count()} works merged so far"
    )


def compact(spark: SparkSession, arguments: Namespace) -> None:
    """Compact each table into a single folder. Useful after many small loads."""
    transaction = TableStore(spark, arguments.warehouse).begin()
    for table_name in transaction.base.tables:
        transaction.put(table_name, transaction.base[table_name])
    print(f"version {transaction.publish().version} is compact")


def verify(spark: SparkSession, arguments: Namespace) -> int:
    """Run the ten post-load checks."""
    checks = verification_report(spark, arguments.warehouse, arguments.target).collect()
    for check in checks:
        print(f"{check.status}  {check.check_name:<32}{check.observed:>15,}")
    return 0 if checks[0].succeeded else 1


def report(spark: SparkSession, arguments: Namespace) -> None:
    """Publish the twelve standard reports."""
    _show(
        analysis_report(
            spark, arguments.warehouse, arguments.output, arguments.as_of_year
        )
    )


def import_from_database(spark: SparkSession, arguments: Namespace) -> None:
    """Initialize a warehouse by importing its seven tables from a relational database."""
    _show(
        table_row_counts(
            spark,
            import_tables(
                _build_database(arguments), TableStore(spark, arguments.warehouse)
            ),
        )
    )


def export_to_database(spark: SparkSession, arguments: Namespace) -> None:
    """Export the seven warehouse tables to a relational database."""
    _show(
        export_jdbc(
            spark, arguments.warehouse, _build_database(arguments), arguments.keys
        )
    )


def refresh_in_database(spark: SparkSession, arguments: Namespace) -> None:
    """Load landed pages into the tables of a relational database, in place."""
    print(
        f"{refresh(_build_database(arguments), _read_batch_input(spark, arguments), _build_load_options(arguments))} records loaded"
    )


def export_documents(spark: SparkSession, arguments: Namespace) -> None:
    """Write one JSON document per work and print the output folder."""
    export_work_documents(spark, arguments.warehouse, arguments.output)
    print(get_documents_folder(spark, arguments.output))


def run_job(spark: SparkSession, arguments: Namespace) -> None:
    """Run a library job by name, such as analytics.authors.author_impact."""
    _write_or_show(arguments.job(spark, arguments.warehouse), arguments.output)


def run_sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run a Spark SQL statement against the warehouse tables."""
    register_views(spark, arguments.warehouse)
    _write_or_show(spark.sql(arguments.statement), arguments.output)


def _open_warehouse(spark: SparkSession, arguments: Namespace) -> TableStore:
    store = TableStore(spark, arguments.warehouse)
    create_tables(store)
    return store


def _build_database(arguments: Namespace) -> Database:
    credentials = {"user": arguments.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return Database(
        arguments.url,
        {key: value for key, value in credentials.items() if value},
        arguments.connections,
    )


def _build_harvester(arguments: Namespace) -> Harvester:
    policy = FetchPolicy(
        page_size=arguments.page_size,
        max_calls=arguments.max_calls,
        base_wait_seconds=arguments.base_wait,
        max_pages=arguments.max_pages,
    )
    service = HttpService(arguments.url, arguments.contact)
    return Harvester(
        service,
        arguments.landing,
        policy,
        arguments.connections,
        arguments.call_log,
        arguments.round,
    )


def _read_slices(spark: SparkSession, arguments: Namespace) -> DataFrame:
    if arguments.slices is None:
        return create_literal_df(spark, [("",)], "slice_name string")
    return (
        spark.read.text(arguments.slices)
        .select(F.trim("value").alias("slice_name"))
        .filter("slice_name != ''")
    )


def _read_batch_input(spark: SparkSession, arguments: Namespace) -> DataFrame:
    return read_landing(
        spark,
        arguments.input,
        RAW_WORKS if arguments.decoded else WORK_PAGES,
        arguments.format,
    )


def _read_stream_input(
    spark: SparkSession, arguments: Namespace, spec: TableSpec
) -> DataFrame:
    return read_landing_stream(spark, arguments.input, spec, arguments.format)


def _build_load_options(arguments: Namespace) -> LoadOptions:
    return LoadOptions(
        **{field.name: getattr(arguments, field.name) for field in fields(LoadOptions)}
    )


def _report_load(
    records_loaded: int, records_consumed: int, work_count: int, target: int | None
) -> None:
    print(
        f"{records_loaded} of {records_consumed} records loaded; {work_count} works stored"
    )
    if target and work_count < target:
        log.warning("the input ended %d works short of the target", target - work_count)


def _show(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=80)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)
