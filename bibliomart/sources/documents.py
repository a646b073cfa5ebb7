"""Export the warehouse as one nested JSON document per work, for search and sharing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.schemas import FACT_WORKS, to_ddl
from bibliomart.scratch import new_folder
from bibliomart.sources.commits import CommitLog
from bibliomart.sources.store import Snapshot
from bibliomart.sources.tables import Source, open_tables

_LINKED_ID_COLUMNS = ("author_id", "institution_id", "concept_id", "cited_work_id")

DOCUMENT_FIELDS = {
    **FACT_WORKS.columns,
    **{f"{name}s": "array<string>" for name in _LINKED_ID_COLUMNS},
}

_JSON_LINES_OPTIONS = {"encoding": "UTF-8", "lineSep": "\n"}


def build_work_documents(tables: Snapshot) -> DataFrame:
    """Return each work with the sorted, distinct ids of its authors, institutions, concepts and cited works."""
    stored_work_ids = tables["fact_works"].select(
        F.col("work_id").alias("cited_work_id")
    )
    citations = tables["bridge_work_citations"].withColumnRenamed(
        "citing_work_id", "work_id"
    )
    links = {
        ("author_id", "institution_id"): tables["bridge_work_authors"].join(
            tables["dim_authors"], "author_key"
        ),
        ("concept_id",): tables["bridge_work_concepts"].join(
            tables["dim_concepts"], "concept_id", "left_semi"
        ),
        ("cited_work_id",): citations.join(
            stored_work_ids, "cited_work_id", "left_semi"
        ),
    }
    # Each aggregate is already partitioned by work_id, so joining them needs no extra shuffle.
    documents = tables["fact_works"]
    for id_columns, link_df in links.items():
        ids_by_work = link_df.groupBy("work_id").agg(
            *(F.collect_set(name).alias(name) for name in id_columns)
        )
        documents = documents.join(ids_by_work, "work_id", "left")
    sorted_arrays = (
        F.sort_array(F.coalesce(name, F.array())).alias(f"{name}s")
        for name in _LINKED_ID_COLUMNS
    )
    return documents.select(*FACT_WORKS.columns, *sorted_arrays)


def write_documents(documents: DataFrame, destination: str) -> None:
    """Write JSON Lines partitioned by publication year and commit them, superseding any previous export."""
    commit_log = CommitLog(documents.sparkSession, destination)
    version = commit_log.latest_version()
    data_dir = commit_log.new_folder("documents")
    # Rebalancing writes one file per small year partition and splits large ones across several tasks.
    rebalanced_df = documents.withColumn("year", F.col("publication_year")).hint(
        "rebalance", "year"
    )
    rebalanced_df.write.partitionBy("year").json(
        commit_log.locate(data_dir), ignoreNullFields=False, **_JSON_LINES_OPTIONS
    )
    commit_log.publish(version + 1, {"folder": data_dir})


def get_documents_folder(spark: SparkSession, destination: str) -> str:
    """Return the directory of the latest committed export."""
    commit_log = CommitLog(spark, destination)
    return commit_log.locate(commit_log.read(commit_log.latest_version())["folder"])


def read_documents(spark: SparkSession, destination: str) -> DataFrame:
    reader = spark.read.schema(to_ddl({**DOCUMENT_FIELDS, "year": "int"}))
    return reader.json(
        get_documents_folder(spark, destination), mode="FAILFAST", **_JSON_LINES_OPTIONS
    ).drop("year")


def export_work_documents(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Export one document per work and return a DataFrame that reads the export back."""
    destination = destination or new_folder(spark, "documents")
    write_documents(build_work_documents(open_tables(spark, source)), destination)
    return read_documents(spark, destination)
