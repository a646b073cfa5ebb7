"""Landing directories that hold incoming deliveries for batch or streaming ingestion."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from bibliomart import files
from bibliomart.operators.frames import create_literal_df
from bibliomart.schemas import TableSpec
from bibliomart.session import PAGE_SETTINGS, job_defaults

_READ_OPTIONS = {"recursiveFileLookup": "true", "mode": "FAILFAST"}


def write_to_landing(rows: DataFrame, landing: str) -> None:
    """Append one delivery. It is staged in a hidden directory first, so readers never see a partial write."""
    delivery_name = f"delivery-{uuid4().hex}"
    with job_defaults(rows.sparkSession, PAGE_SETTINGS):
        rows.write.parquet(f"{landing}/_{delivery_name}")
    files.commit_path(
        rows.sparkSession, f"{landing}/_{delivery_name}", f"{landing}/{delivery_name}"
    )


@contextmanager
def landing_part(rows: DataFrame, wanted: Column, landing: str) -> Iterator[DataFrame]:
    """Stage ``rows`` once in a hidden directory and yield them. On success, commit those matching ``wanted``."""
    spark = rows.sparkSession
    delivery_name = f"delivery-{uuid4().hex}"
    staging_dir = f"{landing}/_{delivery_name}"
    with job_defaults(spark, PAGE_SETTINGS):
        rows.withColumn("wanted", wanted).write.partitionBy("wanted").parquet(
            staging_dir
        )
    yield spark.read.schema(rows.schema).parquet(staging_dir).drop("wanted")
    if files.exists(spark, f"{staging_dir}/wanted=true"):
        files.commit_path(
            spark, f"{staging_dir}/wanted=true", f"{landing}/{delivery_name}"
        )
    file_system, path = files.resolve_path(spark, staging_dir)
    file_system.delete(path, True)


def read_landing(
    spark: SparkSession, landing: str, spec: TableSpec, file_format: str = "parquet"
) -> DataFrame:
    """Read all deliveries. Other tools may deliver JSON Lines, in which case a malformed line fails the read."""
    return spark.read.load(landing, file_format, spec.ddl, **_READ_OPTIONS)


def landed_so_far(spark: SparkSession, landing: str, spec: TableSpec) -> DataFrame:
    """Like ``read_landing``, but treat a missing directory as empty. Intended for the job that writes to it."""
    return (
        read_landing(spark, landing, spec)
        if files.exists(spark, landing)
        else create_literal_df(spark, [], spec.ddl)
    )


def read_landing_stream(
    spark: SparkSession, landing: str, spec: TableSpec, file_format: str = "parquet"
) -> DataFrame:
    """Read the directory as a stream whose micro-batches contain whole deliveries, regardless of file age."""
    return spark.readStream.load(
        landing, file_format, spec.ddl, maxFileAge="36500d", **_READ_OPTIONS
    )
