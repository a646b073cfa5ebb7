"""Reader for corpus tables."""

from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession

from bibliomart.operators.splitting import spread


def read_table(spark: SparkSession, data_dir: str | PathLike, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with enough partitions to use the available cores."""
    return spread(
        spark.read.parquet(f"{fspath(data_dir).rstrip('/')}/{name}.parquet"),
        max_bytes_per_core=16 << 20,
    )
