"""Helpers for repartitioning a DataFrame or splitting it into ranges for sequential processing."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliomart import files


def spread(df: DataFrame, max_bytes_per_core: int) -> DataFrame:
    """Repartition a few small input files across all cores, before work that costs more than a shuffle.

    Such files may have too few row groups to use every core. Larger inputs are returned unchanged.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    paths = [] if df.isStreaming else df.inputFiles()
    if not 0 < len(paths) < num_cores:
        return df
    total_bytes = sum(files.size_in_bytes(spark, unquote(path)) for path in paths)
    return (
        df.repartition(num_cores)
        if total_bytes <= num_cores * max_bytes_per_core
        else df
    )


def split_by_range(df: DataFrame, column: str, max_ranges: int) -> list[DataFrame]:
    """Split ``df`` on a non-null column into at most ``max_ranges`` consecutive ranges of similar size."""
    quantiles = [index / max_ranges for index in range(1, max_ranges)]
    bounds = (
        df.agg(F.percentile_approx(column, quantiles)).first()[0] if quantiles else None
    )
    range_dfs, remaining_df = [], df
    for bound in sorted(set(bounds or [])):
        range_dfs.append(remaining_df.filter(F.col(column) <= bound))
        remaining_df = df.filter(F.col(column) > bound)
    return [*range_dfs, remaining_df]


def build_expanding_ranges(
    df: DataFrame, column: str, min_rows: int
) -> list[DataFrame]:
    """Return ranges with increasing upper bounds on a non-null column, from about ``min_rows`` to all rows.

    A search for an early row can stop at the first range that contains it, avoiding a full scan.
    """
    quantiles = [1 / 4096, 1 / 512, 1 / 64, 1 / 8]
    row_count, bounds = df.agg(
        F.count("*"), F.percentile_approx(column, quantiles)
    ).first()
    eligible_bounds = {
        bound
        for quantile, bound in zip(quantiles, bounds or [], strict=False)
        if quantile * row_count >= min_rows
    }
    return [
        *(df.filter(F.col(column) <= bound) for bound in sorted(eligible_bounds)),
        df,
    ]
