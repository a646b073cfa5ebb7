"""Global row numbers and running totals without a single-partition window.

The table is range-partitioned and sorted. Each partition is processed independently and offset by the
totals of the preceding partitions. Only one total per partition is collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from bibliomart.scratch import materialize

# Up to this many rows, a per-partition top-N is cheaper than a global sort.
MAX_TOP_ROWS = 1_000


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in ``order_by`` order, starting at ``after + 1``."""
    partitioned_df = _materialize_range_partitions(df, order_by)
    partition_stats = (
        partitioned_df.groupBy("_range")
        .agg(F.count("*").alias("total"), F.min("_place").alias("first"))
        .collect()
    )
    offsets = _compute_partition_offsets(partition_stats)
    id_offsets = {
        stats["_range"]: after + 1 + offsets[stats["_range"]] - stats["first"]
        for stats in partition_stats
    }
    return partitioned_df.withColumn(
        output_col, F.col("_place") + _lookup_by_partition(id_offsets)
    ).drop("_range", "_place")


def get_nth_row(df: DataFrame, n: int) -> Row | None:
    """Return row ``n`` (1-based) when sorted by all columns, or None if there are fewer rows."""
    if n < 1:
        raise ValueError("rows are counted from 1")
    if n <= MAX_TOP_ROWS:
        nth_row_df = df.orderBy(*df.columns).offset(n - 1).limit(1)
    else:
        nth_row_df = (
            with_row_number(df, df.columns, "_number")
            .filter(F.col("_number") == n)
            .drop("_number")
        )
    return next(iter(nth_row_df.collect()), None)


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the non-null integer column ``value_col``, including the current row."""
    partitioned_df = _materialize_range_partitions(df, order_by)
    offsets = _compute_partition_offsets(
        partitioned_df.groupBy("_range").agg(F.sum(value_col).alias("total")).collect()
    )
    local_total = F.sum(value_col).over(Window.partitionBy("_range").orderBy("_place"))
    return partitioned_df.withColumn(
        output_col, local_total + _lookup_by_partition(offsets)
    ).drop("_range", "_place")


def _materialize_range_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``df``. Bounds are sampled, so materialize the result to keep reads consistent."""
    partitioned_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        partitioned_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )


def _compute_partition_offsets(partition_totals: list) -> dict[int, int]:
    sorted_totals = sorted(partition_totals, key=lambda row: row["_range"])
    offsets = accumulate((row["total"] for row in sorted_totals), initial=0)
    return {
        row["_range"]: offset
        for row, offset in zip(sorted_totals, offsets, strict=False)
    }


def _lookup_by_partition(values: dict[int, int]) -> Column:
    literals = ", ".join(
        f"{values.get(index, 0)}L" for index in range(max(values, default=0) + 1)
    )
    return F.expr(f"array({literals})[_range]")
