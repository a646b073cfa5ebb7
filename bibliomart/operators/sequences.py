"""``lag``, ``lead`` and forward fill over groups of any size.

A regular window processes each group in one task. Here, groups are split into blocks of consecutive rows.
Interior rows are resolved within their block, and only each block's first and last rows are processed across blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BLOCK_BITS = 16


def block_id_expr(column: str) -> Column:
    """Return the block ID for an integer column, with 65,536 consecutive values per block."""
    return F.shiftright(column, BLOCK_BITS)


@dataclass(frozen=True)
class GroupOrder:
    """The ordering of rows within each ``group``.

    ``order`` must be unique within a group. ``blocks`` split that order into contiguous ranges, coarsest
    first, with each level subdividing the previous one.
    """

    group: str
    order: Sequence[str]
    blocks: Sequence[Column]

    @classmethod
    def by_number(
        cls, group_col: str, order_col: str, span: int | None = None
    ) -> "GroupOrder":
        """Order by an integer column, without splitting if its values are known to ``span`` at most one block."""
        fits_one_block = span is not None and span < 1 << BLOCK_BITS
        return cls(
            group_col, [order_col], [] if fits_one_block else [block_id_expr(order_col)]
        )

    def window(self, depth: int, inner: Column | None = None) -> WindowSpec:
        """Build a window over the first ``depth`` block levels. ``inner`` rows stay in their finest block."""
        inner_partition_cols = (
            []
            if inner is None
            else [inner, *(F.when(inner, block) for block in self.blocks[depth:])]
        )
        return Window.partitionBy(
            self.group, *self.blocks[:depth], *inner_partition_cols
        ).orderBy(*self.order)


def with_neighbours(df: DataFrame, ordering: GroupOrder, *columns: str) -> DataFrame:
    """Add ``previous`` and ``next`` structs containing ``columns`` from the adjacent rows in the group.

    A struct is null only at a group boundary, which distinguishes a missing row from a row of nulls.
    """
    values = F.struct(*columns)
    block_window = ordering.window(len(ordering.blocks))
    df = df.withColumns(
        {
            "previous": F.lag(values).over(block_window),
            "next": F.lead(values).over(block_window),
        }
    )
    has_both_neighbours = F.col("previous").isNotNull() & F.col("next").isNotNull()
    for depth in reversed(range(len(ordering.blocks))):
        parent_window = ordering.window(depth, inner=has_both_neighbours)
        df = df.withColumns(
            {
                "previous": F.coalesce("previous", F.lag(values).over(parent_window)),
                "next": F.coalesce("next", F.lead(values).over(parent_window)),
            }
        )
    return df


def is_run_start(column: str) -> Column:
    """Flag rows that start a group or change ``column`` (null-safe). Requires ``with_neighbours`` first."""
    return F.col("previous").isNull() | ~F.col(f"previous.{column}").eqNullSafe(
        F.col(column)
    )


def fill_forward(df: DataFrame, ordering: GroupOrder, column: str) -> DataFrame:
    """Replace each null in ``column`` with the last preceding non-null value in the group."""

    def last_non_null(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.last(column, ignorenulls=True).over(running_window)

    block_window = ordering.window(len(ordering.blocks))
    if not ordering.blocks:
        return df.withColumn(column, last_non_null(block_window))
    has_both_neighbours = F.lag(F.lit(True), 1, False).over(block_window) & F.lead(
        F.lit(True), 1, False
    ).over(block_window)
    return (
        df.withColumns(
            {column: last_non_null(block_window), "_inner": has_both_neighbours}
        )
        .withColumn(column, last_non_null(ordering.window(0, inner=F.col("_inner"))))
        .withColumn(column, last_non_null(block_window))
        .drop("_inner")
    )
