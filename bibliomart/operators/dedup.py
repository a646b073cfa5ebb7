"""Deduplication by key. Each task pre-aggregates its rows, so hot keys contribute few rows to the shuffle."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomart.operators.joins import JoinKey, key_columns


def keep_first_per_key(df: DataFrame, key: JoinKey, order_by: JoinKey) -> DataFrame:
    """Return the entire first row for each key in ``order_by`` order, preserving nulls."""
    return _select_row_per_key(df, key_columns(key), key_columns(order_by), F.min_by)


def keep_last_per_key(df: DataFrame, key: JoinKey, order_by: JoinKey) -> DataFrame:
    """Return the entire last row for each key in ``order_by`` order, preserving nulls."""
    return _select_row_per_key(df, key_columns(key), key_columns(order_by), F.max_by)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch. Nested columns are not supported.

    Intended for streams, where ``dropDuplicates`` would shuffle all duplicates of a row to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def _select_row_per_key(
    df: DataFrame,
    key_cols: list[str],
    order_by: list[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    selected_df = df.groupBy(*key_cols).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_chosen")
    )
    return selected_df.select(
        *(name if name in key_cols else f"_chosen.{name}" for name in df.columns)
    )
