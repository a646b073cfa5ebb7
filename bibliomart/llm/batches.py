"""Apply vectorized functions to DataFrame text columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bibliomart.llm.arrays import mark_run_starts, lengths_to_offsets
from bibliomart.session import get_shuffle_partitions

BATCH_BYTES = 1 << 20


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    inputs: Sequence[Column],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns of ``schema`` to ``df`` without a shuffle, replacing columns of the same name.

    ``func`` takes one Arrow array per input and returns one array per new column. Each call receives at most
    ``batch_bytes`` bytes (or list elements) in its first input; an oversized value gets its own batch.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_bounded_slices(batch.field(0), batch_bytes):
                yield to_record_batch(
                    func(*batch[row_slice].flatten()), arrow_schema
                ).to_struct_array()

    input_struct = F.struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    result_column = make_temp_column_name(df, "result")
    # Explode a single-element array to block predicate pushdown, which would evaluate the UDF again.
    result_df = df.withColumn(
        result_column,
        F.explode(F.array(F.arrow_udf(process_batches, output_schema)(input_struct))),
    )
    return result_df.withColumns(
        {name: F.col(result_column)[name] for name in output_schema.names}
    ).drop(result_column)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str,
    column: str,
    batch_bytes: int,
) -> DataFrame:
    """Apply ``func`` to slices with up to ``batch_bytes`` bytes in ``column``. It yields columns matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_each_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(batch[column], batch_bytes):
                yield from (
                    to_record_batch(columns, arrow_schema)
                    for columns in func(batch[row_slice])
                )

    return df.mapInArrow(map_each_slice, schema)


def map_shards(
    df: DataFrame,
    key_columns: Sequence[str],
    min_shards: int,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
) -> DataFrame:
    """Hash-partition rows by ``key_columns`` into at least ``min_shards`` shards and apply ``func`` to each."""
    spark = df.sparkSession
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_each_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start:stop]
            for batch in batches
            for start, stop in pairwise(
                [
                    *np.flatnonzero(mark_run_starts(batch["shard"].to_numpy())),
                    len(batch),
                ]
            )
        )
        for _, shard_chunks in groupby(chunks, lambda chunk: chunk["shard"][0].as_py()):
            yield to_record_batch(func(pa.concat_batches(shard_chunks)), arrow_schema)

    # Shards cost far more to process than their size suggests, so partitions must not be coalesced by size.
    num_partitions = min(
        get_shuffle_partitions(spark),
        max(min_shards, spark.sparkContext.defaultParallelism),
    )
    sharded_df = df.repartition(num_partitions, *key_columns).withColumn(
        "shard", F.pmod(F.xxhash64(*key_columns), min_shards // num_partitions + 1)
    )
    return sharded_df.sortWithinPartitions("shard").mapInArrow(map_each_shard, schema)


def iter_bounded_slices(values: pa.Array, max_length: int) -> Iterator[slice]:
    """Yield consecutive slices of texts or lists, each with a total length up to ``max_length`` or a single value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(pc.fill_null(lengths, 0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_length, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Convert Arrow arrays, NumPy arrays or lists to a record batch with the given ``schema``."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def sanitize_text(column: str) -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def make_temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
