"""Join helpers for large tables that are skewed or too expensive to shuffle for a few matches."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomart.operators.frames import union_all
from bibliomart.scratch import materialize_with_metrics
from bibliomart.session import get_shuffle_partitions

JoinKey = str | Sequence[str]

MAX_BROADCAST_BYTES = 128 << 20
_BYTES_PER_BROADCAST_ROW = 64


def key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: JoinKey, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, keeping the join eligible for AQE skew handling.

    AQE splits a skewed partition only if both sides come directly from a shuffle. A table that was just
    aggregated by the join key needs no further shuffle, which silently leaves the hot key in one task.
    Replacing the key with an equivalent expression forces the shuffle. A lookup table that is small at
    runtime is still broadcast.
    """
    key_cols = key_columns(key)
    return rows.join(
        lookup_df.withColumns({name: F.greatest(name, name) for name in key_cols}),
        key_cols,
        how,
    )


def salted_join(
    rows: DataFrame, other_df: DataFrame, key: str, shard_size: int = 4096
) -> DataFrame:
    """Run a salted inner join, for output much larger than ``rows``. AQE cannot predict this fan-out.

    Each hot key is salted into shards of about ``shard_size`` rows, and its matching rows in ``other_df`` are
    replicated to every shard. Other keys are not replicated.
    """
    hot_keys_df = (
        rows.groupBy(key)
        .agg(F.ceil(F.count("*") / shard_size).alias("_shards"))
        .filter("_shards > 1")
    )
    num_shards = F.coalesce("_shards", F.lit(1))
    salted_df = lookup_join(rows, hot_keys_df, key, "left").select(
        *rows.columns, hash_salt(num_shards, *rows.columns).alias("_shard")
    )
    replicated_df = other_df.join(hot_keys_df, key, "left").select(
        *other_df.columns, explode_salts(num_shards).alias("_shard")
    )
    repartitioned_df = salted_df.repartition(
        get_shuffle_partitions(rows.sparkSession), key, "_shard"
    )
    return repartitioned_df.join(replicated_df, [key, "_shard"]).drop("_shard")


def hash_salt(num_shards: Column, *columns: str) -> Column:
    """Return a deterministic salt in ``[0, num_shards)``, so a retried task assigns each row the same value."""
    return F.pmod(F.xxhash64(*columns), num_shards)


def explode_salts(num_shards: Column) -> Column:
    """Replicate each row once per possible ``hash_salt`` value."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), num_shards - 1))


def matching(rows: DataFrame, other_df: DataFrame, key: JoinKey) -> DataFrame:
    """Semi-join ``rows`` to ``other_df`` on ``key``. Both sides may have hot keys."""
    return lookup_join(
        rows, other_df.select(*key_columns(key)).distinct(), key, "left_semi"
    )


def key_table(
    rows: DataFrame, key: JoinKey | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the distinct ``rows`` and return their ``key`` columns (all by default) and write metrics.

    The key size and any ``aggregates`` are computed during the write. Keys up to ``MAX_BROADCAST_BYTES`` get a
    broadcast hint to avoid shuffling the large side of a join. Above that, Spark chooses the join strategy.
    """
    key_cols = key_columns(key or rows.columns)
    row_bytes = F.octet_length(F.concat_ws("", *key_cols)) + _BYTES_PER_BROADCAST_ROW
    keys_df, metrics = materialize_with_metrics(
        rows.distinct(), key_bytes=F.coalesce(F.sum(row_bytes), F.lit(0)), **aggregates
    )
    return (
        F.broadcast(keys_df.select(*key_cols))
        if metrics["key_bytes"] <= MAX_BROADCAST_BYTES
        else keys_df.select(*key_cols)
    ), metrics


def count_by_key(
    dfs: Mapping[str, DataFrame], key: JoinKey, clustered: bool = False
) -> DataFrame:
    """Count the rows per key in each named DataFrame, for every key present in any of them.

    Set ``clustered`` if rows are clustered by the first key column, to keep them adjacent for shuffle compression.
    """
    key_cols = key_columns(key)
    tagged_df = union_all(
        df.select(*key_cols, F.lit(1).alias(name)) for name, df in dfs.items()
    )
    partitioned_df = tagged_df.repartition(key_cols[0]) if clustered else tagged_df
    return partitioned_df.groupBy(*key_cols).agg(
        *(F.count(name).alias(name) for name in dfs)
    )


def with_counts(
    rows: DataFrame, related_dfs: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Add one column per named DataFrame with its row count for each ``key``, using a single join."""
    return rows.join(count_by_key(related_dfs, key), key, "left").fillna(
        0, list(related_dfs)
    )
