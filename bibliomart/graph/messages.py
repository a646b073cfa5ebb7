"""Iterative message passing over a graph without reshuffling its edges.

The edges are partitioned, sorted and cached once, so an iteration shuffles only its messages. To limit skew,
a hub's edges are salted across partitions and its message is replicated to each shard. If an executor is
lost, its cached partitions are recomputed from the materialized edges.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomart.operators.joins import explode_salts, hash_salt
from bibliomart.scratch import materialize, materialize_with_metrics

# A node with more edges than this is a hub, and is split into shards of about this size.
SHARD_SIZE = 65_536

EDGES_PER_PARTITION = 4_000_000


@dataclass(frozen=True)
class PinnedGraph:
    """A graph whose edges are cached for message passing.

    ``degrees`` is a materialized table of each ``node`` with outgoing edges and its ``degree``.
    """

    degrees: DataFrame
    edge_count: int
    hubs: DataFrame
    sharded_edges: DataFrame

    def send(self, messages: DataFrame) -> DataFrame:
        """Send each message along every outgoing edge of its ``node``. In the result, ``node`` is the receiver."""
        replicated = messages.join(self.hubs, "node", "left").withColumn(
            "shard", explode_salts(_shards())
        )
        delivered = self.sharded_edges.join(replicated, ["node", "shard"])
        return delivered.drop("node", "shard", "shards").withColumnRenamed(
            "neighbour", "node"
        )


@contextmanager
def pinned(edges: DataFrame) -> Iterator[PinnedGraph]:
    """Shard and cache materialized edges from ``node`` to ``neighbour`` for the duration of the context.

    Any other edge columns are added to every message.
    """
    degree = F.col("degree")
    degrees, metrics = materialize_with_metrics(
        edges.groupBy("node").agg(F.count("*").alias("degree")),
        edges=F.coalesce(F.sum(degree), F.lit(0)),
        hubs=F.count_if(degree > SHARD_SIZE),
    )
    hubs = degrees.filter(degree > SHARD_SIZE).select(
        "node", F.ceil(degree / SHARD_SIZE).alias("shards")
    )
    hubs = materialize(hubs) if metrics["hubs"] else hubs.limit(0)
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        metrics["edges"] // EDGES_PER_PARTITION,
    )
    sharded_edges = (
        edges.join(hubs, "node", "left")
        .select(*edges.columns, hash_salt(_shards(), "neighbour").alias("shard"))
        .repartition(num_partitions, "node", "shard")
        .sortWithinPartitions("node", "shard")
        .persist()
    )
    try:
        yield PinnedGraph(degrees, metrics["edges"], hubs, sharded_edges)
    finally:
        sharded_edges.unpersist()


def _shards() -> Column:
    return F.coalesce("shards", F.lit(1))
