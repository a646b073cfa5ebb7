"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

Each iteration relabels every node with the lowest-hashing node among itself and its neighbours, then drops
self-loops. The graph shrinks by a constant factor regardless of topology, so even a long chain takes
O(log n) iterations. Between iterations each task also contracts the edges of its partition locally.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomart.operators.joins import lookup_join
from bibliomart.scratch import drop_materialized, materialize, materialize_with_metrics

# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of edges a task buffers in memory before contracting them.
MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, nodes: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return ``node``, ``component`` (the component's lowest node) and ``size`` for each node.

    ``nodes`` is a single-column DataFrame of distinct nodes, and ``edges`` has two columns of those nodes.
    Edge direction, duplicate edges and self-loops do not affect the result.
    """
    edges = edges.toDF("a", "b")
    contracted = []
    label_mappings = []
    num_partitions = None
    while True:
        seed = len(label_mappings)
        star_edges = _contract_partitions(
            edges.where(F.col("a") != F.col("b")), seed, edges_in_memory, num_partitions
        )
        star_edges, metrics = materialize_with_metrics(star_edges, edges=F.count("*"))
        contracted.append(star_edges)
        if not metrics["edges"]:
            break
        num_partitions = math.ceil(metrics["edges"] / edges_in_memory)
        min_endpoint = F.least(
            *(
                F.struct(_rank(column, seed).alias("rank"), F.col(column).alias("name"))
                for column in "ab"
            )
        )
        endpoints = star_edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("lower")
        )
        label_mappings.append(
            materialize(
                endpoints.groupBy("node").agg(F.min("lower")["name"].alias("label"))
            )
        )
        edges = _remap_column(
            _remap_column(star_edges, "a", label_mappings[-1]), "b", label_mappings[-1]
        )

    # Later mappings are smaller, so composing them in reverse joins each large one only once.
    labels = nodes.toDF("node").withColumn("label", F.col("node"))
    composed = None
    for mapping in reversed([labels, *label_mappings]):
        composed = (
            mapping if composed is None else _remap_column(mapping, "label", composed)
        )
    labels = materialize(composed)
    drop_materialized(*contracted, *label_mappings)
    return labels_to_components(labels)


def labels_to_components(labels: DataFrame) -> DataFrame:
    """Convert ``node`` and ``label`` to ``node``, ``component`` (the lowest node with that label) and ``size``."""
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, "label").select("node", "component", "size")


def union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the union-find sets in ``roots`` along the edges and return the lowest member of each node's set."""
    roots = roots.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _rank(node_column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), node_column)


def _remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(
        mapping.select(F.col("node").alias(column), F.col("label").alias("_new")),
        column,
        "left",
    )
    return joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)


def _contract_partitions(
    edges: DataFrame, seed: int, edges_in_memory: int, num_partitions: int | None
) -> DataFrame:
    """Replace each partition's edges with star graphs of the same connectivity. Larger partitions contract more."""

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(batch)
            edge_count += len(batch)
            if edge_count >= edges_in_memory:
                yield _build_star_edges(pd.concat(buffer))
                buffer, edge_count = [], 0
        if edge_count:
            yield _build_star_edges(pd.concat(buffer))

    partitioned = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).hint("rebalance", "a")
    partitioned = (
        partitioned.coalesce(num_partitions) if num_partitions else partitioned
    )
    ranked = partitioned.withColumns(
        {"rank_a": _rank("a", seed), "rank_b": _rank("b", seed)}
    )
    return ranked.mapInPandas(contract_partition, partitioned.schema)


def _build_star_edges(edges: pd.DataFrame) -> pd.DataFrame:
    """Return edges linking the lowest-ranked node of each local component to every other node in it."""
    endpoints = np.concatenate([edges["a"], edges["b"]])
    rank_order = np.argsort(np.concatenate([edges["rank_a"], edges["rank_b"]]))
    node_indices = np.empty(len(endpoints), dtype=np.int64)
    node_indices[rank_order], nodes = pd.factorize(endpoints[rank_order])
    src, dst = np.split(node_indices, 2)

    roots = union_roots(np.arange(len(nodes)), src, dst)
    is_leaf = roots != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[roots[is_leaf]], "b": nodes[is_leaf]})
