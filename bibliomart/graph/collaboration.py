"""Co-authorship network analysis: connected components, k-core and community detection."""

import logging
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliomart.analytics.authors import coauthor_pairs
from bibliomart.analytics.relations import authorships
from bibliomart.graph.components import connected_components, labels_to_components
from bibliomart.graph.messages import PinnedGraph, pinned
from bibliomart.operators.frames import union_all
from bibliomart.operators.joins import count_by_key, lookup_join
from bibliomart.scratch import drop_materialized, materialize, materialize_with_metrics
from bibliomart.sources.tables import Source, open_tables

log = logging.getLogger(__name__)


def coauthor_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return the connected components of the co-authorship graph, each identified by its lowest author id.

    Linking every author of a work to one anchor author gives the same components as linking all pairs.
    """
    tables = open_tables(spark, source)
    work_authors = authorships(tables)
    anchors = work_authors.groupBy("work_id").agg(F.min("author_id").alias("anchor"))
    edges = lookup_join(work_authors, anchors, "work_id").select("anchor", "author_id")
    authors = tables["dim_authors"].select("author_id").distinct()
    return connected_components(edges, authors).toDF(
        "author_id", "component_id", "component_size"
    )


def coauthor_core(
    spark: SparkSession, source: Source, min_partners: int = 5
) -> DataFrame:
    """Return the largest set of authors who each have at least ``min_partners`` regular co-authors in the set."""
    core = k_core(_build_coauthor_edges(spark, source), min_partners)
    return core.toDF("author_id", "core_partners", "all_partners")


def research_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Return densely connected communities of regular co-authors, each identified by its lowest author id."""
    return detect_communities(_build_coauthor_edges(spark, source)).toDF(
        "author_id", "community_id", "community_size"
    )


def symmetrize_edges(pairs: DataFrame) -> DataFrame:
    """Materialize distinct undirected edges (two columns) as ``node``, ``neighbour`` rows in both directions."""
    directions = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    )
    return materialize(pairs.toDF("a", "b").select(F.inline(F.array(*directions))))


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Return ``node``, ``core_degree`` and ``degree`` after iteratively pruning nodes with degree below ``k``.

    The edges are never rewritten. Each iteration only sends a decrement along the edges of the pruned nodes.
    """
    is_below_k = F.col("core_degree") < k
    with pinned(edges) as graph:
        all_nodes = graph.degrees.select(
            "node", F.col("degree").alias("core_degree"), "degree"
        )
        nodes, metrics = materialize_with_metrics(
            all_nodes, weak=F.count_if(is_below_k)
        )
        while metrics["weak"]:
            decrements = graph.send(
                nodes.filter(is_below_k).select("node", F.lit(-1).alias("core_degree"))
            )
            remaining = (
                union_all([nodes.filter(~is_below_k), decrements])
                .groupBy("node")
                .agg(
                    F.sum("core_degree").alias("core_degree"),
                    F.max("degree").alias("degree"),
                )
                .filter(F.col("degree").isNotNull())
            )
            previous, (nodes, metrics) = nodes, materialize_with_metrics(
                remaining, weak=F.count_if(is_below_k)
            )
            drop_materialized(previous)
    return nodes


def detect_communities(edges: DataFrame, min_gain: float = 0.002) -> DataFrame:
    """Return ``node``, ``component`` and ``size`` for a community assignment with high modularity.

    Uses label propagation with a modularity objective (Barber and Clark, 2009). A node joins the
    neighbouring community to which it has the most edges beyond those expected by chance, which keeps a hub
    from collapsing the graph into one community. Stops when an iteration improves modularity by less than
    ``min_gain``. Termination is guaranteed because modularity never exceeds 1.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    # Store the destination's degree on each edge to avoid a join in every iteration.
    neighbour_degrees = edges.groupBy("neighbour").agg(F.count("*").alias("degree"))
    with pinned(
        materialize(lookup_join(edges, neighbour_degrees, "neighbour"))
    ) as graph:
        labels = graph.degrees.withColumn("label", F.col("node"))
        best_labels, best_modularity = labels, -1.0
        for iteration in count() if graph.edge_count else ():
            next_labels, metrics = materialize_with_metrics(
                _propose_community_moves(graph, labels),
                modularity=F.sum("modularity_before"),
            )
            gain = metrics["modularity"] - best_modularity
            log.info(
                "modularity after %d passes: %.4f", iteration, metrics["modularity"]
            )
            if gain > 0:
                drop_materialized(best_labels)
                best_labels, best_modularity = labels, metrics["modularity"]
            if gain < min_gain:
                break
            labels = next_labels
    return labels_to_components(best_labels.select("node", "label"))


def _build_coauthor_edges(spark: SparkSession, source: Source) -> DataFrame:
    return symmetrize_edges(
        coauthor_pairs(spark, source).select("author_a", "author_b")
    )


def _propose_community_moves(graph: PinnedGraph, labels: DataFrame) -> DataFrame:
    """Return each node's best community and its contribution to modularity before the move."""
    total_degree = graph.edge_count
    neighbour_labels = graph.send(labels.select("node", "label"))
    candidates = count_by_key(
        {"links": neighbour_labels, "memberships": labels}, ["node", "degree", "label"]
    )
    volumes = labels.groupBy("label").agg(F.sum("degree").alias("volume"))
    is_member = F.col("memberships") > 0
    degree = F.col("degree")
    links = F.col("links")
    volume_without_node = F.col("volume") - F.when(is_member, degree).otherwise(0)
    # Each node also votes for its current community. Neighbours that would otherwise swap communities then
    # tie, and the label hash breaks the tie the same way for all of them.
    score = F.round(
        links + is_member.cast("int") - degree * (volume_without_node / total_degree)
    )
    return (
        lookup_join(candidates, volumes, "label")
        .groupBy("node", "degree")
        .agg(
            F.max_by("label", F.struct(score, F.xxhash64("label"))).alias("label"),
            F.sum(
                F.when(
                    is_member,
                    (links - degree * (F.col("volume") / total_degree)) / total_degree,
                )
            ).alias("modularity_before"),
        )
    )
